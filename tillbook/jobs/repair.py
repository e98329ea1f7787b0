"""Write a copy of the raw feed with schema drift normalized to the format curation expects.

Producers may quote numbers, use other date formats or rename the category field, which causes
curation to lose those sales. Only unambiguous values are repaired, and every change is audited.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.filesystem import require_safe_to_overwrite
from tillbook.functions import json_text
from tillbook.functions.days import parse_day
from tillbook.functions.expressions import with_pushdown_barrier
from tillbook.session import unsorted_writes
from tillbook.sources.raw_json import parse_lines

log = logging.getLogger(__name__)

# Regexes for alternative date formats, mapped to replacements in year-month-day order.
_DATE_REWRITE_PATTERNS = {
    r"(\d{4})-(\d\d?)-(\d\d?)": "$1-$2-$3",
    r"(\d{4})(\d\d)(\d\d)": "$1-$2-$3",
    r"(\d\d)/(\d\d)/(\d{4})": "$3-$2-$1",
    r"(\d{4})-(\d\d)-(\d\d)T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d": "$1-$2-$3",
}
_AUDIT_SCHEMA = "source_file string, line_no bigint, repairs string, original string, line_text string"


def _extract_full_match(text: Column, pattern: str) -> Column:
    return F.regexp_substr(text, F.lit(rf"\A{pattern}\z"))


def _get_string_field(name: str) -> Column:
    raw_value = F.col(f"written_{name}")
    return F.when(raw_value.startswith('"'), json_text.as_text(raw_value))


def _repaired_values() -> dict[str, Column]:
    """Map each field to its repaired JSON text, or null if no repair is needed or possible."""
    amount = _extract_full_match(_get_string_field("amount"), r"-?\d+(?:[.,]\d\d?)?")
    date_candidates = [
        F.regexp_replace(
            _extract_full_match(F.trim(_get_string_field("date")), pattern),
            pattern,
            replacement,
        )
        for pattern, replacement in _DATE_REWRITE_PATTERNS.items()
    ]
    iso_date = (
        _extract_full_match(F.coalesce(*date_candidates), "(?!0000).*")
        .try_cast("date")
        .cast("string")
    )
    renamed_id = _extract_full_match(F.col("written_categoryId"), r"-?\d+")
    quoted_id = _extract_full_match(_get_string_field("category_id"), r"\d{1,18}")
    category_id = F.when(F.col("written_category_id").isNull(), renamed_id).otherwise(
        quoted_id
    )
    return {
        "amount": F.regexp_replace(
            F.translate(amount, ",", "."), r"^(-?)0+(?=\d)", "$1"
        ),
        "date": F.when(
            parse_day("date").isNull(), F.concat(F.lit('"'), iso_date, F.lit('"'))
        ),
        "category_id": category_id.try_cast("bigint").cast("string"),
    }


def repair_lines(lines_df: DataFrame) -> DataFrame:
    """Return each line with its repaired `line_text`, `original` text and any `repairs` applied.

    All other JSON members of a repaired line keep their original text and order.
    """
    has_null_field = F.col("amount").isNull() | F.col("category_id").isNull()
    is_repair_candidate = ~F.col("broken") & (
        has_null_field | parse_day("date").isNull()
    )
    candidate_members = F.when(
        is_repair_candidate, json_text.extract_members(F.col("line_text"))
    )
    members = F.col("members")
    changes = F.col("changes")
    raw_values = {
        f"written_{name}": json_text.get_member_value(members, name)
        for name in ("amount", "date", "category_id", "categoryId")
    }
    repaired_values = _repaired_values()
    repair_map = F.map_from_arrays(
        F.lit(list(repaired_values)), F.array(*repaired_values.values())
    )
    repair_map = F.map_filter(repair_map, lambda _, value: value.isNotNull())

    def serialize_member(member: Column) -> Column:
        value = F.coalesce(F.try_element_at(changes, member["name"]), member["value"])
        return F.concat(member["key"], F.lit(":"), value)

    category_member = F.concat(
        F.lit('"category_id":'), F.try_element_at(changes, F.lit("category_id"))
    )
    added_member = F.when(F.col("written_category_id").isNull(), category_member)
    body = F.concat_ws(",", F.transform(members, serialize_member), added_member)
    repaired_json = F.when(F.size(changes) > 0, F.concat(F.lit("{"), body, F.lit("}")))
    return (
        parse_lines(lines_df, keep_blank=True)
        .withColumn("members", with_pushdown_barrier(candidate_members))
        .withColumns(raw_values)
        .withColumn("changes", with_pushdown_barrier(repair_map))
        .select(
            "source_file",
            "line_no",
            F.nullif(F.array_join(F.map_keys(changes), ","), F.lit("")).alias(
                "repairs"
            ),
            F.col("line_text").alias("original"),
            F.coalesce(repaired_json, "line_text").alias("line_text"),
        )
    )


def write_repaired_feed(lines_df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the repaired feed in one pass and return one row per repaired line.

    The `output=lines` partition contains every line once, as raw input for curation.
    `output=originals` is a JSON Lines audit log with the source file, line number, repairs, and
    original and repaired text of each changed line.
    """
    spark = lines_df.sparkSession
    require_safe_to_overwrite(spark, path, "output=")
    audit_record = F.when(F.col("repairs").isNotNull(), F.to_json(F.struct("*")))
    outputs = F.create_map(
        F.lit("lines"), "line_text", F.lit("originals"), audit_record
    )
    output_df = (
        repair_lines(lines_df)
        .select(F.explode(outputs).alias("output", "value"))
        .dropna()
    )
    with unsorted_writes(spark):
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("output").text(path)

    stored_df = spark.read.schema(f"{_AUDIT_SCHEMA}, output string").json(path)
    audit_df = stored_df.filter(F.col("output") == "originals")
    log.info("Lines repaired: %d", audit_df.count())
    value_columns = [
        "amount",
        parse_day("date").alias("transaction_date"),
        "category_id",
    ]
    return parse_lines(audit_df).select(
        "source_file", "line_no", *value_columns, "repairs"
    )
