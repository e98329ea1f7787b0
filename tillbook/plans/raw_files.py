"""Audits of the raw JSON-lines files, from the table of their lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import json_text
from tillbook.functions.days import parse_day
from tillbook.operators.joins import choose_join_strategy, lookup_join
from tillbook.operators.running import add_row_numbers
from tillbook.sources.raw_json import parse_lines
from tillbook.workspace import materialize, materialize_with_metrics

# Hexadecimal digits of a digest that are added up as one number; 15 of them fit a bigint.
_LIMB_DIGITS = 15
_LIMBS = 3


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Every file with its depth, size, blank and broken lines and the days that it covers."""
    return (
        parse_lines(lines, keep_blank=True)
        .withColumn("day", parse_day("date"))
        .groupBy("source_file")
        .agg(
            F.regexp_count("source_file", F.lit("/")).alias("depth"),
            F.count("*").alias("line_count"),
            F.count_if("blank").alias("blank_lines"),
            F.count_if("broken").alias("broken_lines"),
            F.sum(F.octet_length("line_text") + 1).alias("size_bytes"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("landed_at").alias("landed_at"),
        )
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Every top-level field and JSON type in the feed, when it came, and the type to declare."""
    shape = F.col("shape")
    shapes = lines.groupBy(json_text.shape(F.col("line_text")).alias("shape")).agg(
        F.count("*").alias("line_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    fields = F.when(json_text.is_single_object(shape), json_text.field_types(shape))
    variants = (
        shapes.select("*", F.inline(fields))
        .groupBy("field", "json_type")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
    )
    types = F.array_remove(
        F.collect_set("json_type").over(Window.partitionBy("field")), "null"
    )
    seen = F.array_join(F.sort_array(types), ",")
    inferred = (
        F.when(seen == "integer", "bigint")
        .when(seen.isin("decimal", "decimal,integer"), "double")
        .when(seen == "object", "struct")
        .when(seen.isin("boolean", "array"), seen)
        .otherwise("string")
    )
    return variants.withColumn("inferred_type", inferred)


def _decimal_sum(number: Column) -> Column:
    return F.sum(number.cast("decimal(28,0)"))


def _match_files_by_fingerprint(lines: DataFrame, fingerprint: Column) -> DataFrame:
    """The files that share an aggregate fingerprint with another, and the first to land of each."""
    files = lines.groupBy("source_file").agg(
        fingerprint.alias("fingerprint"),
        F.count("*").alias("line_count"),
        F.min("landed_at").alias("landed_at"),
    )
    files = materialize_with_metrics(files, "files")
    content = ["fingerprint", "line_count"]
    first = F.when(
        F.count("*") > 1, F.min_by("source_file", F.struct("landed_at", "source_file"))
    )
    originals = files.rows.groupBy(*content).agg(first.alias("original_file"))
    alike = choose_join_strategy(files)(
        files.rows, originals.dropna(subset="original_file"), content
    )
    return alike.select("source_file", "original_file", "line_count")


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Files with the same lines in the same order as a file that landed before them.

    Fingerprints are sums of line hashes, so no file is ever assembled. A cheap one that ignores
    order rules out most files without shuffling a line. The rest are compared by 180 bits of the
    SHA-256 of each line together with its position.
    """
    suspects = _match_files_by_fingerprint(
        lines, _decimal_sum(F.xxhash64("line_text"))
    ).select("source_file")
    their_lines = lookup_join(
        lines, materialize_with_metrics(suspects, "suspects"), ["source_file"]
    )
    digests = their_lines.select(
        "source_file", "line_no", "landed_at", F.sha2("line_text", 256).alias("digest")
    )
    numbered = add_row_numbers(
        materialize_with_metrics(digests, "digests"), ["line_no"], "source_file"
    )
    placed = numbered.withColumn(
        "digest", F.sha2(F.concat_ws(":", "position", "digest"), 256)
    )
    limbs = [
        F.conv(F.substring("digest", 1 + limb * _LIMB_DIGITS, _LIMB_DIGITS), 16, 10)
        for limb in range(_LIMBS)
    ]
    copies = _match_files_by_fingerprint(placed, F.array(*map(_decimal_sum, limbs)))
    return copies.filter(F.col("source_file") != F.col("original_file"))


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines meet by their SHA-256, and each is tied to its first file alone."""
    arrival = F.struct("landed_at", "source_file")
    digests = lines.select(
        "source_file", "landed_at", F.unhex(F.sha2("line_text", 256)).alias("digest")
    )
    shared = (
        digests.groupBy("digest")
        .agg(
            F.min(arrival)["source_file"].alias("original_file"),
            (F.min("source_file") < F.max("source_file")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    return (
        lookup_join(
            digests, materialize_with_metrics(shared, "shared_lines"), ["digest"]
        )
        .filter(F.col("source_file") != F.col("original_file"))
        .groupBy("source_file", "original_file")
        .agg(F.count("*").alias("repeated_lines"))
    )


def find_overlapping_files(lines: DataFrame, upload_share: float = 0.25) -> DataFrame:
    """Per file and each `original_file` that delivered some of its lines first: how many, and why.

    `repeated_share` is their part of the file's `line_count`; blank lines do not count. The `kind`
    is `stray_lines`, such as resent records, unless they make up `upload_share` of the shorter
    file. Then it is `whole_copy` if the file is as long as the original and has no line of its
    own, and otherwise `partial_upload`.
    """
    lines = lines.filter(~json_text.is_blank(F.col("line_text")))
    sizes = lines.groupBy("source_file").agg(F.count("*").alias("line_count"))
    sizes = materialize_with_metrics(sizes, "sizes")
    repeated = F.col("repeated_lines")
    own = F.col("line_count")
    original = F.col("original_lines")
    overlaps = _find_duplicate_lines(lines).join(sizes.rows, "source_file")
    nothing_new = F.sum(repeated).over(Window.partitionBy("source_file")) == own
    overlaps = materialize(overlaps.withColumn("nothing_new", nothing_new), "overlaps")
    kind = (
        F.when(repeated < upload_share * F.least(own, original), "stray_lines")
        .when(F.col("nothing_new") & (own == original), "whole_copy")
        .otherwise("partial_upload")
    )
    originals = sizes.rows.toDF("original_file", "original_lines")
    return choose_join_strategy(sizes)(overlaps, originals, ["original_file"]).select(
        "source_file",
        "original_file",
        repeated,
        own,
        (repeated / own).alias("repeated_share"),
        kind.alias("kind"),
    )
