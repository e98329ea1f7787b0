"""Split the raw feed into valid rows and invalid rows quarantined for review.

Each job reads its input once and writes valid and invalid rows as two partitions of one output
folder, so a rerun always overwrites both together.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.filesystem import require_safe_to_overwrite
from tillbook.functions.days import parse_day
from tillbook.functions.money import to_cents
from tillbook.operators.curation import flag_known_categories
from tillbook.schemas import RECORD_FIELDS
from tillbook.session import unsorted_writes
from tillbook.sources.raw_json import parse_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationSplit:
    """Rows and counts of the valid (`verdict=sound`) and invalid (`verdict=faulty`) partitions."""

    sound: DataFrame
    faulty: DataFrame
    sound_rows: int
    faulty_rows: int


def _write_split(df: DataFrame, is_invalid: Column, path: str) -> ValidationSplit:
    require_safe_to_overwrite(df.sparkSession, path, "verdict=")
    labeled = df.withColumn("verdict", F.when(is_invalid, "faulty").otherwise("sound"))
    writer = labeled.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with unsorted_writes(df.sparkSession):
        writer.partitionBy("verdict").parquet(path)

    stored = df.sparkSession.read.schema(labeled.schema).parquet(path)
    counts = dict(stored.groupBy("verdict").count().collect())
    return ValidationSplit(
        sound=stored.filter(F.col("verdict") == "sound").drop("verdict"),
        faulty=stored.filter(F.col("verdict") == "faulty").drop("verdict"),
        sound_rows=counts.get("sound", 0),
        faulty_rows=counts.get("faulty", 0),
    )


def write_parsed_lines(lines: DataFrame, path: str) -> ValidationSplit:
    """Write each non-blank line as a typed row, keeping `line_text` for malformed lines."""
    is_malformed = F.col("malformed")
    original_text = F.when(is_malformed, F.col("line_text")).alias("line_text")
    parsed = parse_lines(lines).select(
        "source_file", "line_no", *RECORD_FIELDS, is_malformed, original_text
    )
    split = _write_split(parsed, is_malformed, path)
    lines_read = split.sound_rows + split.faulty_rows
    log.info("Lines read: %d, of which malformed: %d", lines_read, split.faulty_rows)
    return split


def quarantine_transactions(
    transactions: DataFrame, dimension: DataFrame, path: str
) -> ValidationSplit:
    """Quarantine transactions that curation would miscount or drop, recording the `reasons`.

    Refunds and rows without a customer are considered valid.
    """
    has_category = F.col("category_id").isNotNull()
    reasons = F.concat_ws(
        ",",
        F.when(F.col("transaction_id").isNull(), "missing_id"),
        F.when(to_cents("amount").isNull(), "bad_amount"),
        F.when(parse_day("date").isNull(), "bad_date"),
        F.when(~has_category, "missing_category"),
        F.when(has_category & ~F.col("is_known"), "unknown_category"),
    )
    flagged = flag_known_categories(transactions, dimension).select(
        *transactions.columns, reasons.alias("reasons")
    )
    split = _write_split(flagged, F.col("reasons") != "", path)
    log.info(
        "Sound rows: %d, quarantined rows: %d", split.sound_rows, split.faulty_rows
    )
    return split
