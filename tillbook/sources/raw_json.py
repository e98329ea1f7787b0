"""Read and parse the raw feed: JSON Lines files with one transaction per line.

Files are read as text and parsed with an explicit schema, because Spark's JSON reader would treat
an array of objects, or two objects on one line, as multiple transactions.

Files and directories whose names start with `_` or `.` are treated as incomplete uploads. They are
skipped and listed in a warning. A byte-order mark at the start of any line is ignored.
"""

import logging
import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.filesystem import list_hidden_paths, qualify_path
from tillbook.functions import json_text
from tillbook.functions.expressions import with_pushdown_barrier

log = logging.getLogger(__name__)

_DECLARED_TYPES = {
    "transaction_id": "string",
    "amount": "double",
    "date": "string",
    "category_id": "bigint",
    "customer_id": "string",
}
_NUMERIC_PARSERS = {"amount": json_text.as_number, "category_id": json_text.as_integer}
_FILE_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_TEXT_FIELDS = ("transaction_id", "date", "customer_id")
_BYTE_ORDER_MARK = "\ufeff"

# Writer markers and checksums, plus partition directories, which Spark reads despite a leading `_`.
_IGNORABLE_PATH_PATTERN = re.compile(
    r"/(_SUCCESS|_spark_metadata|\.[^/]*\.crc|_[^/]*=[^/]*)$"
)
_MAX_PATHS_IN_WARNING = 20


def list_skipped_paths(spark: SparkSession, raw_path: str) -> list[str]:
    """List the hidden paths under `raw_path` that are skipped but may contain transactions."""
    return sorted(
        path
        for path in list_hidden_paths(spark, raw_path)
        if not _IGNORABLE_PATH_PATTERN.search(path)
    )


def _select_line_columns(text_df: DataFrame, raw_path: str) -> DataFrame:
    if skipped := list_skipped_paths(text_df.sparkSession, raw_path):
        sample_paths = ", ".join(skipped[:_MAX_PATHS_IN_WARNING])
        log.warning(
            "Not reading %d paths whose names start with _ or .: %s",
            len(skipped),
            sample_paths,
        )
    line = F.col("value")
    bom = F.lit(_BYTE_ORDER_MARK)
    line = F.when(line.startswith(bom), F.ltrim(line, bom)).otherwise(line)
    trimmed_line = F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(
        line
    )
    # Spark returns the path as a URI, where `+` is a literal and must not be decoded as a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    relative_path_start = len(qualify_path(text_df.sparkSession, raw_path)) + 2
    return text_df.select(
        F.substr(path, F.lit(relative_path_start)).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        trimmed_line.alias("line_text"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
    )


def read_lines(spark: SparkSession, raw_path: str) -> DataFrame:
    """Recursively read all files under `raw_path`, returning each line as `line_text`.

    Each row also has `source_file` (relative to `raw_path`), `landed_at` (the file's modification
    time) and `block_start` (the byte offset of the file split that contains the line).
    """
    return _select_line_columns(
        spark.read.options(**_FILE_OPTIONS).text(raw_path), raw_path
    )


def stream_lines(spark: SparkSession, raw_path: str, files_per_batch: int) -> DataFrame:
    """Like `read_lines`, but return a stream that picks up new files as they arrive."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **_FILE_OPTIONS
    )
    return _select_line_columns(reader.text(raw_path), raw_path)


def parse_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Parse `line_text`, adding the five record fields and three data quality flags.

    `blank` lines are dropped unless `keep_blank` is set. A `broken` line is a non-blank line that
    is not a single JSON object; all its fields are null. A line is `malformed` if it is broken, or
    if its amount or category has the wrong type, which nulls only that field. Dates stay strings.
    """
    line = F.col("line_text")
    record = F.col("_record")
    reparsed = F.col("_reread")
    flagged_df = lines.withColumn("blank", json_text.is_blank(line))
    if not keep_blank:
        flagged_df = flagged_df.filter(~F.col("blank"))

    # A type mismatch nulls only its own field, but the parser does not report which. For these
    # rare lines, reparse the numeric fields as variants, which is slower but exposes their types.
    matches_schema = json_text.has_no_parse_errors(record)
    variants = json_text.parse_object(
        line, **dict.fromkeys(_NUMERIC_PARSERS, "variant")
    )
    fields = {name: record[name] for name in _DECLARED_TYPES}
    has_type_mismatch = ~json_text.has_no_parse_errors(reparsed)
    for name, parse in _NUMERIC_PARSERS.items():
        fields[name] = F.when(matches_schema, record[name]).otherwise(
            parse(reparsed[name])
        )
        has_type_mismatch |= (
            json_text.is_present(reparsed[name]) & parse(reparsed[name]).isNull()
        )

    # A number in a string field round-trips through a double, so recover it from the raw line.
    reformat_checks = {
        name: json_text.may_be_reformatted_number(record[name]) for name in _TEXT_FIELDS
    }
    for name, may_be_reformatted in reformat_checks.items():
        original_text = json_text.as_text(
            json_text.get_member_value(F.col("_members"), name)
        )
        fields[name] = F.when(may_be_reformatted, original_text).otherwise(record[name])

    parsed_df = flagged_df.withColumn(
        "_record",
        with_pushdown_barrier(json_text.parse_object(line, **_DECLARED_TYPES)),
    ).withColumns(
        {
            "_is_object": json_text.is_single_object(line, record),
            "_reread": F.when(~matches_schema, variants),
            "_members": F.when(
                reduce(or_, reformat_checks.values()), json_text.extract_members(line)
            ),
        }
    )
    is_object = F.col("_is_object")
    columns = {name: F.when(is_object, value) for name, value in fields.items()}
    is_broken = ~is_object & ~F.col("blank")
    flags = {"broken": is_broken, "malformed": is_broken | has_type_mismatch}
    return parsed_df.withColumns(columns | flags).drop(
        "_record", "_is_object", "_reread", "_members"
    )
