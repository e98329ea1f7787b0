"""RFC 4180 CSV files that other tools can read losslessly.

Files are UTF-8 and each has a header. Quotes are escaped by doubling, and leading and trailing
whitespace is preserved. Null is written as an empty field and an empty string as `""`, so both
differ from the literal string NULL. Numbers never use scientific notation.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.filesystem import require_safe_to_overwrite

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `export_csv`."""
    # Spark also reads `""` as null unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.options(
        multiLine="true", nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    return reader.schema(schema).csv(path)


def with_plain_decimals(df: DataFrame) -> DataFrame:
    """Format double columns as plain decimal strings, e.g. 12345678.9 instead of 1.23456789E7."""

    def format_double(name: str) -> Column:
        text = F.col(name).cast("string")
        plain_text = F.call_function(
            "format_number", F.col(name), F.lit(_PLAIN_DECIMAL_FORMAT)
        )
        return F.when(text.contains("E"), plain_text).otherwise(text)

    renamed = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    columns = [
        format_double(name) if dtype == "double" else name
        for name, dtype in renamed.dtypes
    ]
    return renamed.select(*columns).toDF(*df.columns)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as CSV and return the data read back from the files."""
    require_safe_to_overwrite(df.sparkSession, path, "part-")
    with_plain_decimals(df).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)
