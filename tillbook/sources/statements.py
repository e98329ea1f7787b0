"""Decode paginated results from a warehouse's statement API.

Each page lists its columns in `column_metadata`. A record has one field per column, and each field
is a tagged union of `long_value`, `string_value` and the null flag `is_null`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIMENSION_COLUMNS = ("id", "name", "description")
# The only warehouse type decoded as a number; all others are decoded as strings.
_INTEGER = "int4"


def extract_result_schemas(pages: DataFrame) -> DataFrame:
    """Return each statement's columns and their Spark types, based on its first page."""
    first_pages = pages.groupBy("statement_id").agg(
        F.min_by("column_metadata", "page_no").alias("columns")
    )
    columns_df = first_pages.select(
        "statement_id", F.posexplode("columns").alias("index", "entry")
    )
    return columns_df.select(
        "statement_id",
        (F.col("index") + 1).alias("position"),
        F.col("entry.name").alias("column_name"),
        F.col("entry.type_name").alias("type_name"),
        F.when(F.col("entry.type_name") == _INTEGER, "int")
        .otherwise("string")
        .alias("spark_type"),
    )


def _field_at(index: Column | int) -> Column:
    field = F.get("record", index)
    return F.when(~field["is_null"].eqNullSafe(True), field)


def _field_by_name(column: str) -> Column:
    return _field_at(F.col(f"{column}_index"))


def _decode_text(field: Column, numbers_as_text: bool = True) -> Column:
    if numbers_as_text:
        return F.coalesce(field["string_value"], field["long_value"].cast("string"))
    return field["string_value"]


def _decode_integer(field: Column) -> Column:
    return field["long_value"].try_cast("int")


def decode_fields(pages: DataFrame) -> DataFrame:
    """Explode pages of any schema into one row per record and declared column.

    The value is in `int_value` or `text_value`, depending on the column's `spark_type`.
    """
    keys = ["statement_id", "page_no"]
    is_integer = F.col("entry.type_name").eqNullSafe(_INTEGER)
    field = _field_at(F.col("index"))
    return (
        pages.select(
            *keys, "column_metadata", F.posexplode("records").alias("number", "record")
        )
        .select(
            *keys,
            "number",
            "record",
            F.posexplode("column_metadata").alias("index", "entry"),
        )
        .select(
            *keys,
            (F.col("number") + 1).alias("record_no"),
            (F.col("index") + 1).alias("position"),
            F.col("entry.name").alias("column_name"),
            F.when(is_integer, "int").otherwise("string").alias("spark_type"),
            F.when(is_integer, _decode_integer(field)).alias("int_value"),
            F.when(~is_integer, _decode_text(field)).alias("text_value"),
        )
    )


def build_statement_table(pages: DataFrame, statement_id: str) -> DataFrame:
    """Combine a statement's pages into a typed DataFrame, using the schema of its first page."""
    statement_pages = pages.filter(F.col("statement_id") == statement_id)
    declared_columns = (
        extract_result_schemas(statement_pages).orderBy("position").collect()
    )
    if not declared_columns:
        raise ValueError(f"No statement {statement_id!r} declares any columns")
    columns = []
    for column in declared_columns:
        decode = _decode_integer if column.spark_type == "int" else _decode_text
        name = column.column_name or f"column_{column.position}"
        columns.append(decode(_field_at(column.position - 1)).alias(name))
    return statement_pages.select(F.explode("records").alias("record")).select(*columns)


def decode_records(pages: DataFrame, numbers_as_text: bool = True) -> DataFrame:
    """Decode each record into a typed dimension row with its statement, page and record number.

    Fields are resolved by column name and decoded by tag, so column order does not matter and a
    null flag never becomes a string. A number in a string column is cast to a string, or becomes
    null if `numbers_as_text` is false.
    """
    indexes = {
        f"{column}_index": (F.array_position("column_metadata.name", column) - 1).cast(
            "int"
        )
        for column in _DIMENSION_COLUMNS
    }
    records = pages.withColumns(indexes).select(
        "statement_id",
        "page_no",
        *indexes,
        F.posexplode("records").alias("index", "record"),
    )
    return records.select(
        "statement_id",
        "page_no",
        (F.col("index") + 1).alias("record_no"),
        _field_by_name("id")["long_value"].alias("id"),
        _decode_text(_field_by_name("name"), numbers_as_text).alias("name"),
        _decode_text(_field_by_name("description"), numbers_as_text).alias(
            "description"
        ),
    )


def get_latest_dimension(pages: DataFrame) -> DataFrame:
    """Decode the dimension from all pages of the most recently fetched statement."""
    latest_page = pages.orderBy(F.desc("fetched_at"), F.desc("statement_id")).limit(1)
    statement_pages = pages.filter(
        F.col("statement_id") == latest_page.select("statement_id").scalar()
    )
    return decode_records(statement_pages, numbers_as_text=False).select(
        *_DIMENSION_COLUMNS
    )
