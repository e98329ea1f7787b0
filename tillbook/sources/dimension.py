"""Locate and read the category dimension in a JDBC database, a directory or a Spark catalog."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sinks.snapshots import SnapshotTable

DEFAULT_SCHEMA = "public"
TABLE = "dim_category"


def get_qualified_table_name(schema: str) -> str:
    """Return `<schema>.dim_category`, validating the schema name because it is used in SQL."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", schema):
        raise ValueError(f"Not a valid schema name: {schema!r}")
    return f"{schema}.{TABLE}"


def get_snapshot_table(
    spark: SparkSession, database: str, schema: str
) -> SnapshotTable:
    """Return the category snapshot table of a directory-backed database."""
    return SnapshotTable(
        spark, f"{database}/{get_qualified_table_name(schema).replace('.', '/')}"
    )


def read_dimension(
    spark: SparkSession, database: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Read the `id`, `name` and `description` columns of `<schema>.dim_category`.

    `database` is a JDBC URL, the path of a directory maintained by `jobs.dimension`, or the name
    of a Spark catalog such as `spark_catalog`.
    """
    if database.startswith("jdbc:"):
        df = spark.read.jdbc(database, get_qualified_table_name(schema))
    elif "/" in database:
        df = get_snapshot_table(spark, database, schema).read()
    else:
        df = spark.read.table(f"{database}.{get_qualified_table_name(schema)}")
    return df.select(F.col("id").cast("bigint"), "name", "description")
