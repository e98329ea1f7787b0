"""Load curated rows into a warehouse table for BI tools, and deduplicate that table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.operators.merge import upsert_by_key
from tillbook.schemas import CURATED_COLUMNS, WAREHOUSE_KEY
from tillbook.sinks.catalog import append_to_table, overwrite_table, rewrite_table
from tillbook.sinks.curated_folder import read_curated_folder
from tillbook.workspace import materialize, materialize_with_metrics


def append_folder(spark: SparkSession, curated_path: str, table: str) -> None:
    """Append the curated folder to a table. Not idempotent: rerunning duplicates the rows."""
    append_to_table(read_curated_folder(spark, curated_path), table)


def replace_with_folder(spark: SparkSession, curated_path: str, table: str) -> None:
    """Overwrite a table with the contents of the curated folder."""
    overwrite_table(read_curated_folder(spark, curated_path), table)


def _upsert(curated_df: DataFrame, table: str) -> None:
    spark = curated_df.sparkSession
    if spark.catalog.tableExists(table):
        rewrite_table(
            upsert_by_key(spark.table(table), curated_df, WAREHOUSE_KEY),
            table,
            curated_df,
        )
    else:
        append_to_table(curated_df, table)


def upsert_folder(spark: SparkSession, curated_path: str, table: str) -> None:
    """Idempotently upsert the curated folder into a table, keyed by date and category."""
    _upsert(read_curated_folder(spark, curated_path), table)


def upsert_totals(curated_df: DataFrame, table: str) -> DataFrame:
    """Upsert curated rows into an existing table, with the same semantics as `upsert_folder`.

    Returns the resulting table with an `action` column: inserted, updated or kept.
    """
    spark = curated_df.sparkSession
    existing_df = spark.table(table)
    incoming_df = materialize(curated_df, "incoming")
    tagged_keys_df = existing_df.select(
        *WAREHOUSE_KEY, F.lit(True).alias("is_stored")
    ).unionByName(incoming_df.select(*WAREHOUSE_KEY, F.lit(False).alias("is_stored")))
    action = F.when(~F.max("is_stored"), "inserted").when(
        ~F.min("is_stored"), "updated"
    )
    actions = (
        tagged_keys_df.groupBy(*WAREHOUSE_KEY)
        .agg(action.alias("action"))
        .dropna(subset="action")
    )
    actions = materialize_with_metrics(actions, "actions")

    _upsert(incoming_df, table)
    labelled_df = lookup_join(
        spark.table(table), actions, WAREHOUSE_KEY, "left", nulls_match=True
    )
    return labelled_df.fillna({"action": "kept"})


def deduplicate_table(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite a table to remove exact duplicates caused by repeated bulk loads.

    Returns the distinct rows with their original counts in `copies`. Differing rows with the same
    date and category cannot be resolved automatically, so all are kept and flagged `conflicting`.
    """
    distinct_df = (
        spark.table(table).groupBy(*CURATED_COLUMNS).agg(F.count("*").alias("copies"))
    )
    distinct_df = materialize(distinct_df, "distinct_rows")
    rewrite_table(
        distinct_df.drop("copies"), table, changed=distinct_df.filter("copies > 1")
    )

    keys_df = distinct_df.groupBy(*WAREHOUSE_KEY).agg(
        (F.count("*") > 1).alias("conflicting")
    )
    conflicts = materialize_with_metrics(keys_df.filter("conflicting"), "conflicts")
    flagged_df = lookup_join(
        distinct_df, conflicts, WAREHOUSE_KEY, "left", nulls_match=True
    )
    return flagged_df.fillna({"conflicting": False})
