"""Snapshot of the category dimension last applied to all partitions of a curated folder.

It is stored inside that folder as JSON, so tools that recursively read Parquet files ignore it.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.filesystem import read_json_metadata, write_note

_SNAPSHOT_SCHEMA = "category_id bigint, category_name string, repeats bigint"
_NAMES_PATH = "_categories/names"
_STATE_PATH = "_categories/state.json"


def invalidate_category_snapshot(spark: SparkSession, curated_path: str) -> None:
    """Mark the snapshot invalid before partitions are rewritten, in case the run is interrupted."""
    write_note(spark, f"{curated_path}/{_STATE_PATH}", {"is_valid": False})


def write_category_snapshot(categories: DataFrame, curated_path: str) -> None:
    """Save the `select_category_names` output that all partitions now reflect, and mark it valid."""
    categories.write.mode("overwrite").json(f"{curated_path}/{_NAMES_PATH}")
    write_note(
        categories.sparkSession, f"{curated_path}/{_STATE_PATH}", {"is_valid": True}
    )


def read_category_snapshot(spark: SparkSession, curated_path: str) -> DataFrame | None:
    """Return the saved `select_category_names` output, or None if there is no valid snapshot."""
    state = read_json_metadata(spark, f"{curated_path}/{_STATE_PATH}")
    if not (state and state["is_valid"]):
        return None
    return spark.read.schema(_SNAPSHOT_SCHEMA).json(f"{curated_path}/{_NAMES_PATH}")
