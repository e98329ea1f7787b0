"""Validate and deduplicate rows submitted to reload the category dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_NAME_LENGTH = 100
MAX_DESCRIPTION_LENGTH = 255


def _rejection_reasons() -> Column:
    return F.concat_ws(
        ",",
        F.when(F.col("id").isNull(), "missing_id"),
        F.when(F.col("name").isNull(), "missing_name"),
        F.when(F.length("name") > MAX_NAME_LENGTH, "name_too_long"),
        F.when(
            F.length("description") > MAX_DESCRIPTION_LENGTH, "description_too_long"
        ),
    )


def get_rejected_loads(loads: DataFrame) -> DataFrame:
    """Return rows that violate the table's constraints, listing every violation in `reasons`."""
    return loads.withColumn("reasons", _rejection_reasons()).filter(
        F.col("reasons") != ""
    )


def get_latest_valid_loads(loads: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the name and description of the latest valid row per `id` and any `group_cols`."""
    load_order = F.struct("loaded_at", "load_no", "row_no")
    latest = (
        loads.filter(_rejection_reasons() == "")
        .groupBy("id", *group_cols)
        .agg(F.max_by(F.struct("name", "description"), load_order).alias("last"))
    )
    return latest.select("*", "last.*").drop("last")
