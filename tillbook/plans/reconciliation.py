"""Reconciliation checks for data loss between the raw feed, the curated layer and the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null, sum_money, to_cents
from tillbook.operators.curation import select_category_names, aggregate_daily_totals
from tillbook.schemas import WAREHOUSE_KEY
from tillbook.sources.raw_json import parse_lines


def reconcile_raw_lines(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return a one-row summary of how many raw lines were dropped or counted at each stage."""
    daily_totals = aggregate_daily_totals(
        parse_lines(lines),
        F.count("*").alias("lines"),
        F.count_if("broken").alias("broken"),
    )
    category_counts = (
        select_category_names(dimension)
        .groupBy("category_id")
        .agg(
            F.count("*").alias("repeats"),
            F.count_distinct("category_name").alias("names"),
        )
    )
    combined = daily_totals.join(category_counts, "category_id", "left").unionByName(
        dimension.select(F.lit(1).alias("dimension_rows")), allowMissingColumns=True
    )
    line_count = F.col("lines")
    malformed_count = F.col("broken")
    match_count = F.col("repeats")
    has_category = F.col("category_id").isNotNull()
    metrics = {
        "raw_rows": line_count,
        "broken_rows": malformed_count,
        "no_category_rows": F.when(~has_category, line_count - malformed_count),
        "unknown_category_rows": F.when(
            has_category & match_count.isNull(), line_count
        ),
        "matched_rows": F.when(match_count.isNotNull(), line_count),
        "dimension_rows": F.col("dimension_rows"),
        "enriched_rows": line_count * match_count,
        "curated_rows": F.col("names"),
        "counted_transactions": F.col("transaction_count") * match_count,
    }
    return combined.agg(
        *[zero_if_null(F.sum(metric)).alias(name) for name, metric in metrics.items()]
    )


def _side_aggregates(side: str) -> list[Column]:
    side_filter = F.col("side") == side
    return [
        sum_money(F.when(side_filter, to_cents("total_amount"))).alias(
            f"{side}_amount"
        ),
        F.sum(F.when(side_filter, F.col("transaction_count"))).alias(f"{side}_count"),
    ]


def compare_totals(curated: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compare totals by day and category id, setting `status` to equal, differs, missing or extra."""
    totals = (
        curated.withColumn("side", F.lit("curated"))
        .unionByName(warehouse.withColumn("side", F.lit("warehouse")))
        .groupBy(*WAREHOUSE_KEY)
        .agg(*_side_aggregates("curated"), *_side_aggregates("warehouse"))
    )
    amounts_match = F.col("curated_amount").eqNullSafe(F.col("warehouse_amount"))
    status = (
        F.when(F.col("warehouse_count").isNull(), "missing")
        .when(F.col("curated_count").isNull(), "extra")
        .when(
            amounts_match & (F.col("curated_count") == F.col("warehouse_count")),
            "equal",
        )
        .otherwise("differs")
    )
    amounts = {
        name: F.col(name).cast("double")
        for name in ("curated_amount", "warehouse_amount")
    }
    return totals.withColumn("status", status).withColumns(amounts)
