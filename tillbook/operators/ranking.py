"""Exact order statistics and top-N rows per group, without collecting a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.running import RangePartitionedGroups
from tillbook.sizing import MeasuredTable
from tillbook.workspace import materialize_with_metrics


def value_counts(df: DataFrame, group_col: str, value_col: str) -> MeasuredTable:
    """Count each value's occurrences per group as `copies`, materializing the result for reuse."""
    counts = df.groupBy(group_col, value_col).agg(F.count("*").alias("copies"))
    return materialize_with_metrics(counts, "counts")


def compute_cumulative_distribution(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Compute the cumulative distribution of a non-null numeric column in each group.

    Returns one row per distinct value: `copies` is its frequency and `running_rows` its inclusive
    cumulative count. `group_rows` and `group_sum` are the count and sum of the whole group.
    """
    counts = value_counts(df, group_col, value_col)
    groups = RangePartitionedGroups(
        counts.rows, group_col, [value_col], counts.row_count
    )
    weighted_value = F.col("copies").cast("decimal(15,0)") * F.col(value_col)
    return groups.running_totals({"rows": F.col("copies"), "sum": weighted_value})


def _first_value(value_col: str, condition: Column) -> Column:
    return F.min(F.when(condition, F.col(value_col)))


def discrete_quantile(value_col: str, k: int, q: int) -> Column:
    """Aggregate a cumulative distribution to its k-th q-quantile, at rank ceil(n * k / q) of n."""
    return _first_value(value_col, F.col("running_rows") * q >= F.col("group_rows") * k)


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative distribution to a percentile, using linear interpolation."""
    # Positions are zero-based and scaled by 100 so that they stay integers.
    position = (F.col("group_rows") - 1) * percent
    lower = _first_value(value_col, F.col("running_rows") * 100 > position)
    upper = _first_value(value_col, (F.col("running_rows") - 1) * 100 >= position)
    fraction = F.max(position % 100).cast("decimal(2,0)") / 100
    return (lower + (upper - lower) * fraction).cast("double")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For a rank filter of this form, with `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`,
    Spark applies the limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
