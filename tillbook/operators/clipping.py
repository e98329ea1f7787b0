"""Exact sigma clipping: iteratively remove outliers from each group until convergence.

A group's retained values always form an interval. Each pass over the data aggregates that interval
into a bounded number of equal-width bins, and a single task then iterates on the group's bins for
as long as the clipping bounds fall between them. If a bound falls inside a bin, the next pass
re-bins the narrower interval. Dozens of iterations therefore need only one or two passes.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import choose_join_strategy
from tillbook.sizing import get_group_row_limit
from tillbook.workspace import materialize_with_metrics

_CLIP_STATE_SCHEMA = (
    "lowest bigint, highest bigint, rounds bigint, kept_rows bigint, kept_mean double"
)


def _aggregate_bins(df: DataFrame, group_col: str) -> DataFrame:
    """Bin the values within each group's bounds, summing them as offsets from the bin's `start`."""
    value = F.col("value")
    lower = F.col("lowest")
    upper = F.col("highest")
    bin_width = F.floor((upper - lower) / get_group_row_limit(df.sparkSession)) + 1
    offset = (value - lower) % bin_width
    weighted_offset = (F.col("copies").cast("decimal(15,0)") * offset).cast(
        "decimal(38,0)"
    )
    return (
        df.filter(value.between(lower, upper))
        .groupBy(group_col, "rounds", (value - offset).alias("start"))
        .agg(
            F.min(value).alias("first"),
            F.max(value).alias("last"),
            F.sum("copies").alias("rows"),
            F.sum(weighted_offset).cast("string").alias("offsets"),
            F.sum(weighted_offset * offset).cast("string").alias("squares"),
        )
    )


def _make_clip_function(group_col: str, limit: float) -> Callable[[pa.Table], pa.Table]:
    """Build the function that clips one group's bins, using integer arithmetic for exact bounds."""
    limit_squared = Fraction(str(limit)) ** 2

    def clip_group(table: pa.Table) -> pa.Table:
        bins = table.sort_by("start")

        def to_ints(col_name: str) -> np.ndarray:
            return np.frompyfunc(int, 1, 1)(bins[col_name].to_numpy())

        bin_min = to_ints("first")
        bin_max = to_ints("last")
        rounds = bins["rounds"][0].as_py()
        start = to_ints("start")
        counts = to_ints("rows")
        offsets = to_ints("offsets")
        sums = counts * start + offsets
        cum_sums = np.cumsum(
            [counts, sums, (sums + offsets) * start + to_ints("squares")], axis=1
        )
        cum_sums = np.insert(cum_sums, 0, 0, axis=1)

        begin, end = 0, len(bin_min)
        while True:
            row_count, total, sum_squares = cum_sums[:, end] - cum_sums[:, begin]
            scaled_margin = isqrt(
                int(limit_squared * (row_count * sum_squares - total**2))
            )
            lower = max(bin_min[begin], -((scaled_margin - total) // row_count))
            upper = min(bin_max[end - 1], (total + scaled_margin) // row_count)
            has_converged = (lower, upper) == (bin_min[begin], bin_max[end - 1])
            if has_converged:
                break
            rounds += 1
            begin = bisect_left(bin_max, lower)
            end = bisect_right(bin_min, upper)
            if bin_min[begin] < lower or bin_max[end - 1] > upper:
                break
        return pa.table(
            {
                group_col: table[group_col][:1],
                "lowest": [lower],
                "highest": [upper],
                "rounds": [rounds],
                "kept_rows": pa.array(
                    [row_count if has_converged else None], pa.int64()
                ),
                "kept_mean": [total / row_count],
            }
        )

    return clip_group


def sigma_clip(counts: DataFrame, group_col: str, limit: float) -> DataFrame:
    """Return `all_rows`, `raw_mean`, `kept_rows`, `kept_mean` and `rounds` per non-null group.

    `counts` holds the frequency (`copies`) of each integer `value` in each group, and is read once
    per pass. Each iteration removes all values more than `limit` population standard deviations
    from the mean of the remaining values; `rounds` counts the iterations that removed any.
    """
    if limit < 1:
        raise ValueError(
            f"limit must be at least 1, or every value could go; got {limit}"
        )
    total = F.sum(F.col("copies").cast("decimal(15,0)") * F.col("value"))
    initial_stats = counts.groupBy(group_col).agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.sum("copies").alias("all_rows"),
        (total.cast("double") / F.sum("copies")).alias("raw_mean"),
    )
    initial_stats = materialize_with_metrics(initial_stats, "groups")
    join_fn = choose_join_strategy(initial_stats)
    clip_fn = _make_clip_function(group_col, limit)
    schema = f"{counts.select(group_col).schema.toDDL()}, {_CLIP_STATE_SCHEMA}"

    has_converged = F.col("kept_rows").isNotNull()
    active_groups = initial_stats.rows.withColumn("rounds", F.lit(0))
    converged_dfs = []
    while True:
        bins = _aggregate_bins(join_fn(counts, active_groups, [group_col]), group_col)
        clipped = bins.groupBy(group_col).applyInArrow(clip_fn, schema)
        state = materialize_with_metrics(
            clipped, "clipping", moving=F.count_if(~has_converged)
        )
        converged_dfs.append(state.rows.filter(has_converged))
        active_groups = state.rows.filter(~has_converged)
        if not state.figures["moving"]:
            break
    final_stats = reduce(DataFrame.unionByName, converged_dfs).drop("lowest", "highest")
    return initial_stats.rows.drop("lowest", "highest").join(final_stats, group_col)
