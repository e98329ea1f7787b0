"""Find a column's most frequent values (heavy hitters) in bounded memory."""

import math
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-partition sketches are merged into this many groups, and then into a single sketch.
_MERGE_GROUPS = 256
# Counters per potentially frequent value; bounds the count error to a third of its share.
_COUNTERS_PER_VALUE = 8
_MAX_COUNTERS = 1_000_000
MIN_SUPPORTED_SHARE = _COUNTERS_PER_VALUE / _MAX_COUNTERS


def find_frequent_values(
    df: DataFrame, value: Column, min_share: float
) -> dict[Any, float]:
    """Map each non-null value in at least `min_share` of the rows to an upper bound on its share.

    Values slightly below the threshold may be included. At most `2 / min_share` are returned.
    """
    if not MIN_SUPPORTED_SHARE <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {MIN_SUPPORTED_SHARE} and 1, not {min_share}"
        )
    num_counters, k = (
        F.lit(math.ceil(factor / min_share)) for factor in (_COUNTERS_PER_VALUE, 2)
    )
    sketch = F.call_function("approx_top_k_accumulate", F.col("value"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    _, top_items, total_rows = (
        df.select(
            value.alias("value"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit("all"))
        .agg(F.call_function("approx_top_k_estimate", merged_sketch, k), F.sum("rows"))
        .first()
    ) or (None, [], 0)
    shares = {item: count / total_rows for item, count in top_items if item is not None}
    return {item: share for item, share in shares.items() if share >= min_share}
