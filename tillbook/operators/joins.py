"""Joins between a large, possibly skewed fact table and a lookup table with few rows per key.

All of them support the join types `inner`, `left`, `left_semi` and `left_anti`.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frequent import MIN_SUPPORTED_SHARE, find_frequent_values
from tillbook.session import get_parallelism
from tillbook.sizing import MeasuredTable, measure_table
from tillbook.workspace import generate_unique_name

JoinFunction = Callable[..., DataFrame]

_HOT_KEY_SAMPLE_FRACTION = 0.05
# Hot keys are salted so that each bucket holds at most this fraction of an average task's rows.
_TASK_LOAD_FRACTION = 0.25


def equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on same-named columns, optionally null-safe, keeping one copy of each join key."""
    if not nulls_match:
        return left.join(right, list(on), how)
    aliases = {key: f"_right_{key}" for key in on}
    condition = [F.col(key).eqNullSafe(F.col(aliases[key])) for key in on]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _broadcast_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    return equi_join(facts, F.broadcast(lookup), on, how, nulls_match)


def _salt_bucket_count(sample: DataFrame, key_hash: Column) -> Column:
    """Return each key's salt bucket count: a power of two that grows with its share of the rows."""
    threshold = max(
        _TASK_LOAD_FRACTION / get_parallelism(sample.sparkSession), MIN_SUPPORTED_SHARE
    )
    keys_by_bucket_count = defaultdict(list)
    for key, share in find_frequent_values(sample, key_hash, threshold).items():
        keys_by_bucket_count[2 ** math.ceil(math.log2(share / threshold))].append(key)
    num_buckets = F.lit(1)
    for count, keys in keys_by_bucket_count.items():
        num_buckets = F.when(key_hash.isin(keys), count).otherwise(num_buckets)
    return num_buckets


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to distribute their fact rows across tasks.

    Hot keys are detected from a sample, and only their lookup rows are replicated; the sample does
    not affect the result. The salt comes from the input partition id, which separates even
    identical rows and, unlike a random salt, is deterministic across task retries.
    """
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(facts.schema[key].dataType) for key in on]
    )
    num_buckets = _salt_bucket_count(
        facts.select(*on).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0), key_hash
    )
    salt_col = generate_unique_name("salt")
    salted_facts = facts.withColumn(salt_col, F.spark_partition_id() % num_buckets)
    salted_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Mix in the key hash so the first join key decides most comparisons, which speeds up the sort.
    salted_hash = key_hash.bitwiseXOR(F.col(salt_col))
    sides = (
        side.withColumn(salt_col, salted_hash) for side in (salted_facts, salted_lookup)
    )
    return equi_join(*sides, [salt_col, *on], how, nulls_match).drop(salt_col)


def choose_join_strategy(lookup: DataFrame | MeasuredTable) -> JoinFunction:
    """Choose a join function for `lookup` or any smaller table, so loops only measure size once."""
    return _broadcast_join if measure_table(lookup).fits_broadcast else salted_join


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | MeasuredTable,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Use a broadcast join if the measured size of `lookup` allows it, otherwise `salted_join`."""
    lookup = measure_table(lookup)
    return choose_join_strategy(lookup)(facts, lookup.rows, on, how, nulls_match)
