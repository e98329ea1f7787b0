"""Upsert and merge operations that return the full contents of a table's next version."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillbook.operators.joins import lookup_join


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose key appears in `updates`, then insert all rows of `updates`.

    Key matching is null-safe, and the operation is idempotent.
    """
    update_keys = updates.select(*keys).distinct()
    unmatched = lookup_join(target, update_keys, keys, "left_anti", nulls_match=True)
    return unmatched.unionByName(updates)


def merge_by_key(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    combine_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge `updates` into the target rows that have the same non-null key.

    `combine_fn` reduces the rows of each key and must leave already combined rows unchanged. If
    `target` is bucketed by the key, only its matched rows are shuffled.
    """
    update_keys = updates.select(key)
    matched, unmatched = (
        target.join(update_keys, key, how) for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(combine_fn(matched.unionByName(updates)))
