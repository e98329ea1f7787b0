"""Performance helpers for large literals, expensive expressions and sorts."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression so that filters on the resulting column do not recompute it.

    Predicate pushdown inlines a column's expression into every filter, but stops at a generator.
    """
    return F.explode(F.array(expr))


def prepend_hash_key(*keys: str) -> list[Column | str]:
    """Prepend a hash of `keys` to speed up sort-based windows and aggregations.

    Grouping is unchanged. Sorts first compare an 8-byte prefix, where hashes vary more than ids.
    """
    return [F.hash(*keys), *keys]
