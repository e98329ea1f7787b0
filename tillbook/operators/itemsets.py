"""Level-wise frequent itemset mining.

Only frequent itemsets are extended, and only with larger items from the baskets that contain them.
Candidates feed directly into partial aggregation, so only counts are shuffled and a popular item
is not concentrated in a single task, as it would be in parallel FP-growth.

The input has a sorted array of distinct `items` and the number of identical `baskets`, and is read
once per level. The output has a sorted `itemset` and its support count in `baskets`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.workspace import materialize_with_metrics


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    return prefixes.select("*", F.posexplode("rest").alias("index", "item")).select(
        F.array_append("itemset", F.col("item")).alias("itemset"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets, of any size, that occur in at least `min_baskets` baskets."""
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("itemset"), F.col("items").alias("rest"), "baskets"
    )
    levels = []
    while True:
        candidates = _extend_prefixes(prefixes)
        support = candidates.groupBy("itemset").agg(F.sum("baskets").alias("baskets"))
        level = materialize_with_metrics(
            support.filter(F.col("baskets") >= min_baskets), "itemsets"
        )
        levels.append(level.rows)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if level.row_count <= len(levels):
            return reduce(DataFrame.unionByName, levels)
        prefixes = lookup_join(candidates, level, ["itemset"], "left_semi")
