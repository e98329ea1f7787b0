"""Market basket analysis: category co-occurrence and transitions between baskets.

A basket is the set of categories that one customer bought from on one day, so its size is bounded
by the number of categories. The guest account represents many shoppers and is excluded. Identical
baskets are pre-aggregated so that each is exploded only once.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import prepend_hash_key
from tillbook.functions.money import safe_divide
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.joins import choose_join_strategy
from tillbook.operators.pagerank import pagerank
from tillbook.operators.typed_rows import GUEST_ACCOUNT, parse_transactions
from tillbook.workspace import materialize, materialize_with_metrics


def _build_baskets(transactions: DataFrame, guest_id: str) -> DataFrame:
    return (
        parse_transactions(transactions, "transaction_date", "category_id")
        .filter(F.col("customer_id") != guest_id)
        .groupBy(prepend_hash_key("customer_id", "transaction_date"))
        .agg(F.sort_array(F.collect_set("category_id")).alias("items"))
    )


def _count_distinct_baskets(transactions: DataFrame, guest_id: str) -> DataFrame:
    """Return each distinct basket with its occurrence count in `baskets`."""
    return (
        _build_baskets(transactions, guest_id)
        .groupBy("items")
        .agg(F.count("*").alias("baskets"))
    )


def compute_pair_affinity(
    transactions: DataFrame, guest_id: str = GUEST_ACCOUNT
) -> DataFrame:
    """Compute support, confidence and lift for each pair of categories that share a basket.

    Self-pairs provide per-category basket counts in the same pass, and each basket is counted
    toward the total once, via its first category. Only the counts are shuffled.
    """
    is_self_pair = F.col("category_a") == F.col("category_b")
    items_from_index = F.slice("items", F.col("index") + 1, F.size("items"))
    counts = (
        _count_distinct_baskets(transactions, guest_id)
        .select("*", F.posexplode("items").alias("index", "category_a"))
        .withColumn("category_b", F.explode(items_from_index))
        .groupBy("category_a", "category_b")
        .agg(
            F.sum("baskets").alias("baskets"),
            F.sum(F.when(is_self_pair & (F.col("index") == 0), F.col("baskets"))).alias(
                "as_first"
            ),
        )
    )
    counts = materialize_with_metrics(counts, "counts", total=F.sum("as_first"))
    pairs = counts.rows.filter(~is_self_pair)
    total = counts.figures["total"]
    join = choose_join_strategy(counts)
    for side in "ab":
        join_key = f"category_{side}"
        category_counts = counts.rows.filter(is_self_pair).select(
            join_key, F.col("baskets").alias(side)
        )
        pairs = join(pairs, category_counts, [join_key])
    return pairs.select(
        "category_a",
        "category_b",
        "baskets",
        safe_divide("baskets", F.lit(total)).alias("support"),
        safe_divide("baskets", "a").alias("confidence_a_to_b"),
        safe_divide("baskets", "b").alias("confidence_b_to_a"),
        (safe_divide("baskets", "a") * safe_divide(F.lit(total), "b")).alias("lift"),
    )


def find_frequent_category_sets(
    transactions: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 3,
    guest_id: str = GUEST_ACCOUNT,
) -> DataFrame:
    """Find itemsets of two or more categories that meet both `min_support` and `min_baskets`."""
    baskets = _count_distinct_baskets(transactions, guest_id)
    baskets = materialize_with_metrics(baskets, "baskets", total=F.sum("baskets"))
    total = baskets.figures["total"] or 0
    itemsets = find_frequent_itemsets(
        baskets.rows, max(math.ceil(total * min_support), min_baskets)
    )
    return itemsets.filter(F.size("itemset") > 1).select(
        F.array_join(F.col("itemset").cast("array<string>"), ",").alias("category_ids"),
        F.size("itemset").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(total)).alias("support"),
    )


def rank_categories_by_flow(
    transactions: DataFrame, guest_id: str = GUEST_ACCOUNT
) -> DataFrame:
    """Rank categories by PageRank over transitions between each customer's consecutive baskets."""
    customer_window = Window.partitionBy(prepend_hash_key("customer_id")).orderBy(
        "transaction_date"
    )
    transitions = _build_baskets(transactions, guest_id).withColumn(
        "next", F.lead("items").over(customer_window)
    )

    # A customer's last basket adds no outgoing edges, but its categories are still graph nodes.
    edges = (
        transitions.select(F.explode("items").alias("source"), "next")
        .groupBy("source", "next")
        .count()
        .select("source", F.explode_outer("next").alias("target"), "count")
        .groupBy("source", "target")
        .agg(F.sum("count").alias("weight"))
    )
    edges = materialize(edges, "flows")
    ranked = pagerank(
        edges.select(F.col("source").alias("node")), edges.dropna(subset="target")
    )
    return ranked.withColumnRenamed("node", "category_id")
