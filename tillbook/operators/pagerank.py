"""Weighted PageRank by power iteration."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.operators.joins import choose_join_strategy
from tillbook.sinks.snapshots import create_scratch_table
from tillbook.workspace import materialize, materialize_with_metrics

# Iterations to run in one query plan before checkpointing the scores to truncate their lineage.
_ITERATIONS_PER_CHECKPOINT = 6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the `in_weight`, `out_weight` and PageRank `score` of each `node`.

    `edges` has one row per `source` and `target`, with a positive `weight`, and is read many
    times. Teleport and dangling-node mass is distributed uniformly. Iteration stops once the L1
    change in scores between checkpoints is at most `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    score = F.col("score")
    has_out_edges = F.col("out_weight") > 0
    weighted = _with_weights(nodes, edges)
    weighted = materialize_with_metrics(
        weighted, "nodes", linking=F.count_if(has_out_edges)
    )
    nodes = weighted.rows
    num_nodes = weighted.row_count
    join_fn = choose_join_strategy(weighted)
    if not num_nodes:
        return nodes.withColumn("score", F.lit(0.0))
    share = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    edges = join_fn(edges.withColumnRenamed("source", "node"), nodes, ["node"])
    edges = materialize(edges.select("node", "target", share), "shares")

    checkpoint = create_scratch_table(nodes.sparkSession, "scores")
    delta = math.inf
    scores = nodes.withColumn("score", F.lit(1 / num_nodes))
    non_dangling_mass = weighted.figures["linking"] / num_nodes
    metrics = [
        F.sum(score).alias("total"),
        F.sum(F.when(has_out_edges, score).otherwise(0.0)).alias("linking"),
        F.sum(F.abs(score - F.col("before"))).alias("moved"),
    ]
    while delta > tolerance:
        # The teleport mass is held constant between checkpoints; the scores still converge.
        teleport = nodes.select(
            "node", F.lit((1 - damping * non_dangling_mass) / num_nodes).alias("score")
        )
        next_scores = scores.select("node", score)
        observation = Observation()
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            next_scores = _propagate_scores(
                join_fn(edges, next_scores, ["node"]), teleport
            )
        comparison = scores.withColumnRenamed("score", "before").join(
            next_scores, "node"
        )
        checkpoint.replace(comparison.observe(observation, *metrics).drop("before"))
        total_score = observation.get["total"]
        delta = observation.get["moved"]
        scores = checkpoint.read().withColumn("score", score / total_score)
        non_dangling_mass = observation.get["linking"] / total_score
    return scores


def _propagate_scores(scored_edges: DataFrame, teleport: DataFrame) -> DataFrame:
    contribs = scored_edges.select("target", F.col("score") * F.col("share")).toDF(
        "node", "score"
    )
    return (
        contribs.unionByName(teleport)
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
    )


def _with_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    in_weights = edges.select(
        F.col("target").alias("node"), F.col("weight").alias("in_weight")
    )
    out_weights = edges.select(
        F.col("source").alias("node"), F.col("weight").alias("out_weight")
    )
    return (
        nodes.unionByName(in_weights, allowMissingColumns=True)
        .unionByName(out_weights, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("in_weight").alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
        )
        .fillna(0, ["in_weight", "out_weight"])
    )
