"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count is logarithmic in the length of the longest path, and the edge count never grows.
Each step is a min aggregation and a join, so a high-degree node's neighbours are never collected in
one task. Between iterations, each task also contracts its local subgraph to speed up convergence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import JoinFunction, choose_join_strategy
from tillbook.sizing import get_group_row_limit
from tillbook.workspace import materialize, materialize_with_metrics


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars in bounded chunks, preserving connectivity."""
    row_limit = get_group_row_limit(edges.sparkSession)

    def build_star_edges(chunk: pa.Table) -> pa.RecordBatch:
        nodes = (
            pa.chunked_array(chunk["high"].chunks + chunk["low"].chunks).unique().sort()
        )
        high, low = (
            pc.index_in(chunk[column], nodes).to_numpy() for column in ("high", "low")
        )
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            endpoint_roots = root[high], root[low]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"high": nodes.take(leaves), "low": nodes.take(root[leaves])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= row_limit:
                yield build_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield build_star_edges(pa.Table.from_batches(buffer))

    return edges.distinct().mapInArrow(contract_partition, edges.schema)


def _find_min_neighbours(edges: DataFrame, alias: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", alias)
    )


def _large_star(edges: DataFrame, join_fn: JoinFunction) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = join_fn(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, join_fn: JoinFunction) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_fn(edges, _find_min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    ends = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    nodes = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated `node` with the smallest node of its `component`."""
    edges = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    initial_edges = materialize_with_metrics(_contract_local_components(edges), "edges")
    edges = initial_edges.rows
    join_fn = choose_join_strategy(initial_edges)
    while not _is_star_forest(edges):
        next_edges = _small_star(_large_star(edges, join_fn), join_fn)
        edges = materialize(_contract_local_components(next_edges), "edges")
    nodes = F.explode(F.array("high", "low"))
    return edges.select(nodes.alias("node"), F.col("low").alias("component")).distinct()
