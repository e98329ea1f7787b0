"""Exact top-k inner product search, using one KD-tree per vector shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not
cause skew. A task searches one shard for one block. Shards are searched in rounds that grow by a
factor of eight, and each query's k-th score becomes its threshold for the next round. This prunes
the trees and leaves about 7 * k results to merge per query and round, regardless of shard count.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.llm import arrays
from tillbook.llm.inputs import deduplicate_by_id
from tillbook.llm.kd_tree import KdTree
from tillbook.llm.tasks import distribute_package
from tillbook.operators.ranking import top_n_per_group
from tillbook.session import get_parallelism
from tillbook.sizing import MeasuredTable
from tillbook.workspace import materialize, materialize_with_metrics

_TILE_KEYS = ("shard", "block")
_ROUND_GROWTH_FACTOR = 8
_NO_SCORE_THRESHOLD = np.iinfo(np.int64).min
# The inner product of two vectors with squared norms within this limit fits in int64.
_MAX_SQUARED_NORM = 9.2e18


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), or null if that is not a finite int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _materialize_valid_vectors(vectors_df: DataFrame) -> MeasuredTable:
    vector = F.col("vector")
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = vectors_df.select(F.col("vec_id").cast("bigint"), vector.cast("array<bigint>"))
    df = deduplicate_by_id(df, "vec_id", "vector").filter(
        squared_norm <= _MAX_SQUARED_NORM
    )
    return materialize_with_metrics(df, "vectors")


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    flat_indices = arrays.concat_ranges(np.arange(len(vectors)) * num_dims, lengths)
    matrix.ravel()[flat_indices] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_shard(shard: pa.Table, block: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_indices = match_indices = scores = np.zeros(0, np.int64)
    if len(shard) and len(block):
        vector_cols = shard["vector"], block["query"]
        num_dims = max(
            1, *(pc.max(pc.list_value_length(column)).as_py() for column in vector_cols)
        )
        points, queries = (_to_matrix(column, num_dims) for column in vector_cols)
        excluded_rows = (
            pc.index_in(block["query_id"], shard["vec_id"]).fill_null(-1).to_numpy()
        )
        thresholds = block["floor"].fill_null(_NO_SCORE_THRESHOLD).to_numpy()
        query_indices, match_indices, scores = KdTree(points, leaf_rows).search(
            queries, k, thresholds, excluded_rows
        )
    columns = [
        block["query_id"].take(query_indices),
        shard["vec_id"].take(match_indices),
        scores,
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `vector`, an integer array (see `quantize`). A query never matches
    the row with its own id, ties go to the smaller id, and a query with fewer than `k` candidates
    returns all of them. Shorter vectors are zero-padded. Vectors are dropped if they are null,
    contain nulls, or have a norm so large (3e9) that a score could overflow int64. Other columns
    are ignored; see `inputs` for handling of missing and duplicate ids.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors_df.sparkSession
    distribute_package(spark)
    valid_vectors = _materialize_valid_vectors(vectors_df)
    valid_queries = _materialize_valid_vectors(queries_df)
    num_shards = max(1, math.ceil(valid_vectors.row_count / shard_rows))
    num_blocks = max(1, math.ceil(valid_queries.row_count / block_rows))
    shards_df = valid_vectors.rows.withColumn(
        "shard", F.pmod(F.hash("vec_id"), num_shards)
    )
    blocks_df = valid_queries.rows.toDF("query_id", "query")
    blocks_df = blocks_df.withColumn("block", F.pmod(F.hash("query_id"), num_blocks))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, leaf_rows)

    def search_round(
        start_shard: int, end_shard: int, round_queries_df: DataFrame
    ) -> DataFrame:
        def replicate_to_tiles(
            df: DataFrame, key_col: str, key_range: range
        ) -> GroupedData:
            keys = F.explode(F.sequence(F.lit(key_range[0]), F.lit(key_range[-1])))
            replicated_df = df.withColumn(key_col, keys).repartition(
                get_parallelism(spark), *_TILE_KEYS
            )
            return replicated_df.groupBy(*_TILE_KEYS)

        round_shards_df = shards_df.filter(
            F.col("shard").between(start_shard, end_shard - 1)
        )
        cogrouped = replicate_to_tiles(
            round_shards_df, "block", range(num_blocks)
        ).cogroup(
            replicate_to_tiles(round_queries_df, "shard", range(start_shard, end_shard))
        )
        return cogrouped.applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score bigint"
        )

    def select_top_k(matches_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            matches_df, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
        )

    top_k_df = select_top_k(
        search_round(0, 1, blocks_df.withColumn("floor", F.lit(_NO_SCORE_THRESHOLD)))
    )
    next_shard = 1
    while next_shard < num_shards:
        top_k_df, end_shard = materialize(top_k_df, "best"), min(
            next_shard * _ROUND_GROWTH_FACTOR, num_shards
        )
        thresholds_df = top_k_df.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        matches_df = search_round(
            next_shard, end_shard, blocks_df.join(thresholds_df, "query_id", "left")
        )
        top_k_df = select_top_k(top_k_df.drop("rank").unionByName(matches_df))
        next_shard = end_shard
    return top_k_df.select("query_id", "rank", "vec_id", "score")
