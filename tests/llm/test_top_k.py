"""Top-k search over sharded k-d trees matches brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, columns
from tillbook.llm.kd_tree import KdTree
from tillbook.llm.top_k import quantize, top_k


def expected_top_k(vectors, query_ids, k):
    for query in query_ids:
        candidates = (vec_id for vec_id in vectors if vec_id != query)
        scored = [
            (sum(map(math.prod, zip(vectors[query], vectors[key]))), key)
            for key in candidates
        ]
        ranked = sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k]
        yield from (
            (query, rank, key, score)
            for rank, (score, key) in enumerate(ranked, start=1)
        )


def table(spark, rows):
    ids, vectors = zip(*rows)
    return columns(spark, vec_id=ids, vector=pa.array(vectors, pa.list_(pa.int64())))


@pytest.mark.parametrize(("width", "spread"), [(2, 1_000), (4, 2), (64, 30)])
def test_sharded_search_returns_exact_top_k_with_ties(spark, width, spread):
    points = np.random.default_rng(width).integers(-spread, spread + 1, (600, width))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), start=-40))
    df = table(spark, vectors.items())
    result_df = top_k(
        df, df.filter("vec_id % 20 = 0"), 7, shard_rows=50, block_rows=8, leaf_rows=4
    )
    assert_rows(result_df, expected_top_k(vectors, range(-40, 560, 20), 7))


def test_handles_edge_case_vectors_ids_and_column_name_collisions(spark):
    valid = {
        1: [1, 2],
        2: [3],
        3: [],
        4: [0, 0, 5],
        5: [2 * 10**9 + 1, 1],
        6: [2 * 10**9 + 1, 2],
    }
    invalid = [(7, None), (8, [1, None]), (9, [2**62, 0]), (None, [9, 9]), (1, [1, 2])]
    df = table(spark, [*valid.items(), *invalid])
    df = df.withColumns(
        {name: F.lit(0) for name in ("score", "rank", "shard", "query_id")}
    )
    assert_rows(top_k(df, df, 20), expected_top_k(valid, valid, 20))


def test_quantize_floors_components_and_nulls_unrepresentable_values(spark):
    values = [0.5, -0.001, 0.0, math.nan, math.inf, -math.inf, 1e30, None]
    quantized_df = columns(spark, x=[values]).select(quantize(F.col("x"), 64))
    assert quantized_df.first()[0] == [32, -1, 0, *[None] * 5]


def test_kd_tree_search_prunes_low_scoring_leaves():
    class AccessTrackingList(list):
        def __getitem__(self, node):
            visited.append(node)
            return super().__getitem__(node)

    points = np.random.default_rng(0).integers(-1_000, 1_000, (4_096, 2))
    visited = []
    tree = KdTree(points, leaf_rows=16)
    tree._members = AccessTrackingList(tree._members)
    query = np.array([[3, -2]])
    no_exclusions = np.array([-1])
    _, _, scores = tree.search(query, 5, np.array([-(10**9)]), no_exclusions)
    assert sorted(scores) == sorted(points @ query[0])[-5:] and 0 < len(visited) < 10

    visited.clear()
    assert (
        not len(tree.search(query, 5, np.array([5_001]), no_exclusions)[0])
        and not visited
    )
