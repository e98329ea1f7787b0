"""Tests for the reusable operators, checked against brute-force results on skewed data."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, columns, get_physical_plan
from tillbook.operators.components import connected_components
from tillbook.operators.frequent import find_frequent_values
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.joins import equi_join, salted_join
from tillbook.operators.pagerank import pagerank
from tillbook.operators.ranking import (
    compute_cumulative_distribution,
    top_n_per_group,
    percentile,
)
from tillbook.operators.running import RangePartitionedGroups, add_row_numbers
from tillbook.session import overriding
from tillbook.sizing import BROADCAST_LIMIT_SETTING, measure_table
from tillbook.workspace import materialize_with_metrics


@pytest.fixture
def eight_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, settings):
        yield


def largest_task_share(df):
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def half_hot(spark):
    """Return 20,000 skewed rows: half have the hot key 0, and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 > 0, F.col("id") % 1000
    )
    return spark.range(20_000, numPartitions=8).withColumn("key", key)


def test_broadcast_check_measures_bytes_rather_than_rows(spark):
    with overriding(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert measure_table(columns(spark, text=["x", None, "y"])).fits_broadcast
        assert not measure_table(columns(spark, text=["x" * 2000])).fits_broadcast
        assert not measure_table(
            columns(spark, numbers=[list(range(200))])
        ).fits_broadcast
        assert not measure_table(
            columns(spark, nested=[{"texts": ["x" * 2000]}])
        ).fits_broadcast


@pytest.mark.parametrize("count", [0, 3])
def test_materialize_collects_metrics_during_write(spark, count):
    df = spark.range(count).withColumn("text", F.lit("four"))
    materialized = materialize_with_metrics(
        df, "example", ids=F.count_if(F.col("id") > 0)
    )
    assert (materialized.row_count, materialized.size_bytes) == (
        count,
        measure_table(df).size_bytes,
    )
    assert materialized.figures == {"ids": max(count - 1, 0)}
    assert_rows(materialized.rows, df.collect())


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("inner", False), ("left", True), ("left_semi", True), ("left_anti", False)],
)
def test_salted_join_matches_unsalted_join(spark, how, nulls_match):
    lookup_df = columns(spark, key=[0, 0, 3, None, 5000], label=list("abcde"))
    join_args = (
        half_hot(spark),
        lookup_df.withColumn("key", F.col("key").cast("int")),
        ["key"],
        how,
    )
    expected = equi_join(*join_args, nulls_match).collect()
    assert_rows(salted_join(*join_args, nulls_match), expected)


@pytest.mark.usefixtures("eight_tasks")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    joined_df = salted_join(half_hot(spark), spark.range(1000).toDF("key"), ["key"])
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.usefixtures("tiny_groups")
def test_running_totals_match_brute_force_with_ties_and_nulls(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{n % 50}"]),
            rng.choice([None, 7, n % 90]),
            n,
        )
        for n in range(600)
    ]
    group_keys, sort_keys, values = map(list, zip(*rows))
    groups = RangePartitionedGroups(
        columns(spark, g=group_keys, o=sort_keys, v=values), "g", ["o"]
    )
    result_df = groups.running_totals({"v": F.col("v")})

    def compute_expected_row(row):
        members = [(-1 if o is None else o, v) for g, o, v in rows if g == row[0]]
        sort_key = -1 if row[1] is None else row[1]
        return (
            *row,
            sum(v for o, v in members if o <= sort_key),
            sum(v for _, v in members),
        )

    assert not result_df.filter(groups.is_sliced).isEmpty()
    assert_rows(
        result_df.select("g", "o", "v", "running_v", "group_v"),
        map(compute_expected_row, rows),
    )


@pytest.mark.usefixtures("eight_tasks", "tiny_groups")
@pytest.mark.parametrize("order", ["id", "0"], ids=["distinct", "all_tied"])
def test_running_totals_spread_skewed_group_across_partitions(spark, order):
    groups = RangePartitionedGroups(
        half_hot(spark).withColumn("o", F.expr(order)), "key", ["o"]
    )
    assert largest_task_share(groups.running_totals({"rows": F.lit(1)})) < 0.3


@pytest.mark.usefixtures("eight_tasks", "tiny_groups")
def test_row_numbering_avoids_single_partition(spark):
    numbered_df = add_row_numbers(spark.range(500).withColumn("o", -F.col("id")), ["o"])
    assert_rows(numbered_df, [(n, -n, 500 - n) for n in range(500)])
    assert largest_task_share(numbered_df) < 0.3


@pytest.mark.usefixtures("tiny_groups")
def test_row_numbering_scales_to_many_range_partitions(spark):
    with overriding(spark, {"spark.sql.shuffle.partitions": "2000"}):
        numbered_df = add_row_numbers(
            spark.range(50_000).withColumn("o", -F.col("id")), ["o"]
        )
        assert_rows(numbered_df, [(n, -n, 50_000 - n) for n in range(50_000)])
    assert "NestedLoopJoin" not in get_physical_plan(numbered_df)


@pytest.mark.usefixtures("any_group_limit")
def test_percentiles_match_numpy(spark):
    rng = random.Random(2)
    samples = {
        size: [rng.randrange(-50, 50) for _ in range(size)] for size in (1, 2, 11, 400)
    }
    pairs = [(size, value) for size, values in samples.items() for value in values]
    df = columns(spark, g=[g for g, _ in pairs], v=[v for _, v in pairs])
    percents = (0, 50, 90, 100)
    result_df = (
        compute_cumulative_distribution(df, "g", "v")
        .groupBy("g")
        .agg(*[percentile("v", p) for p in percents])
    )
    assert_rows(
        result_df,
        [(g, *np.percentile(v, percents).tolist()) for g, v in samples.items()],
    )


def test_top_n_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(half_hot(spark), ["key"], [F.desc("id")], 3, "place")
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def assert_components(spark, components, edges):
    edges_df = columns(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_rows(connected_components(edges_df, "a", "b"), expected)


@pytest.mark.usefixtures("any_group_limit")
def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(60), 60)
    star = range(100, 400)
    cycle = (500, 501, 502)
    edges = [*itertools.pairwise(chain), *[(250, node) for node in star], (7000, 7000)]
    edges += itertools.permutations(cycle, 2)
    assert_components(spark, [chain, star, cycle], edges)


@pytest.mark.usefixtures("nothing_fits_broadcast", "tiny_groups")
def test_connected_components_of_graph_too_large_to_broadcast(spark):
    edges = [(4, 3), (2, 3), (1, 2), (9, 8), *itertools.pairwise(range(10, 16))]
    assert_components(spark, [(1, 2, 3, 4), (8, 9), range(10, 16)], edges)


def assert_pagerank(spark, damping, tolerance):
    edges_df = columns(
        spark, source=[0, 0, 1, 1], target=[0, 1, 0, 2], weight=[1, 3, 2, 2]
    )
    transitions = np.array(
        [[0.25, 0.75, 0, 0], [0.5, 0, 0.5, 0], [0.25] * 4, [0.25] * 4]
    )
    expected_scores = np.linalg.solve(
        np.eye(4) - damping * transitions.T, np.full(4, (1 - damping) / 4)
    )
    ranked_df = pagerank(
        columns(spark, node=[0, 1, 2, 3]), edges_df, damping, tolerance
    )
    rows = ranked_df.orderBy("node").collect()
    assert [row[:3] for row in rows] == [(0, 3, 4), (1, 3, 4), (2, 2, 0), (3, 0, 0)]
    assert [row.score for row in rows] == pytest.approx(
        expected_scores, abs=tolerance / (1 - damping)
    )


def test_pagerank_matches_linear_system_solution(spark):
    assert_pagerank(spark, damping=0.85, tolerance=1e-12)


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_pagerank_of_graph_too_large_to_broadcast(spark):
    assert_pagerank(spark, damping=0.85, tolerance=1e-4)


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(-1, 7), rng.randint(1, 5))) for _ in range(40)]
    weights = [rng.randint(1, 3) for _ in baskets]
    support_counts = Counter()
    for items, weight in zip(baskets, weights):
        for size in range(1, len(items) + 1):
            support_counts.update(
                dict.fromkeys(itertools.combinations(items, size), weight)
            )
    itemsets_df = find_frequent_itemsets(
        columns(spark, items=baskets, baskets=weights), min_baskets=8
    )
    assert_rows(
        itemsets_df,
        [(list(items), count) for items, count in support_counts.items() if count >= 8],
    )


def test_find_frequent_values_preserves_scan_parallelism(spark):
    df = spark.range(30_000, numPartitions=13)
    tracker = spark.sparkContext.statusTracker()
    value = F.when(F.col("id") % 10 == 0, -1).when(F.col("id") % 10 > 2, F.col("id"))
    spark.sparkContext.setJobGroup("frequent", "frequent")
    try:
        frequencies = find_frequent_values(df, value, min_share=0.1)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(frequencies) == [-1] and 0.1 <= frequencies[-1] <= 0.14
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("frequent"))
    assert 13 in [
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    ]
    assert find_frequent_values(df.limit(0), value, min_share=0.1) == {}
