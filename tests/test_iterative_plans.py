"""Tests for analyses that iterate to convergence, checked against plain Python references."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.helpers import assert_rows, connect_duckdb, make_transactions_df, make_sale
from tillbook.expected_sql import with_shared_ctes
from tillbook.plans import queries
from tillbook.plans.amounts import compute_clipped_averages


def reference_sigma_clip(amounts):
    remaining = original = [Fraction(str(amount)) for amount in amounts]
    for passes in itertools.count():
        mean = sum(remaining) / len(remaining)
        variance = sum((amount - mean) ** 2 for amount in remaining) / len(remaining)
        inliers = [
            amount for amount in remaining if (amount - mean) ** 2 <= 16 * variance
        ]
        if len(inliers) == len(remaining):
            raw_mean = float(sum(original) / len(original))
            return (
                len(remaining),
                len(original) - len(remaining),
                passes,
                raw_mean,
                float(mean),
            )
        remaining = inliers


@pytest.mark.usefixtures("any_group_limit")
def test_sigma_clipping_matches_exact_arithmetic(spark):
    rng = random.Random(8)
    amounts = {
        "long tail": [round(rng.lognormvariate(3, 1.4), 2) + 1 for _ in range(1500)],
        "one outlier per pass": [1.0, 2.0] * 30
        + [10.0**power for power in range(2, 16, 2)],
        "exactly on the limit": [100.0] * 16 + [100.01],
        "just past the limit": [100.0] * 17 + [100.01],
        "large and on the limit": [1e12] * 16 + [1e12 + 1],
        "large and past the limit": [1e12] * 17 + [1e12 + 1],
        "low outlier": [500.0] * 20 + [501.0] * 20 + [0.01],
        "all equal": [0.1] * 50,
        "single": [7.0],
    }
    amounts_by_category = {
        id_: [round(x, 2) for x in values]
        for id_, values in enumerate(amounts.values())
    }
    sales = [
        make_sale("t", x, category=id_)
        for id_, values in amounts_by_category.items()
        for x in values
    ]
    ignored = [make_sale("t", x, category=0) for x in (None, -5.0, 0.004, float("nan"))]
    result_df = compute_clipped_averages(
        make_transactions_df(
            spark, *sales, *ignored, make_sale("t", 1.0, category=None)
        )
    )
    assert_rows(
        result_df,
        [
            (id_, *reference_sigma_clip(values))
            for id_, values in amounts_by_category.items()
        ],
    )


def test_flow_rank_matches_brute_force(spark, awkward_dir):
    baskets = defaultdict(lambda: defaultdict(set))
    items = (
        connect_duckdb(awkward_dir)
        .sql(with_shared_ctes("FROM basket_items"))
        .fetchall()
    )
    for customer, day, category in items:
        baskets[customer][day].add(category)
    edge_counts = Counter(
        edge
        for baskets_by_day in baskets.values()
        for day, next_day in itertools.pairwise(sorted(baskets_by_day))
        for edge in itertools.product(baskets_by_day[day], baskets_by_day[next_day])
    )
    ids = sorted({category for _, _, category in items})
    weights = np.array(
        [[edge_counts[source, target] for target in ids] for source in ids]
    )
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    coefficients = (
        np.eye(len(ids))
        - 0.85 * (transitions / transitions.sum(axis=1, keepdims=True)).T
    )
    scores = np.linalg.solve(coefficients, np.full(len(ids), 0.15 / len(ids)))

    expected = zip(
        ids, weights.sum(axis=0).tolist(), weights.sum(axis=1).tolist(), scores.tolist()
    )
    assert_rows(queries.category_flow_rank(spark, awkward_dir), expected)


def test_iterative_queries_return_no_rows_for_empty_tables(spark, empty_dir):
    assert queries.category_flow_rank(spark, empty_dir).isEmpty()
    assert queries.clipped_average_by_category(spark, empty_dir).isEmpty()
