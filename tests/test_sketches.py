"""Check that approximate aggregations stay within their error bounds of the exact results."""

import math

import pytest

from tests.helpers import connect_duckdb
from tillbook.expected_sql import with_shared_ctes
from tillbook.jobs.queries import approx_customer_reach_rollup
from tillbook.plans import queries


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, statement):
    return connect_duckdb(data_dir).sql(with_shared_ctes(statement)).fetchall()


def index_by_key(rows):
    rows_by_key = {tuple(row[:2]): tuple(row[2:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_distinct_counts(estimates, expected):
    estimates = index_by_key(estimates.collect())
    expected = index_by_key(expected)
    assert estimates.keys() == expected.keys()
    within_tolerance_count = 0
    for key, (exact_count, customer_count) in expected.items():
        assert estimates[key][0] == exact_count
        error = abs(estimates[key][1] - customer_count)
        assert error <= max(0.15 * customer_count, 3)
        within_tolerance_count += error <= max(0.05 * customer_count, 2)
    assert within_tolerance_count >= 0.95 * len(expected)


def test_approx_monthly_customers(spark, data_dir):
    statement = """
        SELECT date_trunc('month', transaction_date)::DATE AS month, category_id,
               count(*), count(DISTINCT customer_id)
        FROM typed_rows
        WHERE month IS NOT NULL AND category_id IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL
    """
    estimates_df = queries.approx_monthly_customers(spark, data_dir)
    assert_distinct_counts(estimates_df, run_reference_sql(data_dir, statement))


def test_approx_customer_reach_rollup(spark, data_dir):
    statement = """
        SELECT period, date_trunc(period, transaction_date)::DATE,
               count(DISTINCT transaction_date), count(DISTINCT customer_id)
        FROM typed_rows, unnest(['week', 'month', 'quarter', 'year']) periods(period)
        WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL
    """
    estimates_df = approx_customer_reach_rollup(spark, data_dir)
    assert_distinct_counts(estimates_df, run_reference_sql(data_dir, statement))


def test_approx_amount_quantiles(spark, data_dir):
    statement = """
        SELECT date_trunc('month', transaction_date)::DATE AS month, category_id,
               list(money::DOUBLE ORDER BY money)
        FROM typed_rows
        WHERE month IS NOT NULL AND category_id IS NOT NULL AND money IS NOT NULL
        GROUP BY ALL
    """
    estimates = index_by_key(queries.approx_amount_quantiles(spark, data_dir).collect())
    expected = index_by_key(run_reference_sql(data_dir, statement))
    assert estimates.keys() == expected.keys()
    for key, (amounts,) in expected.items():
        count, *quantiles = estimates[key]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_approx_heavy_customers(spark, data_dir):
    statement = """
        SELECT customer_id, count(*)
        FROM raw_transactions
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
        QUALIFY count(*) >= 0.002 * sum(count(*)) OVER ()
    """
    actual = queries.approx_heavy_customers(spark, data_dir).collect()
    assert dict(actual) == dict(run_reference_sql(data_dir, statement))


def test_approx_category_overlap(spark, data_dir):
    statement = """
        SELECT category_id, list(DISTINCT customer_id)
        FROM raw_transactions SEMI JOIN dim_category ON category_id = id
        WHERE customer_id IS NOT NULL
        GROUP BY ALL
    """
    customer_sets = {
        category: set(customers)
        for category, customers in run_reference_sql(data_dir, statement)
    }
    estimates = index_by_key(queries.approx_category_overlap(spark, data_dir).collect())
    assert estimates.keys() == {
        (a, b) for a in customer_sets for b in customer_sets if a < b
    }
    for (a, b), (jaccard,) in estimates.items():
        expected = len(customer_sets[a] & customer_sets[b]) / len(
            customer_sets[a] | customer_sets[b]
        )
        assert jaccard == pytest.approx(expected, abs=0.03)
