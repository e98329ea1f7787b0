"""Every named query with a SQL equivalent matches DuckDB's result for that SQL."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.helpers import assert_matches_sql, get_physical_plan
from tillbook.expected_sql import expected_statements
from tillbook.named_queries import discover_queries
from tillbook.session import overriding

QUERIES = discover_queries()
STATEMENTS = expected_statements()

ORDERED_QUERIES = {
    "analyze_curated_folder",
    "curated_preview",
    "daily_sales_trend",
    "monthly_category_sales",
    "sales_by_category",
    "top_five_categories",
}


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        result_df, STATEMENTS[name], data_dir, ordered=name in ORDERED_QUERIES
    )
    return get_physical_plan(result_df)


def assert_no_slow_operator(plan):
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan


@pytest.fixture(scope="module", autouse=True)
def stored_plans():
    """Capture the physical plan of each intermediate write and check it for slow operators."""
    plans, original_write = [], DataFrame.write

    def checked_write(df):
        plans.append(plan := get_physical_plan(df))
        assert_no_slow_operator(plan)
        return original_write.fget(df)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrame, "write", property(checked_write))
        yield plans


@pytest.mark.parametrize(
    "name",
    [
        "customer_rfm_scores",
        "daily_sales_anomalies",
        "forecast_category_sales",
        "moving_category_sales",
        "recommend_new_categories",
    ],
)
def test_date_filters_are_pushed_down_to_all_feed_scans(
    spark, awkward_dir, stored_plans, name
):
    stored_plans.clear()
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = "\n".join(
            [get_physical_plan(QUERIES[name](spark, awkward_dir)), *stored_plans]
        )
    pushed_filters = re.findall(r"raw_transactions.parquet.*PushedFilters: (.*)", plans)
    assert pushed_filters and all(
        "LessThanOrEqual(date," in filters for filters in pushed_filters
    )
