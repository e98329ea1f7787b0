"""Tests for analyses and audits on small inputs, using hand-computed results instead of SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import (
    DEFAULT_LANDED_AT,
    assert_rows,
    make_categories_df,
    make_transactions_df,
    make_input_df,
    make_sale,
)
from tillbook.functions.days import DayRange
from tillbook.jobs import repair
from tillbook.operators.typed_rows import GUEST_ACCOUNT
from tillbook.plans import customers, dimension_history, feed_audit, raw_files, trends
from tillbook.sources import statements
from tillbook.sources.raw_json import read_lines


def march(day):
    return date(2024, 3, day)


def make_daily_totals_df(spark, **totals):
    rows = [(march(int(day[1:])), 1, "Teas", total, 1) for day, total in totals.items()]
    return make_input_df(spark, "warehouse_totals", rows)


def files(spark, **lines_by_file):
    """Build a raw_lines DataFrame with one file landing per day, in argument order."""
    rows = [
        (file_name, line_no, text, datetime(2024, 3, day))
        for day, (file_name, lines) in enumerate(lines_by_file.items(), start=1)
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_input_df(spark, "raw_lines", rows)


def test_moving_averages_include_zero_sales_days_and_days_before_range(spark):
    curated_df = make_daily_totals_df(spark, d1=28.0, d7=56.0)
    assert_rows(
        trends.compute_moving_averages(curated_df, DayRange(march(7), march(8))),
        [(1, march(7), 56.0, 12.0, 3.0, 56.0), (1, march(8), 0.0, 8.0, 3.0, 56.0)],
    )


def test_anomaly_requires_trailing_z_score_above_three(spark):
    for total, expected in [(11.0, [(1, march(4), 11.0, 4.0, 2.0, 3.5)]), (10.0, [])]:
        curated_df = make_daily_totals_df(spark, d1=2.0, d2=4.0, d3=6.0, d4=total)
        assert_rows(
            trends.detect_sales_anomalies(curated_df, DayRange(march(4), march(4)), 3),
            expected,
        )


def test_linear_trend_includes_zero_sales_days(spark):
    trends_df = trends.fit_linear_trends(
        make_daily_totals_df(spark, d3=6.0), DayRange(march(1), march(3))
    )
    assert_rows(trends_df, [(1, 3.0, -1.0, 0.75)])


def test_most_frequent_variant_is_canonical_customer_id(spark):
    ids = ["cu1 ", *["cu1"] * 9, "CU2", *["cu2"] * 9, "cu3", "CU3", "alone", None]
    variants_df = feed_audit.find_customer_id_variants(
        make_transactions_df(spark, *[make_sale("t", 2.0, customer=x) for x in ids])
    )
    assert_rows(
        variants_df,
        [("cu1 ", "cu1", 1, 2.0), ("CU2", "cu2", 1, 2.0), ("cu3", "CU3", 1, 2.0)],
    )


def test_feed_audit_reports_resends_double_charges_and_unmatched_categories(spark):
    guest_sales = [
        make_sale(id_, 1.0, customer=GUEST_ACCOUNT, category=9) for id_ in "xy"
    ]
    sales_df = make_transactions_df(
        spark,
        *[make_sale(id_, 5.0) for id_ in ("b", "b", "a", None, None)],
        *guest_sales,
    )
    assert_rows(
        feed_audit.compute_resend_inflation(sales_df),
        [(march(1), 1, 5, 25.0, 4, 20.0, 5.0), (march(1), 9, 2, 2.0, 2, 2.0, 0.0)],
    )
    assert_rows(
        feed_audit.find_double_charges(sales_df),
        [("ann", march(1), 1, Decimal(5), 2, "a", 5.0)],
    )
    unmatched_df = feed_audit.find_unmatched_categories(
        sales_df, make_categories_df(spark, (1, "Teas"))
    )
    assert_rows(unmatched_df, [(9, 2, 2, 2.0, march(1), march(1))])


def test_customer_summaries_cohort_retention_and_rfm_scores(spark):
    may_30 = date(2024, 5, 30)
    sales_df = make_transactions_df(
        spark,
        make_sale("a", 1.0, category=2),
        make_sale(None, 2.0, str(may_30)),
        make_sale("c", 8.0, customer="bob"),
        make_sale("d", None, "soon", category=None, customer="cy"),
    )
    assert_rows(
        customers.summarize_customers(sales_df),
        [
            ("ann", 1, 3.0, march(1), may_30, 2, 2, 1),
            ("bob", 1, 8.0, march(1), march(1), 1, 1, 1),
            ("cy", 1, None, None, None, 0, 0, None),
        ],
    )
    assert_rows(
        customers.compute_cohort_retention(sales_df),
        [(march(1), 0, 2, 2, 1.0, 9.0), (march(1), 2, 1, 2, 0.5, 2.0)],
    )
    expected_scores = [("ann", 0, 2, 3.0, 3, 3, 1), ("bob", 90, 1, 8.0, 1, 1, 3)]
    assert_rows(customers.compute_rfm_scores(sales_df, may_30), expected_scores)


def test_dimension_version_history_and_key_audit(spark):
    days = [datetime(2024, 3, day) for day in range(1, 5)]
    names = ["Teas", "Teas", "Herbs", "Teas"]
    loads = [(i, 1, 7, name, None, days[i]) for i, name in enumerate(names)]
    assert_rows(
        dimension_history.build_version_history(
            make_input_df(spark, "category_loads", loads)
        ),
        [
            (7, 1, "Teas", None, days[0], days[2]),
            (7, 2, "Herbs", None, days[2], days[3]),
            (7, 3, "Teas", None, days[3], None),
        ],
    )
    dimension_df = make_categories_df(
        spark, (1, "Teas"), (1, "Teas"), (2, " TEAS"), (3, "Rugs")
    )
    assert_rows(
        dimension_history.audit_dimension_keys(
            dimension_df, make_transactions_df(spark, *[make_sale("a", 1.0)] * 3)
        ),
        [(1, 2, 1, True, 3, 3), (2, 1, 1, True, 0, 0), (3, 1, 1, False, 0, 0)],
    )


def test_classifies_overlapping_files_and_finds_exact_duplicates(spark):
    lines_df = files(
        spark,
        first="abcdefgh",
        copy="abcdefgh",
        mixed="hgfedcba",
        half="abc d",
        other="aijklmno",
    )
    assert_rows(
        raw_files.find_overlapping_files(lines_df),
        [
            ("copy", "first", 8, 8, 1.0, "whole_copy"),
            ("mixed", "first", 8, 8, 1.0, "whole_copy"),
            ("half", "first", 4, 4, 1.0, "partial_upload"),
            ("other", "first", 1, 8, 0.125, "stray_lines"),
        ],
    )
    assert_rows(raw_files.find_duplicate_files(lines_df), [("copy", "first", 8)])


def test_statement_is_decoded_using_its_declared_schema(spark):
    declared_schema = [("created_at", "timestamp"), ("id", "int4"), ("a.b", "int8")]
    pages = [
        [[(None, "2024-03-01", None), (7, None, None), (2**40, None, False)]],
        [[(None, "x", True), (2**31, None, None)], None],
    ]
    rows = [
        ("s", page_no, DEFAULT_LANDED_AT, declared_schema, page)
        for page_no, page in enumerate(pages, start=1)
    ]
    rows = make_input_df(
        spark,
        "statement_pages",
        [*rows, ("other", 1, DEFAULT_LANDED_AT, declared_schema, pages[0])],
    )
    result_df = statements.build_statement_table(rows, "s")
    assert result_df.dtypes == [
        ("created_at", "string"),
        ("id", "int"),
        ("a.b", "string"),
    ]
    assert_rows(
        result_df, [("2024-03-01", 7, "1099511627776"), *[(None, None, None)] * 2]
    )
    assert_rows(
        statements.decode_fields(rows)
        .filter("statement_id = 'other'")
        .drop("statement_id"),
        [
            (1, 1, 1, "created_at", "string", None, "2024-03-01"),
            (1, 1, 2, "id", "int", 7, None),
            (1, 1, 3, "a.b", "string", None, "1099511627776"),
        ],
    )
    with pytest.raises(ValueError, match="absent"):
        statements.build_statement_table(rows, "absent")


def test_schema_drift_repair_is_idempotent_and_preserves_other_data(spark, tmp_path):
    # All of these lines are synthetic; the last is deliberately truncated.
    expected_repairs = {
        '{"amount": "-007,5", "x":{"amount":"1"}, "y":1.50}': (
            '{"amount":-7.5,"x":{"amount":"1"},"y":1.50}'
        ),
        '{"date":" 2024-3-1 ","category_id":"007"}': '{"date":"2024-03-01","category_id":7}',
        '{"date":"01/03/2024","categoryId":-4}': (
            '{"date":"2024-03-01","categoryId":-4,"category_id":-4}'
        ),
        '{"date":"20240301"}': '{"date":"2024-03-01"}',
        '{"date":"2024-03-01T23:59:59"}': '{"date":"2024-03-01"}',
    }
    unchanged_lines = [
        '{"amount":"1.234", "date":"30/02/2024", "category_id":null, "categoryId":4}',
        '{"amount":"1", "amount":2, "date":20240301, "categoryId":"4"}',
        '{"date":"2024-03-01T24:00:00", "category_id":"-1"}',
        "",
        '{"amount":"1"',
    ]
    for _ in range(2):
        report_df = repair.write_repaired_feed(
            files(spark, f=[*expected_repairs, *unchanged_lines]), str(tmp_path)
        )
    assert_rows(
        report_df.filter("line_no <= 3 OR line_no > 5").drop("source_file"),
        [
            (1, -7.5, None, None, "amount"),
            (2, None, march(1), 7, "date,category_id"),
            (3, None, march(1), -4, "date,category_id"),
        ],
    )
    expected = [*expected_repairs.values(), *unchanged_lines]
    written_df = read_lines(spark, f"{tmp_path}/output=lines").select("line_text")
    assert_rows(written_df, [(text,) for text in expected])
    assert repair.repair_lines(files(spark, f=expected)).dropna().isEmpty()
