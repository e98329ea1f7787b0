"""Tests that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    make_categories_df,
    connect_duckdb,
    make_transactions_df,
    make_sale,
)
from tillbook.expected_sql import with_shared_ctes
from tillbook.functions.days import PUBLISHED_DAYS, DayRange
from tillbook.models import (
    convergence,
    forecast,
    imputation,
    lapse,
    queries,
    tastes,
    unusual,
)
from tillbook.operators.curation import curate
from tillbook.sources.dataset import Dataset

UNTIL = date(2024, 12, 31)


def run_reference_sql(data_dir, sql):
    return connect_duckdb(data_dir).sql(with_shared_ctes(sql))


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_segments,
        queries.forecast_category_sales,
        queries.impute_missing_categories,
        queries.predict_customer_lapse,
        queries.recommend_new_categories,
        queries.score_unusual_transactions,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_forecast_beats_daily_mean_baseline(spark, medium_dir):
    forecast_pdf = queries.forecast_category_sales(spark, medium_dir).toPandas()
    sql = """
        SELECT category_id, sum(total) FILTER (year(transaction_date) = 2024) / 366 * 31,
               (sum(total) FILTER (strftime(transaction_date, '%Y-%m') = '2025-01'))::DOUBLE
        FROM curated
        GROUP BY ALL
        HAVING bool_or(year(transaction_date) = 2024)
        ORDER BY ALL
    """
    expected = run_reference_sql(medium_dir, sql).df().fillna(0).to_numpy()
    totals = forecast_pdf.groupby("category_id", as_index=False)[
        ["baseline_sales", "actual_sales"]
    ].sum()
    assert totals.to_numpy() == pytest.approx(expected)
    assert (
        len(forecast_pdf) == 31 * len(expected)
        and (forecast_pdf.forecast_sales >= 0).all()
    )
    errors = (
        forecast_pdf[["forecast_sales", "baseline_sales"]]
        .sub(forecast_pdf.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales <= 0.9 * errors.baseline_sales


def test_forecast_captures_weekly_seasonality_despite_outliers_and_nulls(spark):
    def make_daily_sales(day):
        return [make_sale("t", 10.0, str(day))] * (3 if day.weekday() == 5 else 1)

    history = DayRange(date(2024, 11, 1), UNTIL)
    sales = [row for day in history for row in make_daily_sales(day)]
    sales += [
        make_sale("in cents", 1000.0, "2024-12-30"),
        make_sale(None, None, "2024-12-29"),
    ]
    curated_df = curate(
        make_transactions_df(spark, *sales, make_sale("t", 9.0, None)),
        make_categories_df(spark, (1, "Teas")),
    )
    forecast_df = forecast.forecast_sales(curated_df, history, horizon_days=7)
    horizon = DayRange(date(2025, 1, 1), date(2025, 1, 7))
    expected = [(day, 10.0 * len(make_daily_sales(day))) for day in horizon]
    assert_rows(forecast_df.select("transaction_date", "forecast_sales"), expected)


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    with_future_df, without_future_df = (
        forecast.forecast_sales(curated_df, PUBLISHED_DAYS).drop("actual_sales")
        for curated_df in (data.curated, data.published)
    )
    assert_rows(with_future_df, without_future_df.collect())


def test_segments_are_compact_and_converged(spark, medium_dir):
    segments_pdf = (
        queries.customer_segments(spark, medium_dir).toPandas().set_index("customer_id")
    )
    transactions_pdf = run_reference_sql(
        medium_dir, "SELECT customer_id, category_id FROM raw_transactions"
    ).df()
    counts = (
        transactions_pdf.groupby(["customer_id", "category_id"])
        .size()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 5]
    assert segments_pdf.row_count.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments = segments_pdf.segment[profiles.index].to_numpy()
    centroids = profiles.groupby(segments).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segments) == set(range(8))
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (
        distances[np.arange(len(segments)), segments].sum()
        <= 0.8 * total_sum_of_squares
    )


def test_segments_and_recommendations_recover_synthetic_preferences_despite_edge_cases(
    spark,
):
    categories_by_segment = {"tea": [1, 2, 3, 4], "rug": [-1, 0, 7, 2**40]}
    held_out = {
        f"{segment} {id_}": id_
        for segment, ids in categories_by_segment.items()
        for id_ in ids
    }
    sales = [
        make_sale(None, None, category=id_, customer=customer)
        for customer, held_out_id in held_out.items()
        for id_ in categories_by_segment[customer[:3]] * 2 + [None]
        if id_ != held_out_id
    ]
    transactions_df = make_transactions_df(
        spark, *sales, make_sale("t", 1.0, customer=None)
    )
    assignments = tastes.segment_customers(transactions_df, segments=2).collect()
    assert len(assignments) == 8 and {row.segment for row in assignments} == {0, 1}
    assert len({(row.customer_id[:3], row.segment) for row in assignments}) == 2

    dimension_df = make_categories_df(
        spark, *[(id_, "Any") for id_ in held_out.values()]
    )
    recommendations_df = tastes.recommend_categories(
        transactions_df, dimension_df, UNTIL, count=1, tastes=2
    )
    assert_rows(recommendations_df.drop("position"), held_out.items())


def test_segmentation_handles_fewer_customers_than_segments(spark):
    sales = [
        make_sale("t", None, None, 2**40, customer)
        for customer in ["ann", "", None] * 5
    ]
    segments_df = tastes.segment_customers(
        make_transactions_df(spark, *sales, make_sale("t", 1.0, customer="rare"))
    )
    assert_rows(segments_df, [("ann", 5, 0), ("", 5, 0)])


def test_lapse_probabilities_have_high_auc_and_are_calibrated(spark, medium_dir):
    predictions_df = queries.predict_customer_lapse(spark, medium_dir)
    sql = """
        SELECT customer_id, min(age) FILTER (age >= 0) AS recency,
               NOT bool_or(age BETWEEN -90 AND -1)
        FROM (SELECT *, DATE '2024-10-31' - transaction_date AS age FROM typed_rows)
        WHERE customer_id IS NOT NULL
        GROUP BY ALL
        HAVING recency IS NOT NULL
    """
    assert_rows(
        predictions_df.drop("lapse_probability"),
        run_reference_sql(medium_dir, sql).fetchall(),
    )
    predictions_pdf = predictions_df.toPandas()
    ranks = predictions_pdf.lapse_probability.rank()
    lapsed = predictions_pdf.lapsed
    assert (ranks[lapsed].mean() - (lapsed.sum() + 1) / 2) / (~lapsed).sum() >= 0.85
    assert predictions_pdf.lapse_probability.mean() == pytest.approx(
        lapsed.mean(), abs=0.05
    )


def test_lapse_model_ranks_inactive_customers_above_active_despite_edge_cases(spark):
    weeks = [str(day) for day in DayRange(date(2024, 1, 1), date(2025, 1, 31))][::7]
    active_weeks = {"": 57, "ann": 57, "ANN": 57, "bob": 12, "cy": 20, "dee": 30}
    sales = [
        make_sale(None, None, day, None, id_)
        for id_, n in active_weeks.items()
        for day in weeks[:n]
    ]
    sales += [
        make_sale("t", 1.0, day, customer="bob")
        for day in ("1970-01-01", "2099-12-31", "")
    ]
    predictions_df = lapse.predict_lapse(
        make_transactions_df(spark, *sales, *sales), queries.CUTOFF
    )
    assert_rows(
        predictions_df.select(
            "customer_id", "lapsed", F.col("lapse_probability") > 0.5
        ),
        [(id_, n < 57, n < 57) for id_, n in active_weeks.items()],
    )


def test_lapse_probabilities_ignore_rows_after_cutoff(spark, small_dir):
    transactions_df = Dataset(spark, small_dir).transactions
    with_future, without_future = (
        dict(
            lapse.predict_lapse(df, queries.CUTOFF)
            .drop("recency_days", "lapsed")
            .collect()
        )
        for df in (
            transactions_df,
            transactions_df.where(F.col("date") <= str(queries.CUTOFF)),
        )
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, medium_dir
):
    sql = """
        SELECT DISTINCT customer_id, category_id, transaction_date > DATE '2024-10-31'
        FROM typed_rows SEMI JOIN dim_category ON category_id = id
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    for customer, category, is_after_cutoff in run_reference_sql(
        medium_dir, sql
    ).fetchall():
        (holdout if is_after_cutoff else history)[customer].add(category)
    for customer, position, category in queries.recommend_new_categories(
        spark, medium_dir
    ).collect():
        recommendations[customer][position] = category
    buyer_counts = Counter(
        category for purchased in history.values() for category in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda category: (-buyer_counts[category], category)
    )

    assert recommendations.keys() == history.keys()
    hits = baseline_hits = 0
    for customer, purchased in history.items():
        recommended = set(recommendations[customer].values())
        candidates = [category for category in popular if category not in purchased]
        assert sorted(recommendations[customer]) == [1, 2, 3, 4, 5][: len(candidates)]
        assert len(recommended) == len(
            recommendations[customer]
        ) and recommended <= set(candidates)
        hits += len(recommended & holdout[customer])
        baseline_hits += len(holdout[customer].intersection(candidates[:5]))
    assert hits >= 1.25 * baseline_hits


def test_recommendations_are_limited_to_available_candidates(spark):
    sales = [make_sale("t", 1.0, category=category) for category in (1, 2, 9)]
    sales += [
        make_sale("t", 1.0, customer="bob"),
        make_sale("t", 1.0, "2025-01-01", category=3),
    ]
    dimension_df = make_categories_df(
        spark, (1, "Teas"), (2, "Rugs"), (2, "Mats"), (3, "Kites")
    )
    assert_rows(
        tastes.recommend_categories(
            make_transactions_df(spark, *sales), dimension_df, UNTIL
        ),
        [("bob", 1, 2)],
    )


def test_imputation_beats_majority_class_baseline(spark, medium_dir):
    predictions_pdf = queries.impute_missing_categories(spark, medium_dir).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.role == "holdout"]
    baseline_accuracy = holdout_pdf.category_id.value_counts(normalize=True).max()
    assert predictions_pdf.predicted_category_id.notna().all()
    assert (
        holdout_pdf.predicted_category_id == holdout_pdf.category_id
    ).mean() >= 2.5 * baseline_accuracy


def test_imputation_uses_customer_and_amount_and_always_predicts(spark):
    training = [make_sale("t", 5.0, category=1, customer="bob")] * 9 + [
        make_sale("t", 5.0, category=2)
    ] * 6
    training += [make_sale("t", 900.0, category=3, customer="cy")] * 2
    ignored = [make_sale("undated", 5.0, None, category=1)]
    targets = [
        *[make_sale("habit", 5.0, category=None)] * 2,
        make_sale("price", -900.0, category=77, customer="new"),
        make_sale("nothing", None, None, None, None),
        make_sale("later", 5.0, "2025-01-01", category=4),
    ]
    dimension_df = make_categories_df(
        spark, (1, "Teas"), (2, "Rugs"), (2, "Mats"), (3, "Kites"), (4, "Maps")
    )
    transactions_df = make_transactions_df(spark, *training, *ignored, *targets)
    predictions_df = imputation.impute_categories(transactions_df, dimension_df, UNTIL)
    expected = [("habit", "imputed", 2)] * 2
    expected += [
        ("price", "imputed", 3),
        ("nothing", "imputed", 1),
        ("later", "holdout", 2),
    ]
    assert_rows(
        predictions_df.select("transaction_id", "role", "predicted_category_id"),
        expected,
    )


def test_anomaly_scores_depend_on_customer_history(spark):
    normal_sales = [make_sale("usual", 10.0 + n % 3) for n in range(60)]
    normal_sales += [
        make_sale("usual", 200.0 + n, category=1 + n % 2, customer="bob")
        for n in range(60)
    ]
    # Synthetic fraud: each would be a normal purchase for the other customer.
    anomalies = [make_sale("large", 230.0), make_sale("foreign", 230.0, category=2)]
    scored_df = unusual.score_transactions(
        make_transactions_df(spark, *normal_sales, *anomalies)
    )
    top_df = scored_df.orderBy(F.desc("score")).limit(2).select("transaction_id")
    assert_rows(top_df, [("large",), ("foreign",)])


def test_anomaly_scores_are_finite_for_edge_case_rows(spark, awkward_dir):
    scored_rows = queries.score_unusual_transactions(spark, awkward_dir).collect()
    assert len(scored_rows) == Dataset(spark, awkward_dir).transactions.count()
    assert all(math.isfinite(row.score) and row.score >= 0 for row in scored_rows)


def test_anomaly_scores_match_leave_one_out_brute_force(spark):
    rng = random.Random(12)
    choices = (
        [None, 0.0, 4.5, -80.0, 999.0],
        [None],
        [1, 1, 2, None],
        ["ann", "ann", "", None],
    )
    sales = [make_sale(str(number), *map(rng.choice, choices)) for number in range(120)]
    sales.append(make_sale("only row", 3.0, category=9, customer="new"))

    def get_log_amounts(rows):
        return [math.log1p(abs(row[1])) for row in rows if row[1] is not None]

    def compute_score(row):
        category_sales = [other for other in sales if other[3] == row[3]]
        customer_sales = [
            other for other in sales if other[4] == row[4] and other is not row
        ]
        customer_category_sales = [
            other for other in customer_sales if other[3] == row[3]
        ]
        surprisal = -math.log(
            (len(customer_category_sales) + 5 * len(category_sales) / len(sales))
            / (len(customer_sales) + 5)
        )
        smoothed_mean = np.mean(
            get_log_amounts(customer_category_sales)
            + [np.mean(get_log_amounts(category_sales))] * 5
        )
        stddev = max(np.std(get_log_amounts(category_sales)), 0.1)
        return surprisal + sum(
            ((log_amount - smoothed_mean) / stddev) ** 2 / 2
            for log_amount in get_log_amounts([row])
        )

    scored_df = unusual.score_transactions(make_transactions_df(spark, *sales)).select(
        "transaction_id", "score"
    )
    assert_rows(scored_df, [(row[0], compute_score(row)) for row in sales])


def test_forecast_includes_category_without_recent_sales(spark):
    sales = [make_sale("t", 10.0, str(day)) for day in PUBLISHED_DAYS] + [
        make_sale("t", 9.0, category=2)
    ]
    curated_df = curate(
        make_transactions_df(spark, *sales),
        make_categories_df(spark, (1, "Teas"), (2, "Rugs")),
    )
    forecast_df = forecast.forecast_sales(curated_df, PUBLISHED_DAYS)
    assert forecast_df.where("category_id = 2 AND forecast_sales > 0").count() == 31


@pytest.mark.parametrize(
    "query", [queries.customer_segments, queries.predict_customer_lapse]
)
def test_fit_raises_when_not_converged(spark, small_dir, monkeypatch, query):
    monkeypatch.setattr(convergence, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        query(spark, small_dir)
