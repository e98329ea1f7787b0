"""Predict customer lapse (churn), defined as making no purchases within the horizon.

The model is trained on a snapshot taken one horizon before the cutoff, so its labels are fully
observed by the cutoff. No data after the cutoff leaks into training or features.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.models import convergence
from tillbook.plans.customers import get_shopping_days
from tillbook.workspace import materialize_with_metrics

_LOOKBACK_DAYS = (30, 90, 180)
# Days added to a customer's active span so that a single visit does not imply a daily visit rate.
_SPAN_PADDING = 30


def _build_customer_histories(
    transactions: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Compute visit statistics and the `lapsed` label per cutoff for each customer seen by then."""
    age = F.datediff("cutoff", "transaction_date")
    past_age = F.when(age >= 0, age)
    return (
        get_shopping_days(transactions)
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("cutoff", "customer_id")
        .agg(
            F.min(past_age).alias("recency_days"),
            F.max(past_age).alias("tenure_days"),
            F.count(past_age).alias("visits"),
            *[
                F.count_if(past_age < days).alias(f"visits_{days}d")
                for days in _LOOKBACK_DAYS
            ],
            (F.count_if(age.between(-horizon_days, -1)) == 0).alias("lapsed"),
        )
        .filter(F.col("visits") > 0)
    )


def _feature_columns() -> list[Column]:
    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    missed_visits = recency * F.col("visits") / (tenure - recency + _SPAN_PADDING)
    raw_features = [
        recency,
        missed_visits,
        *[F.col(f"visits_{days}d") for days in _LOOKBACK_DAYS],
    ]
    return [F.log1p(feature) for feature in raw_features]


def _fit_probability_expr(training: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over history columns.

    This avoids sending the model to executors: it references the session, which cannot be
    serialized once it has been used with an `Observation`.
    """
    features = _feature_columns()
    labelled = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("lapsed").cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=convergence.MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(labelled)
    convergence.require_converged("lapse model", model.summary.totalIterations)
    terms = (
        feature * weight
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_lapse(
    transactions: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's `lapse_probability` at the cutoff and the actual `lapsed` label.

    If the training data lacks either class, every customer gets the smoothed historical rate.
    """
    training_cutoff = cutoff - timedelta(horizon_days)
    is_training = F.col("cutoff") == training_cutoff
    histories = materialize_with_metrics(
        _build_customer_histories(
            transactions, [training_cutoff, cutoff], horizon_days
        ),
        "histories",
        known=F.count_if(is_training),
        lapsed=F.count_if(is_training & F.col("lapsed")),
    )
    training_count = histories.figures["known"]
    lapsed_count = histories.figures["lapsed"]
    probability = F.lit((lapsed_count + 1) / (training_count + 2))
    if 0 < lapsed_count < training_count:
        probability = _fit_probability_expr(histories.rows.filter(is_training))
    return histories.rows.filter(~is_training).select(
        "customer_id", "recency_days", "lapsed", probability.alias("lapse_probability")
    )
