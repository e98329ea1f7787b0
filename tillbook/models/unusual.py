"""Compute per-customer anomaly scores to select transactions for fraud review.

A customer's baseline is their category distribution and typical purchase amount per category.
Both are shrunk towards the global baseline when the customer has few rows. Both are leave-one-out
estimates, so that an outlier cannot mask itself by skewing the customer's baseline.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import prepend_hash_key
from tillbook.operators.joins import lookup_join
from tillbook.operators.typed_rows import parse_amounts
from tillbook.schemas import RECORD_FIELDS
from tillbook.workspace import materialize_with_metrics

# Pseudo-count for smoothing each customer's baseline towards the global baseline.
_PRIOR_ROWS = 5
# Minimum standard deviation of log amounts, to avoid infinite z-scores in fixed-price categories.
_MIN_SPREAD = 0.1

_BASELINE_KEYS = ["customer_id", "category_id"]


def score_transactions(transactions: DataFrame) -> DataFrame:
    """Return every transaction with an anomaly `score` (higher is more unusual) and its components.

    `expected_amount` is the customer's typical spend in the category, and `amount_z` is the
    z-score of the log amount relative to it; refunds use their absolute value.
    `category_surprise` is the negative log-probability that the customer picks the category.
    `score` is their joint negative log-likelihood: `amount_z**2 / 2 + category_surprise`. Rows
    without a customer share one anonymous profile.
    """
    log_amount_expr = F.log1p(F.abs("cents") / 100)
    df = parse_amounts(transactions).select(
        *RECORD_FIELDS, log_amount_expr.alias("size")
    )
    log_amount = F.col("size")
    baselines = df.groupBy(*_BASELINE_KEYS).agg(
        F.count("*").alias("rows"),
        F.count(log_amount).alias("sizes"),
        F.sum(log_amount).alias("size_sum"),
        F.sum(log_amount * log_amount).alias("size_squares"),
    )
    customer_rows = F.sum("rows").over(
        Window.partitionBy(prepend_hash_key("customer_id"))
    )
    baselines = baselines.withColumn("customer_rows", customer_rows)
    baselines = materialize_with_metrics(baselines, "habits", all_rows=F.sum("rows"))
    total_rows = baselines.figures["all_rows"] or 1

    mean_log_amount = F.try_divide(F.sum("size_sum"), F.sum("sizes"))
    variance = F.try_divide(F.sum("size_squares"), F.sum("sizes")) - mean_log_amount**2
    category_stats = baselines.rows.groupBy("category_id").agg(
        (F.sum("rows") / total_rows).alias("usual_share"),
        mean_log_amount.alias("usual_size"),
        F.sqrt(F.greatest(variance, F.lit(_MIN_SPREAD**2))).alias("spread"),
    )
    category_stats = materialize_with_metrics(category_stats, "norms")
    df = lookup_join(df, baselines, _BASELINE_KEYS, nulls_match=True)
    df = lookup_join(df, category_stats, ["category_id"], nulls_match=True)

    smoothed_sum = F.col("size_sum") - log_amount + _PRIOR_ROWS * F.col("usual_size")
    expected_log_amount = smoothed_sum / (F.col("sizes") - 1 + _PRIOR_ROWS)
    amount_z = (log_amount - expected_log_amount) / F.col("spread")
    smoothed_count = F.col("rows") - 1 + _PRIOR_ROWS * F.col("usual_share")
    surprisal = F.log((F.col("customer_rows") - 1 + _PRIOR_ROWS) / smoothed_count)
    return df.select(
        *RECORD_FIELDS,
        F.expm1(expected_log_amount).alias("expected_amount"),
        amount_z.alias("amount_z"),
        surprisal.alias("category_surprise"),
        (F.coalesce(amount_z**2 / 2, F.lit(0.0)) + surprisal).alias("score"),
    )
