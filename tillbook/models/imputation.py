"""Impute missing or unknown transaction categories with naive Bayes.

The predicted category maximises (the customer's row count in it + a pseudo-count from the global
distribution) * (the share of its amounts in the transaction's price band). Among categories that
a customer never bought, the band's most frequent one always scores highest. Comparing it with the
customer's own categories therefore gives the exact argmax without scoring every category per row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.curation import flag_known_categories
from tillbook.operators.joins import choose_join_strategy, lookup_join
from tillbook.operators.typed_rows import parse_transactions
from tillbook.schemas import RECORD_FIELDS
from tillbook.workspace import materialize, materialize_with_metrics

# Pseudo-count for smoothing each customer's counts towards the global category distribution.
_PRIOR_ROWS = 10
# Price bands per factor of e; with three, each band is about 40% wider than the previous one.
_BANDS_PER_LOG_UNIT = 3
_NO_AMOUNT_BAND = -100


def _price_band() -> Column:
    band = F.floor(F.log(F.abs("cents") / 100) * _BANDS_PER_LOG_UNIT)
    return F.coalesce(band, F.lit(_NO_AMOUNT_BAND))


def _best_category(purchase_count: Column, training_rows: int) -> Column:
    """Aggregate to the highest `(score, category_id)`, given the customer's count per category."""
    prior_rows = _PRIOR_ROWS * F.col("category_rows") / training_rows
    score = (purchase_count + prior_rows) * F.col("band_rows") / F.col("category_rows")
    return F.max(F.struct(score.alias("score"), "category_id"))


def _predict(training: DataFrame, targets: DataFrame) -> DataFrame:
    bands = (
        training.groupBy("band", "category_id")
        .agg(F.count("*").alias("band_rows"))
        .withColumn(
            "category_rows", F.sum("band_rows").over(Window.partitionBy("category_id"))
        )
    )
    measured = materialize_with_metrics(
        bands,
        "bands",
        training_rows=F.sum("band_rows"),
        most_common=F.max_by("category_id", F.struct("category_rows", "category_id")),
    )
    training_rows = measured.figures["training_rows"]
    most_common = measured.figures["most_common"]
    if not training_rows:
        return targets.withColumn("predicted_category_id", F.lit(None).cast("bigint"))

    bands = measured.rows
    join = choose_join_strategy(measured)
    band_best = bands.groupBy("band").agg(
        _best_category(F.lit(0), training_rows).alias("general")
    )
    purchase_counts = training.groupBy("customer_id", "category_id").agg(
        F.count("*").alias("own_rows")
    )
    candidates = (
        targets.select("customer_id", "band")
        .distinct()
        .join(purchase_counts, "customer_id")
    )
    customer_best = (
        join(candidates, bands, ["band", "category_id"])
        .groupBy("customer_id", "band")
        .agg(_best_category(F.col("own_rows"), training_rows).alias("personal"))
    )
    scored = join(targets, band_best, ["band"], "left")
    customer_best = materialize_with_metrics(customer_best, "guesses")
    scored = lookup_join(scored, customer_best, ["customer_id", "band"], "left")
    prediction = F.greatest("personal", "general")["category_id"]
    return scored.withColumn(
        "predicted_category_id", F.coalesce(prediction, F.lit(most_common))
    )


def impute_categories(
    transactions: DataFrame, dimension: DataFrame, cutoff: date
) -> DataFrame:
    """Train on rows with known categories through `cutoff` and predict categories for the rest.

    Rows without a known category get the role `imputed`. Rows with a known category after the
    cutoff get the role `holdout` and are predicted so that accuracy can be measured.
    """
    df = parse_transactions(flag_known_categories(transactions, dimension)).withColumn(
        "band", _price_band()
    )
    is_known = F.col("is_known")
    day = F.col("transaction_date")
    role = F.when(is_known, "holdout").otherwise("imputed").alias("role")
    targets = df.filter(~is_known | (day > cutoff)).select(*RECORD_FIELDS, "band", role)
    predictions = _predict(
        df.filter(is_known & (day <= cutoff)), materialize(targets, "targets")
    )
    return predictions.select(*RECORD_FIELDS, "role", "predicted_category_id")
