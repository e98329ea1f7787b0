"""Forecast daily sales per category.

Daily sales are modelled as store traffic * category share of traffic * typical transaction amount.
All three are estimated from the full history. Traffic is estimated per weekday, and the share is
weighted towards recent days so that it tracks seasonality but not holiday spikes. Traffic and
amount use medians, which are robust to amounts reported 100x too large. Categories with
intermittent sales are scaled by their share of active days, as their typical day is below the mean.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.days import DayRange
from tillbook.functions.money import safe_divide, sum_totals
from tillbook.plans.trends import build_daily_series
from tillbook.workspace import materialize

HORIZON_DAYS = 31


def forecast_sales(
    curated: DataFrame,
    history: DayRange,
    horizon_days: int = HORIZON_DAYS,
    half_life_days: float = 28,
) -> DataFrame:
    """Forecast daily sales after `history` for every category with rows in that range.

    Each day's weight in the category share decays exponentially with `half_life_days`. Rows also
    include `actual_sales` and `baseline_sales` (the historical daily mean), so the forecast can
    be evaluated once actuals are available.
    """
    date_range = history.reaching_ahead(horizon_days)
    curated = materialize(curated.filter(date_range.holds()), "curated")
    category_daily = (
        curated.filter(history.holds())
        .groupBy("transaction_date", "category_id")
        .agg(sum_totals().alias("sales"), F.sum("transaction_count").alias("traffic"))
    )
    store_daily = category_daily.groupBy("transaction_date").agg(
        F.sum("traffic").alias("traffic")
    )
    weekday = F.weekday("transaction_date").alias("weekday")
    median_traffic = store_daily.groupBy(weekday).agg(
        F.median("traffic").alias("usual_traffic")
    )

    weight = F.pow(
        0.5, F.datediff(F.lit(history.last), "transaction_date") / half_life_days
    )
    # Dividing by the store-wide value gives a category's traffic share times its active-day share.
    weighted_activity = F.sum(weight * F.col("traffic")) * F.sum(weight)
    rates = (
        category_daily.groupBy("category_id")
        .agg(
            (weighted_activity * F.median(safe_divide("sales", "traffic"))).alias(
                "rate"
            )
        )
        .withColumn(
            "rate", safe_divide("rate", store_daily.agg(weighted_activity).scalar())
        )
    )

    category_window = Window.partitionBy("category_id")
    past_sales = F.sum(F.when(history.holds(), F.col("sales"))).over(category_window)
    return (
        build_daily_series(curated, date_range, active_in=history)
        .select("*", weekday, past_sales.alias("past_sales"))
        .filter(~history.holds())
        .join(rates, "category_id")
        .join(median_traffic, "weekday", "left")
        .select(
            "category_id",
            "transaction_date",
            F.col("sales").cast("double").alias("actual_sales"),
            safe_divide("past_sales", F.lit(len(history))).alias("baseline_sales"),
            F.greatest(F.col("rate") * F.col("usual_traffic"), F.lit(0.0)).alias(
                "forecast_sales"
            ),
        )
    )
