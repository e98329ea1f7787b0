"""Daily sales time series per category, with one row per day, including days without sales."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.days import DayRange
from tillbook.functions.money import zero_if_null, safe_divide, sum_totals

# Lookback period; `curated` must include this many days of history before the reporting range.
TRAILING_DAYS = 28


def _category_date_window() -> WindowSpec:
    return Window.partitionBy("category_id").orderBy("transaction_date")


def build_daily_series(
    curated: DataFrame, series_range: DayRange, active_in: DayRange
) -> DataFrame:
    """Return exact, zero-filled daily `sales` over `series_range` for categories seen in `active_in`.

    Each day with sales is exploded to fill the preceding gap, which avoids a calendar join.
    """
    daily_totals = (
        curated.filter(series_range.holds())
        .groupBy("category_id", "transaction_date")
        .agg(sum_totals().alias("sold"))
    )
    day = F.col("transaction_date")
    gap_start = F.date_add(F.lag(day).over(_category_date_window()), 1)
    is_last = F.lead(day).over(_category_date_window()).isNull()
    intervals = daily_totals.select(
        "category_id",
        "sold",
        day.alias("sold_on"),
        F.coalesce(gap_start, F.lit(series_range.first)).alias("first"),
        F.when(is_last, series_range.last).otherwise(day).alias("last"),
        F.max(active_in.holds())
        .over(Window.partitionBy("category_id"))
        .alias("is_active"),
    )
    sales = zero_if_null(F.when(day == F.col("sold_on"), F.col("sold")))
    return (
        intervals.filter("is_active")
        .withColumn("transaction_date", F.explode(F.sequence("first", "last")))
        .select("category_id", "transaction_date", sales.alias("sales"))
    )


def compute_moving_averages(curated: DataFrame, year: DayRange) -> DataFrame:
    """Return daily sales with trailing 7-day and 28-day averages and the year-to-date total."""
    window_7d, window_28d = (
        _category_date_window().rowsBetween(1 - days, 0) for days in (7, 28)
    )
    sales_in_year = F.when(year.holds(), F.col("sales"))
    series = build_daily_series(curated, year.reaching_back(27), active_in=year).select(
        "category_id",
        "transaction_date",
        F.col("sales").cast("double").alias("sales"),
        safe_divide(F.sum("sales").over(window_7d), F.lit(7)).alias("average_7d"),
        safe_divide(F.sum("sales").over(window_28d), F.lit(28)).alias("average_28d"),
        F.sum(sales_in_year)
        .over(_category_date_window())
        .cast("double")
        .alias("year_to_date"),
    )
    return series.filter(year.holds())


def detect_sales_anomalies(
    curated: DataFrame,
    days: DayRange,
    baseline_days: int = TRAILING_DAYS,
    threshold: float = 3.0,
) -> DataFrame:
    """Return days whose absolute sales z-score against the trailing baseline exceeds `threshold`."""
    series_range = days.reaching_back(baseline_days)
    baseline_window = _category_date_window().rowsBetween(-baseline_days, -1)
    stats = build_daily_series(curated, series_range, active_in=series_range).select(
        "category_id",
        "transaction_date",
        F.col("sales").cast("double").alias("sales"),
        safe_divide(F.sum("sales").over(baseline_window), F.lit(baseline_days)).alias(
            "baseline"
        ),
        F.stddev_samp(F.col("sales").cast("double"))
        .over(baseline_window)
        .alias("deviation"),
    )
    scored = stats.withColumn(
        "z_score", safe_divide(F.col("sales") - F.col("baseline"), "deviation")
    )
    return scored.filter(days.holds() & (F.abs("z_score") > threshold))


def fit_linear_trends(curated: DataFrame, days: DayRange) -> DataFrame:
    """Fit a least-squares line to each category's daily sales, with day 0 at `days.first`."""
    x = F.datediff("transaction_date", F.lit(days.first))
    y = F.col("sales").cast("double")
    return (
        build_daily_series(curated, days, active_in=days)
        .groupBy("category_id")
        .agg(
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.when(F.min("sales") < F.max("sales"), F.regr_r2(y, x)).alias("r_squared"),
        )
    )
