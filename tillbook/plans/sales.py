"""Sales reports built from curated data.

Reports group by category name, so ids that share a name are merged, while names that differ in
case, whitespace or Unicode form are not. Windows contain one row per name, day or month, so their
size is bounded by the dimension and the date range, regardless of transaction volume.
"""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.days import DayRange, month_of
from tillbook.functions.money import zero_if_null, safe_divide, sum_totals
from tillbook.schemas import CURATED_COLUMNS
from tillbook.sinks.curated_folder import PARTITION_PREFIX

_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def total_sales(alias: str = "total_sales") -> Column:
    """Return the exact sum of a group's totals, or null if they are all null."""
    return sum_totals().cast("double").alias(alias)


def total_transactions(alias: str = "total_transactions") -> Column:
    """Return the sum of a group's transaction counts."""
    return F.sum("transaction_count").alias(alias)


def sales_rank_order(sales_col: str = "total_sales") -> list[Column]:
    """Return the sort order for rankings: sales descending, nulls last, ties broken by name."""
    return [F.desc_nulls_last(sales_col), F.asc("category_name")]


def _month() -> Column:
    return month_of("transaction_date").alias("month")


def _exact_sales() -> Column:
    return zero_if_null(sum_totals()).alias("sales")


def _top_category_name() -> Column:
    return F.min_by("category_name", F.struct(F.col("sales") * -1, "category_name"))


def curated_rows(curated: DataFrame) -> DataFrame:
    """Return all rows unchanged, with the date as the first column."""
    return curated.select(*CURATED_COLUMNS)


def sales_by_category(curated: DataFrame) -> DataFrame:
    """Return total sales and transactions per category, sorted by sales descending."""
    totals = curated.groupBy("category_name").agg(total_sales(), total_transactions())
    return totals.orderBy(*sales_rank_order())


def top_categories(curated: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` categories by sales."""
    return (
        curated.groupBy("category_name")
        .agg(total_sales())
        .orderBy(*sales_rank_order())
        .limit(count)
    )


def daily_trend(curated: DataFrame, since: date | None = None) -> DataFrame:
    """Return daily sales and transactions in date order. Partitions before `since` are pruned."""
    if since:
        curated = curated.filter(F.col("transaction_date") >= since)
    return (
        curated.groupBy("transaction_date")
        .agg(total_sales("daily_total"), total_transactions("daily_transactions"))
        .orderBy("transaction_date")
    )


def monthly_sales(curated: DataFrame) -> DataFrame:
    """Return monthly sales per category, sorted by month and then by sales descending."""
    totals = curated.groupBy(_month(), "category_name").agg(
        total_sales("monthly_sales")
    )
    return totals.orderBy("month", *sales_rank_order("monthly_sales"))


def compute_category_averages(curated: DataFrame) -> DataFrame:
    """Compute each category's total sales and the mean of its daily average transaction amounts.

    The mean is not weighted by daily volume; see `build_scorecard` for the weighted average.
    """
    return curated.groupBy("category_name").agg(
        F.count("*").alias("curated_rows"),
        total_sales(),
        F.avg(safe_divide("total_amount", "transaction_count")).alias(
            "avg_transaction"
        ),
    )


def find_top_category_per_month(curated: DataFrame) -> DataFrame:
    """Return each month's best-selling category and its share of the month's sales."""
    category_totals = curated.groupBy(_month(), "category_name").agg(_exact_sales())
    return category_totals.groupBy("month").agg(
        _top_category_name().alias("category_name"),
        F.max("sales").cast("double").alias("monthly_sales"),
        safe_divide(F.max("sales"), F.sum("sales")).alias("share"),
    )


def build_daily_summary(curated: DataFrame) -> DataFrame:
    """Return daily totals, the change from the previous calendar day, and the top category."""
    report_date = F.col("transaction_date").alias("report_date")
    category_totals = curated.groupBy(report_date, "category_name").agg(
        _exact_sales(), total_transactions()
    )
    daily_totals = category_totals.groupBy("report_date").agg(
        F.sum("sales").alias("total"),
        F.sum("total_transactions").alias("daily_transactions"),
        _top_category_name().alias("top_category"),
        F.max("sales").cast("double").alias("top_category_sales"),
    )
    prev_day_window = Window.orderBy(F.unix_date("report_date")).rangeBetween(-1, -1)
    return daily_totals.select(
        "report_date",
        F.col("total").cast("double").alias("daily_total"),
        "daily_transactions",
        (F.col("total") - F.max("total").over(prev_day_window))
        .cast("double")
        .alias("change"),
        "top_category",
        "top_category_sales",
    )


def compute_dashboard_totals(curated: DataFrame) -> DataFrame:
    """Cube sales by month and category. `level` identifies the subtotals and the grand total."""
    level = F.get(
        F.lit(["month_category", "month", "category", "total"]), F.grouping_id()
    )
    measures = ["total_sales", "total_transactions", "selling_days"]
    return (
        curated.select("*", _month())
        .cube("month", "category_name")
        .agg(
            level.alias("level"),
            total_sales(),
            total_transactions(),
            F.count_distinct("transaction_date").alias("selling_days"),
        )
        .select("level", "month", "category_name", *measures)
    )


def build_scorecard(curated: DataFrame) -> DataFrame:
    """Rank categories by sales, with their share, cumulative share and mean transaction amount."""
    category_totals = curated.groupBy("category_name").agg(
        _exact_sales(), total_transactions()
    )
    rank_window = Window.orderBy(*sales_rank_order("sales"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grand_total = F.sum("sales").over(full_window)
    return category_totals.select(
        "category_name",
        F.col("sales").cast("double").alias("total_sales"),
        "total_transactions",
        safe_divide("sales", "total_transactions").alias("weighted_average"),
        F.row_number().over(rank_window).alias("sales_rank"),
        safe_divide("sales", grand_total).alias("share"),
        safe_divide(F.sum("sales").over(rank_window), grand_total).alias(
            "cumulative_share"
        ),
    )


def compute_monthly_growth(curated: DataFrame) -> DataFrame:
    """Compute each category's growth over the previous calendar month and its monthly rank."""
    dated = curated.filter(F.col("transaction_date").isNotNull())
    category_totals = dated.groupBy(_month(), "category_name").agg(_exact_sales())
    category_window = Window.partitionBy("category_name").orderBy("month")
    is_consecutive = F.lag("month").over(category_window) == F.add_months("month", -1)
    previous_sales = F.when(is_consecutive, F.lag("sales").over(category_window))
    return category_totals.select(
        "month",
        "category_name",
        F.col("sales").cast("double").alias("monthly_sales"),
        previous_sales.cast("double").alias("previous_sales"),
        safe_divide(F.col("sales") - previous_sales, F.abs(previous_sales)).alias(
            "growth"
        ),
        F.rank()
        .over(Window.partitionBy("month").orderBy(F.desc("sales")))
        .alias("sales_rank"),
    )


def compute_weekday_averages(curated: DataFrame, days: DayRange) -> DataFrame:
    """Pivot each category's average daily sales by weekday. Days without sales count as zero."""
    weekday_counts = Counter(day.weekday() for day in days)
    weekday_totals = (
        curated.filter(days.holds())
        .withColumn(
            "weekday", F.get(F.lit(list(_WEEKDAYS)), F.weekday("transaction_date"))
        )
        .groupBy("category_name")
        .pivot("weekday", list(_WEEKDAYS))
        .agg(sum_totals())
    )
    averages = [
        safe_divide(zero_if_null(name), F.lit(weekday_counts[index])).alias(name)
        for index, name in enumerate(_WEEKDAYS)
    ]
    return weekday_totals.select("category_name", *averages)


def build_partition_calendar(curated: DataFrame, days: DayRange) -> DataFrame:
    """List the expected daily partitions in a range, flagging those without data as `missing`."""
    partition_stats = (
        curated.filter(days.holds())
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("curated_rows"), total_transactions("daily_transactions")
        )
    )
    path = F.concat(F.lit(PARTITION_PREFIX), F.col("transaction_date").cast("string"))
    return (
        days.calendar(curated.sparkSession)
        .join(partition_stats, "transaction_date", "left")
        .select(
            "transaction_date",
            path.alias("partition_path"),
            "curated_rows",
            "daily_transactions",
            F.col("curated_rows").isNull().alias("missing"),
        )
        .fillna(0)
    )
