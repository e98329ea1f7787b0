"""Build curated daily totals per category from transactions and the category dimension.

The join is an inner join on an unenforced key. Transactions without a matching category are
dropped, and duplicate ids in the dimension fan out: transactions count once per matching row.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.days import DayRange
from tillbook.functions.money import sum_money
from tillbook.operators.joins import lookup_join
from tillbook.operators.typed_rows import parse_transactions


def aggregate_daily_totals(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute exact totals per day and category id, in batch or streaming. Null keys are kept."""
    return (
        parse_transactions(transactions)
        .groupBy("transaction_date", "category_id")
        .agg(
            sum_money().alias("total_amount"),
            F.count("transaction_id").alias("transaction_count"),
            *extra_aggs,
        )
    )


def select_category_names(category_dim: DataFrame) -> DataFrame:
    """Select `category_id` and `category_name` for every dimension row, with `repeats` set to 1."""
    return category_dim.select(
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
        F.lit(1).alias("repeats"),
    )


def deduplicate_category_names(category_dim: DataFrame) -> DataFrame:
    """Deduplicate the output of `select_category_names`, counting occurrences in `repeats`."""
    grouped = select_category_names(category_dim).groupBy(
        "category_id", "category_name"
    )
    return grouped.agg(F.sum("repeats").alias("repeats"))


def get_known_category_ids(category_dim: DataFrame) -> DataFrame:
    """Return the dimension's distinct ids as `category_id`."""
    return category_dim.select(F.col("id").alias("category_id")).distinct()


def flag_known_categories(df: DataFrame, category_dim: DataFrame) -> DataFrame:
    """Flag categories found in the dimension as `is_known`. No rows are dropped or duplicated."""
    known_ids = get_known_category_ids(category_dim).withColumn("is_known", F.lit(True))
    return lookup_join(df, known_ids, ["category_id"], "left").fillna(
        {"is_known": False}
    )


def join_category_names(
    daily_totals: DataFrame, category_names: DataFrame
) -> DataFrame:
    """Join the outputs of `aggregate_daily_totals` and `select_category_names` into curated rows.

    Spark broadcasts the names if they are small enough. Otherwise the shuffle is still free of
    skew, because each category has at most one total per day.
    """
    repeats = F.col("repeats")
    return (
        daily_totals.join(category_names, "category_id")
        .groupBy(*schemas.CURATED_KEY)
        .agg(
            F.sum(F.col("total_amount") * repeats).cast("double").alias("total_amount"),
            F.sum(F.col("transaction_count") * repeats).alias("transaction_count"),
        )
    )


def curate(transactions: DataFrame, category_dim: DataFrame) -> DataFrame:
    """Return one row per day, category id and name. Missing or invalid dates are grouped as null.

    Transactions are aggregated before the join, so raw rows are never shuffled or joined.
    """
    return join_category_names(
        aggregate_daily_totals(transactions), select_category_names(category_dim)
    )


def curate_days(
    transactions: DataFrame, category_dim: DataFrame, *ranges: DayRange
) -> DataFrame:
    """Return curated rows for one or more date ranges, pushing the date filter down to the scan."""
    candidates = transactions.filter(reduce(or_, (days.may_hold() for days in ranges)))
    return curate(candidates, category_dim).filter(
        reduce(or_, (days.holds() for days in ranges))
    )


def enrich(transactions: DataFrame, category_dim: DataFrame) -> DataFrame:
    """Join each transaction to the name and description of every matching dimension row."""
    categories = category_dim.select(
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
        F.col("description").alias("category_description"),
    )
    columns = ["transaction_id", "amount", "date", "customer_id", "category_id"]
    enriched = lookup_join(transactions.select(*columns), categories, ["category_id"])
    return enriched.select(*columns, "category_name", "category_description")


def preview(curated: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first curated rows ordered by date, category id and name, null dates first."""
    return curated.orderBy(*schemas.CURATED_KEY).limit(num_rows)
