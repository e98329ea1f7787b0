"""Parse raw transactions into the typed views used by downstream analyses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.days import parse_day
from tillbook.functions.expressions import with_pushdown_barrier
from tillbook.functions.money import to_cents

# The customer id that point-of-sale terminals record for all anonymous shoppers.
GUEST_ACCOUNT = "CU000000000"


def parse_amounts(transactions: DataFrame, *required_cols: str) -> DataFrame:
    """Add the exact amount in `cents` to raw transactions.

    Drops rows with a null in any of `required_cols`, which may be raw or derived columns.
    """
    df = transactions.withColumn("cents", to_cents("amount"))
    for column in required_cols:
        df = df.filter(F.col(column).isNotNull())
    return df


def parse_transactions(transactions: DataFrame, *required_cols: str) -> DataFrame:
    """Add the parsed `transaction_date`, then apply `parse_amounts`."""
    df = transactions.withColumn(
        "transaction_date", with_pushdown_barrier(parse_day("date"))
    )
    return parse_amounts(df, *required_cols)


def parse_transactions_until(
    transactions: DataFrame, end_date: date, *required_cols: str
) -> DataFrame:
    """Parse transactions through `end_date`. ISO dates sort as strings, which allows pushdown."""
    candidates = transactions.filter(F.col("date") <= end_date.isoformat())
    return parse_transactions(candidates, "transaction_date", *required_cols)
