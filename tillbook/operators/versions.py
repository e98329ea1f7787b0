"""Deduplicate resent and corrected transactions, keeping the latest version of each id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The latest version sorts last. All fields are included so that ties break deterministically.
_VERSION_ORDER = (
    "landed_at",
    "source_file",
    "amount",
    "date",
    "category_id",
    "customer_id",
)
_FIELDS = ("amount", "date", "category_id", "customer_id", "source_file", "landed_at")


def to_versions(transactions: DataFrame) -> DataFrame:
    """Select the rows with a non-null transaction id, with `deliveries` set to 1."""
    rows_with_id = transactions.dropna(subset="transaction_id")
    return rows_with_id.select("transaction_id", *_FIELDS, F.lit(1).alias("deliveries"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the full latest record and total `deliveries` for each id. Results are mergeable."""
    latest = versions.groupBy("transaction_id").agg(
        F.max(F.struct(*_VERSION_ORDER)).alias("latest"),
        F.sum("deliveries").alias("deliveries"),
    )
    return latest.select(
        "transaction_id", *[f"latest.{field}" for field in _FIELDS], "deliveries"
    )


def filter_missing_id(transactions: DataFrame) -> DataFrame:
    """Return the rows with a null transaction id, which cannot be deduplicated."""
    return transactions.filter(F.col("transaction_id").isNull())


def apply_corrections(transactions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, plus all rows without an id."""
    latest = latest_versions(to_versions(transactions)).drop("deliveries")
    return latest.unionByName(filter_missing_id(transactions))
