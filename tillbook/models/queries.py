"""Named queries that run the models on a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.days import PUBLISHED_DAYS
from tillbook.models import forecast, imputation, lapse, tastes, unusual
from tillbook.sources.dataset import Dataset

# Training cutoff for customer models; leaves the following three months of data for evaluation.
CUTOFF = date(2024, 10, 31)


def forecast_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily sales for the month after the published date range."""
    date_range = PUBLISHED_DAYS.reaching_ahead(forecast.HORIZON_DAYS)
    return forecast.forecast_sales(
        Dataset(spark, data_dir).curated_in(date_range), PUBLISHED_DAYS
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments by the mix of categories that they buy."""
    return tastes.segment_customers(Dataset(spark, data_dir).transactions)


def predict_customer_lapse(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which customers will make no purchases in the 90 days after the cutoff."""
    return lapse.predict_lapse(Dataset(spark, data_dir).transactions, cutoff)


def recommend_new_categories(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five previously unpurchased categories to each customer."""
    dataset = Dataset(spark, data_dir)
    return tastes.recommend_categories(dataset.transactions, dataset.dimension, cutoff)


def impute_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unknown transaction categories, with a holdout set for evaluation."""
    dataset = Dataset(spark, data_dir)
    return imputation.impute_categories(
        dataset.transactions, dataset.dimension, PUBLISHED_DAYS.last
    )


def score_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every transaction relative to its customer's baseline."""
    return unusual.score_transactions(Dataset(spark, data_dir).transactions)
