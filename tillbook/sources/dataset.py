"""Reader for a directory containing the six input tables, each stored as `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.days import PUBLISHED_DAYS, DayRange
from tillbook.operators.curation import curate, curate_days


@dataclass(frozen=True)
class Dataset:
    """Lazy, typed access to the tables in one directory."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path_of(table))

    def path_of(self, table: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        return f"{self.folder}/{table}.parquet"

    @property
    def transactions(self) -> DataFrame:
        """Point-of-sale transactions, typed but not cleaned."""
        return self._read("raw_transactions", schemas.RAW_TRANSACTIONS)

    @property
    def lines(self) -> DataFrame:
        """The raw export feed, one row per line of a JSON Lines file."""
        return self._read("raw_lines", schemas.RAW_LINES)

    @property
    def dimension(self) -> DataFrame:
        """The category dimension. Its primary key is declared but not enforced."""
        return self._read("dim_category", schemas.DIMENSION)

    @property
    def category_loads(self) -> DataFrame:
        """Rows submitted to reload the category dimension by ID."""
        return self._read("category_loads", schemas.CATEGORY_LOADS)

    @property
    def statement_pages(self) -> DataFrame:
        """The category dimension as fetched from a warehouse, one row per result page."""
        return self._read("statement_pages", schemas.STATEMENT_PAGES)

    @property
    def warehouse_totals(self) -> DataFrame:
        """The warehouse totals table, as populated by previous bulk appends."""
        return self._read("warehouse_totals", schemas.CURATED)

    @property
    def curated(self) -> DataFrame:
        """Daily transaction totals per category, computed on demand."""
        return curate(self.transactions, self.dimension)

    def curated_in(self, date_range: DayRange) -> DataFrame:
        """Return the curated rows for a date range, reading only the transactions in that range."""
        return curate_days(self.transactions, self.dimension, date_range)

    @property
    def published(self) -> DataFrame:
        """The curated rows within the published table's declared date range."""
        return self.curated_in(PUBLISHED_DAYS)
