"""Strict date parsing and inclusive date ranges, all independent of time zone."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _has_iso_date_format(text_col: str) -> Column:
    """Check that a string has the format yyyy-MM-dd, assuming Spark can cast it to a date.

    This runs for every transaction, and costs a fifth of what a regular expression would.
    """
    last_byte = F.col(text_col).cast("binary").substr(10, 1)
    return (
        (F.col(text_col) >= "0001")
        & (F.octet_length(text_col) == 10)
        & (F.instr(text_col, "-") == 5)
        & (F.locate("-", text_col, 6) == 8)
        & last_byte.between(b"0", b"9")
    )


def parse_day(text_col: str) -> Column:
    """Parse a string column strictly as a yyyy-MM-dd date, returning null for invalid values.

    A plain cast would also accept `2024-7-4`, `2024-07`, time suffixes and surrounding spaces.
    """
    return F.when(_has_iso_date_format(text_col), F.col(text_col).try_cast("date"))


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def day_block(date_col: str = "transaction_date") -> Column:
    """Return the index of a date's 64-day block; see `count_distinct_days_in_block`."""
    return F.shiftright(F.unix_date(date_col), 6)


def count_distinct_days_in_block(date_col: str = "transaction_date") -> Column:
    """Count the distinct dates in a group that falls within a single `day_block`.

    Dates are aggregated into a bitmap, so a group is shuffled as one row instead of one per day.
    """
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.unix_date(date_col), 64)
    )
    return F.coalesce(F.bit_count(F.bit_or(day_bit)), F.lit(0))


def landed_day() -> Column:
    """Return the date on which a row's source file landed."""
    return F.col("landed_at").cast("date")


def landed_before(cutoff_date: date) -> Column:
    """Check whether a row's source file landed before a date. Supports predicate pushdown."""
    return F.col("landed_at") < F.lit(cutoff_date).cast("timestamp_ntz")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The range of days starts on {self.first}, after its end {self.last}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def reaching_back(self, num_days: int) -> "DayRange":
        """Return a copy of the range that starts `num_days` earlier."""
        return DayRange(self.first - timedelta(num_days), self.last)

    def reaching_ahead(self, num_days: int) -> "DayRange":
        """Return a copy of the range that ends `num_days` later."""
        return DayRange(self.first, self.last + timedelta(num_days))

    def months(self) -> list["DayRange"]:
        """Split the range at month boundaries."""
        months = (list(days) for _, days in groupby(self, key=lambda day: day.month))
        return [DayRange(days[0], days[-1]) for days in months]

    def holds(self, date_col: str = "transaction_date") -> Column:
        """Check whether a date is in the range. On a partition column, this prunes partitions."""
        return F.col(date_col).between(self.first, self.last)

    def may_hold(self, text_col: str = "date") -> Column:
        """Build a prefilter on unparsed strings that matches a valid date exactly when in range.

        ISO date strings sort chronologically, so the scan can skip data using column statistics.
        """
        return F.col(text_col).between(self.first.isoformat(), self.last.isoformat())

    def each_day(self) -> Column:
        """Return a generator that explodes each row into one row per date in the range."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per `transaction_date` in the range."""
        return spark.range(1, numPartitions=1).select(
            self.each_day().alias("transaction_date")
        )


# Default date range of the published table.
PUBLISHED_DAYS = DayRange(date(2024, 1, 1), date(2024, 12, 31))
