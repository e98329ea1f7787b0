"""Exact monetary arithmetic.

Amounts are read and written as doubles, but floating-point sums depend on row order and therefore
on partitioning. Internally, individual amounts are represented as integer cents, which are as
cheap to process as doubles, and sums are represented as decimals.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude, a double has more than enough precision to distinguish every cent.
_FAST_PATH_AMOUNT_LIMIT = 1e12
_BILLION = 10**9
_CENT = Decimal("0.01")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_cents(amount_col: str) -> Column:
    """Round an amount half-up to integer cents; null if non-finite or beyond decimal(18,2).

    Spark rounds doubles through a slow string conversion. Nearly all amounts are already whole
    cents, so they take an arithmetic fast path that gives the same result.
    """
    amount = F.col(amount_col)
    cents = F.rint(amount * 100)
    use_fast_path = (cents / 100 == amount) & (F.abs(amount) < _FAST_PATH_AMOUNT_LIMIT)
    rounded = amount.try_cast("decimal(18,2)") * 100
    return F.when(use_fast_path, cents.cast("bigint")).otherwise(rounded.cast("bigint"))


def cents_to_decimal(cents: Column | str = "cents") -> Column:
    """Convert cents to a decimal(18,2) amount."""
    return (_to_column(cents) * _CENT).cast("decimal(18,2)")


def cents_to_double(cents: Column | str = "cents") -> Column:
    """Convert cents to an amount, represented as the nearest double."""
    return (_to_column(cents) * _CENT).cast("double")


def sum_money(cents: Column | str = "cents") -> Column:
    """Sum cents into an exact decimal(28,2) amount, returning null if all inputs are null.

    Billions of cents and the remainders are summed separately. This gives the range of a decimal
    sum at the cost of only two integer additions per row.
    """
    cents = _to_column(cents)
    billions = F.sum(F.call_function("div", cents, F.lit(_BILLION))).cast(
        "decimal(19,0)"
    )
    return ((billions * _BILLION + F.sum(cents % _BILLION)) * _CENT).cast(
        "decimal(28,2)"
    )


def sum_totals(total_col: str = "total_amount") -> Column:
    """Return the exact sum of totals stored as doubles, which may exceed any single amount."""
    return F.sum(F.col(total_col).try_cast("decimal(28,2)"))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in full double precision, returning null when the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
