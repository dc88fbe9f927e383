"""Monetary sums and ratios that handle nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log1p, try_divide

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def money_total(amount: Column | str) -> Column:
    """Return the `total` of monetary amounts as an exact decimal."""
    return total(amount).cast(MONEY_TOTAL)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the `ratio`, or 0 if `denominator` is 0 or either input is null."""
    return zero_if_null(ratio(numerator, denominator))


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite. Null, NaN and infinities return false, never null."""
    return coalesce(F.abs(_to_double(number)) < float("inf"), lit(False))


def clamped_log1p(number: Column | str) -> Column:
    """Compute ln(1 + number), treating null and negative values as 0."""
    return log1p(greatest(_to_double(number), lit(0.0)))


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
