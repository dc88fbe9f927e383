"""Helpers for the warehouse calendar and its yyyyMMdd date keys.

Fact tables only contain dates in the calendar range. This limits windows over daily aggregates to
7,670 rows and windows over monthly aggregates to 252, regardless of fact table size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, dayofmonth, lit, make_date, month, year

CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2030, 12, 31)


def days(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day from `start_date` to `end_date` inclusive, in the `data` column."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("data")
    )


def to_date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def year_from_key(key_col: str) -> Column:
    """Extract the year from a yyyyMMdd key."""
    return (col(key_col) / 10_000).cast("int")


def month_from_key(key_col: str) -> Column:
    """Extract the month (1 to 12) from a yyyyMMdd key."""
    return (col(key_col) / 100).cast("int") % 100


def date_from_key(key_col: str) -> Column:
    """Convert a yyyyMMdd key to a date, avoiding a join with the date dimension."""
    return make_date(
        year_from_key(key_col), month_from_key(key_col), col(key_col) % 100
    )


def month_index(date_col: Column | str) -> Column:
    """Return calendar months since year 0; subtract two indexes to get a difference in months."""
    return year(date_col) * 12 + month(date_col) - 1


def in_calendar(date_col: Column | str) -> Column:
    """Check whether a date is within the calendar range. Null input returns null."""
    date_col = col(date_col) if isinstance(date_col, str) else date_col
    return date_col.between(lit(CALENDAR_START), lit(CALENDAR_END))
