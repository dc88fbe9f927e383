"""Declared schemas, written as ordered mappings from column name to Spark SQL type."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

Columns = Mapping[str, str]

# Within each chain, a type can be widened losslessly to any later type.
_WIDENINGS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
)

# Maximum decimal digits per integer type. Only numbers with fewer digits are guaranteed to fit.
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def ddl(columns: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the declared columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items())
    )


def can_widen_to(actual: str, declared: str) -> bool:
    """Return whether the `actual` type can be cast losslessly to the `declared` type."""
    for chain in _WIDENINGS:
        if actual in chain and declared in chain:
            return chain.index(actual) <= chain.index(declared)
    digits = _integer_and_fraction_digits(actual)
    max_digits = _integer_and_fraction_digits(declared)
    if digits and max_digits:
        return (
            digits[0] <= max_digits[0] - (declared in _INTEGER_DIGITS)
            and digits[1] <= max_digits[1]
        )
    return declared == re.sub(r"^(var)?char\(\d+\)$", "string", actual)


def literal_array(columns: Columns, rows: Iterable[Sequence]) -> Column:
    """Build a literal array of structs from a small number of rows."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    return from_json(
        lit(rows_json), f"array<struct<{ddl(columns)}>>", {"mode": "FAILFAST"}
    )


def literal_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(inline(literal_array(columns, rows)))


def empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return literal_df(spark, columns, []).limit(0)


def _integer_and_fraction_digits(dtype: str) -> tuple[int, int] | None:
    """Return the integer and fractional digit counts of an exact numeric type, otherwise None."""
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype):
        return int(decimal_match[1]) - int(decimal_match[2]), int(decimal_match[2])
    return (_INTEGER_DIGITS[dtype], 0) if dtype in _INTEGER_DIGITS else None
