"""Helpers for comparing Spark results with DuckDB SQL or plain Python reference results."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from starmart.sources.tables import PEDIDO_PREVISAO, WAREHOUSE_SOURCES

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    # With many threads, DuckDB 2.0 can fail an internal assertion on joins of dictionary columns.
    connection.execute("SET threads = 1")
    for table in (*WAREHOUSE_SOURCES, PEDIDO_PREVISAO):
        path = Path(source_dir, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def sql_rows(source_dir: str, sql: str) -> list[tuple]:
    with connect(source_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    with connect(source_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def roc_auc(predictions) -> float:
    """Compute ROC AUC from (score, label) pairs by comparing every positive-negative pair."""
    scores, labels = np.array(list(predictions), dtype=float).T
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return str(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
