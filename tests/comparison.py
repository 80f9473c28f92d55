"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import json
import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from oddsmill.schemas import EXPORT_TABLES

# JSON string columns, compared ignoring whitespace, escaping and key order.
JSON_COLUMNS = {"doc", "payload", "outcomes", "outcome_prices"}

SPARK_TYPES = {
    "VARCHAR": "string",
    "JSON": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in EXPORT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str | Path, exact_columns: bool = False
) -> None:
    """Assert that ``result`` matches the query's columns, types and rows.

    Row order is checked only if the query ends with ``ORDER BY``. Extra columns in ``result`` are
    allowed unless ``exact_columns`` is set.
    """
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        columns, expected = relation.columns, relation.fetchall()
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
    assert not exact_columns or sorted(result.columns) == sorted(columns)
    projected = result.select(*columns)
    assert projected.dtypes == list(zip(columns, types))
    actual = [_normalize_row(columns, row) for row in projected.collect()]
    expected = [_normalize_row(columns, row) for row in expected]
    if not is_ordered(sql):
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected)


def is_ordered(sql: str) -> bool:
    _, order_by, suffix = sql.rpartition("ORDER BY")
    return bool(order_by) and ")" not in suffix


def _normalize_row(columns: list[str], row: tuple) -> list:
    return [
        _normalize_json(value) if name in JSON_COLUMNS else value
        for name, value in zip(columns, row)
    ]


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(
            json.loads(text, parse_int=_parse_number, parse_float=_parse_number),
            sort_keys=True,
        )
    except (TypeError, ValueError):
        return text


def _parse_number(text: str) -> float:
    return float(text) + 0.0


def _sort_key(row: list) -> tuple[str, str]:
    """Build a sort key using floats only as tiebreakers, since their last digits vary by engine."""
    exact = [... if isinstance(value, float) else value for value in row]
    rounded = [f"{value:.6g}" for value in row if isinstance(value, float)]
    return repr([float(v) if isinstance(v, Decimal) else v for v in exact]), repr(
        rounded
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
