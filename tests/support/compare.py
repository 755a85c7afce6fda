"""Helpers for comparing query results as multisets of rows (order is ignored, duplicates count)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from zonepress.model.capture import INPUT_TABLES


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, bytearray):
        return bytes(value)
    if isinstance(value, datetime):
        return value.timestamp()
    return round(value, 6) if isinstance(value, float) else value


def assert_rows(actual_df: DataFrame, expected: Iterable) -> None:
    actual_counts = Counter(map(_normalize_value, actual_df.collect()))
    expected_counts = Counter(map(_normalize_value, expected))
    missing = list((expected_counts - actual_counts).elements())
    unexpected = list((actual_counts - expected_counts).elements())
    assert (missing[:5], unexpected[:5]) == (
        [],
        [],
    ), f"{len(missing)} rows missing, {len(unexpected)} unexpected"


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    columns, rows = run_sql(folder, sql)
    assert actual_df.columns == columns
    assert_rows(actual_df, rows)


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows read by its file scans. Only valid for plans without a shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
