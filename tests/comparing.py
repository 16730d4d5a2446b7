"""Test helpers for comparing Spark results with each other and with DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.inputs import SCHEMAS


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts with UTC timestamps, in deterministic order."""
    return _normalize_rows(df.toArrow().to_pylist())


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values in deterministic order."""
    return [row[column] for row in records(df.select(column))]


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from ``key_col`` to ``value_col``, asserting that the keys are unique."""
    rows = records(df)
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row[value_col] for row in rows}


def run_duckdb_query(sql: str, data_dir: Path | str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'"
                )
        return _normalize_rows(connection.sql(sql).to_arrow_table().to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows are equal, within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query on the same tables."""
    assert_same_rows(records(df), run_duckdb_query(sql, data_dir))


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        children = node.children()
        row_count = sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return count_records_written(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_rows(rows: list[dict]) -> list[dict]:
    def to_utc(value):
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    def sort_key(row: dict):
        non_float_keys = [
            (value is not None, repr(value))
            for value in row.values()
            if type(value) is not float
        ]
        return non_float_keys, [value for value in row.values() if type(value) is float]

    return sorted(
        ({name: to_utc(value) for name, value in row.items()} for row in rows),
        key=sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
