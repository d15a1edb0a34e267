"""Helpers for inspecting and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
from pyspark.sql import DataFrame, SparkSession

from siftwell.plans.expected import prepend_shared_ctes
from siftwell.sources.archive import FEED_SCHEMAS


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting arrays and structs to tuples and timestamps to UTC."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def run_sql(archive: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over an archive and return its column names and rows."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            connection.execute(f"CREATE VIEW {feed} AS FROM '{archive}/{feed}.parquet'")
        result = connection.sql(sql)
        return list(result.columns), [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def query_rows(archive: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs prepended and return its rows."""
    return run_sql(archive, prepend_shared_ctes(sql))[1]


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or repr(
            actual
        ) == repr(expected)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(expected)
    extra_rows = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing_rows = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus: {extra_rows[:5]}\nlacking: {missing_rows[:5]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _close(*pair) for pair in pairs
        ), f"found:  {actual_row}\nwanted: {expected_row}"


def assert_matches_sql(actual_df: DataFrame, archive: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names and rows as a DuckDB query result."""
    columns, expected = run_sql(archive, sql)
    assert sorted(actual_df.columns) == sorted(columns)
    assert_same_rows(actual_df.select(columns), expected)


def local_path(uri: str) -> Path:
    """Convert a `file:` URI to a local path."""
    return Path(urlparse(uri).path)


def data_files(directory: str) -> set[Path]:
    """Recursively find the part files that Spark wrote under a directory."""
    return set(local_path(directory).rglob("part-*"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle. The DataFrame must not have been executed yet."""

    def iter_shuffle_columns(node) -> Iterator[set[str]]:
        output, children = node.output(), node.children()
        if node.nodeName() == "Exchange":
            yield {output.apply(i).name() for i in range(output.size())}
        for i in range(children.size()):
            yield from iter_shuffle_columns(children.apply(i))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        iter_shuffle_columns(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )
