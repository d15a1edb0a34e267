"""Grouped counts, sums and means. Null keys form their own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siftwell.functions.text import tokenize


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Return the row count of each group as `output_col`."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def sum_by(df: DataFrame, keys: Sequence[Column | str], value_col: str) -> DataFrame:
    """Return the signed sum of each group as `value_col`, or null if all its values are null."""
    return df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))


def avg_by(df: DataFrame, keys: Sequence[Column | str], value_col: str) -> DataFrame:
    """Return the mean of each group's non-null values as `average_<value_col>`."""
    return df.groupBy(*keys).agg(F.avg(value_col).alias(f"average_{value_col}"))


def word_count(df: DataFrame, text: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Count the `occurrences` of each `word`, optionally grouped by `keys`."""
    words = df.select(*keys, F.explode(tokenize(text)).alias("word"))
    return count_by(words, [*keys, "word"], "occurrences")


def calendar_window(
    key: str, date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Build a per-key window from `start_offset` to `end_offset` days after the current row's date.

    Use it on one row per key and day, so the date range bounds partition size at any data volume.
    """
    return (
        Window.partitionBy(key)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )
