"""Deterministic deduplication, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.operators.ranking import first_row_per_group


def dedupe(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep one complete row per key, treating null keys as equal.

    Keeps the first row by `order_by`. Ties are broken by the non-key columns, ascending with nulls
    last.
    """
    tiebreakers = [F.asc_nulls_last(name) for name in df.columns if name not in keys]
    return (
        first_row_per_group(df, keys, [*order_by, *tiebreakers])
        if tiebreakers
        else df.distinct()
    )


def merge_history(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union `history` with `batch` and deduplicate by `keys`. The merge is idempotent."""
    return dedupe(history.unionByName(batch), keys)
