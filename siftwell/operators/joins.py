"""Joins that tolerate skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.times import utc_day
from siftwell.operators.aggregates import count_by


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a dimension with one row per key.

    There is no broadcast hint: Spark broadcasts the dimension if its runtime size is small, and
    otherwise splits skewed partitions. Skew handling only applies when the join has its own
    shuffles, not when it reuses one from an aggregation on the same key. Adding the key's hash to
    the join keys prevents that reuse.
    """
    facts, dimension = (
        df.withColumn("_key_hash", F.hash(*keys)) for df in (facts, dimension)
    )
    return facts.join(dimension, ["_key_hash", *keys], how).drop("_key_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality. Supports inner, left, semi and anti."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_new_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose keys are not in `existing`, which may be far larger.

    A direct anti join would shuffle all of `existing`. It is first semi-joined to the keys of `df`,
    which needs only a scan when those keys are small enough to broadcast.
    """
    matched_keys = join_null_safe(
        existing.select(*keys), df.select(*keys), keys, "left_semi"
    )
    return join_null_safe(df, matched_keys, keys, "left_anti")


def count_matches(
    dimension: DataFrame,
    facts: DataFrame,
    dimension_key: str,
    fact_key: str,
    count_col: str = "total",
) -> DataFrame:
    """Add the count of matching facts to every dimension row, including duplicate keys."""
    counts = count_by(facts, [F.col(fact_key).alias(dimension_key)], count_col)
    return join_dimension(dimension, counts, [dimension_key]).fillna(0, count_col)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Ties are broken by the remaining right columns in order, descending with nulls last.
    The added columns are null if there is no match, or if the key or timestamp is null.

    To avoid a range join, both sides are reduced to one row per key and timestamp. Matches are
    forward-filled within each key and day, and one row per day carries them over to later days.
    """
    value_cols = [name for name in right.columns if name not in (*keys, right_time)]
    candidates = right.select(
        *keys,
        F.col(right_time).alias(left_time),
        F.struct(right_time, *value_cols).alias("_match"),
    )
    lookups = left.select(*keys, left_time, F.lit(True).alias("_asked"))
    agg_exprs = (F.bool_or("_asked").alias("_asked"), F.max("_match").alias("_match"))
    timeline = (
        candidates.unionByName(lookups, allowMissingColumns=True)
        .dropna(subset=[*keys, left_time])
        .groupBy(*keys, left_time)
        .agg(*agg_exprs)
        .withColumn("_day", utc_day(F.col(left_time)))
    )

    prior_days_window = Window.partitionBy(*keys).orderBy("_day")
    prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = (
        timeline.groupBy(*keys, "_day")
        .agg(*agg_exprs)
        .withColumn("_match", F.max("_match").over(prior_days_window))
        .filter("_asked")
        .drop("_asked")
    )

    # Carryover rows have a null timestamp, so they sort first within their day.
    intraday_window = Window.partitionBy(*keys, "_day").orderBy(
        F.asc_nulls_first(left_time)
    )
    matches = (
        timeline.unionByName(carryover, allowMissingColumns=True)
        .withColumn("_match", F.max("_match").over(intraday_window))
        .filter("_asked")
        .select(*keys, left_time, "_match")
    )
    return join_dimension(left, matches, [*keys, left_time]).select(
        *left.columns, "_match.*"
    )
