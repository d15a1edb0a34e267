"""Compare each document with its predecessor in id order, without an unpartitioned window."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.llm.frames import ROW_KEY, select_keyed_texts, get_shuffle_partitions

SLICES_PER_PARTITION = 16
# The list of slice boundaries is sent to every task.
MAX_SLICES = 200_000


def with_predecessor(
    documents: DataFrame,
    add_features: Callable[[DataFrame], DataFrame],
    lag_columns: Sequence[str],
) -> DataFrame:
    """Return each row's `doc_id`, `text`, the columns from `add_features`, and a `previous` struct
    with the `lag_columns` of the preceding row in id order. The first row wraps around to the last.

    Null ids sort first, ties are broken by text hash, and null text is treated as empty. Rows are
    range-partitioned into slices at random boundary rows, each also copied into the next slice.
    Text is shuffled once, before `add_features` runs, so the added columns are never shuffled.
    """
    row_key = F.struct(*ROW_KEY)
    texts_df = select_keyed_texts(documents)
    boundaries = _compute_slice_boundaries(texts_df)
    boundary_array = F.from_json(
        F.lit(json.dumps(boundaries)), "array<struct<doc_id:long,variant:int>>"
    )
    texts_df = texts_df.withColumn(
        "home", _count_below(boundary_array, len(boundaries), row_key)
    )

    def build_assignment(slice_id: Column, is_primary: bool) -> Column:
        return F.struct(slice_id.alias("slice"), F.lit(is_primary).alias("own"))

    primary_slice = F.col("home")
    overlap_assignment = F.when(
        F.get(boundary_array, primary_slice) == row_key,
        build_assignment((primary_slice + 1) % max(len(boundaries), 1), False),
    )
    assignments = F.array_compact(
        F.array(build_assignment(primary_slice, True), overlap_assignment)
    )
    sliced_df = texts_df.select(*ROW_KEY, "text", F.inline(assignments))
    features_df = add_features(
        sliced_df.repartition("slice").sortWithinPartitions("slice", "own", *ROW_KEY)
    )
    slice_window = Window.partitionBy("slice").orderBy("own", *ROW_KEY)
    previous = F.struct(
        *(F.lag(name).over(slice_window).alias(name) for name in lag_columns)
    )
    return (
        features_df.withColumn("previous", previous)
        .filter("own")
        .drop("variant", "slice", "own")
    )


def _compute_slice_boundaries(df: DataFrame) -> list[dict]:
    keys_df = df.select(ROW_KEY)
    sample_size = min(SLICES_PER_PARTITION * get_shuffle_partitions(df), MAX_SLICES)
    sampled_keys_df = (
        keys_df.distinct().orderBy(F.xxhash64(*ROW_KEY)).limit(sample_size)
    )
    max_key_df = keys_df.orderBy(*map(F.desc, ROW_KEY)).limit(1)
    boundaries = set(sampled_keys_df.union(max_key_df).collect())
    return [
        row.asDict()
        for row in sorted(boundaries, key=lambda row: (row.doc_id is not None, *row))
    ]


def _count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array, using binary search."""
    steps = F.array(*(F.lit(1 << bit) for bit in range(length.bit_length(), -1, -1)))

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
