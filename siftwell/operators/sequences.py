"""Running totals, medians and gap detection over ordered data too large for a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.operators.aggregates import count_by
from siftwell.operators.joins import join_dimension
from siftwell.sources.scratch import materialize

BLOCK_BITS = 16


def add_running_total(
    df: DataFrame, order_by: Sequence[Column | str], measure: str
) -> DataFrame:
    """Add a 1-based `position`, and the `running_total` and `grand_total` of `measure`.

    `order_by` must have no ties. Rows are range-partitioned and the partitions are summed in
    parallel; only one subtotal per shuffle partition is collected and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.sum(measure).alias("subtotal")
    )
    running_window = Window.orderBy("_slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_slice",
        (F.sum("rows").over(running_window) - F.col("rows")).alias("_rows_before"),
        (F.sum("subtotal").over(running_window) - F.col("subtotal")).alias(
            "_total_before"
        ),
        F.sum("subtotal").over(full_window).alias("grand_total"),
    )
    partition_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(partition_window)).alias(
            "position"
        ),
        (F.col("_total_before") + F.sum(measure).over(partition_window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def compute_exact_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact `median` of `value_col` per key, ignoring null keys and values.

    Values are ranked globally across all keys, so a skewed group is spread over many tasks.
    """
    counts = count_by(df.dropna(subset=[key, value_col]), [key, value_col], "copies")
    last_rank = F.col("running_total")
    first_rank = last_rank - F.col("copies") + 1
    ranked = add_running_total(counts, [key, value_col], "copies")
    median_ranks = ranked.groupBy(key).agg(
        ((F.min(first_rank) + F.max(last_rank)) / 2).alias("middle")
    )
    return (
        join_dimension(ranked, median_ranks, [key], "inner")
        .filter((first_rank <= F.ceil("middle")) & (last_rank >= F.floor("middle")))
        .groupBy(key)
        .agg(F.avg(value_col).alias("median"))
    )


def find_sequence_gaps(df: DataFrame, key: str, seq_col: str, carry: str) -> DataFrame:
    """Return the gaps in each key's bigint sequence as `first_missing` and `last_missing`.

    Each gap includes the `carry` column of the row that follows it. Adjacent values are compared
    within blocks of 65,536 numbers, then the blocks are compared hierarchically, so no window
    partition sorts more than that many entries.
    """
    spans = df.select(
        key, F.col(seq_col).alias("low"), F.col(seq_col).alias("high"), carry
    )
    gaps = []
    for shift in range(0, 64, BLOCK_BITS):
        if shift:
            spans = spans.groupBy(key, F.shiftright("low", shift)).agg(
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                F.min_by(carry, "low").alias(carry),
            )
        parent_block = (
            [F.shiftright("low", shift + BLOCK_BITS)] if shift + BLOCK_BITS < 64 else []
        )
        prev_high = F.lag("high").over(
            Window.partitionBy(key, *parent_block).orderBy("low")
        )
        gaps.append(
            spans.select(key, (prev_high + 1).alias("first_missing"), "low", carry)
        )
    return (
        reduce(DataFrame.unionByName, gaps)
        .filter(F.col("first_missing") < F.col("low"))
        .select(key, "first_missing", (F.col("low") - 1).alias("last_missing"), carry)
    )
