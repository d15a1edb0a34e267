"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
HLL_PRECISION = 13
MERGE_GROUPS = 256


def build_hll_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, HLL_PRECISION)


def find_heavy_hitters(df: DataFrame, item_col: str, min_share: float) -> DataFrame:
    """Find non-null items with a relative frequency of at least `min_share`, in one pass.

    Returns the item, its estimated `occurrences` and the exact `total`. There are no false
    negatives, no item below `min_share / 2` is returned, and the estimation error is less than
    `min_share / 4` of the total.
    """
    # The sketch's error is at most 2.7 / max_tracked of the total.
    max_tracked = F.lit(math.ceil(12 / min_share))
    # Merge in two stages so that no single task receives the sketches of all input tasks.
    partial_sketches = (
        df.dropna(subset=item_col)
        .withColumn("_merger", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("_merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(item_col), max_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # The merge function cannot handle empty input; grouping by a constant yields no row instead.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    max_results = F.lit(math.ceil(2 / min_share))
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    return merged.select(
        F.inline(estimates).alias(item_col, "occurrences"), "total"
    ).filter(F.col("occurrences") >= 0.75 * min_share * F.col("total"))
