"""Exact k-nearest-neighbour search for low-dimensional points.

A point's neighbours along a Z-order curve give an upper bound on its search radius. Candidates are
then looked up in a grid whose cell size is about the search diameter, so dense regions use small
cells and sparse regions use large ones. Duplicate points are queried only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.operators.joins import join_dimension
from siftwell.operators.ranking import top_k_per_group
from siftwell.sources.scratch import materialize, materialize_measured

# Integer and fractional bits of the fixed-point coordinates used for Z-order encoding.
WHOLE_BITS, FRACTION_BITS = 20, 40
CURVE_STEPS_PER_NEIGHBOUR = 3


def standardize_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each `id` with a `point` of its finite features as z-scores, 0 for constant ones."""
    # Scale to [-1, 1] first so that squaring even the largest doubles cannot overflow.
    max_abs = df.agg(*(F.max(F.abs(name)) for name in features)).first()
    scaled = [
        F.col(name) / (scale or 1.0)
        for name, scale in zip(features, max_abs, strict=True)
    ]
    moments = df.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in scaled)
    ).first()
    coordinates = (
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(scaled, moments, strict=True)
    )
    return df.select("id", F.array(*coordinates).alias("point"))


def find_nearest_neighbours(points: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Return each distinct `id`'s `k` nearest neighbours as `position`, `other_id` and `distance`.

    A `point` is an array of up to five coordinates within +/-500,000, such as z-scores. Ties are
    broken by the smallest id. The input is read twice, so it should be materialized.
    """
    if not 1 <= dimensions <= 5:
        raise ValueError("a grid search suits one to five dimensions")
    # Keep k + 1 entries because self-matches are removed later.
    eligible = top_k_per_group(points, ["point"], ["id"], k + 1, "copy")
    with_radius, metrics = materialize_measured(
        _add_search_radius(eligible, dimensions, k), levels=F.collect_set("level")
    )
    pairs = _find_pairs_within_radius(with_radius, dimensions, metrics["levels"])
    neighbour_lists = (
        top_k_per_group(pairs, ["point"], ["distance", "other_id"], k + 1)
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "other_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["other_id"] != F.col("id")), 1, k
    )
    return (
        join_dimension(points, neighbour_lists, ["point"], "inner")
        .select("id", F.posexplode(neighbours).alias("index", "near"))
        .select(
            "id",
            (F.col("index") + 1).alias("position"),
            "near.other_id",
            "near.distance",
        )
    )


def _add_search_radius(points: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Add a `radius` that bounds the `k` nearest neighbours, and the matching grid `level`."""
    encoded = points.withColumn("place", _z_order(dimensions))
    partitioned = encoded.repartitionByRange("place").withColumn(
        "slice", F.spark_partition_id()
    )
    half_width = CURVE_STEPS_PER_NEIGHBOUR * k
    window = (
        Window.partitionBy("slice")
        .orderBy("place")
        .rowsBetween(-half_width, half_width)
    )
    distances = F.transform(
        "around", lambda other: _euclidean_distance(F.col("point"), other, dimensions)
    )
    upper_bound = F.coalesce(
        F.get(F.sort_array(distances), k), F.lit(dimensions * 2.0**WHOLE_BITS)
    )
    return (
        materialize(partitioned)
        .withColumn("around", F.collect_list("point").over(window))
        # The margin covers rounding error and keeps the radius positive for duplicate points.
        .select(
            *points.columns,
            (upper_bound * (1 + 1e-9) + 2.0**-FRACTION_BITS).alias("radius"),
        )
        .withColumn("level", F.ceil(F.log2(2 * F.col("radius"))).cast("int"))
    )


def _find_pairs_within_radius(
    points: DataFrame, dimensions: int, levels: list[int]
) -> DataFrame:
    """Pair each distinct `point` with every `other_id` within its radius, and their `distance`."""
    cell_cols = [f"cell_{axis}" for axis in range(dimensions)]

    def to_cell_index(coordinate: Column) -> Column:
        return F.floor(coordinate / F.pow(2.0, "level"))

    queries = points.filter(F.col("copy") == 1).select("point", "radius", "level")
    candidates = points.select(
        F.col("id").alias("other_id"),
        F.col("point").alias("other"),
        F.explode(F.lit(levels).cast("array<int>")).alias("level"),
    )
    for axis, name in enumerate(cell_cols):
        centre = F.col("point")[axis]
        radius = F.col("radius")
        cell_range = F.sequence(
            to_cell_index(centre - radius), to_cell_index(centre + radius)
        )
        queries = queries.withColumn(name, F.explode(cell_range))
        candidates = candidates.withColumn(name, to_cell_index(F.col("other")[axis]))
    return (
        queries.join(candidates, ["level", *cell_cols])
        .withColumn(
            "distance", _euclidean_distance(F.col("point"), F.col("other"), dimensions)
        )
        .filter(F.col("distance") <= F.col("radius"))
        .select("point", "other_id", "distance")
    )


def _z_order(dimensions: int) -> Column:
    """Interleave the bits of a `point` into an array of bigints, most significant first."""
    total_bits = WHOLE_BITS + FRACTION_BITS
    chunk_bits = total_bits // dimensions

    def spread_bits(axis: int, shift: int) -> Column:
        fixed_point = F.floor(F.col("point")[axis] * 2.0**FRACTION_BITS) + 2 ** (
            total_bits - 1
        )
        digits = F.bin(F.shiftright(fixed_point, shift).bitwiseAND(2**chunk_bits - 1))
        # Parsing binary digits in a larger base leaves zero bits for the other axes.
        return F.shiftleft(F.conv(digits, 2**dimensions, 10).cast("bigint"), axis)

    shifts = reversed(range(0, total_bits, chunk_bits))
    return F.array(
        *(
            sum(spread_bits(axis, shift) for axis in range(dimensions))
            for shift in shifts
        )
    )


def _euclidean_distance(left: Column, right: Column, dimensions: int) -> Column:
    deltas = [left[axis] - right[axis] for axis in range(dimensions)]
    return F.sqrt(sum(delta * delta for delta in deltas))
