"""Compare nearest neighbours with brute force on dispersed, clustered and duplicate points."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftwell.operators.spatial import find_nearest_neighbours
from siftwell.plans.tracks.queries import similar_sounding_tracks
from tests.archives import write_archive
from tests.support import query_rows, assert_same_rows, collect_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
VALID_TRACKS_SQL = """
    SELECT id, tempo, energy, ln(duration_ms) FROM track_catalog
    WHERE id <> '' AND isfinite(tempo) AND isfinite(energy) AND duration_ms > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY tempo, energy, duration_ms) = 1
"""


def brute_force_knn(ids, points, k):
    for point_id, point in zip(ids, points, strict=True):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1)).tolist()
        ranked = sorted(
            pair for pair in zip(distances, ids, strict=True) if pair[1] != point_id
        )
        for rank, (distance, neighbour_id) in enumerate(ranked[:k], 1):
            yield point_id, rank, neighbour_id, distance


@pytest.mark.parametrize("dimensions", [1, 3])
def test_neighbours_match_brute_force_across_densities(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    points = np.concatenate(
        [
            rng.normal(size=(300, dimensions)),
            rng.normal(0.5, 1e-9, (200, dimensions)),
            rng.integers(-1, 2, (200, dimensions)),
            rng.normal(0, 1e4, (3, dimensions)),
        ]
    )
    points_df = spark.createDataFrame(
        enumerate(points.tolist()), "id long, point array<double>"
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = collect_rows(find_nearest_neighbours(points_df, dimensions, 5))
    assert_same_rows(actual, brute_force_knn(range(len(points)), points, 5))


def test_duplicate_points_and_dense_clusters_avoid_all_pairs_join(spark):
    jitter = F.when(F.col("id") < 40_000, 0.0).otherwise(1e-7)
    point = F.array(*(1 + jitter * F.randn(seed) for seed in range(3)))
    df = find_nearest_neighbours(
        spark.range(80_000).select("id", point.alias("point")), 3, 5
    )
    assert df.agg(F.count("*"), F.count_if(F.col("distance") == 0)).first() == (
        400_000,
        200_000,
    )


def test_similar_sounding_tracks_match_brute_force(spark, sample):
    tracks = query_rows(sample, VALID_TRACKS_SQL)
    features = np.array([track[1:] for track in tracks])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    expected = brute_force_knn([track[0] for track in tracks], points, 5)
    assert_same_rows(similar_sounding_tracks(spark, sample), expected)


def test_ignores_invalid_rows_and_constant_features(spark, tmp_path):
    valid = [("A", -1e308, 0.1, 5), ("A", 7.0, 0.0, 1), ("a", 1e308, 0.1, 5)]
    invalid = [
        ("", 1.0, 0.1, 5),
        (None, 1.0, 0.1, 5),
        ("B", 1.0, 0.1, 0),
        ("C", 1.0, None, 5),
    ]
    invalid += [("D", math.nan, 0.1, 5), ("A", -math.inf, 0.1, 5)]
    columns = ("id", "tempo", "energy", "duration_ms")
    catalog = [dict(zip(columns, row, strict=True)) for row in valid + invalid]
    result_df = similar_sounding_tracks(
        spark, write_archive(tmp_path, track_catalog=catalog)
    )
    assert_same_rows(result_df, [("A", 1, "a", 2.0), ("a", 1, "A", 2.0)])
