"""Track similarity by audio features. Needs no share data, so it covers the whole catalog."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.operators.spatial import find_nearest_neighbours, standardize_features
from siftwell.sources.scratch import materialize

AUDIO_FEATURES = ("tempo", "energy", "log_duration")


def similar_sounding_tracks(catalog: DataFrame, k: int = 5) -> DataFrame:
    """Find each track's `k` nearest neighbours by standardized tempo, energy and log duration.

    Rows are dropped unless they have an id, finite tempo and energy, and a positive duration.
    Duplicate ids are resolved by keeping the first row ordered by tempo, energy and duration.
    """
    is_finite = (F.abs("tempo") < math.inf) & (F.abs("energy") < math.inf)
    tracks = materialize(
        catalog.filter((F.col("id") != "") & is_finite & (F.col("duration_ms") > 0))
        .groupBy("id")
        .agg(F.min(F.struct("tempo", "energy", "duration_ms")).alias("row"))
        .select(
            "id",
            "row.tempo",
            "row.energy",
            F.log("row.duration_ms").alias("log_duration"),
        )
    )
    return find_nearest_neighbours(
        standardize_features(tracks, AUDIO_FEATURES), len(AUDIO_FEATURES), k
    )
