"""Audience metrics per track: distinct sharers and follower reach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.numbers import parse_count
from siftwell.functions.text import empty_to_null
from siftwell.operators.joins import asof_join
from siftwell.operators.sketches import build_hll_sketch
from siftwell.sources.scratch import materialize
from siftwell.tracks.mentions import has_sharer


def estimate_sharers(shares: DataFrame) -> DataFrame:
    """Count messages and estimate distinct sharers, using an HLL sketch of a few KB per track."""
    sketch = build_hll_sketch(empty_to_null(F.col("username")))
    return shares.groupBy("id_song").agg(
        F.count("*").alias("messages"), F.hll_sketch_estimate(sketch).alias("sharers")
    )


def audience_reach(timed_shares: DataFrame, cleaned_posts: DataFrame) -> DataFrame:
    """Compute each track's `reach`: the sum of its sharers' follower counts at their first share.

    Follower counts come from the latest collection run that observed the sharer as of that time.
    Sharers with no observation by then are counted in `sharers` but not in `known_sharers`.
    """
    first_shares = materialize(
        timed_shares.filter(has_sharer())
        .groupBy("username", "id_song")
        .agg(F.min("shared_at").alias("shared_at"))
    )
    followers = parse_count(F.col("followers")).alias("followers")
    follower_snapshots = cleaned_posts.select("username", "run_at", followers).dropna()
    enriched_shares = asof_join(
        first_shares, follower_snapshots, ["username"], "shared_at", "run_at"
    )
    return enriched_shares.groupBy("id_song").agg(
        F.count("*").alias("sharers"),
        F.count("followers").alias("known_sharers"),
        F.coalesce(F.sum("followers"), F.lit(0)).alias("reach"),
    )
