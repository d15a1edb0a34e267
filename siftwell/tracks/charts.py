"""Track and artist rankings. Input mentions must already be deduplicated.

Mentions are aggregated per track before joining the catalog, so popular tracks do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.times import (
    MINUTE,
    floor_time,
    parse_utc,
    add_seconds,
    utc_month,
)
from siftwell.operators.aggregates import count_by, sum_by
from siftwell.operators.joins import count_matches, join_dimension
from siftwell.operators.ranking import argmax, top_k_per_group
from siftwell.operators.sequences import add_running_total
from siftwell.tracks.catalog import distinct_track_ids, track_artists
from siftwell.tracks.mentions import count_sharers

TREND_WINDOW = 60 * MINUTE
TREND_STEP = 15 * MINUTE


def track_popularity(catalog: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return every catalog row with its track's mention count as `total`."""
    return count_matches(
        catalog.select("id", "artists", "name"), mentions, "id", "id_song"
    )


def popularity_sort_order() -> list[Column]:
    """Return the sort expressions for the output of `track_popularity`."""
    return [F.desc("total"), *map(F.asc_nulls_last, ("id", "artists", "name"))]


def with_ranks(ranking: DataFrame) -> DataFrame:
    """Sort a full ranking and add a consecutive `position` and a `track_rank` shared by ties."""
    # The unpartitioned window is small: n distinct totals need at least n * (n - 1) / 2 mentions.
    preceding_rows = F.sum("rows").over(Window.orderBy(F.desc("total"))) - F.col("rows")
    ranks = count_by(ranking, ["total"], "rows").select(
        "total", (preceding_rows + 1).alias("track_rank")
    )
    with_tiebreaker = ranking.withColumn("copy", F.monotonically_increasing_id())
    numbered = add_running_total(
        with_tiebreaker, [*popularity_sort_order(), "copy"], "total"
    )
    ranked = join_dimension(numbered, ranks, ["total"], "inner")
    return ranked.select("position", "track_rank", *ranking.columns).orderBy("position")


def artist_popularity(raw_catalog: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each artist's track count, mention count and top track. Co-artists get full credit."""
    artist_track_counts = count_matches(
        track_artists(raw_catalog), mentions, "id", "id_song"
    )
    return artist_track_counts.groupBy("artist").agg(
        F.count("*").alias("tracks"),
        F.sum("total").alias("mentions"),
        argmax("id", F.when(F.col("total") > 0, F.col("total"))).alias("top_track"),
    )


def monthly_chart(
    catalog: DataFrame, timed_mentions: DataFrame, k: int = 100
) -> DataFrame:
    """Return each month's top `k` catalog tracks by mentions, with their prior-month position."""
    month = utc_month(F.col("shared_at")).alias("month")
    totals = (
        timed_mentions.groupBy(F.col("id_song").alias("id"), month)
        .agg(F.count("*").alias("mentions"), count_sharers())
        .join(distinct_track_ids(catalog), "id", "left_semi")
    )
    track_window = Window.partitionBy("id").orderBy("month")
    charted_last_month = F.lag("month").over(track_window) == F.add_months("month", -1)
    return top_k_per_group(totals, ["month"], [F.desc("mentions"), "id"], k).select(
        "month",
        "position",
        "id",
        "mentions",
        "sharers",
        F.when(charted_last_month, F.lag("position").over(track_window)).alias(
            "previous_position"
        ),
    )


def unlisted_tracks(catalog: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return mentioned tracks that are missing from the catalog and the rankings built on it."""
    shares = mentions.filter(F.col("id_song") != "").withColumn(
        "time", parse_utc(F.col("date"))
    )
    track_stats = shares.groupBy("id_song").agg(
        F.count("*").alias("mentions"),
        count_sharers(),
        F.min("time").alias("first_shared_at"),
        F.max("time").alias("last_shared_at"),
    )
    return track_stats.join(
        distinct_track_ids(catalog).toDF("id_song"), "id_song", "left_anti"
    )


def trending_tracks(
    timed_mentions: DataFrame, k: int = 3, min_mentions: int = 2
) -> DataFrame:
    """Return the top `k` tracks by mentions in each one-hour window, sliding every 15 minutes."""
    step = floor_time(F.col("shared_at"), TREND_STEP).alias("step")
    window_starts = (
        add_seconds(F.col("step"), -offset)
        for offset in range(0, TREND_WINDOW, TREND_STEP)
    )
    # Pre-aggregate by 15-minute step to avoid exploding every mention into four windows.
    exploded_counts = count_by(
        timed_mentions, [step, "id_song"], "mentions"
    ).withColumn("window_start", F.explode(F.array(*window_starts)))
    totals = sum_by(exploded_counts, ["window_start", "id_song"], "mentions")
    candidates = totals.filter(F.col("mentions") >= min_mentions)
    ranked = top_k_per_group(
        candidates, ["window_start"], [F.desc("mentions"), "id_song"], k
    )
    return ranked.select("window_start", "position", "id_song", "mentions")
