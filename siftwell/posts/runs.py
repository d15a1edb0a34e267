"""Assign posts to collection runs, and build the per-run exports and run log.

All runs are processed together, so a backfill spanning months is a single job.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.times import (
    DAY,
    HOUR,
    floor_time,
    timestamp_literal,
    add_seconds,
    utc_day,
)
from siftwell.operators.aggregates import count_by
from siftwell.operators.ranking import top_k_per_group
from siftwell.posts.cleaning import POST_KEY
from siftwell.posts.collection import (
    to_export_records,
    newest_first,
    find_search_hits,
    join_full_posts,
)
from siftwell.sources.scratch import materialize


@dataclass(frozen=True)
class RunSchedule:
    """Daily run start hours in local time. Defaults to four runs a day in Jakarta time."""

    hours: tuple[int, ...] = (8, 12, 17, 22)
    utc_offset_hours: int = 7

    def run_at(self, timestamp: Column) -> Column:
        """Return the start time of the latest run at or before `timestamp`."""
        offsets = [(hour - self.utc_offset_hours) * HOUR for hour in self.hours]
        start_times = [
            add_seconds(floor_time(add_seconds(timestamp, -offset), DAY), offset)
            for offset in offsets
        ]
        return F.array_max(F.array(*start_times))


def assign_runs(
    posts: DataFrame,
    schedule: RunSchedule,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
) -> DataFrame:
    """Add `run_at` to fetched posts and filter to runs from `first_run` to `last_run` inclusive."""
    fetched_at = F.col("fetched_at")
    run_at = F.col("run_at")
    posts = posts.withColumn("run_at", schedule.run_at(fetched_at))
    # The `fetched_at` predicates are redundant, but only they can be pushed down to the scan.
    if first_run:
        posts = posts.filter(
            (run_at >= timestamp_literal(first_run))
            & (fetched_at >= timestamp_literal(first_run))
        )
    if last_run:
        fetch_cutoff = timestamp_literal(last_run + timedelta(days=1))
        posts = posts.filter(
            (run_at <= timestamp_literal(last_run)) & (fetched_at < fetch_cutoff)
        )
    return posts


def build_run_exports(posts: DataFrame, tags: Sequence[str], limit: int) -> DataFrame:
    """Build export records for each run's `limit` newest original posts that match `tags`."""
    top_hits = top_k_per_group(
        _find_hits_by_run(posts, tags), ["run_at"], newest_first(), limit
    )
    # Materialize the hits so Spark knows how small they are when it plans the join.
    return to_export_records(
        join_full_posts(posts, materialize(top_hits)), keep=["id", "run_at"]
    )


def compute_export_coverage(
    posts: DataFrame, tags: Sequence[str], limit: int
) -> DataFrame:
    """Count the posts `found` and `exported` by any run, grouped by creation date.

    The export limit silently drops posts on busy days, so counts derived from exports are too low.
    """
    hits = _find_hits_by_run(posts, tags).select("id", "run_at", "created_at")
    exported_hits = top_k_per_group(hits, ["run_at"], newest_first(), limit)
    return (
        hits.unionByName(exported_hits, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            utc_day(F.min("created_at")).alias("day"),
            F.count("position").alias("exports"),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("found"),
            F.count_if(F.col("exports") > 0).alias("exported"),
        )
        .withColumn("coverage", F.col("exported") / F.col("found"))
    )


def _find_hits_by_run(posts: DataFrame, tags: Sequence[str]) -> DataFrame:
    return find_search_hits(posts, tags, within=["run_at"])


def run_log(history: DataFrame) -> DataFrame:
    """Return each run's exported and new post counts, and the snapshot statistics after it."""
    first_seen = history.groupBy(*POST_KEY).agg(F.min("run_at").alias("run_at"))
    language_total = F.sum("added").over(
        Window.partitionBy("language").orderBy("run_at")
    )
    language_sort_key = F.struct(
        (-language_total).alias("lead"), F.col("language").isNull(), "language"
    )
    new_post_stats = (
        count_by(first_seen, ["run_at", "language"], "added")
        .withColumn("standing", language_sort_key)
        .groupBy("run_at")
        .agg(F.sum("added").alias("new_posts"), F.min("standing").alias("standing"))
    )
    run_stats = count_by(history, ["run_at"], "exported").join(
        new_post_stats, "run_at", "left"
    )

    # An unpartitioned window is safe with one row per run and a few runs per day. Totals never
    # decrease, so the running minimum of the sort key identifies the current top language.
    cumulative_window = Window.orderBy("run_at")
    top_language = F.min("standing").over(cumulative_window)
    return run_stats.fillna(0, "new_posts").select(
        "run_at",
        "exported",
        "new_posts",
        F.sum("new_posts").over(cumulative_window).alias("snapshot_posts"),
        top_language["language"].alias("top_language"),
        (-top_language["lead"]).alias("top_language_posts"),
    )
