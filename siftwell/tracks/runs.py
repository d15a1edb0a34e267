"""Schedule and run log for the monthly ranking job.

A run covers the messages that arrived before it started. Each mention is tagged with the first run
that covers it, so a backfill of any number of runs reads the mentions once.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.functions.times import DAY, timestamp_literal, add_seconds, utc_day
from siftwell.operators.aggregates import count_by
from siftwell.tracks.catalog import distinct_track_ids


@dataclass(frozen=True)
class MonthlySchedule:
    """Schedule runs on the first `days` UTC days of each month, from `start` and at its time of day.

    The default run time is 08:00 in Jakarta.
    """

    start: datetime = datetime(2020, 10, 1, 1, tzinfo=UTC)
    days: int = 3

    def run_after(self, timestamp: Column) -> Column:
        """Return the next run time strictly after `timestamp`, or the first run if it is null."""
        time_of_day = int(self.start.timestamp()) % DAY
        clamped_time = F.greatest(
            timestamp, add_seconds(timestamp_literal(self.start), -1)
        )
        day = F.date_add(utc_day(add_seconds(clamped_time, -time_of_day)), 1)
        run_day = F.when(self._is_run_day(day), day).otherwise(
            F.date_add(F.last_day(day), 1)
        )
        return F.timestamp_seconds(
            F.unix_date(run_day).cast("bigint") * DAY + time_of_day
        )

    def runs_until(self, spark: SparkSession, end_epoch: int) -> DataFrame:
        """Return the `run_at` of every run starting at or before `end_epoch`, in epoch seconds."""
        epoch_seconds = spark.range(
            int(self.start.timestamp()), end_epoch + 1, DAY, numPartitions=1
        )
        daily_runs = epoch_seconds.select(F.timestamp_seconds("id").alias("run_at"))
        return daily_runs.filter(self._is_run_day(utc_day(F.col("run_at"))))

    def _is_run_day(self, day: Column) -> Column:
        return F.dayofmonth(day) <= self.days


def run_log(runs: DataFrame, catalog: DataFrame, mentions: DataFrame) -> DataFrame:
    """Summarize each run: cumulative and new `mentions`, catalog `tracks` mentioned, and top track.

    `runs` must include every run from the first, and each mention's `run_at` must be its first run.
    """
    running_totals = (
        count_by(mentions, ["run_at", F.col("id_song").alias("id")], "added")
        .join(distinct_track_ids(catalog), "id", "left_semi")
        .withColumn(
            "total", F.sum("added").over(Window.partitionBy("id").orderBy("run_at"))
        )
    )
    # Totals never decrease, so a run's top track is its top updated track or the previous top track.
    run_stats = running_totals.groupBy("run_at").agg(
        F.count_if(F.col("total") == F.col("added")).alias("new_tracks"),
        F.min(F.struct((-F.col("total")).alias("lead"), "id", "total")).alias("best"),
    )
    # An unpartitioned window is safe here: it holds only a few rows per calendar month.
    cumulative_window = Window.orderBy("run_at")
    top_track = F.min("best").over(cumulative_window)
    return (
        runs.join(count_by(mentions, ["run_at"], "new_mentions"), "run_at", "left")
        .join(run_stats, "run_at", "left")
        .fillna(0, ["new_mentions", "new_tracks"])
        .select(
            "run_at",
            F.sum("new_mentions").over(cumulative_window).alias("mentions"),
            "new_mentions",
            F.sum("new_tracks").over(cumulative_window).alias("tracks"),
            top_track["id"].alias("top_id"),
            top_track["total"].alias("top_total"),
        )
    )
