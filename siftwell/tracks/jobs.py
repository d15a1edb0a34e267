"""Batch jobs for tracks, plus the end-to-end pipeline from posts to ranking."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.times import timestamp_literal, leading_date
from siftwell.operators.aggregates import count_by
from siftwell.operators.joins import count_matches, filter_new_keys
from siftwell.operators.ranking import preview
from siftwell.sources.files import read_typed_csv
from siftwell.sources.partitions import (
    hash_bucket,
    collect_partition_values,
    week_partition_for_date,
)
from siftwell.sources.schemas import INSTANT, TRACK
from siftwell.sources.scratch import cached, materialize, temporary_folder
from siftwell.sources.tables import Table
from siftwell.sources.topics import Topic
from siftwell.sources.upserts import append_new, compact, merge, rebuild
from siftwell.streaming.landing import get_or_create_landing_table, start_landing
from siftwell.streaming.publishing import TRACK_LINK_WORDS, start_publishing
from siftwell.tracks import charts, quality, runs
from siftwell.tracks.catalog import clean_catalog, distinct_track_ids
from siftwell.tracks.mentions import MENTION_COLUMNS, dedupe_mentions, parse_shares


class TrackTables:
    """The tables that the track jobs maintain in a database."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.catalog = Table(spark, f"{database}.track_catalog")
        self.landing = Table(spark, f"{database}.landed_mentions", "csv")
        self.mentions = Table(spark, f"{database}.mentions")
        self.ranking = Table(spark, f"{database}.track_ranking")
        self.run_log = Table(spark, f"{database}.ranking_run_log")
        self.quarantine = Table(spark, f"{database}.message_quarantine")
        self.counted = Table(spark, f"{database}.counted_mentions", partition_by="week")
        self.recent = Table(spark, f"{database}.recent_mentions", partition_by="week")
        self.totals = Table(spark, f"{database}.track_totals", partition_by="bucket")

    def ranked_tracks(self) -> DataFrame:
        """Return the stored ranking with each row's rank, most mentioned first."""
        return charts.with_ranks(self.ranking.read())

    def current_totals(self) -> DataFrame:
        """Return the batch, recent and total mention counts for each catalog track."""
        total = (F.col("batch_total") + F.col("recent_total")).alias("total")
        return self.totals.read().select("id", "batch_total", "recent_total", total)


def load_catalog(
    spark: SparkSession,
    input_path: str,
    table: str,
    infer_types: bool = False,
    multi_line: bool = True,
) -> Table:
    """Overwrite the catalog table with cleaned rows from CSV files."""
    raw_df = read_typed_csv(
        spark, input_path, TRACK, infer_types=infer_types, multi_line=multi_line
    )
    catalog = Table(spark, table)
    catalog.replace(clean_catalog(raw_df))
    return catalog


def compact_mentions(spark: SparkSession, database: str) -> TrackTables:
    """Compact the landing table into deduplicated Parquet. Safe to run alongside the landing job."""
    tables = TrackTables(spark, database)
    compact(
        get_or_create_landing_table(spark, tables.landing.name),
        MENTION_COLUMNS,
        tables.mentions,
    )
    return tables


def run_ranking_job(spark: SparkSession, database: str) -> TrackTables:
    """Compact the landed mentions, count them per catalog track, and show the top tracks."""
    tables = compact_mentions(spark, database)
    tables.ranking.replace(
        charts.track_popularity(tables.catalog.read(), tables.mentions.read())
    )
    preview(tables.ranking.read(), charts.popularity_sort_order())
    return tables


def run_ranking_schedule(
    spark: SparkSession,
    database: str,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
    timetable: runs.MonthlySchedule = runs.MonthlySchedule(),
) -> TrackTables:
    """Execute or backfill a range of ranking runs over messages landed with their topic position.

    By default the range ends at the first run that covers every message. The mentions and ranking
    tables reflect the latest completed run. A run is complete once it is in the run log, which is
    written last. Completed runs are never rerun, so set `last_run` if messages have yet to land
    for the runs after it.
    """
    tables = TrackTables(spark, database)
    run_at = F.col("run_at")
    with temporary_folder(spark, "ranking-runs") as temp_dir:
        mentions, end_epoch = _mentions_by_run(tables, timetable, last_run, temp_dir)
        scheduled_runs = timetable.runs_until(spark, end_epoch)
        if first_run:
            scheduled_runs = scheduled_runs.filter(
                run_at >= timestamp_literal(first_run)
            )
        completed_runs = (
            tables.run_log.read()
            if tables.run_log.exists()
            else scheduled_runs.limit(0)
        )
        pending_runs = materialize(
            scheduled_runs.join(completed_runs, "run_at", "left_anti"), temp_dir
        )
        if pending_runs.isEmpty():
            return tables
        (latest_epoch,) = (
            pending_runs.union(completed_runs.select(run_at))
            .agg(F.max(F.unix_seconds(run_at)))
            .first()
        )
        catalog = tables.catalog.read()
        visible_mentions = mentions.filter(F.unix_seconds(run_at) <= latest_epoch)
        tables.mentions.replace(visible_mentions.select(*MENTION_COLUMNS))
        tables.ranking.replace(charts.track_popularity(catalog, visible_mentions))
        log_df = runs.run_log(
            timetable.runs_until(spark, latest_epoch), catalog, visible_mentions
        )
        tables.run_log.append(log_df.join(pending_runs, "run_at", "left_semi"))
    return tables


def _mentions_by_run(
    tables: TrackTables,
    timetable: runs.MonthlySchedule,
    last_run: datetime | None,
    temp_dir: str,
) -> tuple[DataFrame, int]:
    """Return landed mentions tagged with their first `run_at`, and the range end in epoch seconds."""
    landed_df = get_or_create_landing_table(
        tables.landing.spark, tables.landing.name, with_position=True
    ).read()
    arrived_at = (
        F.col("arrived_at")
        if "arrived_at" in landed_df.columns
        else F.lit(None).cast(INSTANT)
    )
    first_seen_df = landed_df.groupBy(*MENTION_COLUMNS).agg(
        timetable.run_after(F.min(arrived_at)).alias("run_at"),
        F.max(arrived_at).alias("last_arrival"),
    )
    mentions = materialize(first_seen_df, temp_dir)
    end_time = (
        timestamp_literal(last_run)
        if last_run
        else timetable.run_after(F.max("last_arrival"))
    )
    end_epoch, null_arrival_count = mentions.agg(
        F.unix_seconds(end_time), F.count_if(F.isnull("last_arrival"))
    ).first()
    if null_arrival_count:
        raise ValueError(
            f"{tables.landing.name} lacks arrival times; land it with positions"
        )
    return mentions, end_epoch


def run_track_system(
    post_stream: DataFrame,
    catalog_path: str,
    topic: Topic,
    database: str,
    checkpoint: str,
    words: Sequence[str] = TRACK_LINK_WORDS,
    multi_line: bool = True,
) -> TrackTables:
    """Load the catalog, publish and land the available posts, then compact and rank.

    The streams resume from their checkpoints and the batch steps overwrite their tables, so
    repeating the call recovers from an interruption at any stage.
    """
    spark = post_stream.sparkSession
    tables = TrackTables(spark, database)
    load_catalog(spark, catalog_path, tables.catalog.name, multi_line=multi_line)
    start_publishing(
        post_stream, topic, f"{checkpoint}/publish", words
    ).awaitTermination()
    start_landing(
        spark, topic, tables.landing.name, f"{checkpoint}/land"
    ).awaitTermination()
    return run_ranking_job(spark, database)


def validate_messages(messages: DataFrame, database: str) -> DataFrame:
    """Overwrite the quarantine table with invalid messages and return counts by day and status."""
    classified_df = quality.classify_messages(messages)
    invalid_df = classified_df.filter(F.col("status") != "ok")
    TrackTables(messages.sparkSession, database).quarantine.replace(invalid_df)
    return quality.daily_status_counts(classified_df)


def store_track_totals(
    catalog: DataFrame, messages: DataFrame, database: str
) -> TrackTables:
    """Run the scheduled batch count: store all mentions and their totals, and clear recent mentions."""
    tables = TrackTables(messages.sparkSession, database)
    mentions = _weekly_mentions(messages)
    tables.counted.replace(mentions)
    tables.recent.replace(mentions.limit(0))
    batch_mentions = tables.counted.read()
    totals = count_matches(
        distinct_track_ids(catalog), batch_mentions, "id", "id_song", "batch_total"
    )
    initial_recent_total = F.lit(0).cast("bigint").alias("recent_total")
    rebuild(tables.totals, totals.select("*", initial_recent_total, hash_bucket("id")))
    return tables


def add_recent_mentions(messages: DataFrame, database: str) -> TrackTables:
    """Update the stored totals with messages that arrived after the scheduled batch count.

    Deduplication reads only the week partitions of the incoming mentions. Recent totals are
    recomputed rather than incremented, so replaying the same messages is idempotent.
    """
    tables = TrackTables(messages.sparkSession, database)
    with cached(_weekly_mentions(messages)) as mentions:
        weeks = collect_partition_values(mentions, "week")
        new_mentions = filter_new_keys(
            mentions, tables.counted.read_partitions(weeks), MENTION_COLUMNS
        )
        append_new(tables.recent, new_mentions, MENTION_COLUMNS, weeks)
    recent_totals = count_by(
        tables.recent.read(), [F.col("id_song").alias("id")], "recent_total"
    )
    updates = recent_totals.select(
        "*", F.lit(None).alias("batch_total"), hash_bucket("id")
    )
    merge(tables.totals, updates, _merge_totals)
    return tables


def _weekly_mentions(messages: DataFrame) -> DataFrame:
    return dedupe_mentions(parse_shares(messages)).select(
        "*", week_partition_for_date(leading_date(F.col("date")))
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    merged_df = totals.groupBy("id", "bucket").agg(
        F.max("batch_total").alias("batch_total"),
        F.max("recent_total").alias("recent_total"),
    )
    # Only catalog tracks have a batch total.
    return merged_df.filter(F.col("batch_total").isNotNull())
