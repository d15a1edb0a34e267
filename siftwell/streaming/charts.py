"""Streaming track charts: an all-time leaderboard and trending tracks per one-hour window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftwell.functions.times import parse_utc
from siftwell.operators.joins import join_dimension
from siftwell.sources.schemas import COUNT, INSTANT, INTEGER, TEXT, build_struct
from siftwell.sources.topics import Topic
from siftwell.streaming.batches import start_foreach_batch
from siftwell.streaming.landing import read_mention_stream
from siftwell.streaming.state import (
    HistoryTable,
    UpsertView,
    hour_slot,
    expand_slots,
    in_slots,
)
from siftwell.tracks.catalog import track_names
from siftwell.tracks.charts import trending_tracks
from siftwell.tracks.mentions import TIMED_MENTION_KEY, parse_shares

LEADERBOARD_SCHEMA = build_struct(
    id=TEXT, name=TEXT, total=COUNT, last_shared_at=INSTANT
)
TRENDING_SCHEMA = build_struct(
    window_start=INSTANT, position=INTEGER, id_song=TEXT, mentions=COUNT
)


class LeaderboardTables:
    """Tables for the leaderboard and its mention history."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.mentions = HistoryTable(spark, f"{database}.leaderboard_mentions")
        self.report = UpsertView(spark, f"{database}.track_leaderboard", ["id"])


def start_leaderboard(
    catalog: DataFrame,
    topic: Topic,
    database: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the mention count and latest mention time of each shared catalog track."""
    spark = catalog.sparkSession
    shares = parse_shares(topic.subscribe(spark, checkpoint))
    timestamped_shares = shares.withColumn("shared_at", parse_utc(F.col("date")))
    stream = timestamped_shares.select("*", hour_slot(F.col("shared_at")))
    tables = LeaderboardTables(spark, database)
    tables.mentions.declare(stream.schema)
    tables.report.declare(LEADERBOARD_SCHEMA)
    return start_foreach_batch(
        stream, partial(update_leaderboard, tables, catalog), checkpoint, every
    )


def update_leaderboard(
    tables: LeaderboardTables, catalog: DataFrame, batch: DataFrame, batch_id: int
) -> None:
    """Append the batch's new mentions and add them to each track's running total."""
    hours = tables.mentions.append_new(batch, ["date", "username", "urls"], batch_id)
    batch_totals = (
        tables.mentions.read(hours)
        .filter(F.col("batch") == batch_id)
        .groupBy(F.col("id_song").alias("id"))
        .agg(F.count("*").alias("total"), F.max("shared_at").alias("last_shared_at"))
    )
    totals = (
        batch_totals.unionByName(
            tables.report.before(batch_id, batch_totals).drop("name")
        )
        .groupBy("id")
        .agg(
            F.sum("total").alias("total"),
            F.max("last_shared_at").alias("last_shared_at"),
        )
    )
    names = track_names(join_dimension(catalog, batch_totals, ["id"], "left_semi"))
    tables.report.upsert(totals.join(names, "id"), batch_id)


class TrendingTables:
    """Tables for the trending tracks per window and their mention history."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.mentions = HistoryTable(spark, f"{database}.trending_mentions")
        self.report = UpsertView(
            spark, f"{database}.trending_tracks", ["window_start", "position"]
        )


def start_trending(
    spark: SparkSession,
    topic: Topic,
    database: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top tracks per one-hour sliding window. Late mentions update their windows."""
    stream = read_mention_stream(spark, topic, checkpoint)
    tables = TrendingTables(spark, database)
    tables.mentions.declare(stream.schema)
    tables.report.declare(TRENDING_SCHEMA)
    return start_foreach_batch(
        stream, partial(update_trending, tables), checkpoint, every
    )


def update_trending(tables: TrendingTables, batch: DataFrame, batch_id: int) -> None:
    """Append the batch's new mentions and re-rank the hours in which their windows start."""
    hours = tables.mentions.append_new(batch, TIMED_MENTION_KEY, batch_id)
    # Windows that start in one hour extend into the next, so read the adjacent hours too.
    rankings = trending_tracks(tables.mentions.read(expand_slots(hours, (-1, 0, 1))))
    is_affected = in_slots(
        hour_slot(F.col("window_start")), expand_slots(hours, (-1, 0))
    )
    tables.report.upsert(rankings.filter(is_affected), batch_id)
