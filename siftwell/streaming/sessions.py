"""Sessionize each account's mentions, splitting on inactivity gaps of more than 30 minutes.

Time is divided into buckets the size of the session gap. An account's mentions within one bucket
always belong to the same session, so sessions are built from at most 48 buckets per account per
day. Individual mentions are only ever aggregated, however active the account is.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftwell.functions.times import MINUTE, add_seconds, time_bucket_index
from siftwell.operators.joins import join_dimension
from siftwell.sources.schemas import COUNT, INSTANT, TEXT, build_struct
from siftwell.sources.scratch import materialize, temporary_folder
from siftwell.sources.topics import Topic
from siftwell.streaming.batches import start_foreach_batch
from siftwell.streaming.landing import read_mention_stream
from siftwell.streaming.state import (
    HistoryTable,
    hour_slot,
    collect_slots,
    expand_slots,
)
from siftwell.tracks.mentions import TIMED_MENTION_KEY, has_sharer

SESSION_GAP_SECONDS = 30 * MINUTE
SESSION_KEY_COLUMNS = ("username", "session_start", "session_end")
SESSION_SCHEMA = build_struct(
    username=TEXT,
    session_start=INSTANT,
    session_end=INSTANT,
    mentions=COUNT,
    tracks=COUNT,
)


class SessionTables:
    """The source mentions and the session versions, stored once per hour they overlap."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.mentions = HistoryTable(spark, f"{database}.session_mentions")
        self.versions = HistoryTable(spark, f"{database}.session_versions")

    def sessions(self) -> DataFrame:
        """Return the latest version of each session, including sessions that are still open."""
        is_first_hour = F.col("slot") == hour_slot(F.col("session_start"))
        return (
            _drop_superseded_sessions(self.versions.table.read())
            .filter(is_first_hour)
            .select(SESSION_SCHEMA.names)
        )


def start_sessions(
    spark: SparkSession,
    topic: Topic,
    database: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each account's sessions. A late mention may extend a session or merge two."""
    stream = read_mention_stream(spark, topic, checkpoint).filter(has_sharer())
    tables = SessionTables(spark, database)
    tables.mentions.declare(stream.schema)
    tables.versions.declare(SESSION_SCHEMA)
    return start_foreach_batch(
        stream, partial(update_sessions, tables), checkpoint, every
    )


def update_sessions(tables: SessionTables, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch with adjacent stored sessions and recount only the affected sessions."""
    batch_slots = tables.mentions.append_new(batch, TIMED_MENTION_KEY, batch_id)
    new_intervals = batch.groupBy("username", _gap_bucket("shared_at")).agg(
        F.min("shared_at").alias("session_start"),
        F.max("shared_at").alias("session_end"),
    )
    accounts = batch.select("username").distinct()
    adjacent_sessions = tables.versions.read(
        expand_slots(batch_slots, (-1, 0, 1))
    ).join(accounts, "username", "semi")
    with temporary_folder(batch.sparkSession, "sessions") as temp_dir:
        updated_sessions = materialize(
            _merge_sessions(adjacent_sessions, new_intervals), temp_dir
        )
        mentions = tables.mentions.read(
            collect_slots(_explode_by_hour(updated_sessions))
        )
        tables.versions.append(
            _explode_by_hour(_count_mentions(updated_sessions, mentions)), batch_id
        )


def _gap_bucket(time_column: str) -> Column:
    return time_bucket_index(F.col(time_column), SESSION_GAP_SECONDS)


def _merge_sessions(stored_sessions: DataFrame, new_intervals: DataFrame) -> DataFrame:
    """Merge new intervals with stored sessions, returning only sessions with a new interval."""
    intervals = new_intervals.select(
        *SESSION_KEY_COLUMNS, F.lit(True).alias("new")
    ).union(stored_sessions.select(*SESSION_KEY_COLUMNS, F.lit(False)))
    account_window = Window.partitionBy("username").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_previous_end.isNull() | (
        F.col("session_start") > add_seconds(max_previous_end, SESSION_GAP_SECONDS)
    )
    return (
        intervals.withColumn(
            "opening", F.when(is_session_start, F.col("session_start"))
        )
        .withColumn("session_start", F.max("opening").over(account_window))
        .groupBy("username", "session_start")
        .agg(F.max("session_end").alias("session_end"), F.bool_or("new").alias("new"))
        .filter("new")
        .drop("new")
    )


def _count_mentions(sessions: DataFrame, mentions: DataFrame) -> DataFrame:
    buckets = F.explode(
        F.sequence(_gap_bucket("session_start"), _gap_bucket("session_end"))
    )
    session_mentions = join_dimension(
        mentions.withColumn("tick", _gap_bucket("shared_at")),
        sessions.withColumn("tick", buckets),
        ["username", "tick"],
        "inner",
    )
    return session_mentions.groupBy(*SESSION_KEY_COLUMNS).agg(
        F.count("*").alias("mentions"), F.count_distinct("id_song").alias("tracks")
    )


def _explode_by_hour(sessions: DataFrame) -> DataFrame:
    first_slot, last_slot = (
        hour_slot(F.col(name)) for name in ("session_start", "session_end")
    )
    return sessions.withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))


def _drop_superseded_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions contained in another. Sessions only grow, so these are older versions."""
    version_window = Window.partitionBy("username", "slot").orderBy(
        "session_start", F.desc("session_end"), F.desc("mentions")
    )
    max_previous_end = F.max("session_end").over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_current = max_previous_end.isNull() | (F.col("session_end") > max_previous_end)
    return sessions.withColumn("current", is_current).filter("current").drop("current")
