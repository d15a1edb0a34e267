"""Each plan runs a streaming job until it has caught up with the archive, and reads its output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.payloads import decode_payload
from siftwell.sources.archive import (
    get_archived_topic,
    as_csv_files,
    read_feed,
    stream_feed,
)
from siftwell.sources.schemas import POST_EXPORT
from siftwell.sources.scratch import scratch_database, scratch_path
from siftwell.sources.tables import Table
from siftwell.sources.topics import FolderTopic
from siftwell.streaming import (
    charts,
    file_reports,
    follow_ups,
    landing,
    load,
    monitoring,
    sessions,
)
from siftwell.streaming.batches import await_all
from siftwell.streaming.publishing import start_publishing
from siftwell.tracks.quality import landing_audit

NOVEMBER = datetime(2020, 11, 1, tzinfo=UTC)


def _new_checkpoint_path(spark: SparkSession) -> str:
    return scratch_path(spark, "checkpoint")


def share_publish_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Publish a message for each post that links to a track and return the decoded messages."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    posts = stream_feed(spark, archive, "api_posts")
    start_publishing(posts, topic, _new_checkpoint_path(spark)).awaitTermination()
    return topic.read(spark).select(
        F.col("msg_key").cast("bigint").alias("id"),
        decode_payload(F.col("value")).alias("value"),
    )


def mentions_landing_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the topic from the earliest offset and return the landing table."""
    table = Table(spark, f"{scratch_database(spark)}.landed_mentions")
    topic = get_archived_topic(archive)
    landing.start_landing(
        spark, topic, table.name, _new_checkpoint_path(spark)
    ).awaitTermination()
    return table.read()


def mentions_stream_resume(
    spark: SparkSession, archive: str, stop_at: datetime = NOVEMBER
) -> DataFrame:
    """Exercise checkpoint recovery and return an audit of the landing table.

    Ingests the messages that arrived before `stop_at`, restarts to ingest the rest, then
    restarts again with no new data.
    """
    messages = read_feed(spark, archive, "topic_messages")
    topic = FolderTopic(scratch_path(spark, "topic"))
    checkpoint = _new_checkpoint_path(spark)
    table = Table(spark, f"{scratch_database(spark)}.landed_mentions")

    def run_landing_query() -> None:
        query = landing.start_landing(
            spark, topic, table.name, checkpoint, with_position=True
        )
        query.awaitTermination()

    topic.deliver(messages.filter(F.col("arrived_at") < stop_at))
    run_landing_query()
    topic.deliver(messages.filter(F.col("arrived_at") >= stop_at))
    run_landing_query()
    run_landing_query()
    return landing_audit(table.read())


def stream_tail_latest(
    spark: SparkSession, archive: str, subscribe_at: datetime = NOVEMBER
) -> DataFrame:
    """Subscribe from the latest offset as of `subscribe_at` and return the consumed messages."""
    messages = read_feed(spark, archive, "topic_messages")
    topic = FolderTopic(scratch_path(spark, "topic"))
    checkpoint = _new_checkpoint_path(spark)
    output_dir = scratch_path(spark, "tail")
    for batch_filter in (
        F.col("arrived_at") < subscribe_at,
        F.col("arrived_at") >= subscribe_at,
    ):
        topic.deliver(messages.filter(batch_filter))
        monitoring.start_tail(
            spark, topic, checkpoint, "latest", output_dir
        ).awaitTermination()
    return monitoring.read_tailed_messages(spark, output_dir)


def stream_source(spark: SparkSession, archive: str) -> DataFrame:
    """Subscribe from the earliest offset and return the consumed messages."""
    topic = get_archived_topic(archive)
    output_dir = scratch_path(spark, "tail")
    monitoring.start_tail(
        spark, topic, _new_checkpoint_path(spark), "earliest", output_dir
    ).awaitTermination()
    return monitoring.read_tailed_messages(spark, output_dir)


def stream_word_count(spark: SparkSession, archive: str) -> DataFrame:
    """Count the words in topic messages per 10-second arrival window."""
    topic = get_archived_topic(archive)
    output_dir = scratch_path(spark, "word-counts")
    query = monitoring.start_word_count(
        spark, topic, output_dir, _new_checkpoint_path(spark), start="earliest"
    )
    query.awaitTermination()
    return monitoring.read_word_counts(spark, output_dir)


def stream_late_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Report message arrival delays per hour."""
    topic = get_archived_topic(archive)
    database = scratch_database(spark)
    await_all(
        monitoring.start_lateness_monitor(
            spark, topic, database, _new_checkpoint_path(spark)
        )
    )
    return monitoring.LatenessTables(spark, database).hours.read()


def stream_partition_load(spark: SparkSession, archive: str) -> DataFrame:
    """Report each topic partition's daily traffic, peak burst and top sender."""
    topic = get_archived_topic(archive)
    table_name = f"{scratch_database(spark)}.partition_load"
    load.start_load_monitor(
        spark, topic, table_name, _new_checkpoint_path(spark)
    ).awaitTermination()
    return load.LoadTables(spark, table_name).report.read()


def stream_mentions_dedupe(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate timestamped mentions on ingestion, without waiting for compaction."""
    table = Table(spark, f"{scratch_database(spark)}.unique_mentions")
    topic = get_archived_topic(archive)
    landing.start_deduplicated_landing(
        spark, topic, table.name, _new_checkpoint_path(spark)
    ).awaitTermination()
    return landing.read_deduplicated_mentions(spark, table.name)


def stream_track_leaderboard(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain a running mention count per catalog track."""
    topic = get_archived_topic(archive)
    database = scratch_database(spark)
    catalog = read_feed(spark, archive, "track_catalog")
    charts.start_leaderboard(
        catalog, topic, database, _new_checkpoint_path(spark)
    ).awaitTermination()
    return charts.LeaderboardTables(spark, database).report.read()


def stream_trending_tracks(spark: SparkSession, archive: str) -> DataFrame:
    """Return the three most shared tracks per one-hour window, sliding every 15 minutes."""
    topic = get_archived_topic(archive)
    database = scratch_database(spark)
    charts.start_trending(
        spark, topic, database, _new_checkpoint_path(spark)
    ).awaitTermination()
    return charts.TrendingTables(spark, database).report.read()


def stream_sharing_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Group each account's shares into sessions."""
    topic = get_archived_topic(archive)
    database = scratch_database(spark)
    sessions.start_sessions(
        spark, topic, database, _new_checkpoint_path(spark)
    ).awaitTermination()
    return sessions.SessionTables(spark, database).sessions()


def stream_post_share_join(spark: SparkSession, archive: str) -> DataFrame:
    """Join each post to its author's shares within the following hour."""
    topic = get_archived_topic(archive)
    database = scratch_database(spark)
    posts = stream_feed(spark, archive, "api_posts")
    follow_ups.start_follow_ups(
        posts, topic, database, _new_checkpoint_path(spark)
    ).awaitTermination()
    return follow_ups.FollowUpTables(spark, database).report.read()


def stream_language_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain daily post counts per language from a file stream of CSV exports."""
    records = read_feed(spark, archive, "scraped_posts").select(POST_EXPORT.names)
    database = scratch_database(spark)
    checkpoint = _new_checkpoint_path(spark)
    with as_csv_files(records) as csv_dir:
        file_reports.start_language_counts(
            spark, csv_dir, database, checkpoint
        ).awaitTermination()
    return file_reports.LanguageTables(spark, database).report.read()


def stream_case_reports(spark: SparkSession, archive: str) -> DataFrame:
    """Update each location's average and peak as incoming files revise earlier days."""
    lines = stream_feed(spark, archive, "case_file_lines")
    database = scratch_database(spark)
    file_reports.start_case_reports(
        lines, database, _new_checkpoint_path(spark)
    ).awaitTermination()
    return file_reports.LiveCaseTables(spark, database).report.read()
