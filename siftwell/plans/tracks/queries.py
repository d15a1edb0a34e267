"""Queries that load, rank and analyse the archived tracks and their mentions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.posts.cleaning import clean_posts
from siftwell.sources.archive import (
    get_archived_topic,
    as_csv_files,
    read_feed,
    stream_feed,
)
from siftwell.sources.scratch import scratch_database, scratch_path
from siftwell.sources.topics import FolderTopic
from siftwell.streaming.landing import start_landing
from siftwell.tracks import (
    audience,
    automation,
    charts,
    jobs,
    quality,
    recommendations,
    sound,
    tastes,
)
from siftwell.tracks.catalog import clean_catalog, find_duplicate_ids
from siftwell.tracks.mentions import dedupe_mentions, parse_shares, parse_timed_shares

MID_NOVEMBER = datetime(2020, 11, 16, tzinfo=UTC)
# The ranking is scheduled for 08:00 in Jakarta at the start of each month.
DECEMBER_RANKING = datetime(2020, 12, 1, 1, tzinfo=UTC)


def _read_catalog(spark: SparkSession, archive: str) -> DataFrame:
    return read_feed(spark, archive, "track_catalog")


def _read_messages(spark: SparkSession, archive: str) -> DataFrame:
    return read_feed(spark, archive, "topic_messages")


def _read_mentions(spark: SparkSession, archive: str) -> DataFrame:
    return dedupe_mentions(parse_shares(_read_messages(spark, archive)))


def _create_landing_database(
    spark: SparkSession, archive: str, with_position: bool = False
) -> str:
    database = scratch_database(spark)
    table = jobs.TrackTables(spark, database).landing
    checkpoint = scratch_path(spark, "checkpoint")
    topic = get_archived_topic(archive)
    start_landing(
        spark, topic, table.name, checkpoint, with_position
    ).awaitTermination()
    return database


def _create_ranking_database(
    spark: SparkSession, archive: str, with_position: bool = False
) -> str:
    database = _create_landing_database(spark, archive, with_position)
    jobs.TrackTables(spark, database).catalog.replace(
        clean_catalog(_read_catalog(spark, archive))
    )
    return database


def catalog_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load the catalogue table from CSV, cleaning track names and artists."""
    with as_csv_files(_read_catalog(spark, archive)) as files:
        return jobs.load_catalog(
            spark, files, f"{scratch_database(spark)}.track_catalog"
        ).read()


def catalog_repeated_ids(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate catalogue ids and report whether their rows match."""
    return find_duplicate_ids(_read_catalog(spark, archive))


def mentions_compact(spark: SparkSession, archive: str) -> DataFrame:
    """Compact the landing table into a deduplicated mentions table."""
    database = _create_landing_database(spark, archive)
    return jobs.compact_mentions(spark, database).mentions.read()


def track_popularity(spark: SparkSession, archive: str) -> DataFrame:
    """Run the ranking job and return every catalogue track with its share count."""
    return jobs.run_ranking_job(
        spark, _create_ranking_database(spark, archive)
    ).ranking.read()


def track_ranking_read(spark: SparkSession, archive: str) -> DataFrame:
    """Run the ranking job and return its full output table, sorted and with row positions."""
    return jobs.run_ranking_job(
        spark, _create_ranking_database(spark, archive)
    ).ranked_tracks()


def tracks_scheduled_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill every monthly ranking run, and return the log of what each one added."""
    database = _create_ranking_database(spark, archive, with_position=True)
    return jobs.run_ranking_schedule(spark, database).run_log.read()


def tracks_end_to_end(spark: SparkSession, archive: str) -> DataFrame:
    """Run the track pipeline end to end on the post stream and return the ranking."""
    with as_csv_files(_read_catalog(spark, archive)) as catalog_files:
        tables = jobs.run_track_system(
            stream_feed(spark, archive, "api_posts"),
            catalog_files,
            FolderTopic(scratch_path(spark, "topic")),
            scratch_database(spark),
            scratch_path(spark, "checkpoint"),
        )
    return tables.ranking.read()


def track_popularity_incremental(
    spark: SparkSession, archive: str, scheduled_at: datetime = DECEMBER_RANKING
) -> DataFrame:
    """Update the scheduled totals with later mentions, applied twice to simulate redelivery."""
    messages = _read_messages(spark, archive)
    database = scratch_database(spark)
    before_cutoff = F.col("arrived_at") < scheduled_at
    tables = jobs.store_track_totals(
        _read_catalog(spark, archive), messages.filter(before_cutoff), database
    )
    for _ in range(2):
        jobs.add_recent_mentions(messages.filter(~before_cutoff), database)
    return tables.current_totals()


def message_validation(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine invalid messages and return message counts by day and status."""
    return jobs.validate_messages(
        _read_messages(spark, archive), scratch_database(spark)
    )


def message_resend_delays(spark: SparkSession, archive: str) -> DataFrame:
    """Report the delay in hours between duplicate deliveries of a mention."""
    return quality.resend_delays(_read_messages(spark, archive))


def topic_offset_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find the missing offset ranges in each partition."""
    return quality.offset_gaps(_read_messages(spark, archive))


def monthly_track_chart(spark: SparkSession, archive: str) -> DataFrame:
    """Return each month's top 100 tracks with their position in the previous month."""
    mentions = parse_timed_shares(_read_messages(spark, archive)).distinct()
    return charts.monthly_chart(_read_catalog(spark, archive), mentions)


def artist_popularity(spark: SparkSession, archive: str) -> DataFrame:
    """Return each artist's mention count and most shared track."""
    return charts.artist_popularity(
        _read_catalog(spark, archive), _read_mentions(spark, archive)
    )


def unlisted_tracks(spark: SparkSession, archive: str) -> DataFrame:
    """Find shared tracks that have no match in the catalogue."""
    return charts.unlisted_tracks(
        _read_catalog(spark, archive), _read_mentions(spark, archive)
    )


def co_shared_tracks(spark: SparkSession, archive: str) -> DataFrame:
    """For each track, return the five tracks most often shared by the same accounts."""
    return tastes.co_shared_tracks(parse_shares(_read_messages(spark, archive)))


def similar_sounding_tracks(spark: SparkSession, archive: str) -> DataFrame:
    """Find each catalogue track's five nearest neighbours by tempo, energy and duration."""
    return sound.similar_sounding_tracks(_read_catalog(spark, archive))


def track_audience_reach(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each track's reach from its sharers' follower counts when they first shared it."""
    posts = clean_posts(read_feed(spark, archive, "scraped_posts"))
    return audience.audience_reach(
        parse_timed_shares(_read_messages(spark, archive)), posts
    )


def approx_track_sharers(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the number of distinct accounts that shared each track, using bounded memory."""
    return audience.estimate_sharers(parse_shares(_read_messages(spark, archive)))


def listener_communities(spark: SparkSession, archive: str) -> DataFrame:
    """Detect communities of accounts and tracks from sharing activity."""
    return tastes.listener_communities(parse_shares(_read_messages(spark, archive)))


def track_recommendations(
    spark: SparkSession, archive: str, train_before: datetime = MID_NOVEMBER
) -> DataFrame:
    """Recommend ten new tracks per account, training on shares before `train_before`."""
    shares = parse_timed_shares(_read_messages(spark, archive))
    return recommendations.recommend_tracks(
        _read_catalog(spark, archive), shares, train_before
    )


def automated_account_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Score each account on how automated its sharing activity appears."""
    return automation.automation_scores(
        parse_timed_shares(_read_messages(spark, archive))
    )


def organic_track_popularity(spark: SparkSession, archive: str) -> DataFrame:
    """Count each track's mentions before and after discounting likely automated accounts."""
    shares = parse_timed_shares(_read_messages(spark, archive))
    return automation.discounted_popularity(_read_catalog(spark, archive), shares)
