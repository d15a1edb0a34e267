"""CLI commands. Each function's parameters become its options and its docstring its help text."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftwell.cases import jobs as cases
from siftwell.functions.times import timestamp_literal
from siftwell.plans.registry import discover_plans
from siftwell.posts import jobs as posts
from siftwell.posts.collection import DEFAULT_PHRASE, EXPORT_LIMIT
from siftwell.posts.languages import ENGLISH, INDONESIAN
from siftwell.retail import jobs as retail
from siftwell.sources.files import (
    read_file_lines,
    read_json_lines,
    read_typed_csv,
    stream_folder,
)
from siftwell.sources.schemas import API_POST, FILE_LINE, POST_EXPORT, TRACK
from siftwell.sources.topics import StartingOffsets, Topic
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
from siftwell.streaming.publishing import TRACK_LINK_WORDS, start_publishing
from siftwell.tracks import jobs as tracks

COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def collect_posts(
    spark: SparkSession,
    input_path: str,
    output: str,
    phrase: str = DEFAULT_PHRASE,
    limit: int = EXPORT_LIMIT,
) -> None:
    """Export the latest original posts matching a phrase from JSON Lines to CSV."""
    posts.export_hashtag_posts(
        read_json_lines(spark, input_path, API_POST), output, phrase, limit
    )


@command
def flatten_posts(spark: SparkSession, input_path: str, database: str) -> None:
    """Load nested posts from JSON Lines into a flat table."""
    posts.flatten_post_archive(spark, input_path, database)


@command
def check_posts(spark: SparkSession, input_path: str, database: str) -> None:
    """Validate the lines of CSV exports, loading valid records and quarantining the rest."""
    posts.ingest_post_lines(read_file_lines(spark, input_path), database)


@command
def report_posts(
    spark: SparkSession,
    input_path: str,
    database: str,
    run_at: datetime | None = None,
    total_language: str = INDONESIAN,
    daily_language: str = ENGLISH,
    multi_line: bool = True,
) -> None:
    """Add CSV exports to the post history, and publish the snapshot and language reports."""
    tables = posts.run_posts_job(
        spark, input_path, database, run_at, total_language, daily_language, multi_line
    )
    tables.all_reports().show()


@command
def merge_posts(
    spark: SparkSession,
    input_path: str,
    database: str,
    run_at: datetime,
    multi_line: bool = True,
) -> None:
    """Merge one run's CSV exports into the table of first-seen and last-seen times per post."""
    posts_df = read_typed_csv(spark, input_path, POST_EXPORT, multi_line=multi_line)
    posts.merge_collection_runs(
        posts_df.withColumn("run_at", timestamp_literal(run_at)), database
    )


@command
def merge_followers(
    spark: SparkSession,
    input_path: str,
    database: str,
    run_at: datetime,
    multi_line: bool = True,
) -> None:
    """Merge one run's CSV exports into the follower count history. Handles late-arriving runs."""
    posts_df = read_typed_csv(spark, input_path, POST_EXPORT, multi_line=multi_line)
    posts.merge_follower_counts(
        posts_df.withColumn("run_at", timestamp_literal(run_at)), database
    )


@command
def run_collection(
    spark: SparkSession,
    input_path: str,
    database: str,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
    phrase: str = DEFAULT_PHRASE,
    limit: int = EXPORT_LIMIT,
) -> None:
    """Run or backfill the four daily collection runs, building reports from fetched JSON Lines."""
    posts_df = read_json_lines(spark, input_path, API_POST)
    posts.run_collection(posts_df, database, first_run, last_run, phrase, limit)


@command
def report_cases(
    spark: SparkSession, input_path: str, database: str, multi_line: bool = True
) -> None:
    """Load the epidemic CSV file, and publish each location's average and peak day."""
    cases.run_epidemic_job(spark, input_path, database, multi_line)


@command
def declare_case_files(spark: SparkSession, input_path: str, table: str) -> None:
    """Create a typed view for querying a directory of case files in place."""
    cases.create_case_files_view(spark, input_path, table)


@command
def revise_cases(spark: SparkSession, input_path: str, database: str) -> None:
    """Upsert revision files into the daily counts, initialized from the case table if missing."""
    tables = cases.CaseTables(spark, database)
    if not tables.days.exists():
        cases.overwrite_daily_cases(tables.cases.read(), database)
    cases.apply_case_revisions(read_file_lines(spark, input_path), database)


@command
def report_retail(
    spark: SparkSession,
    input_path: str,
    database: str,
    stock_code: str | None = None,
    description: str | None = None,
    infer_types: bool = False,
    multi_line: bool = True,
) -> None:
    """Clean invoice lines from CSV, and publish the best- and worst-seller reports."""
    tables = retail.run_retail_job(
        spark, input_path, database, stock_code, description, infer_types, multi_line
    )
    tables.all_reports().show(truncate=False)


@command
def load_catalog(
    spark: SparkSession,
    input_path: str,
    table: str,
    infer_types: bool = False,
    multi_line: bool = True,
) -> None:
    """Overwrite the track catalogue table from CSV."""
    tracks.load_catalog(spark, input_path, table, infer_types, multi_line)


@command
def rank_tracks(spark: SparkSession, database: str) -> None:
    """Compact the database's landed_mentions and rank its track_catalog by mentions."""
    tracks.run_ranking_job(spark, database)


@command
def run_rankings(
    spark: SparkSession,
    database: str,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
) -> None:
    """Run or backfill the monthly rankings over mentions landed using --with-position."""
    tracks.run_ranking_schedule(spark, database, first_run, last_run)


@command
def read_ranking(spark: SparkSession, database: str, output: str | None = None) -> None:
    """Read the stored track ranking in order; print the top rows or write all rows as Parquet."""
    _write_or_show(tracks.TrackTables(spark, database).ranked_tracks(), output)


@command
def run_track_system(
    spark: SparkSession,
    input_path: str,
    catalog_path: str,
    topic: Topic,
    database: str,
    checkpoint: str,
    words: Sequence[str] = TRACK_LINK_WORDS,
    multi_line: bool = True,
) -> None:
    """Run the track ranking pipeline on a directory of JSON posts: load, publish, land and rank."""
    posts_stream = stream_folder(spark, input_path, API_POST, "json")
    tracks.run_track_system(
        posts_stream, catalog_path, topic, database, checkpoint, words, multi_line
    )


@command
def publish(
    spark: SparkSession,
    input_path: str,
    topic: Topic,
    checkpoint: str,
    words: Sequence[str] = TRACK_LINK_WORDS,
    every: str | None = None,
) -> None:
    """Stream posts from a JSON Lines directory and publish those containing all the given words."""
    posts_stream = stream_folder(spark, input_path, API_POST, "json")
    start_publishing(posts_stream, topic, checkpoint, words, every).awaitTermination()


@command
def land(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    with_position: bool = False,
    every: str | None = None,
) -> None:
    """Parse every message from a topic and append it to a CSV table."""
    landing.start_landing(
        spark, topic, table, checkpoint, with_position, every
    ).awaitTermination()


@command
def land_unique(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Deduplicate mentions from a topic and append them to a Parquet table."""
    landing.start_deduplicated_landing(
        spark, topic, table, checkpoint, every
    ).awaitTermination()


@command
def tail(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    start: StartingOffsets = "latest",
    output: str | None = None,
    every: str | None = None,
) -> None:
    """Print a topic's messages as they arrive."""
    monitoring.start_tail(
        spark, topic, checkpoint, start, output, every
    ).awaitTermination()


@command
def count_words(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    interval: int = 10,
    start: StartingOffsets = "latest",
    every: str | None = None,
) -> None:
    """Count the words that arrive on a topic in each interval."""
    query = monitoring.start_word_count(
        spark, topic, output, checkpoint, interval, start, every
    )
    query.awaitTermination()


@command
def watch_lateness(
    spark: SparkSession,
    topic: Topic,
    database: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Monitor message lateness on a topic, and copy late messages to a table."""
    await_all(
        monitoring.start_lateness_monitor(
            spark, topic, database, checkpoint, every=every
        )
    )


@command
def watch_load(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    settings: Sequence[str] = (),
    every: str | None = None,
) -> None:
    """Maintain a table of each topic partition's daily traffic, bursts and top sender."""
    consumer_config = dict(setting.split("=", 1) for setting in settings)
    load.start_load_monitor(
        spark, topic, table, checkpoint, consumer_config, every
    ).awaitTermination()


@command
def watch_leaderboard(
    spark: SparkSession,
    catalog_path: str,
    topic: Topic,
    database: str,
    checkpoint: str,
    every: str | None = None,
    multi_line: bool = True,
) -> None:
    """Maintain a table of mention counts per catalogue track."""
    catalog_df = read_typed_csv(spark, catalog_path, TRACK, multi_line=multi_line)
    charts.start_leaderboard(
        catalog_df, topic, database, checkpoint, every
    ).awaitTermination()


@command
def watch_trending(
    spark: SparkSession,
    topic: Topic,
    database: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain a table of the three most shared tracks in each one-hour sliding window."""
    charts.start_trending(spark, topic, database, checkpoint, every).awaitTermination()


@command
def watch_sessions(
    spark: SparkSession,
    topic: Topic,
    database: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain a table of each account's sharing sessions."""
    sessions.start_sessions(
        spark, topic, database, checkpoint, every
    ).awaitTermination()


@command
def watch_follow_ups(
    spark: SparkSession,
    input_path: str,
    topic: Topic,
    database: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream JSON posts from a directory and join each to its author's shares in the next hour."""
    posts_stream = stream_folder(spark, input_path, API_POST, "json")
    follow_ups.start_follow_ups(
        posts_stream, topic, database, checkpoint, every
    ).awaitTermination()


@command
def watch_languages(
    spark: SparkSession,
    input_path: str,
    database: str,
    checkpoint: str,
    every: str | None = None,
    multi_line: bool = True,
) -> None:
    """Stream CSV exports from a directory and maintain daily post counts per language."""
    query = file_reports.start_language_counts(
        spark, input_path, database, checkpoint, every, multi_line
    )
    query.awaitTermination()


@command
def watch_cases(
    spark: SparkSession,
    input_path: str,
    database: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream numbered lines from a Parquet directory; maintain each location's average and peak."""
    lines_stream = stream_folder(spark, input_path, FILE_LINE, "parquet")
    file_reports.start_case_reports(
        lines_stream, database, checkpoint, every
    ).awaitTermination()


@command
def plan(
    spark: SparkSession, name: str, archive: str, output: str | None = None
) -> None:
    """Run a predefined query over an archive; print its first rows or write it as Parquet."""
    _write_or_show(discover_plans()[name](spark, archive), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)
