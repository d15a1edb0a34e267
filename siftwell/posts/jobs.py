"""Batch jobs for posts, from collection to language reports."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.times import timestamp_literal
from siftwell.posts import cleaning, collection, followers, hashtags, languages, runs
from siftwell.posts.validation import RECORD_FIELDS, classify_lines
from siftwell.sources import schemas
from siftwell.sources.files import read_json_lines, read_typed_csv, replace_csv_export
from siftwell.sources.partitions import (
    collect_partition_values,
    week_partition_for_timestamp,
    week_partition_for_date,
)
from siftwell.sources.scratch import cached, materialize
from siftwell.sources.tables import Table
from siftwell.sources.upserts import append_new, recover_interrupted_upserts, merge


class PostTables:
    """The tables that the post jobs maintain in a database."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.history = Table(spark, f"{database}.post_history", partition_by="week")
        self.snapshot = Table(spark, f"{database}.post_snapshot")
        self.sightings = Table(spark, f"{database}.post_sightings", partition_by="week")
        self.followers = Table(
            spark, f"{database}.follower_versions", partition_by="week"
        )
        self.flat = Table(spark, f"{database}.flat_posts")
        self.records = Table(spark, f"{database}.post_records")
        self.quarantine = Table(spark, f"{database}.post_line_quarantine")
        self.author_sketches = Table(spark, f"{database}.hashtag_author_sketches")
        self.run_log = Table(spark, f"{database}.run_log")
        self.language_total = Table(spark, f"{database}.language_total")
        self.top_language = Table(spark, f"{database}.top_language")
        self.busiest_day = Table(spark, f"{database}.busiest_day")

    def all_reports(self) -> DataFrame:
        """Union the three language reports, with each row's source table name in `report`."""
        reports = (
            table.read().withColumn("report", F.lit(table.name.split(".")[1]))
            for table in (self.language_total, self.top_language, self.busiest_day)
        )
        combined_reports = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), reports
        )
        return combined_reports.select("report", "language", "day", "posts")


def export_hashtag_posts(
    posts: DataFrame,
    output_dir: str,
    phrase: str = collection.DEFAULT_PHRASE,
    limit: int = collection.EXPORT_LIMIT,
) -> DataFrame:
    """Export the newest original posts for a phrase as CSV, and return them with their ids.

    Output is written to a subdirectory named after the phrase's hashtags, such as `flu_health` for
    '#flu #health', and overwrites the previous export.
    """
    tags = collection.parse_phrase_hashtags(phrase)
    records = materialize(
        collection.to_export_records(collection.hashtag_search(posts, tags, limit))
    )
    replace_csv_export(records.drop("id"), f"{output_dir}/{'_'.join(tags)}")
    return records


def flatten_post_archive(
    spark: SparkSession, input_path: str, database: str
) -> PostTables:
    """Flatten nested posts from JSON Lines files and overwrite the flat posts table."""
    tables = PostTables(spark, database)
    tables.flat.replace(
        collection.flatten_posts(read_json_lines(spark, input_path, schemas.API_POST))
    )
    return tables


def ingest_post_lines(lines: DataFrame, database: str) -> PostTables:
    """Load valid raw export lines into the records table and quarantine the rest."""
    tables = PostTables(lines.sparkSession, database)
    is_valid = F.col("status") == "ok"
    with cached(classify_lines(lines)) as classified_lines:
        tables.records.replace(classified_lines.filter(is_valid).drop("line", "status"))
        tables.quarantine.replace(
            classified_lines.filter(~is_valid).drop(*RECORD_FIELDS)
        )
    return tables


def store_author_sketches(records: DataFrame, database: str) -> PostTables:
    """Overwrite the daily HLL sketches used to estimate distinct authors per tag for any period."""
    tables = PostTables(records.sparkSession, database)
    tables.author_sketches.replace(
        hashtags.build_daily_author_sketches(cleaning.clean_posts(records))
    )
    return tables


def build_history_rows(records: DataFrame) -> DataFrame:
    """Clean exported records, which must include `run_at`, and map them to the history schema.

    `id` is null for records read from a CSV export, which has no id column.
    """
    post_id = F.col("id") if "id" in records.columns else F.lit(None).cast("bigint")
    return cleaning.clean_posts(records).select(
        *(F.col(name).cast("string") for name in RECORD_FIELDS),
        "run_at",
        post_id.alias("id"),
        week_partition_for_timestamp("run_at"),
    )


def publish_snapshot(
    tables: PostTables,
    total_language: str = languages.INDONESIAN,
    daily_language: str = languages.ENGLISH,
) -> None:
    """Rebuild the snapshot from the history, then the three reports from the snapshot."""
    tables.snapshot.replace(cleaning.dedupe_posts(tables.history.read()))
    posts = tables.snapshot.read()
    tables.language_total.replace(
        languages.count_posts_in_language(posts, total_language)
    )
    tables.top_language.replace(languages.top_language(posts))
    tables.busiest_day.replace(languages.busiest_day(posts, daily_language))


def run_posts_job(
    spark: SparkSession,
    input_path: str,
    database: str,
    run_at: datetime | None = None,
    total_language: str = languages.INDONESIAN,
    daily_language: str = languages.ENGLISH,
    multi_line: bool = True,
) -> PostTables:
    """Clean exported CSV files, append them to the history, and publish snapshot and reports.

    The history records every load, stamped with `run_at` or the current time. Reprocessing the
    same files appends duplicates to the history, but the snapshot and reports exclude them.
    """
    tables = PostTables(spark, database)
    run_timestamp = timestamp_literal(run_at) if run_at else F.current_timestamp()
    records = read_typed_csv(
        spark, input_path, schemas.POST_EXPORT, multi_line=multi_line
    )
    tables.history.append(
        build_history_rows(records.withColumn("run_at", run_timestamp)), regroup=False
    )
    publish_snapshot(tables, total_language, daily_language)
    return tables


def merge_collection_runs(records: DataFrame, database: str) -> PostTables:
    """Upsert exported records with their `run_at` into the table of post observations.

    Only the partitions for the weeks in which these posts were created are rewritten. The merge is
    idempotent, and batches may arrive in any order.
    """

    def add_week_partition(observations: DataFrame) -> DataFrame:
        return observations.select("*", week_partition_for_date(cleaning.post_day()))

    tables = PostTables(records.sparkSession, database)
    updates = add_week_partition(cleaning.sightings(cleaning.clean_posts(records)))
    merge(
        tables.sightings,
        updates,
        lambda df: add_week_partition(cleaning.merge_post_observations(df)),
    )
    return tables


def merge_follower_counts(records: DataFrame, database: str) -> PostTables:
    """Merge exported records with their `run_at` into each author's follower count history.

    Versions are partitioned by the week of `valid_to`, with current versions in the null partition.
    A run cannot change a version that ended before it, so earlier partitions are neither read nor
    rewritten. The merge is idempotent, and batches may arrive in any order.
    """

    def add_week_partition(versions: DataFrame) -> DataFrame:
        return versions.select("*", week_partition_for_timestamp("valid_to"))

    tables = PostTables(records.sparkSession, database)
    table = tables.followers
    week = F.col("week")
    affected_weeks = None
    recover_interrupted_upserts(table)
    if table.has_files() and (
        run_weeks := collect_partition_values(
            records, week_partition_for_timestamp("run_at")
        )
    ):
        candidate_versions = table.read().filter(
            week.isNull() | (week >= min(run_weeks))
        )
        affected_weeks = collect_partition_values(candidate_versions, week)
    updates = add_week_partition(
        followers.extract_follower_versions(cleaning.clean_posts(records))
    )
    merge(
        table,
        updates,
        lambda df: add_week_partition(followers.merge_versions(df)),
        affected_weeks,
    )
    return tables


def run_collection(
    posts: DataFrame,
    database: str,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
    phrase: str = collection.DEFAULT_PHRASE,
    limit: int = collection.EXPORT_LIMIT,
    schedule: runs.RunSchedule = runs.RunSchedule(),
) -> PostTables:
    """Run or backfill a range of collection runs over fetched posts, from search to reports.

    A run is complete once it is in the run log, which is written last. Completed runs are skipped,
    so end the range at the last fully fetched run. Retrying an incomplete run appends only the
    records missing from the history.
    """
    tables = PostTables(posts.sparkSession, database)
    pending_posts = runs.assign_runs(posts, schedule, first_run, last_run)
    if tables.run_log.exists():
        # The run log has only a few rows per day, so it is small enough to broadcast.
        pending_posts = pending_posts.join(
            F.broadcast(tables.run_log.read().select("run_at")), "run_at", "left_anti"
        )
    exports = runs.build_run_exports(
        pending_posts, collection.parse_phrase_hashtags(phrase), limit
    )
    with cached(build_history_rows(exports)) as history_rows:
        append_new(tables.history, history_rows, ["id", "run_at"])
    publish_snapshot(tables)
    tables.run_log.replace(runs.run_log(tables.history.read()))
    return tables
