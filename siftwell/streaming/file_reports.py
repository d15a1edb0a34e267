"""Reports that update incrementally as post exports and case files arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftwell.cases.parsing import has_day_key, latest_revision, parse_revisions
from siftwell.functions.times import parse_utc
from siftwell.operators.aggregates import sum_by
from siftwell.operators.joins import join_dimension
from siftwell.operators.ranking import argmax
from siftwell.posts.cleaning import POST_KEY, clean_posts
from siftwell.posts.languages import count_daily_posts
from siftwell.sources.files import stream_folder
from siftwell.sources.schemas import (
    COUNT,
    DATE,
    DECIMAL,
    POST_EXPORT,
    TEXT,
    build_struct,
)
from siftwell.streaming.batches import start_foreach_batch
from siftwell.streaming.state import (
    HistoryTable,
    UpsertView,
    hash_slot,
    hour_slot,
    collect_slots,
)

DAILY_LANGUAGE_SCHEMA = build_struct(day=DATE, language=TEXT, posts=COUNT)
LOCATION_REPORT_SCHEMA = build_struct(
    location=TEXT,
    days=COUNT,
    average_new_cases=DECIMAL,
    peak_date=DATE,
    peak_new_cases=COUNT,
)


class LanguageTables:
    """Tables for daily post counts per language and the keys of posts already counted."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.posts = HistoryTable(spark, f"{database}.counted_posts")
        self.report = UpsertView(
            spark, f"{database}.daily_language_posts", ["day", "language"]
        )


def start_language_counts(
    spark: SparkSession,
    folder: str,
    database: str,
    checkpoint: str,
    every: str | None = None,
    multi_line: bool = True,
) -> StreamingQuery:
    """Stream CSV exports from a folder and count distinct posts by event date and language."""
    records = clean_posts(stream_folder(spark, folder, POST_EXPORT, "csv", multi_line))
    posts = records.select(*POST_KEY, hour_slot(parse_utc(F.col("date"))))
    tables = LanguageTables(spark, database)
    tables.posts.declare(posts.schema)
    tables.report.declare(DAILY_LANGUAGE_SCHEMA)
    return start_foreach_batch(
        posts, partial(update_language_counts, tables), checkpoint, every
    )


def update_language_counts(
    tables: LanguageTables, batch: DataFrame, batch_id: int
) -> None:
    """Append the batch's new posts and add them to the existing daily counts."""
    hours = tables.posts.append_new(batch, POST_KEY, batch_id)
    batch_counts = count_daily_posts(
        tables.posts.read(hours).filter(F.col("batch") == batch_id)
    )
    counts = batch_counts.unionByName(tables.report.before(batch_id, batch_counts))
    tables.report.upsert(sum_by(counts, tables.report.key, "posts"), batch_id)


class LiveCaseTables:
    """Tables for the per-location case report and its revision history."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.revisions = HistoryTable(spark, f"{database}.case_revisions")
        self.report = UpsertView(spark, f"{database}.live_case_report", ["location"])


def start_case_reports(
    lines: DataFrame, database: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each location's average and peak new cases from a stream of case file lines."""
    valid_revisions = parse_revisions(lines).filter(has_day_key()).drop("line")
    revisions = valid_revisions.select("*", hash_slot("location"))
    tables = LiveCaseTables(lines.sparkSession, database)
    tables.revisions.declare(revisions.schema)
    tables.report.declare(LOCATION_REPORT_SCHEMA)
    return start_foreach_batch(
        revisions, partial(update_case_reports, tables), checkpoint, every
    )


def update_case_reports(
    tables: LiveCaseTables, batch: DataFrame, batch_id: int
) -> None:
    """Recompute the summary for each location in the batch.

    A revision can lower a peak, so a running maximum would be incorrect. Replaying a batch appends
    duplicates, which is harmless because only the latest revision of each day is used.
    """
    tables.revisions.append(latest_revision(batch), batch_id)
    locations = batch.select("location").distinct()
    history = join_dimension(
        tables.revisions.read(collect_slots(batch)),
        locations,
        ["location"],
        "left_semi",
    )
    summaries = (
        latest_revision(history)
        .groupBy("location")
        .agg(
            F.count("*").alias("days"),
            F.avg("new_cases").alias("average_new_cases"),
            argmax("date", F.col("new_cases")).alias("peak_date"),
            F.max("new_cases").alias("peak_new_cases"),
        )
    )
    tables.report.upsert(summaries, batch_id)
