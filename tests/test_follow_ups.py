"""Test follow-up updates one micro-batch at a time. All accounts and links are synthetic."""

from datetime import timedelta

from pyspark.sql import functions as F

from siftwell.streaming.follow_ups import (
    FOLLOW_UP_SCHEMA,
    FollowUpTables,
    update_follow_ups,
)
from siftwell.streaming.state import hour_slot
from tests.support import assert_same_rows, physical_plan, utc


def at_minute(minute):
    return utc("2020-11-01") + timedelta(minutes=minute)


def deliver(spark, tables, batch_id, *rows):
    timestamped_rows = [
        (username, at_minute(minute), urls, track_id)
        for username, minute, urls, track_id in rows
    ]
    schema = "username string, at timestamp, urls string, id_song string"
    batch_df = spark.createDataFrame(timestamped_rows, schema).select(
        "*", hour_slot(F.col("at"))
    )
    tables.activity.declare(batch_df.schema)
    tables.report.declare(FOLLOW_UP_SCHEMA)
    update_follow_ups(tables, batch_df, batch_id)


def test_batch_scans_and_joins_stored_activity_once(spark, database, monkeypatch):
    tables = FollowUpTables(spark, database)
    plans = []
    monkeypatch.setattr(
        tables.report, "upsert", lambda df, _: plans.append(physical_plan(df))
    )
    deliver(spark, tables, 0, ("a", 0, None, None), ("a", 1, "/track/T", "T"))
    assert [(plan.count("FileScan"), plan.count("LeftSemi")) for plan in plans] == [
        (1, 1)
    ]


def test_handles_timestamp_ties_nulls_duplicates_late_rows_and_empty_batches(
    spark, database
):
    tables = FollowUpTables(spark, database)
    posts = [
        (username, minute, None, None)
        for username in ("a", None)
        for minute in (30, 30, 90, 200)
    ]
    track_events = [(29, "A"), (30, "E"), (90, "D"), (90, "C"), (91, "B"), (151, "A")]
    mentions = [
        ("a", minute, f"/track/{track_id}", track_id)
        for minute, track_id in track_events
    ]
    deliver(spark, tables, 0, *posts, *mentions[:3], (None, 30, "/track/N", "N"))
    deliver(spark, tables, 1)
    deliver(spark, tables, 2, *mentions[2:], ("a", 90, "/track/C?again", "C"))
    expected = [
        ("a", at_minute(30), 4, "E"),
        ("a", at_minute(90), 4, "C"),
        ("a", at_minute(200), 0, None),
    ]
    assert_same_rows(tables.report.read(), expected)
