"""Join the post and link streams to find what authors share within an hour of posting.

Spark's stream-stream join needs a watermark to emit unmatched posts, and it would pair every post
with every mention for a high-volume account. Instead, both streams are unioned into one activity
table, and counts are derived from running totals per account and hour.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftwell.functions.times import HOUR, add_seconds, time_bucket_index
from siftwell.operators.joins import join_dimension
from siftwell.sources.schemas import COUNT, INSTANT, TEXT, build_struct
from siftwell.sources.topics import Topic
from siftwell.streaming.batches import start_foreach_batch
from siftwell.streaming.state import (
    HistoryTable,
    UpsertView,
    hour_slot,
    expand_slots,
    in_slots,
)
from siftwell.tracks.mentions import has_sharer, parse_timed_shares

FOLLOW_UP_SCHEMA = build_struct(
    username=TEXT, posted_at=INSTANT, mentions=COUNT, first_track=TEXT
)


class FollowUpTables:
    """Tables for each post's follow-ups and the underlying post and mention history."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.activity = HistoryTable(spark, f"{database}.account_activity")
        self.report = UpsertView(
            spark, f"{database}.post_follow_ups", ["username", "posted_at"]
        )


def start_follow_ups(
    posts: DataFrame,
    topic: Topic,
    database: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track each author's mentions in the hour after each post, given a stream of nested posts.

    Either side of the join may arrive first, with no limit on lateness.
    """
    spark = posts.sparkSession
    post_events = posts.select("user.screen_name", "created_at").toDF("username", "at")
    shares = parse_timed_shares(topic.subscribe(spark, checkpoint)).withColumnRenamed(
        "shared_at", "at"
    )
    events = post_events.unionByName(shares, allowMissingColumns=True)
    stream = events.filter(has_sharer() & F.col("at").isNotNull()).select(
        "*", hour_slot(F.col("at"))
    )
    tables = FollowUpTables(spark, database)
    tables.activity.declare(stream.schema)
    tables.report.declare(FOLLOW_UP_SCHEMA)
    return start_foreach_batch(
        stream, partial(update_follow_ups, tables), checkpoint, every
    )


def update_follow_ups(tables: FollowUpTables, batch: DataFrame, batch_id: int) -> None:
    """Append the batch's new activity and recompute follow-ups for affected accounts and hours."""
    hours = tables.activity.append_new(batch, ["username", "at", "urls"], batch_id)
    accounts = batch.select("username").distinct()
    history = tables.activity.read(expand_slots(hours, (-1, 0, 1)))
    is_relevant = F.col("id_song").isNotNull() | in_slots(
        F.col("slot"), expand_slots(hours, (-1, 0))
    )
    activity = join_dimension(
        history.filter(is_relevant), accounts, ["username"], "left_semi"
    )
    tables.report.upsert(compute_follow_ups(activity), batch_id)


def compute_follow_ups(activity: DataFrame) -> DataFrame:
    """Return the author's mention count and first track in the hour after each distinct post.

    `activity` has the columns `username`, `at` and `id_song` (null for posts). A post's one-hour
    interval spans its own hourly bucket and the next, so each mention is also replicated to the
    previous bucket. Mentions are summed cumulatively per bucket in descending time order, and a
    post's count is the difference between the running totals at the start and end of its interval.
    """
    # Each timestamp expands to up to three rows: the `end` of a post's interval, a `replica` of
    # the mentions in the previous bucket, and the original row, which is the interval's `start`.
    end, replica, start = 0, 1, 2
    bucket = time_bucket_index(F.col("at"), HOUR)
    event_time = F.col("at")
    step = F.col("step")
    has_post = F.col("posted")
    mention_count = F.col("mentions")
    activity_by_time = activity.groupBy("username", "at").agg(
        F.bool_or(F.col("id_song").isNull()).alias("posted"),
        F.count("id_song").alias("mentions"),
        F.min("id_song").alias("track"),
    )
    exploded = (
        activity_by_time.withColumn("step", F.explode(F.lit([end, replica, start])))
        .filter(
            F.when(step == end, has_post)
            .when(step == replica, mention_count > 0)
            .otherwise(True)
        )
        .select(
            "username",
            "step",
            F.when(step == replica, bucket - 1).otherwise(bucket).alias("block"),
            F.when(step == end, add_seconds(event_time, HOUR))
            .otherwise(event_time)
            .alias("at"),
            F.when(has_post & (step != replica), event_time).alias("posted_at"),
            *(
                F.when(step != end, F.col(name)).alias(name)
                for name in ("mentions", "track")
            ),
        )
    )

    desc_window = Window.partitionBy("username", "block").orderBy(F.desc("at"), "step")
    running_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = exploded.withColumns(
        {
            "passed": F.coalesce(F.sum("mentions").over(running_window), F.lit(0)),
            "nearest": F.last("track", ignorenulls=True).over(running_window),
        }
    )
    follow_up_count = F.sum(
        F.when(step == start, F.col("passed")).otherwise(-F.col("passed"))
    )
    first_track = F.when(
        follow_up_count > 0, F.max(F.when(step == start, F.col("nearest")))
    )
    return (
        running_totals.filter(F.col("posted_at").isNotNull())
        .groupBy("username", "block", "posted_at")
        .agg(follow_up_count.alias("mentions"), first_track.alias("first_track"))
        .drop("block")
    )
