"""Topic monitoring: message tailing, word counts and lateness metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from siftwell.functions.payloads import decode_payload, split_field
from siftwell.functions.times import HOUR, MINUTE, floor_time, parse_utc
from siftwell.operators.aggregates import sum_by, word_count
from siftwell.operators.projection import evaluate_once
from siftwell.operators.ranking import preview
from siftwell.sources import folders
from siftwell.sources.schemas import COUNT, INSTANT, TEXT, build_struct
from siftwell.sources.tables import Table
from siftwell.sources.topics import StartingOffsets, Topic
from siftwell.streaming.batches import start_query, write_batch

TAILED_MESSAGE_SCHEMA = build_struct(msg_partition=COUNT, msg_offset=COUNT, value=TEXT)
WORD_COUNT_SCHEMA = build_struct(window_start=INSTANT, word=TEXT, occurrences=COUNT)


def start_tail(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    start: StartingOffsets = "latest",
    output_path: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Print up to 20 decoded messages per batch, and write all messages to `output_path` if set."""

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        (write_batch(batch, output_path, batch_id) if output_path else batch).show(
            20, truncate=100
        )

    if output_path:
        folders.create(spark, output_path)
    messages = topic.subscribe(spark, checkpoint, start).select(
        TAILED_MESSAGE_SCHEMA.names
    )
    decoded = messages.withColumn("value", decode_payload(F.col("value")))
    return start_query(decoded.writeStream.foreachBatch(show_batch), checkpoint, every)


def read_tailed_messages(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the messages written by `start_tail`."""
    return _read_batches(spark, output_path, TAILED_MESSAGE_SCHEMA)


def start_word_count(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    checkpoint: str,
    interval_seconds: int = 10,
    start: StartingOffsets = "latest",
    every: str | None = None,
) -> StreamingQuery:
    """Count words per tumbling window of arrival time, and print each batch's top ten counts.

    The query is stateless: each batch writes its own partial counts, and `read_word_counts` sums
    them for windows that span multiple batches.
    """

    def count_words(batch: DataFrame, batch_id: int) -> None:
        windowed = batch.withColumn(
            "window_start", floor_time(F.col("arrived_at"), interval_seconds)
        )
        counts = word_count(windowed, decode_payload(F.col("value")), ["window_start"])
        preview(
            write_batch(counts, output_path, batch_id),
            [F.desc("occurrences"), "word"],
            10,
        )

    folders.create(spark, output_path)
    messages = topic.subscribe(spark, checkpoint, start).select("arrived_at", "value")
    return start_query(
        messages.writeStream.foreachBatch(count_words), checkpoint, every
    )


def read_word_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the total occurrences per window and word from the output of `start_word_count`."""
    counts = _read_batches(spark, output_path, WORD_COUNT_SCHEMA)
    return sum_by(counts, ["window_start", "word"], "occurrences")


def _read_batches(
    spark: SparkSession, output_path: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(output_path).select(schema.names)


class LatenessTables:
    """The output tables of the lateness monitor."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.hours = Table(spark, f"{database}.message_delays")
        self.late = Table(spark, f"{database}.late_messages")


def start_lateness_monitor(
    spark: SparkSession,
    topic: Topic,
    database: str,
    checkpoint: str,
    tolerance_seconds: int = 10 * MINUTE,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Count early, on-time and late messages per event-time hour, and store the late messages.

    Starts one query for each output. The aggregation is stateful and has no watermark, which is
    safe here because the state holds only one row per hour.
    """
    tables = LatenessTables(spark, database)
    event_time = parse_utc(split_field(decode_payload(F.col("value")), 0))
    delay = F.col("delay_seconds")
    is_late = delay > tolerance_seconds
    messages = (
        topic.subscribe(spark, checkpoint)
        .select("*", evaluate_once(sent_at=event_time))
        .filter(F.col("sent_at").isNotNull())
        .withColumn(
            "delay_seconds",
            (F.unix_micros("arrived_at") - F.unix_micros("sent_at")) / 1e6,
        )
    )
    hourly_stats = messages.groupBy(
        floor_time(F.col("sent_at"), HOUR).alias("hour_start")
    ).agg(
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay.between(0, tolerance_seconds)).alias("on_time"),
        F.count_if(is_late).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )
    tables.hours.declare(hourly_stats.schema)
    tables.late.declare(messages.schema)

    stats_writer = hourly_stats.writeStream.outputMode("complete").foreachBatch(
        lambda batch, batch_id: tables.hours.load(batch)
    )
    late_writer = (
        messages.filter(is_late)
        .writeStream.format("parquet")
        .option("path", tables.late.location)
    )
    return [
        start_query(stats_writer, f"{checkpoint}/hours", every),
        start_query(late_writer, f"{checkpoint}/late", every),
    ]
