"""Ingest topic messages into landing tables, either as raw text or as deduplicated mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from siftwell.functions.payloads import SEPARATOR
from siftwell.sources.files import CSV_DIALECT, TIMESTAMP_OPTIONS
from siftwell.sources.schemas import MESSAGE, TEXT
from siftwell.sources.tables import Table
from siftwell.sources.topics import Topic
from siftwell.streaming.batches import start_foreach_batch, start_query
from siftwell.streaming.state import METADATA_SCHEMA, HistoryTable, hour_slot
from siftwell.tracks.mentions import (
    MENTION_COLUMNS,
    TIMED_MENTION_KEY,
    parse_mentions,
    parse_timed_shares,
)

POSITION_COLUMNS = ("msg_partition", "msg_offset", "arrived_at")
# Fields may contain line breaks, so the CSV files are not splittable and must stay small.
MESSAGES_PER_FILE = 1_000_000

# The message separator never appears in a field, so using it for null distinguishes null from "".
LANDING_CSV_OPTIONS = {
    **CSV_DIALECT,
    **TIMESTAMP_OPTIONS,
    "header": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "quoteAll": "true",
    "nullValue": SEPARATOR,
}


def get_or_create_landing_table(
    spark: SparkSession, name: str, with_position: bool = False
) -> Table:
    """Return the CSV table of parsed messages, creating it if it does not exist."""
    fields = [StructField(column, TEXT) for column in MENTION_COLUMNS]
    if with_position:
        fields += [MESSAGE[column] for column in POSITION_COLUMNS]
    table = Table(spark, name, "csv")
    table.declare(StructType(fields), **LANDING_CSV_OPTIONS)
    return table


def start_landing(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    with_position: bool = False,
    every: str | None = None,
    messages_per_file: int = MESSAGES_PER_FILE,
) -> StreamingQuery:
    """Parse every message from the earliest offset and append it to the table exactly once.

    `with_position` also stores each message's partition, offset and arrival time for auditing.
    """
    landing_table = get_or_create_landing_table(spark, table, with_position)
    messages = topic.subscribe(spark, checkpoint, "earliest")
    parsed = parse_mentions(messages, keep=POSITION_COLUMNS if with_position else ())
    writer = parsed.writeStream.format("csv").options(
        **LANDING_CSV_OPTIONS, path=landing_table.location
    )
    return start_query(
        writer.option("maxRecordsPerFile", messages_per_file), checkpoint, every
    )


def read_mention_stream(
    spark: SparkSession, topic: Topic, checkpoint: str
) -> DataFrame:
    """Read the topic's timestamped shares as a stream and add an hourly `slot` column."""
    shares = parse_timed_shares(topic.subscribe(spark, checkpoint))
    return shares.select("*", hour_slot(F.col("shared_at")))


def start_deduplicated_landing(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append mentions that have a timestamp and a track, deduplicating against the full history."""
    stream = read_mention_stream(spark, topic, checkpoint)
    mentions_table = HistoryTable(spark, table)
    mentions_table.declare(stream.schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        mentions_table.append_new(batch, TIMED_MENTION_KEY, batch_id)

    return start_foreach_batch(stream, append_batch, checkpoint, every)


def read_deduplicated_mentions(spark: SparkSession, table: str) -> DataFrame:
    """Read the mentions written so far by `start_deduplicated_landing`."""
    return HistoryTable(spark, table).table.read().drop(*METADATA_SCHEMA.names)
