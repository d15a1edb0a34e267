"""Message topics backed by Kafka or by a folder of Parquet files that emulates a broker.

Both produce the `schemas.MESSAGE` schema, so streaming jobs can use them interchangeably.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Literal, Protocol, Self, get_args
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from siftwell.sources import folders
from siftwell.sources.files import stream_folder
from siftwell.sources.schemas import MESSAGE

StartingOffsets = Literal["earliest", "latest"]
# Prefixes of the Spark Kafka connector options whose names contain a dot.
CONNECTOR_PREFIXES = ("kafka.", "kafkaconsumer.", "fetchoffset.")


class Topic(Protocol):
    """The topic interface used by streaming jobs."""

    def with_settings(self, settings: Mapping[str, str]) -> Self:
        """Return the topic with additional consumer settings that override existing ones.

        Accepts connector options, such as `failOnDataLoss`, and native Kafka properties, such as
        `group.id` and `fetch.max.bytes`.
        """

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Stream the messages. `start` applies only if `checkpoint` has no offsets yet."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of `msg_key` and `value` strings."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath.

    Each batch is read by at least `min_partitions` tasks, regardless of the topic's partition
    count. Extra `options` are passed to the connector and override the other settings. Those
    prefixed with `kafka.`, such as security settings and fetch sizes, also apply to producers.
    """

    servers: str
    name: str
    max_batch_messages: int = 1_000_000_000
    fail_on_data_loss: bool = True
    min_partitions: int = 64
    max_task_messages: int = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, str]) -> Self:
        overrides = {_to_option_name(name): value for name, value in settings.items()}
        return replace(self, options={**self.options, **overrides})

    def source_options(self, start: StartingOffsets) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": _validate_starting_offsets(start),
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "minPartitions": str(self.min_partitions),
            "maxRecordsPerPartition": str(self.max_task_messages),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        client_options = {
            k: v for k, v in self.options.items() if k.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **client_options,
        }

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        records = (
            spark.readStream.format("kafka")
            .options(**self.source_options(start))
            .load()
        )
        return from_kafka_records(records)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        records = messages.select(F.col("msg_key").alias("key"), "value")
        return records.writeStream.format("kafka").options(**self.sink_options())


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder, where each new file is a batch of messages.

    Write to it with either `deliver` or a single stream through `writer`, not both: once a stream
    writes to a folder, readers see only the files in that stream's commit log.
    """

    path: str

    def with_settings(self, settings: Mapping[str, str]) -> Self:
        """Return the topic unchanged, since a folder has no consumer to configure."""
        return self

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        messages = stream_folder(spark, self.path, MESSAGE, "parquet")
        marker_path = f"{checkpoint}/_SUBSCRIBED"
        if _validate_starting_offsets(start) == "latest" and not folders.exists(
            spark, marker_path
        ):
            # No-op batches advance the checkpoint past the backlog without reading any files.
            noop = messages.writeStream.foreachBatch(lambda batch, batch_id: None)
            noop.trigger(availableNow=True).start(
                checkpointLocation=checkpoint
            ).awaitTermination()
        folders.touch(spark, marker_path)
        return messages

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a Parquet stream writer. With no broker, messages get no partition or offset."""
        records = messages.select(
            F.current_timestamp().alias("arrived_at"),
            "msg_key",
            F.col("value").cast("binary"),
        )
        return records.writeStream.format("parquet").option("path", self.path)

    def deliver(self, messages: DataFrame) -> None:
        """Add recorded messages, with their partitions, offsets and arrival times."""
        messages.select(MESSAGE.names).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE).parquet(self.path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the `schemas.MESSAGE` schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        "value",
    )


def open_topic(address: str) -> Topic:
    """Return the topic at `kafka://host:port[,...]/name[?option=value&...]` or a folder path."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    location, _, query_string = address.partition("?")
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://servers/topic, got {location!r}")
    return KafkaTopic(servers, name).with_settings(dict(parse_qsl(query_string)))


def _to_option_name(setting: str) -> str:
    # The connector silently ignores Kafka properties without the `kafka.` prefix.
    needs_prefix = "." in setting and not setting.lower().startswith(CONNECTOR_PREFIXES)
    return f"kafka.{setting}" if needs_prefix else setting


def _validate_starting_offsets(start: StartingOffsets) -> StartingOffsets:
    if start not in get_args(StartingOffsets):
        raise ValueError(f"start must be 'earliest' or 'latest', got {start!r}")
    return start
