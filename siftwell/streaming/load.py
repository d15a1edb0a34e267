"""Daily traffic, peak load and top sender for each topic partition.

Each batch stores partial sums by interval and by sender. Totals never decrease, so a day's peak
and top sender either stay the same or come from the keys updated by the current batch.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftwell.functions.times import DAY, floor_time, time_bucket_index, utc_day
from siftwell.operators.aggregates import count_by, sum_by
from siftwell.operators.ranking import argmax
from siftwell.sources.schemas import COUNT, DATE, TEXT, build_struct
from siftwell.sources.scratch import cached
from siftwell.sources.topics import Topic
from siftwell.streaming.batches import start_foreach_batch
from siftwell.streaming.state import HistoryTable, UpsertView, hour_slot, collect_slots

BURST_SECONDS = 10
PARTITION_DAY_FIELDS = {"msg_partition": COUNT, "day": DATE}
INTERVAL_BYTES_SCHEMA = build_struct(
    **PARTITION_DAY_FIELDS, interval=COUNT, bytes=COUNT
)
SENDER_COUNT_SCHEMA = build_struct(**PARTITION_DAY_FIELDS, msg_key=TEXT, sent=COUNT)
LOAD_REPORT_SCHEMA = build_struct(
    **PARTITION_DAY_FIELDS,
    messages=COUNT,
    total_bytes=COUNT,
    largest_bytes=COUNT,
    peak_bytes=COUNT,
    top_key=TEXT,
    top_key_messages=COUNT,
)


class LoadTables:
    """The load report and the per-batch partial sums it is computed from."""

    def __init__(self, spark: SparkSession, table: str) -> None:
        self.intervals = HistoryTable(spark, f"{table}_intervals")
        self.senders = HistoryTable(spark, f"{table}_senders")
        self.report = UpsertView(spark, table, list(PARTITION_DAY_FIELDS))


def start_load_monitor(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    settings: Mapping[str, str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one report row per partition and arrival day, starting from the earliest offset.

    Every message is counted, including resent and malformed ones, and sized by its raw value.
    `peak_bytes` is the highest volume in any 10-second interval, and `top_key` is the non-empty key
    with the most messages. `settings` are applied to the subscription via `Topic.with_settings`.
    """
    tables = LoadTables(spark, table)
    tables.intervals.declare(INTERVAL_BYTES_SCHEMA)
    tables.senders.declare(SENDER_COUNT_SCHEMA)
    tables.report.declare(LOAD_REPORT_SCHEMA)
    messages = topic.with_settings(settings or {}).subscribe(
        spark, checkpoint, "earliest"
    )
    message_sizes = messages.select(
        "msg_partition",
        utc_day(F.col("arrived_at")).alias("day"),
        "arrived_at",
        "msg_key",
        F.coalesce(F.octet_length("value"), F.lit(0)).cast(COUNT).alias("bytes"),
    )
    return start_foreach_batch(
        message_sizes, partial(update_load, tables), checkpoint, every
    )


def update_load(tables: LoadTables, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch into the report by arrival day. A replay starts from the same prior state."""
    arrived_at = F.col("arrived_at")
    interval = time_bucket_index(arrived_at, BURST_SECONDS).alias("interval")
    by_interval = sum_by(
        batch, [*PARTITION_DAY_FIELDS, interval, hour_slot(arrived_at)], "bytes"
    )
    keyed_messages = batch.filter(F.col("msg_key") != "")
    day_slot = hour_slot(floor_time(arrived_at, DAY))
    by_sender = count_by(
        keyed_messages, [*PARTITION_DAY_FIELDS, "msg_key", day_slot], "sent"
    )
    traffic = batch.groupBy(*PARTITION_DAY_FIELDS).agg(
        F.count("*").alias("messages"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("largest_bytes"),
    )
    previous_report = tables.report.before(batch_id, traffic).withColumnsRenamed(
        {"peak_bytes": "bytes", "top_key": "msg_key", "top_key_messages": "sent"}
    )
    with cached(by_interval), cached(by_sender):
        interval_totals = _update_running_totals(
            tables.intervals, by_interval, "bytes", batch_id
        )
        sender_totals = _update_running_totals(
            tables.senders, by_sender, "sent", batch_id
        )
        combined = previous_report
        for metrics in (traffic, interval_totals, sender_totals):
            combined = combined.unionByName(metrics, allowMissingColumns=True)
        daily_report = combined.groupBy(*PARTITION_DAY_FIELDS).agg(
            F.sum("messages").alias("messages"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("largest_bytes").alias("largest_bytes"),
            F.max("bytes").alias("peak_bytes"),
            argmax("msg_key", F.col("sent")).alias("top_key"),
            F.max("sent").alias("top_key_messages"),
        )
        tables.report.upsert(daily_report, batch_id)


def _update_running_totals(
    history: HistoryTable, batch_sums: DataFrame, measure: str, batch_id: int
) -> DataFrame:
    """Append a batch's partial sums and return the running totals for its keys."""
    key_columns = [name for name in batch_sums.columns if name != measure]
    history.append(batch_sums, batch_id)
    stored_sums = history.read(collect_slots(batch_sums)).filter(
        F.col("batch") < batch_id
    )
    # Deduplicate, because a replayed batch appends its sums again.
    previous_sums = (
        stored_sums.join(batch_sums, key_columns, "left_semi")
        .select(*batch_sums.columns, "batch")
        .distinct()
    )
    return sum_by(
        previous_sums.drop("batch").unionByName(batch_sums), key_columns, measure
    )
