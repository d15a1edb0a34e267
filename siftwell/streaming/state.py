"""Append-only tables that persist streaming state between micro-batches.

Every row has a `slot`: its hour index or a hash of its key. Consecutive slots share a partition
(the `shelf` column) and are sorted within its files, so reading a batch's slots prunes the other
partitions, files and pages. Rows carry batch IDs, so these tables are tied to a single checkpoint.
"""

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell.functions.times import HOUR, time_bucket_index
from siftwell.operators.joins import join_null_safe, filter_new_keys
from siftwell.operators.ranking import first_row_per_group
from siftwell.sources.partitions import (
    FIRST_WEEK,
    HASH_BUCKETS,
    LAST_WEEK,
    collect_partition_values,
)
from siftwell.sources.schemas import COUNT, build_struct
from siftwell.sources.tables import Table
from siftwell.sources.upserts import recover_interrupted_upserts, merge

SLOTS_PER_PARTITION = 7 * 24
BATCHES_PER_COMPACTION = 100
METADATA_SCHEMA = build_struct(slot=COUNT, batch=COUNT, shelf=COUNT)

Slots = Collection[int | None]


def hour_slot(timestamp: Column) -> Column:
    """Return the hourly `slot` of a timestamp, clamped to the supported date range."""
    min_slot, max_slot = (
        (week - date(1970, 1, 1)).days * 24 for week in (FIRST_WEEK, LAST_WEEK)
    )
    hour = time_bucket_index(timestamp, HOUR)
    return (
        F.when(hour < min_slot, min_slot)
        .when(hour > max_slot, max_slot)
        .otherwise(hour)
        .alias("slot")
    )


def hash_slot(*key: str) -> Column:
    """Hash the key columns to a `slot`."""
    return F.pmod(F.xxhash64(*key), F.lit(HASH_BUCKETS * SLOTS_PER_PARTITION)).alias(
        "slot"
    )


def collect_slots(df: DataFrame) -> Slots:
    """Collect the distinct slots to the driver. Hour and hash slots have bounded cardinality."""
    return collect_partition_values(df, "slot")


def expand_slots(slots: Slots, offsets: Iterable[int]) -> set[int]:
    """Return every slot shifted by each of the given offsets."""
    return {slot + offset for offset in offsets for slot in slots}


def in_slots(slot: Column, slots: Slots) -> Column:
    """Return a predicate that tests whether `slot` is in `slots`, where `None` matches null."""
    is_listed = slot.isin([value for value in slots if value is not None])
    return is_listed | slot.isNull() if None in slots else is_listed


class HistoryTable:
    """An append-only table clustered by `slot`, with each row's batch ID stored in `batch`."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.table = Table(spark, name, partition_by="shelf")

    def declare(self, schema: StructType) -> None:
        """Create the table if needed, and recover partitions written by an interrupted job."""
        data_fields = [
            field for field in schema if field.name not in METADATA_SCHEMA.names
        ]
        if self.table.spark.catalog.tableExists(self.table.name):
            self.table.spark.catalog.recoverPartitions(self.table.name)
        self.table.declare(StructType([*data_fields, *METADATA_SCHEMA]))

    def read(self, slots: Slots) -> DataFrame:
        """Read the rows in the given slots."""
        partitions = {
            slot if slot is None else slot // SLOTS_PER_PARTITION for slot in slots
        }
        return self.table.read_partitions(partitions).filter(
            in_slots(F.col("slot"), slots)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df`, which must have a `slot` column."""
        partition = F.floor(F.col("slot") / SLOTS_PER_PARTITION)
        with_metadata = df.withColumns(
            {"batch": F.lit(batch_id).cast(COUNT), "shelf": partition}
        )
        sorted_df = with_metadata.hint("rebalance", "shelf").sortWithinPartitions(
            "shelf", "slot"
        )
        self.table.append(sorted_df, regroup=False)

    def append_new(self, df: DataFrame, key: Sequence[str], batch_id: int) -> Slots:
        """Append the distinct rows with new keys, and return the slots of all input rows.

        The key must uniquely determine the other columns.
        """
        slots, new_rows = collect_slots(df), df.distinct()
        if self.table.has_files():
            new_rows = filter_new_keys(new_rows, self.read(slots), key)
        self.append(new_rows, batch_id)
        return slots


class UpsertView:
    """A view of the latest row per key, backed by the changelog table `<name>_changes`."""

    def __init__(self, spark: SparkSession, name: str, key: Sequence[str]) -> None:
        self.name, self.key = name, list(key)
        self.changes = HistoryTable(spark, f"{name}_changes")

    def declare(self, schema: StructType) -> None:
        """Create the table and view if they do not exist, and finish any interrupted compaction."""
        self.changes.declare(schema)
        table = self.changes.table
        recover_interrupted_upserts(table)
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY batch DESC)"
        table.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS SELECT {', '.join(schema.names)} "
            f"FROM (SELECT *, {row_number_sql} AS age FROM {table.name}) WHERE age = 1"
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self.changes.table.read()).drop(*METADATA_SCHEMA.names)

    def before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Return the rows for `keys` as they were before `batch_id`, even during a replay."""
        keys = keys.select(self.key)
        stored_rows = self.changes.read(
            collect_slots(keys.select(hash_slot(*self.key)))
        )
        previous_rows = join_null_safe(
            stored_rows.filter(F.col("batch") < batch_id), keys, self.key, "semi"
        )
        return self._latest(previous_rows).drop(*METADATA_SCHEMA.names)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key, periodically compacting the changelog to remove superseded rows."""
        self.changes.append(df.select("*", hash_slot(*self.key)), batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self._compact(batch_id)

    def _latest(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        return first_row_per_group(df, [*self.key, *extra_keys], [F.desc("batch")])

    def _compact(self, batch_id: int) -> None:
        def drop_superseded_rows(df: DataFrame) -> DataFrame:
            # Retain the rows this batch replaced, because replaying the batch needs them.
            retained = self._latest(
                df.withColumn("_now", F.col("batch") == batch_id), "_now"
            )
            return retained.drop("_now")

        table = self.changes.table
        merge(table, table.read().limit(0), drop_superseded_rows, range(HASH_BUCKETS))
