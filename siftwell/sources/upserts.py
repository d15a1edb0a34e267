"""Idempotent incremental writes to partitioned tables, safe to interrupt and retry.

Only the partitions affected by the incoming rows are read and rewritten. Concurrent writes to the
same table are not supported.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from siftwell.operators.dedupe import dedupe
from siftwell.operators.joins import filter_new_keys
from siftwell.sources import folders
from siftwell.sources.partitions import collect_partition_values
from siftwell.sources.tables import Table

_READY = "_READY"
_APPLIED = "_APPLIED"
_EMPTIED = "_EMPTIED-"
# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def append_new(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    partitions: Collection | None = None,
) -> None:
    """Deduplicate `df` and append the rows whose keys are not already in the table.

    The keys must uniquely determine the other columns. Pass the affected `partitions` if known.
    """
    new_rows = df.distinct()
    if table.has_files():
        # An interrupted append may have written a partition without registering it in the catalog.
        table.spark.catalog.recoverPartitions(table.name)
        partitions = partitions or collect_partition_values(df, table.partition_by)
        new_rows = filter_new_keys(new_rows, table.read_partitions(partitions), keys)
    table.append(new_rows)


def merge(
    table: Table,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    partitions: Collection | None = None,
) -> None:
    """Upsert `changes`, using `merge_fn` to reduce the union of existing and incoming rows.

    `merge_fn` must be idempotent: reapplying the same changes must have no effect. It may move
    rows between the given `partitions` or into new ones. The output is fully staged before any
    partition is overwritten, so an interrupted merge loses no data and the next one completes it.
    """
    recover_interrupted_upserts(table)
    if not table.has_files():
        table.append(merge_fn(changes))
        return
    partitions = partitions or collect_partition_values(changes, table.partition_by)
    if not partitions:
        return
    staging_dir = folders.ManagedFolder(table.spark, _staging_root(table), "merge")
    data_dir = folders.ManagedFolder(table.spark, staging_dir.path, "rows")
    merged = merge_fn(table.read_partitions(partitions).unionByName(changes))
    merged.write.mode("append").parquet(data_dir.path)
    staged_rows = table.spark.read.schema(merged.schema).parquet(data_dir.path)
    for value in set(partitions) - set(
        collect_partition_values(staged_rows, table.partition_by)
    ):
        partition_name = _NULL_PARTITION if value is None else value
        folders.touch(table.spark, f"{staging_dir.path}/{_EMPTIED}{partition_name}")
    folders.touch(table.spark, f"{staging_dir.path}/{_READY}")
    _commit_staged(table, staging_dir.path)
    # Delete the data before the markers, so an interrupted cleanup cannot leave partial data
    # that appears ready to commit.
    data_dir.remove()
    staging_dir.remove()


def rebuild(table: Table, df: DataFrame) -> None:
    """Overwrite a table, first completing interrupted merges so they are not replayed later."""
    recover_interrupted_upserts(table)
    table.replace(df)


def recover_interrupted_upserts(table: Table) -> None:
    """Commit any earlier merges that were fully staged but not yet applied."""
    for name in folders.children(table.spark, _staging_root(table)):
        path = f"{_staging_root(table)}/{name}"
        entries = folders.children(table.spark, path)
        if (
            _READY in entries
            and _APPLIED not in entries
            and folders.contains_data(table.spark, path)
        ):
            _commit_staged(table, path)


def compact(source: Table, keys: Sequence[str], target: Table) -> None:
    """Overwrite `target` with `source` deduplicated by `keys`, leaving `source` unchanged."""
    if source.location == target.location:
        raise ValueError(f"{source.name} cannot be compacted into itself")
    target.replace(dedupe(source.read(), keys))


def _staging_root(table: Table) -> str:
    return f"{table.location}.staged"


def _commit_staged(table: Table, staging_path: str) -> None:
    table.replace_partitions(
        table.spark.read.parquet(staging_path, recursiveFileLookup=True)
    )
    for marker in folders.children(table.spark, staging_path):
        if marker.startswith(_EMPTIED):
            table.clear_partition(marker.removeprefix(_EMPTIED))
    folders.touch(table.spark, f"{staging_path}/{_APPLIED}")
