"""Scratch space for intermediate results, in the shared folder named by `spark.checkpoint.dir`.

What is written here outlives any executor, so a lost one costs a re-read and no recomputation.
Each application works in a folder of its own, which goes away when the application ends.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from siftwell.sources.folders import ManagedFolder


@dataclass
class _Workspace:
    folder: ManagedFolder
    databases: list[str] = field(default_factory=list)


# Keyed by application ID, then by shared root.
_workspaces: dict[str, dict[str, _Workspace]] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_workspace(spark: SparkSession) -> _Workspace:
    root = get_shared_root(spark)
    workspaces = _workspaces.setdefault(spark.sparkContext.applicationId, {})
    if root not in workspaces:
        folder = ManagedFolder(spark, root, "siftwell")
        folder.remove_at_exit()
        workspaces[root] = _Workspace(folder)
    return workspaces[root]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_workspace(spark).folder.path}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a new scratch folder and delete it when the context exits."""
    folder = ManagedFolder(spark, _get_workspace(spark).folder.path, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def scratch_database(spark: SparkSession) -> str:
    """Create an empty database in scratch space and return its name."""
    name = f"siftwell_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :path",
        {"path": scratch_path(spark, "database")},
    )
    _get_workspace(spark).databases.append(name)
    return name


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch space now, invalidating DataFrames that read from it."""
    for workspace in _workspaces.pop(spark.sparkContext.applicationId, {}).values():
        for name in workspace.databases:
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
        workspace.folder.remove()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to Parquet under `folder` (scratch space by default) and read them back.

    This truncates the lineage and lets Spark plan downstream joins from actual file sizes.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid4().hex}" if folder else scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], num_buckets: int, folder: str
) -> DataFrame:
    """Materialize `rows` bucketed by `keys`.

    Joins and aggregations on exactly these keys do not shuffle the result. The input should
    already be hash partitioned by `keys` into `num_buckets` partitions; otherwise every task
    writes a file to every bucket.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid4().hex}"
    database = scratch_database(spark)
    try:
        rows.write.bucketBy(num_buckets, *keys).saveAsTable(
            f"{database}.step", "parquet", path=path
        )
        return spark.table(f"{database}.step")
    finally:
        # Bucketing requires a table. It is external, so its files and the returned DataFrame
        # remain valid after the drop.
        spark.sql(f"DROP DATABASE {database} CASCADE")


def materialize_measured(
    rows: DataFrame, folder: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return the named aggregates observed during the write."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics), folder), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
