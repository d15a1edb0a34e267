"""Named catalog tables that jobs overwrite, append to and read."""

import json
import re
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell.sources import folders

# File formats that embed their schema.
SELF_DESCRIBING_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class Table:
    """A table called `database.table`, stored in a folder of that name under its database.

    The table is external, so files left by a stopped write never block the next one, and a
    session without a lasting metastore finds the table again by its folder.
    """

    spark: SparkSession
    name: str
    format: str = "parquet"
    partition_by: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+\.\w+", self.name, re.ASCII):
            raise ValueError(
                f"expected a name of the form database.table, got {self.name!r}"
            )

    @property
    def location(self) -> str:
        """The table's storage location. Creates the database if it does not exist."""
        catalog = self.spark.catalog
        if catalog.tableExists(self.name):
            details = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.name} AS JSON"
            ).first()[0]
            return json.loads(details)["location"]
        self._create_database()
        database, table = self.name.split(".")
        return f"{unquote(catalog.getDatabase(database).locationUri)}/{table.lower()}"

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it if only its files remain."""
        catalog = self.spark.catalog
        if catalog.tableExists(self.name):
            return True
        location = self.location
        if self.format not in SELF_DESCRIBING_FORMATS or not folders.contains_data(
            self.spark, location
        ):
            return False
        catalog.createTable(self.name, location, self.format)
        if any(column.isPartition for column in catalog.listColumns(self.name)):
            catalog.recoverPartitions(self.name)
        return True

    def has_files(self) -> bool:
        """Return whether the table exists and has data files."""
        return self.exists() and folders.contains_data(self.spark, self.location)

    def declare(
        self, schema: StructType, location: str | None = None, **options: str
    ) -> None:
        """Create the table if it does not exist, at `location` or in its default folder."""
        if self.spark.catalog.tableExists(self.name):
            return
        self._create_database()
        if location is None:
            location = self.location
            folders.create(self.spark, location)
        options["path"] = folders.qualify_path(self.spark, location)
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) "
            f"USING {self.format} {partition_clause} "
            f"OPTIONS ({', '.join(f'`{option}` = :{option}' for option in options)})",
            options,
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows added by other sessions and streams."""
        if not self.exists():
            raise LookupError(f"table {self.name} has not been written yet")
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the partitions with the given values; `None` selects the null partition."""
        partition = F.col(self.partition_by)
        predicate = partition.isin([value for value in values if value is not None])
        return self.read().filter(
            (predicate | partition.isNull()) if None in values else predicate
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite both the table's data and its schema with those of `df`."""
        self._create_from(self._regrouped(df))

    def load(self, df: DataFrame) -> None:
        """Overwrite the table's data but keep its definition. `df` needs a compatible schema."""
        self.declare(df.schema)
        df.select(self.read().columns).write.insertInto(self.name, overwrite=True)

    def append(self, df: DataFrame, regroup: bool = True) -> None:
        """Append `df` as new files, creating the table on first use.

        Pass `regroup=False` to skip the rebalance shuffle when all rows belong to one partition.
        """
        df = self._regrouped(df) if regroup else df
        if self.exists():
            df.select(self.read().columns).write.insertInto(self.name)
        else:
            self._create_from(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if not self.exists():
            self.replace(df)
            return
        self._overwriter(self._regrouped(df), "dynamic").save(self.location)
        self.spark.catalog.recoverPartitions(self.name)

    def clear_partition(self, value: str) -> None:
        """Truncate a partition, given its `value` as it appears in the partition path."""
        schema = self.read().drop(self.partition_by).schema
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        writer = (
            self.spark.range(0)
            .select(*null_cols)
            .write.format(self.format)
            .mode("overwrite")
        )
        writer.save(f"{self.location}/{self.partition_by}={value}")

    def _create_database(self) -> None:
        database = self.name.split(".")[0]
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def _create_from(self, df: DataFrame) -> None:
        self._overwriter(df, "static").option("path", self.location).saveAsTable(
            self.name
        )

    def _regrouped(self, df: DataFrame) -> DataFrame:
        # Rebalancing merges small partitions into few files and splits large ones across tasks.
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _overwriter(self, df: DataFrame, mode: str) -> DataFrameWriter:
        writer = df.write.format(self.format).mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by).option(
                "partitionOverwriteMode", mode
            )
        return writer
