"""Access to the archive, a directory with one Parquet table of raw records per input feed.

Analyses read the tables directly. For jobs that consume files or a topic, the archived records are
replayed unchanged in that format.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from siftwell.operators.projection import ensure_min_parallelism
from siftwell.sources import folders, schemas
from siftwell.sources.files import stream_folder, write_csv
from siftwell.sources.scratch import temporary_folder
from siftwell.sources.topics import FolderTopic

FEED_SCHEMAS = {
    "api_posts": schemas.API_POST,
    "scraped_posts": schemas.COLLECTED_POST,
    "post_file_lines": schemas.FILE_LINE,
    "case_reports": schemas.to_string_schema(schemas.CASE_REPORT),
    "case_file_lines": schemas.FILE_LINE,
    "invoice_lines": schemas.INVOICE_LINE,
    "track_catalog": schemas.TRACK,
    "topic_messages": schemas.MESSAGE,
}


def feed_path(spark: SparkSession, archive: str, feed: str) -> str:
    """Return the fully qualified URI of a feed's table."""
    return folders.qualify_path(spark, f"{archive}/{feed}.parquet")


def read_feed(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    """Read all archived records of a feed."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(
        feed_path(spark, archive, feed)
    )


def stream_feed(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    """Stream a feed's records directly from the archive."""
    return stream_folder(
        spark, _feed_glob(archive, feed), FEED_SCHEMAS[feed], "parquet"
    )


def get_archived_topic(archive: str) -> FolderTopic:
    """Return a topic backed by the archived messages."""
    return FolderTopic(_feed_glob(archive, "topic_messages"))


@contextmanager
def as_csv_files(rows: DataFrame) -> Iterator[str]:
    """Write `rows` as CSV and yield the path of the temporary directory, deleted on exit."""
    with temporary_folder(rows.sparkSession, "replay") as temp_dir:
        write_csv(ensure_min_parallelism(rows), temp_dir, mode="append")
        yield temp_dir


def _feed_glob(archive: str, feed: str) -> str:
    # File streams reject a single-file path but accept a glob matching a file or directory.
    return f"{archive}/{{{feed}.parquet}}"
