"""Shared DataFrame helpers for the operators: row keys, expression binding and materialization.

Results are computed on narrow rows and joined back to the documents on `ROW_KEY`. Its `variant`
column is a hash of the text, which distinguishes different texts that share an id.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.sources.scratch import materialize, materialize_bucketed

ROW_KEY = ["doc_id", "variant"]
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch to Python keeps several copies of it in memory, all outside the executor heap.
    ARROW_BATCH_BYTES_KEY: "4m",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> list[Column]:
    """Return the column expressions that compute `ROW_KEY` for a document."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the row key and `text` of every row."""
    return documents.select(*row_key(), text_or_empty().alias("text"))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select the row key and `text` of rows with a non-null `doc_id`."""
    return select_keyed_texts(documents.filter(F.col("doc_id").isNotNull()))


def join_texts(keyed_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Add `text` by joining on `ROW_KEY`. Documents are deduplicated first to avoid join fan-out."""
    return (
        select_texts_with_id(documents).dropDuplicates(ROW_KEY).join(keyed_df, ROW_KEY)
    )


def nest_rows(documents: DataFrame) -> DataFrame:
    """Select the row key and nest all columns in a `row` struct to avoid name collisions."""
    return documents.select(*row_key(), F.struct("*").alias("row"))


def unnest_rows(nested_df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct created by `nest_rows`, adding or replacing the given columns."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return nested_df.select(row.alias("row")).select("row.*")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` reads it in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def use_small_batches(spark: SparkSession) -> None:
    """Set the Arrow batch size of `materialize_step` session-wide, for lazily evaluated results."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, MATERIALIZE_CONF[ARROW_BATCH_BYTES_KEY])


def materialize_step(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame in shared scratch space and clean up its upstream shuffle files.

    Python UDFs receive whole rows in small batches. The session config is restored afterwards.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in MATERIALIZE_CONF}
    try:
        for name, value in MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(df, folder)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def materialize_by_keys(df: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Like `materialize_step`, but preserve the partitioning of data last shuffled by `keys`."""
    conf = df.sparkSession.conf
    # Allowing a second concurrent writer lets a task with a single bucket skip the pre-write sort.
    overrides = MATERIALIZE_CONF | {"spark.sql.maxConcurrentOutputFileWriters": "2"}
    with ExitStack() as stack:
        for name, value in overrides.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize_bucketed(df, keys, get_shuffle_partitions(df), folder)
