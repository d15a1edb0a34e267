"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.plans.expected import load_expected_sql
from tests.support import assert_same_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉTÉ été no\u00a0break line\u2028separator 😀 漢字 \x00 e\u0301",
    "1234 5678 !!!",
    "x" * 5_000,
]
# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row variant unit node size count key start end shard answer spans a.b".split()
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing fields with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as the value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that collected rows retain the values added by `with_conflicting_columns`."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are unlikely to contain duplicate 5-grams."""
    return [f"wé{rng.randrange(100_000)}" for _ in range(num_words)]


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return text.encode().lower().decode()


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    """Assert that a query over `documents` matches the reference SQL file of the same name."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(load_expected_sql(query)).fetchall()
    assert_same_rows(query(spark, data_dir), expected)
