"""Partitioning schemes for growing tables: by week or by key hash.

Both limit a table to a few thousand partitions, so a job can collect the ones it affects.
Existing table layouts depend on these schemes: rebuild the tables if you change one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.times import utc_day, week_start

HASH_BUCKETS = 16
FIRST_WEEK = date(1990, 1, 1)
LAST_WEEK = date(2090, 1, 2)


def hash_bucket(key_col: str) -> Column:
    """Return the `bucket` partition column, derived from a hash of the key."""
    return F.pmod(F.xxhash64(key_col), F.lit(HASH_BUCKETS)).cast("int").alias("bucket")


def week_partition_for_date(day: Column) -> Column:
    """Return the `week` partition column for a date, clamped to `FIRST_WEEK` and `LAST_WEEK`."""
    clamped = F.when(day < FIRST_WEEK, FIRST_WEEK).when(day > LAST_WEEK, LAST_WEEK)
    return clamped.otherwise(week_start(day)).alias("week")


def week_partition_for_timestamp(timestamp_col: str) -> Column:
    """Return the `week` partition column for a timestamp, based on its UTC date."""
    return week_partition_for_date(utc_day(F.col(timestamp_col)))


def collect_partition_values(df: DataFrame, partition_col: Column | str) -> list:
    """Collect the distinct partition values in `df` to the driver."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]
