"""Follower count history per author, as a type 2 slowly changing dimension (SCD2).

Each version stores the `runs` that observed its count, so a late-arriving run can split it. Records
are first reduced to one per author and run, so the schedule bounds an author's row count
regardless of post volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.numbers import parse_count

VERSION_COLUMNS = ("username", "valid_from", "valid_to", "last_seen_at", "followers")


def extract_follower_versions(cleaned_posts: DataFrame) -> DataFrame:
    """Build an open-ended, single-run version from each record with an author and follower count."""
    return (
        cleaned_posts.filter(F.col("username") != "")
        .select(
            "username",
            F.col("run_at").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
            F.col("run_at").alias("last_seen_at"),
            parse_count(F.col("followers")).alias("followers"),
            F.array("run_at").alias("runs"),
        )
        .dropna(subset="followers")
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge overlapping versions into consecutive ones, using the maximum count within each run.

    Each change in the count starts a new version; an author's current version has a null `valid_to`.
    The merge is idempotent and order-independent, so its output can be merged with new versions.
    """
    follower_counts = (
        versions.select("username", "followers", F.explode("runs").alias("run_at"))
        .groupBy("username", "run_at")
        .agg(F.max("followers").alias("followers"))
    )
    author_window = Window.partitionBy("username").orderBy("run_at")
    count_changed = (
        ~F.lag("followers").over(author_window).eqNullSafe(F.col("followers"))
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("username").orderBy("valid_from")
    )
    return (
        follower_counts.withColumn("opened_at", F.when(count_changed, F.col("run_at")))
        .withColumn("valid_from", F.max("opened_at").over(author_window))
        .groupBy("username", "valid_from", "followers")
        .agg(F.sort_array(F.collect_list("run_at")).alias("runs"))
        .withColumns({"valid_to": next_valid_from, "last_seen_at": F.array_max("runs")})
        .select(*VERSION_COLUMNS, "runs")
    )
