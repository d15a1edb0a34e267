"""Post language reports. Each function expects deduplicated input with one row per post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.operators.aggregates import count_by
from siftwell.operators.joins import join_null_safe, join_dimension
from siftwell.operators.ranking import argmax, top_k
from siftwell.operators.sequences import add_running_total
from siftwell.posts.cleaning import post_day
from siftwell.sources.scratch import materialize

INDONESIAN, ENGLISH = "in", "en"


def count_posts_in_language(posts: DataFrame, language: str = INDONESIAN) -> DataFrame:
    """Count posts that match `language` exactly, returning no rows if there are none."""
    return count_by(posts.filter(F.col("language") == language), ["language"], "posts")


def top_language(posts: DataFrame) -> DataFrame:
    """Return the language with the most posts."""
    return top_k(count_by(posts, ["language"], "posts"), "posts")


def count_daily_posts(posts: DataFrame) -> DataFrame:
    """Count posts by day and language."""
    return count_by(posts, [post_day().alias("day"), "language"], "posts")


def busiest_day(posts: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Return the day with the most posts in `language`, breaking ties by earliest day."""
    return top_k(
        count_daily_posts(posts.filter(F.col("language") == language)), "posts"
    )


def rank_languages(posts: DataFrame) -> DataFrame:
    """Rank languages by post count, with author count, share and busiest day. Ties share a rank."""
    post_stats = (
        count_daily_posts(posts)
        .groupBy("language")
        .agg(
            F.sum("posts").alias("posts"),
            argmax("day", F.col("posts")).alias("busiest_day"),
            F.max(F.when(F.col("day").isNotNull(), F.col("posts"))).alias(
                "busiest_day_posts"
            ),
        )
    )
    author_counts = posts.groupBy("language").agg(
        F.count_distinct("username").alias("authors")
    )
    language_stats = materialize(
        join_null_safe(post_stats, author_counts, ["language"])
    )

    rank_groups = add_running_total(
        count_by(language_stats, ["posts"], "tied"), [F.desc("posts")], "tied"
    )
    return join_dimension(language_stats, rank_groups, ["posts"]).select(
        "language",
        "posts",
        "authors",
        (F.col("posts") / language_stats.select(F.sum("posts")).scalar()).alias(
            "share"
        ),
        (F.col("running_total") - F.col("tied") + 1).alias("language_rank"),
        "busiest_day",
        "busiest_day_posts",
    )
