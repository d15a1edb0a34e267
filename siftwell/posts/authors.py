"""Activity and follower statistics for post authors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.numbers import parse_count
from siftwell.operators.aggregates import count_by
from siftwell.operators.ranking import argmax
from siftwell.posts.cleaning import get_distinct_post_keys, post_day

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def summarize_author_activity(cleaned_posts: DataFrame) -> DataFrame:
    """Return each author's post count, active days, main language and follower counts.

    Follower counts come from the first and last run, taking the maximum if a run recorded several.
    """
    posts_with_author = cleaned_posts.dropna(subset="username")
    post_stats = (
        count_by(
            get_distinct_post_keys(posts_with_author), ["username", "language"], "posts"
        )
        .groupBy("username")
        .agg(
            F.sum("posts").alias("posts"),
            argmax("language", F.col("posts")).alias("main_language"),
        )
    )
    active_days = posts_with_author.groupBy("username").agg(
        F.count_distinct(post_day()).alias("active_days")
    )

    run_micros = F.unix_micros("run_at")
    follower_stats = (
        posts_with_author.withColumn("followers", parse_count(F.col("followers")))
        .dropna(subset="followers")
        .groupBy("username")
        .agg(
            F.max(F.struct(-run_micros, "followers"))["followers"].alias(
                "first_followers"
            ),
            F.max(F.struct(run_micros, "followers"))["followers"].alias(
                "last_followers"
            ),
        )
    )
    profiles = post_stats.join(active_days, "username").join(
        follower_stats, "username", "left"
    )
    return profiles.select(
        "username",
        "posts",
        "active_days",
        "main_language",
        "first_followers",
        "last_followers",
        F.try_subtract("last_followers", "first_followers").alias("follower_change"),
    )


def estimate_follower_quantiles(
    flat_posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate follower count percentiles over the flattened posts in each language."""
    probabilities = [percentile / 100 for percentile in percentiles]
    language_stats = (
        flat_posts.dropna(subset="followers")
        .groupBy("language")
        .agg(
            F.count("*").alias("posts"),
            F.percentile_approx("followers", probabilities, QUANTILE_ACCURACY).alias(
                "followers"
            ),
        )
    )
    percentile_pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), "followers"
    )
    percentile_rows = language_stats.select(
        "language", "posts", F.inline(percentile_pairs)
    )
    return percentile_rows.select("language", "percentile", "posts", "followers")
