"""Reach and delay metrics for reposts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.operators.joins import join_dimension
from siftwell.operators.sequences import compute_exact_medians
from siftwell.posts.collection import FETCH_KEY, get_latest_posts
from siftwell.sources.scratch import materialize


def compute_repost_spread(fetched_posts: DataFrame) -> DataFrame:
    """Compute the repost count, reposter count, reach and delays for each reposted post.

    Uses the latest fetch of each post and does not follow repost chains. `reach` sums the maximum
    follower count of each reposter with a username. `author` and the delays are null if the
    original post was never fetched.
    """
    reposts = materialize(_extract_reposts(fetched_posts))
    has_username = F.col("username") != ""
    totals = (
        reposts.groupBy("original_id", "author", "username")
        .agg(
            F.count("*").alias("reposts"),
            F.max("followers").alias("followers"),
            F.min("delay").alias("delay"),
        )
        .groupBy("original_id", "author")
        .agg(
            F.sum("reposts").alias("reposts"),
            F.count_if(has_username).alias("reposters"),
            F.coalesce(F.sum(F.when(has_username, F.col("followers"))), F.lit(0)).alias(
                "reach"
            ),
            (F.min("delay") / 1e6).alias("first_delay_seconds"),
        )
    )
    medians = compute_exact_medians(reposts, "original_id", "delay").select(
        "original_id", (F.col("median") / 1e6).alias("median_delay_seconds")
    )
    return totals.join(medians, "original_id", "left")


def _extract_reposts(fetched_posts: DataFrame) -> DataFrame:
    """Return each repost with the original post's `author` and the `delay` in microseconds."""
    post_metadata = fetched_posts.select(
        *FETCH_KEY,
        F.unix_micros("created_at").alias("written"),
        F.col("user.screen_name").alias("username"),
        F.col("user.followers_count").alias("followers"),
        F.col("retweeted_status.id").alias("original_id"),
    )
    posts = materialize(get_latest_posts(post_metadata).drop("fetched_at"))
    originals = posts.select("id", "username", "written").toDF(
        "original_id", "author", "origin"
    )
    reposts = join_dimension(
        posts.dropna(subset="original_id"), originals, ["original_id"]
    )
    delay = (F.col("written") - F.col("origin")).alias("delay")
    return reposts.select("original_id", "author", "username", "followers", delay)
