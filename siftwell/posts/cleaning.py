"""Cleaning and deduplication of the collector's post records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.literals import unwrap_bytes_literal, unwrap_list_literal
from siftwell.functions.numbers import parse_count
from siftwell.functions.text import strip_symbols
from siftwell.functions.times import leading_date
from siftwell.operators.dedupe import dedupe
from siftwell.operators.projection import empty_strings_to_null

# Exports have no post id. The key is author, timestamp (to the second) and language, but not text.
POST_KEY = ("username", "date", "language")
POST_COLUMNS = ("date", "username", "language", "tweet", "all_hashtags", "followers")


def clean_posts(records: DataFrame) -> DataFrame:
    """Strip symbols from the text and unwrap the username and tags. Other columns pass through."""
    normalized_records = empty_strings_to_null(records).withColumnRenamed(
        "languange", "language"
    )
    return normalized_records.withColumns(
        {
            "tweet": strip_symbols(F.col("tweet")),
            "username": unwrap_bytes_literal(F.col("username")),
            "all_hashtags": unwrap_list_literal(F.col("all_hashtags")),
        }
    )


def post_day() -> Column:
    """Return the post's creation date, or null if `date` cannot be parsed."""
    return leading_date(F.col("date"))


def dedupe_posts(cleaned_posts: DataFrame) -> DataFrame:
    """Deduplicate on the post key, keeping one whole row per post."""
    return dedupe(cleaned_posts.select(*POST_COLUMNS), POST_KEY)


def get_distinct_post_keys(cleaned_posts: DataFrame) -> DataFrame:
    """Return the distinct post keys, which are sufficient for counting posts."""
    return cleaned_posts.select(*POST_KEY).distinct()


def explode_tags(cleaned_posts: DataFrame) -> DataFrame:
    """Explode each record's hashtag list into rows of post key and lower-cased `tag`."""
    exploded_tag = F.explode(F.split(F.lower("all_hashtags"), ","))
    tags = cleaned_posts.select(*POST_KEY, exploded_tag.alias("tag")).withColumn(
        "tag", F.trim("tag")
    )
    return tags.filter(F.col("tag") != "")


def get_distinct_post_tags(cleaned_posts: DataFrame) -> DataFrame:
    """Return the distinct pairs of post key and `tag` across all records."""
    return explode_tags(cleaned_posts).distinct()


def sightings(cleaned_posts: DataFrame) -> DataFrame:
    """Convert each record to a post observation with its run timestamp and follower count."""
    return cleaned_posts.select(
        *POST_KEY,
        F.col("run_at").alias("first_run_at"),
        F.col("run_at").alias("last_run_at"),
        parse_count(F.col("followers")).alias("followers"),
    )


def merge_post_observations(observations: DataFrame) -> DataFrame:
    """Return each post's first run, last run and maximum follower count in the last run.

    The merge is idempotent and order-independent, so its output can be merged with new observations.
    """
    latest = F.max(F.struct("last_run_at", "followers"))
    return observations.groupBy(*POST_KEY).agg(
        F.min("first_run_at").alias("first_run_at"),
        latest["last_run_at"].alias("last_run_at"),
        latest["followers"].alias("followers"),
    )
