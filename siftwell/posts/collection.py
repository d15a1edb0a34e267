"""Search, flatten and export the nested posts returned by the social media API."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.literals import wrap_bytes_literal, wrap_list_literal
from siftwell.functions.text import contains_all, flatten_newlines
from siftwell.functions.times import format_utc
from siftwell.operators.ranking import first_row_per_group

DEFAULT_TAGS = ("covid19",)
DEFAULT_PHRASE = " ".join(f"#{tag}" for tag in DEFAULT_TAGS)
EXPORT_LIMIT = 1_000
FETCH_KEY = ["id", "fetched_at"]


def parse_phrase_hashtags(phrase: str) -> list[str]:
    """Extract the hashtags from a search phrase, raising ValueError if there are none."""
    tags = re.findall(r"#(\w+)", phrase)
    if not tags:
        raise ValueError(f"the search phrase {phrase!r} holds no #hashtag")
    return tags


def entity_hashtags() -> Column:
    """Return the text of each of a post's hashtag entities, in order."""
    return F.col("entities.hashtags.text")


def is_repost() -> Column:
    """Check whether the post is a repost."""
    return F.col("retweeted_status").isNotNull()


def matches_search(tags: Sequence[str]) -> Column:
    """Check whether the post is an original that contains all of `tags`, ignoring case."""
    required_tags = F.array(*(F.lower(F.lit(tag)) for tag in tags))
    post_tags = F.transform(entity_hashtags(), lambda tag: F.lower(tag))
    return ~is_repost() & (F.array_size(F.array_except(required_tags, post_tags)) == 0)


def newest_first() -> list[Column]:
    """Return the sort order for search results: newest first, then by descending id."""
    return [F.desc_nulls_last("created_at"), F.desc("id")]


def get_latest_posts(posts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the most recently fetched row for each post, optionally per `within` group."""
    return first_row_per_group(posts, ["id", *within], [F.desc("fetched_at")])


def find_search_hits(
    posts: DataFrame, tags: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the ids and timestamps of original posts whose latest fetch has all of `tags`."""
    candidates = posts.select(
        *FETCH_KEY, "created_at", *within, matches_search(tags).alias("matches")
    )
    return get_latest_posts(candidates, within).filter("matches").drop("matches")


def join_full_posts(posts: DataFrame, hits: DataFrame) -> DataFrame:
    """Look up the full row for each hit, so searches can rank rows without the post text."""
    return posts.join(hits.select(FETCH_KEY), FETCH_KEY, "left_semi").dropDuplicates(
        FETCH_KEY
    )


def hashtag_search(
    posts: DataFrame, tags: Sequence[str], limit: int = EXPORT_LIMIT
) -> DataFrame:
    """Return the `limit` newest original posts whose latest fetch has all of `tags`."""
    top_hits = find_search_hits(posts, tags).orderBy(*newest_first()).limit(limit)
    return join_full_posts(posts, top_hits).orderBy(*newest_first()).limit(limit)


def filter_by_keywords(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return posts whose text contains all `keywords`, ignoring case and order."""
    return posts.filter(contains_all(F.col("full_text"), keywords))


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Flatten each nested post into a single typed row."""
    return posts.select(
        "id",
        "created_at",
        flatten_newlines(F.col("full_text")).alias("tweet"),
        F.col("user.screen_name").alias("username"),
        entity_hashtags().alias("hashtags"),
        F.col("user.followers_count").alias("followers"),
        F.col("lang").alias("language"),
        is_repost().alias("is_repost"),
    )


def to_export_records(posts: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Select the `keep` columns followed by the six fields of the collector's export schema."""
    return posts.select(
        *keep,
        format_utc(F.col("created_at")).alias("date"),
        flatten_newlines(F.col("full_text")).alias("tweet"),
        wrap_bytes_literal(F.col("user.screen_name")).alias("username"),
        wrap_list_literal(entity_hashtags()).alias("all_hashtags"),
        F.col("user.followers_count").alias("followers"),
        F.col("lang").alias("languange"),
    )
