"""Encode `date|b'username'|urls` messages and parse track mentions from them.

The parsers support both batch and streaming DataFrames. A resent message is a duplicate mention.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.literals import unwrap_bytes_literal, wrap_bytes_literal
from siftwell.functions.payloads import (
    decode_payload,
    extract_track_id,
    join_fields,
    split_fields,
)
from siftwell.functions.text import empty_to_null
from siftwell.functions.times import format_utc, parse_utc
from siftwell.operators.projection import evaluate_once

MENTION_COLUMNS = ("date", "username", "urls", "id_song")
TIMED_MENTION_KEY = ("shared_at", "username", "urls")


def encode_messages(posts: DataFrame) -> DataFrame:
    """Encode each nested post as a message `value`, with the post id as `msg_key`."""
    value = join_fields(
        format_utc(F.col("created_at")),
        wrap_bytes_literal(F.col("user.screen_name")),
        F.array_join("entities.urls.expanded_url", " "),
    )
    return posts.select(
        F.col("id").cast("string").alias("msg_key"), value.alias("value")
    )


def parse_mentions(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message, even if malformed, into its three fields, track id and `keep` columns.

    Missing fields are null and empty fields stay empty. `id_song` is empty if no track is linked.
    """
    fields = split_fields(decode_payload(F.col("value")))
    urls = F.get("fields", 2)
    return messages.select(*keep, evaluate_once(fields=fields)).select(
        F.get("fields", 0).alias("date"),
        unwrap_bytes_literal(F.get("fields", 1)).alias("username"),
        urls.alias("urls"),
        evaluate_once(id_song=extract_track_id(urls)),
        *keep,
    )


def dedupe_mentions(mentions: DataFrame) -> DataFrame:
    """Deduplicate mentions. Different URLs count as separate mentions, even for the same track."""
    return mentions.select(*MENTION_COLUMNS).distinct()


def parse_shares(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse messages and keep those that link to a track, including duplicates."""
    return parse_mentions(messages, keep).filter(F.col("id_song") != "")


def parse_timed_shares(messages: DataFrame) -> DataFrame:
    """Return shares with a valid timestamp, replacing `date` with the parsed `shared_at`."""
    shared_at = evaluate_once(shared_at=parse_utc(F.col("date")))
    shares = parse_shares(messages).select(shared_at, "username", "urls", "id_song")
    return shares.filter(F.col("shared_at").isNotNull())


def has_sharer() -> Column:
    """Return a predicate matching mentions with a non-empty username."""
    return F.col("username") != ""


def count_sharers() -> Column:
    """Count distinct non-empty usernames as `sharers`."""
    return F.count_distinct(empty_to_null(F.col("username"))).alias("sharers")
