"""Plans that apply each column function to its feed and return the `raw` value and its `result`.

Filter the output to see what a cleaning rule changes, or which values a parser rejects.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions import literals, numbers, payloads, text, times
from siftwell.posts.collection import entity_hashtags
from siftwell.retail import cleaning
from siftwell.sources.archive import read_feed


def _select_raw_and_result(
    df: DataFrame, column: str, function: Callable[[Column], Column]
) -> DataFrame:
    return df.select(
        F.col(column).alias("raw"), function(F.col(column)).alias("result")
    )


def _transform_descriptions(
    spark: SparkSession, archive: str, function: Callable
) -> DataFrame:
    return _select_raw_and_result(
        read_feed(spark, archive, "invoice_lines"), "description", function
    )


def strip_symbols(spark: SparkSession, archive: str) -> DataFrame:
    """Remove emoji, symbols and control characters from post text."""
    return _select_raw_and_result(
        read_feed(spark, archive, "scraped_posts"), "tweet", text.strip_symbols
    )


def strip_apostrophes(spark: SparkSession, archive: str) -> DataFrame:
    """Remove apostrophes from artist lists."""
    return _select_raw_and_result(
        read_feed(spark, archive, "track_catalog"), "artists", text.strip_apostrophes
    )


def unwrap_bytes_literal(spark: SparkSession, archive: str) -> DataFrame:
    """Strip the enclosing b'...' from usernames."""
    posts = read_feed(spark, archive, "scraped_posts")
    return _select_raw_and_result(posts, "username", literals.unwrap_bytes_literal)


def unwrap_list_literal(spark: SparkSession, archive: str) -> DataFrame:
    """Strip brackets and apostrophes from hashtag lists."""
    posts = read_feed(spark, archive, "scraped_posts")
    return _select_raw_and_result(posts, "all_hashtags", literals.unwrap_list_literal)


def upper(spark: SparkSession, archive: str) -> DataFrame:
    """Convert item descriptions to uppercase."""
    return _transform_descriptions(spark, archive, F.upper)


def trim(spark: SparkSession, archive: str) -> DataFrame:
    """Trim leading and trailing spaces from item descriptions."""
    return _transform_descriptions(spark, archive, F.trim)


def collapse_whitespace(spark: SparkSession, archive: str) -> DataFrame:
    """Collapse each run of whitespace in item descriptions to a single space."""
    return _transform_descriptions(spark, archive, text.collapse_whitespace)


def strip_trailing_punctuation(spark: SparkSession, archive: str) -> DataFrame:
    """Remove a trailing period or comma from item descriptions."""
    return _transform_descriptions(spark, archive, text.strip_trailing_punctuation)


def normalize_description(spark: SparkSession, archive: str) -> DataFrame:
    """Apply all four cleaning steps to item descriptions."""
    return _transform_descriptions(spark, archive, cleaning.normalize_description)


def parse_timestamp(spark: SparkSession, archive: str) -> DataFrame:
    """Parse invoice dates as timestamps."""
    invoice_lines = read_feed(spark, archive, "invoice_lines")
    return _select_raw_and_result(invoice_lines, "invoicedate", times.parse_month_first)


def to_day(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the calendar date from each scraped post's `date` field."""
    return _select_raw_and_result(
        read_feed(spark, archive, "scraped_posts"), "date", times.leading_date
    )


def lenient_number(spark: SparkSession, archive: str) -> DataFrame:
    """Parse new case counts as numbers, returning null for malformed values."""
    return _select_raw_and_result(
        read_feed(spark, archive, "case_reports"), "new_cases", numbers.parse_count
    )


def decode_payload(spark: SparkSession, archive: str) -> DataFrame:
    """Decode each message payload to text, keyed by partition and offset."""
    return read_feed(spark, archive, "topic_messages").select(
        "msg_partition",
        "msg_offset",
        payloads.decode_payload(F.col("value")).alias("result"),
    )


def split_field(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the third field of each message, which holds its links."""
    messages = decode_payload(spark, archive)
    return _select_raw_and_result(
        messages, "result", lambda message: payloads.split_field(message, 2)
    )


def extract_track_id(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the track id from each message's links."""
    return _select_raw_and_result(
        split_field(spark, archive), "result", payloads.extract_track_id
    )


def flatten_newlines(spark: SparkSession, archive: str) -> DataFrame:
    """Replace newlines in post text with spaces."""
    return _select_raw_and_result(
        read_feed(spark, archive, "api_posts"), "full_text", text.flatten_newlines
    )


def extract_hashtags(spark: SparkSession, archive: str) -> DataFrame:
    """Extract hashtags from the text of scraped posts."""
    return _select_raw_and_result(
        read_feed(spark, archive, "scraped_posts"), "tweet", text.extract_hashtags
    )


def tokenize(spark: SparkSession, archive: str) -> DataFrame:
    """Tokenize each post into words."""
    return _select_raw_and_result(
        read_feed(spark, archive, "api_posts"), "full_text", text.tokenize
    )


def entity_texts(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the text of each API post's hashtag entities, keyed by post id."""
    return read_feed(spark, archive, "api_posts").select(
        "id", entity_hashtags().alias("result")
    )
