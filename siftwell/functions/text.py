"""Text cleaning and tokenization functions. Whitespace always means ASCII whitespace."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches anything except a Unicode letter, number, punctuation mark or separator.
NON_TEXT_PATTERN = r"[^\p{L}\p{N}\p{P}\p{Z}]"
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"
MENTION_PATTERN = r"@([A-Za-z0-9_]+)"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, matching how empty CSV fields are read."""
    return F.when(text != "", text)


def strip_symbols(text: Column) -> Column:
    """Remove emoji, symbols, combining marks and control characters, including tabs."""
    return F.regexp_replace(text, NON_TEXT_PATTERN, "")


def strip_apostrophes(text: Column) -> Column:
    """Remove every ASCII apostrophe."""
    return F.replace(text, F.lit("'"))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, r"\s+", " ")


def strip_trailing_punctuation(text: Column) -> Column:
    """Remove a single trailing period or comma."""
    return F.regexp_replace(text, r"[.,]\z", "")


def flatten_newlines(text: Column) -> Column:
    """Replace each line feed with a space."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def tokenize(text: Column) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def extract_hashtags(text: Column) -> Column:
    """Extract hashtags in order of appearance, without the leading #."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1)


def extract_account_names(text: Column) -> Column:
    """Extract mentioned account names in order of appearance, without the leading @."""
    return F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1)


def contains_all(text: Column, words: Sequence[str]) -> Column:
    """Check whether the text contains every word as a case-insensitive substring."""
    if not words:
        raise ValueError("give at least one word to look for")
    return reduce(
        operator.and_, (F.lower(text).contains(F.lower(F.lit(w))) for w in words)
    )
