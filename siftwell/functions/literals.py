"""Format and parse stringified Python literals: feeds store names as b'ana', lists as ['a', 'b']."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_ITEM_PATTERN = r"""(?s)(['"])(.*?)\1"""


def wrap_bytes_literal(text: Column) -> Column:
    """Format a string as a bytes literal (ana -> b'ana'), without escaping."""
    return F.concat(F.lit("b'"), text, F.lit("'"))


def unwrap_bytes_literal(text: Column) -> Column:
    """Strip the bytes literal wrapper (b'ana' -> ana), leaving other strings unchanged."""
    return F.when(
        text.like("b'%'"), F.substring(text, 3, F.length(text) - 3)
    ).otherwise(text)


def wrap_list_literal(items: Column) -> Column:
    """Format an array's non-null items as a list literal such as ['a', 'b'], without escaping."""
    quoted = F.transform(items, lambda item: F.concat(F.lit("'"), item, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def unwrap_list_literal(text: Column) -> Column:
    """Remove all square brackets and single quotes (['a', 'b'] -> a, b), even inside items."""
    return F.regexp_replace(text, r"[\[\]']", "")


def quoted_items(text: Column) -> Column:
    """Extract non-empty single- or double-quoted items, preserving embedded commas and brackets."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(QUOTED_ITEM_PATTERN), 2), "")
