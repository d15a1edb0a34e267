"""Numeric helpers. Only plain decimal strings parse: n/a, NaN, 1e3 and '1 204' become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A-?[0-9]+(?:[.][0-9]+)?\z"


def parse_count(text: Column) -> Column:
    """Parse a string as an exact bigint, truncating any fraction. Return null on overflow."""
    return F.when(
        text.rlike(NUMBER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def widen_to_decimal(count: Column) -> Column:
    """Cast a bigint to decimal for exact addition and multiplication beyond the 64-bit range."""
    return count.cast("decimal(20, 0)")


def rate(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """Return the rate per `scale` units of the denominator, or null if it is not positive."""
    return F.when(denominator > 0, numerator * float(scale) / denominator)
