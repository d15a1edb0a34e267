"""Cleaning and deduplicating invoice lines."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from siftwell.functions.text import collapse_whitespace, strip_trailing_punctuation
from siftwell.functions.times import parse_month_first
from siftwell.operators.projection import empty_strings_to_null

# Rows that match on these columns are duplicates, even if their quantity or country differs.
LINE_KEY = ("invoiceno", "stockcode", "description", "invoicedate", "customerid")


def normalize_description(text: Column) -> Column:
    """Uppercase, trim, collapse whitespace, then strip one trailing period or comma."""
    return strip_trailing_punctuation(collapse_whitespace(F.trim(F.upper(text))))


def _group_by_line_key(raw: DataFrame) -> GroupedData:
    description = normalize_description(F.col("description"))
    return (
        empty_strings_to_null(raw)
        .withColumn("description", description)
        .groupBy(*LINE_KEY)
    )


def _dedupe_sort_key() -> Column:
    """Return a sort key that orders duplicates by quantity, then country, with nulls last."""
    return F.struct(F.isnull("quantity"), "quantity", F.isnull("country"), "country")


def clean_sales(raw: DataFrame) -> DataFrame:
    """Deduplicate invoice lines, keeping the lowest-quantity row, and add `invoiced_at`."""
    # Aggregate quantity separately so that reports that do not use country avoid a sort.
    deduplicated = _group_by_line_key(raw).agg(
        F.min("quantity").alias("quantity"),
        F.min(_dedupe_sort_key())["country"].alias("country"),
    )
    return deduplicated.withColumn(
        "invoiced_at", parse_month_first(F.col("invoicedate"))
    )


def audit_duplicates(raw: DataFrame) -> DataFrame:
    """Report duplicate lines, the quantity `clean_sales` drops and whether the rows conflict."""
    dropped_quantity = F.coalesce(F.sum("quantity") - F.min("quantity"), F.lit(0))
    line_stats = _group_by_line_key(raw).agg(
        F.count("*").alias("copies"),
        F.min("quantity").alias("kept_quantity"),
        dropped_quantity.alias("dropped_quantity"),
        (F.min(_dedupe_sort_key()) != F.max(_dedupe_sort_key())).alias("conflicting"),
    )
    return line_stats.filter(F.col("copies") > 1)
