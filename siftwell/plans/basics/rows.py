"""Plans for basic row operations: select, filter, clean, aggregate, join and rank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.cases.parsing import (
    DAILY_COUNTS,
    DAY_KEY,
    parse_revisions,
    cast_case_columns,
)
from siftwell.operators import aggregates, joins, ranking
from siftwell.operators import dedupe as deduplication
from siftwell.posts import cleaning as post_cleaning
from siftwell.posts import collection
from siftwell.posts.languages import INDONESIAN
from siftwell.retail import cleaning as sales_cleaning
from siftwell.sources.archive import read_feed
from siftwell.streaming.publishing import TRACK_LINK_WORDS
from siftwell.tracks import catalog, mentions


def _read_case_counts(spark: SparkSession, archive: str) -> DataFrame:
    return cast_case_columns(read_feed(spark, archive, "case_reports")).select(
        *DAY_KEY, *DAILY_COUNTS
    )


def project(spark: SparkSession, archive: str) -> DataFrame:
    """Select three of the 34 case report columns; the rest are pruned from the scan."""
    return read_feed(spark, archive, "case_reports").select(
        "location", "date", "new_cases"
    )


def derive(spark: SparkSession, archive: str) -> DataFrame:
    """Add derived columns to the invoice lines using the Column API and a SQL expression."""
    return read_feed(spark, archive, "invoice_lines").withColumns(
        {
            "is_credit_note": F.col("invoiceno").startswith("C"),
            "is_return": F.expr("quantity < 0"),
        }
    )


def rename(spark: SparkSession, archive: str) -> DataFrame:
    """Count scraped records per language and correct the column names."""
    counts = read_feed(spark, archive, "scraped_posts").groupBy("languange").count()
    return counts.withColumnsRenamed({"languange": "language", "count": "records"})


def filter_equals(spark: SparkSession, archive: str) -> DataFrame:
    """Filter scraped records by an exact match on the Indonesian language code."""
    return read_feed(spark, archive, "scraped_posts").filter(
        F.col("languange") == INDONESIAN
    )


def filter_not_null(spark: SparkSession, archive: str) -> DataFrame:
    """Return the case reports whose `new_cases` is not null after casting."""
    return _read_case_counts(spark, archive).filter(F.col("new_cases").isNotNull())


def filter_then_project(spark: SparkSession, archive: str) -> DataFrame:
    """Return the country and quantity of each credit note line."""
    lines = read_feed(spark, archive, "invoice_lines")
    return lines.filter(F.col("invoiceno").startswith("C")).select(
        "country", "quantity"
    )


def hashtag_search(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest original posts with the default hashtag, up to the export limit."""
    posts = read_feed(spark, archive, "api_posts")
    matching_posts = collection.hashtag_search(posts, collection.DEFAULT_TAGS)
    return matching_posts.select("id", "created_at", "full_text")


def keyword_filter(spark: SparkSession, archive: str) -> DataFrame:
    """Return the API posts whose text contains every track link keyword."""
    posts = read_feed(spark, archive, "api_posts")
    return collection.filter_by_keywords(posts, TRACK_LINK_WORDS).select(
        "id", "full_text"
    )


def flatten_posts(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten the nested fields of each API post."""
    return collection.flatten_posts(read_feed(spark, archive, "api_posts"))


def clean_posts(spark: SparkSession, archive: str) -> DataFrame:
    """Clean the text, name and hashtag list of each scraped record."""
    return post_cleaning.clean_posts(read_feed(spark, archive, "scraped_posts"))


def dedupe_posts(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the cleaned records to one row per post."""
    return post_cleaning.dedupe_posts(clean_posts(spark, archive))


def clean_sales(spark: SparkSession, archive: str) -> DataFrame:
    """Clean and deduplicate the invoice lines."""
    return sales_cleaning.clean_sales(read_feed(spark, archive, "invoice_lines"))


def clean_catalog(spark: SparkSession, archive: str) -> DataFrame:
    """Clean the track names and artists in the catalog."""
    return catalog.clean_catalog(read_feed(spark, archive, "track_catalog"))


def parse_mentions(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the date, username, links and track from each message."""
    return mentions.parse_mentions(read_feed(spark, archive, "topic_messages"))


def dedupe_mentions(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the parsed messages."""
    return mentions.dedupe_mentions(parse_mentions(spark, archive))


def dedupe(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the catalog, keeping one whole row per id."""
    return deduplication.dedupe(read_feed(spark, archive, "track_catalog"), ["id"])


def merge_history(spark: SparkSession, archive: str) -> DataFrame:
    """Merge case history with revisions, keeping the lowest-count row per location and day."""
    history = _read_case_counts(spark, archive).dropna(subset=DAY_KEY)
    revisions = parse_revisions(read_feed(spark, archive, "case_file_lines"))
    batch = revisions.select(history.columns).dropna(subset=DAY_KEY)
    return deduplication.merge_history(history, batch, DAY_KEY)


def count_by(spark: SparkSession, archive: str) -> DataFrame:
    """Count records per collection run and language."""
    return aggregates.count_by(
        clean_posts(spark, archive), ["run_at", "language"], "records"
    )


def sum_by(spark: SparkSession, archive: str) -> DataFrame:
    """Return the net quantity per stock code over the cleaned invoice lines."""
    return aggregates.sum_by(clean_sales(spark, archive), ["stockcode"], "quantity")


def avg_by(spark: SparkSession, archive: str) -> DataFrame:
    """Return the average daily new deaths per location."""
    return aggregates.avg_by(
        _read_case_counts(spark, archive), ["location"], "new_deaths"
    )


def word_count(spark: SparkSession, archive: str) -> DataFrame:
    """Count the occurrences of each word in the scraped records."""
    return aggregates.word_count(
        read_feed(spark, archive, "scraped_posts"), F.col("tweet")
    )


def count_matches(spark: SparkSession, archive: str) -> DataFrame:
    """Return each catalog row's id with the number of messages that link to it."""
    tracks = read_feed(spark, archive, "track_catalog").select("id")
    shares = mentions.parse_shares(read_feed(spark, archive, "topic_messages"))
    return joins.count_matches(tracks, shares, "id", "id_song")


def best_per_group(spark: SparkSession, archive: str) -> DataFrame:
    """Return the report with the most new cases for each date."""
    counts = filter_not_null(spark, archive).select("date", "location", "new_cases")
    order_by = [F.desc("new_cases"), F.asc_nulls_last("location")]
    return ranking.first_row_per_group(counts, ["date"], order_by)


def sort(spark: SparkSession, archive: str) -> DataFrame:
    """Sort the case reports by new cases descending, then by date."""
    return _read_case_counts(spark, archive).orderBy(
        F.desc("new_cases"), F.asc_nulls_last("date")
    )


def top_k(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten stock codes by net quantity."""
    return ranking.top_k(sum_by(spark, archive), "quantity", 10)


def bottom_k(spark: SparkSession, archive: str) -> DataFrame:
    """Return the bottom ten stock codes by net quantity."""
    return ranking.bottom_k(sum_by(spark, archive), "quantity", 10)


def preview(spark: SparkSession, archive: str) -> DataFrame:
    """Print and return the first 20 locations with their average daily new deaths."""
    return ranking.preview(avg_by(spark, archive), [F.asc_nulls_last("location")])
