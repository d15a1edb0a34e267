"""Track catalog cleaning and lookups. Track IDs may be missing or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.literals import quoted_items, unwrap_list_literal
from siftwell.functions.text import empty_to_null, strip_symbols
from siftwell.operators.aggregates import count_by
from siftwell.operators.projection import empty_strings_to_null


def clean_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Convert empty strings to null, strip symbols from names and unwrap the artist lists."""
    return empty_strings_to_null(raw_catalog).withColumns(
        {
            "name": strip_symbols(F.col("name")),
            "artists": unwrap_list_literal(F.col("artists")),
        }
    )


def distinct_track_ids(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-empty track IDs."""
    return catalog.filter(F.col("id") != "").select("id").distinct()


def track_names(raw_catalog: DataFrame) -> DataFrame:
    """Return one row per `id` with its lexicographically smallest non-empty name."""
    return raw_catalog.groupBy("id").agg(
        F.min(empty_to_null(F.col("name"))).alias("name")
    )


def track_artists(raw_catalog: DataFrame) -> DataFrame:
    """Return the distinct (`id`, `artist`) pairs across all catalog rows.

    Requires the raw artist lists: cleaning removes the quotes that distinguish a comma inside a
    name from a delimiter.
    """
    artist = F.explode(quoted_items(F.col("artists"))).alias("artist")
    return raw_catalog.filter(F.col("id") != "").select("id", artist).distinct()


def find_duplicate_ids(raw_catalog: DataFrame) -> DataFrame:
    """Return the IDs that appear in multiple catalog rows and are thus duplicated in the ranking.

    `versions` counts the distinct (name, artists) pairs per ID; 1 means all rows agree on both.
    """
    tracks_with_id = empty_strings_to_null(raw_catalog).filter(F.col("id").isNotNull())
    return (
        count_by(tracks_with_id, ["id", "name", "artists"], "copies")
        .groupBy("id")
        .agg(F.sum("copies").alias("catalog_rows"), F.count("*").alias("versions"))
        .filter(F.col("catalog_rows") > 1)
    )
