"""Track co-occurrence and listener community detection based on shares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.operators.communities import bipartite_communities
from siftwell.operators.cooccurrence import top_cooccurring_items
from siftwell.tracks.mentions import has_sharer


def co_shared_tracks(shares: DataFrame, k: int = 5, min_sharers: int = 2) -> DataFrame:
    """For each track, return the `k` other tracks with the most sharers in common."""
    top_pairs = top_cooccurring_items(
        shares.filter(has_sharer()), "username", "id_song", k, min_sharers
    )
    union_size = F.col("count") + F.col("other_count") - F.col("together")
    return top_pairs.select(
        F.col("item").alias("id_song"),
        "position",
        F.col("other").alias("other_song"),
        F.col("together").alias("common_sharers"),
        (F.col("together") / union_size).alias("jaccard"),
    )


def listener_communities(shares: DataFrame) -> DataFrame:
    """Cluster accounts and tracks so that most shares fall within a community.

    Returns one row per account and per track with its `kind`, name (`member`), `community`, number
    of distinct edges (`links`) and the fraction of them within the community (`affinity`). Each
    community is labelled with its seed track.
    """
    edges = shares.filter(has_sharer()).select(
        F.col("username").alias("account"), F.col("id_song").alias("track")
    )
    return bipartite_communities(edges, "account", "track")
