"""Recommend the tracks shared most within each account's listener community.

The expensive steps use integer keys rather than string ids. `track` is the track's rank by number
of sharers, so it also serves as the tie-breaker.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.times import timestamp_literal
from siftwell.operators.aggregates import count_by
from siftwell.operators.communities import bipartite_communities
from siftwell.operators.joins import join_dimension
from siftwell.operators.ranking import top_k_per_group
from siftwell.operators.sequences import add_running_total
from siftwell.sources.scratch import materialize
from siftwell.tracks.catalog import distinct_track_ids
from siftwell.tracks.mentions import has_sharer

TRACKS_PER_CHUNK = 4_096


def recommend_tracks(
    catalog: DataFrame, timed_shares: DataFrame, train_before: datetime, k: int = 10
) -> DataFrame:
    """Recommend `k` catalog tracks that are new to each account active before `train_before`.

    Accounts are clustered into communities by the tracks they shared. A track's score is its number
    of sharers in the account's community, plus a fractional global popularity term that breaks ties
    and ranks all other tracks. The result is the exact top `k` by that score, and the cost is
    linear in the number of shares, even for very active accounts.
    """
    train_shares = timed_shares.filter(
        has_sharer() & (F.col("shared_at") < timestamp_literal(train_before))
    )
    interactions = train_shares.select(
        "username", F.col("id_song").alias("id")
    ).distinct()
    interactions = materialize(
        join_dimension(interactions, distinct_track_ids(catalog), ["id"], "left_semi")
    )
    ranking = add_running_total(
        count_by(interactions, ["id"], "sharers"), [F.desc("sharers"), "id"], "sharers"
    )
    track_index = materialize(ranking.select("id", F.col("position").alias("track")))
    user_tracks = materialize(
        join_dimension(interactions, track_index, ["id"]).select("username", "track")
    )
    accounts = (
        bipartite_communities(user_tracks, "username", "track")
        .filter(F.col("kind") == "username")
        .select(F.col("member").alias("username"), "community", "links")
    )

    global_candidates = _get_candidate_positions(
        accounts, F.lit(1), F.lit(track_index.count()), k
    )
    candidates = (
        _get_community_candidates(user_tracks, accounts, k)
        .union(global_candidates.select("username", "position", F.lit(0)))
        .unionByName(
            user_tracks.withColumn("known", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("username", "track")
        .agg(F.sum("peers").alias("peers"), F.count("known").alias("known"))
        .filter(F.col("known") == 0)
    )
    top_tracks = top_k_per_group(
        candidates, ["username"], [F.desc("peers"), "track"], k
    )
    score = (F.col("peers") + 1 / (F.col("track") + 1)).alias("score")
    return join_dimension(top_tracks, track_index, ["track"], "inner").select(
        "username", "position", "id", score
    )


def _get_community_candidates(
    user_tracks: DataFrame, accounts: DataFrame, k: int
) -> DataFrame:
    """Return the top tracks in each account's community, with their sharer count there as `peers`."""
    peer_counts = count_by(
        join_dimension(user_tracks, accounts, ["username"]),
        ["community", "track"],
        "peers",
    )
    rankings = add_running_total(
        peer_counts, ["community", F.desc("peers"), "track"], "peers"
    )
    rankings = materialize(rankings.select("community", "position", "track", "peers"))
    position_bounds = rankings.groupBy("community").agg(
        F.min("position").alias("top"), F.max("position").alias("bottom")
    )
    accounts_with_bounds = join_dimension(
        accounts, position_bounds, ["community"], "inner"
    )
    positions = _get_candidate_positions(
        accounts_with_bounds, F.col("top"), F.col("bottom"), k
    )
    return join_dimension(positions, rankings, ["position"], "inner").select(
        "username", "track", "peers"
    )


def _get_candidate_positions(
    accounts: DataFrame, min_position: Column, max_position: Column, k: int
) -> DataFrame:
    """Return the top n + `k` positions for an account with n tracks, enough to yield `k` new ones."""
    end_position = F.least(min_position + F.col("links") + k - 1, max_position)
    chunk_starts = F.explode(
        F.sequence(min_position, end_position, F.lit(TRACKS_PER_CHUNK))
    )
    # Chunk and repartition each range before exploding it to avoid skew from very active accounts.
    chunks = accounts.withColumn("first", chunk_starts).repartition("username", "first")
    chunk_end = F.least(F.col("first") + TRACKS_PER_CHUNK - 1, end_position)
    return chunks.select(
        "username", F.explode(F.sequence("first", chunk_end)).alias("position")
    )
