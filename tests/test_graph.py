"""Test the graph algorithms against results computed in plain Python."""

import random
from itertools import pairwise

from siftwell.operators import graph
from siftwell.operators.communities import bipartite_communities
from siftwell.sources import scratch
from tests.support import assert_same_rows, physical_plan, collect_rows


def create_edges_df(spark, edges):
    return spark.createDataFrame(list(edges), "src int, dst int")


def test_pagerank_handles_dangling_nodes_and_node_split_across_shards(spark):
    rng = random.Random(1)
    edges = {(0, n) for n in range(1, 25)} | {
        (rng.randrange(15), n % 30) for n in range(50)
    }
    adjacency = {node: [dst for src, dst in edges if src == node] for node in range(30)}
    scores = dict.fromkeys(adjacency, 1 / 30)
    for _ in range(4):
        previous_scores, scores = scores, dict.fromkeys(adjacency, 0.15 / 30)
        for node, neighbours in adjacency.items():
            for neighbour in neighbours or adjacency:
                scores[neighbour] += (
                    0.85 * previous_scores[node] / len(neighbours or adjacency)
                )

    expected = [
        (node, sum(dst == node for _, dst in edges), scores[node]) for node in adjacency
    ]
    assert_same_rows(
        graph.pagerank(create_edges_df(spark, edges), 4, edges_per_shard=3), expected
    )


def test_shortest_paths_follow_edge_direction_and_break_ties_by_lowest_id(spark):
    edges = [
        (2, 0),
        (1, 0),
        (3, 2),
        (3, 1),
        (4, 3),
        (0, 4),
        (5, 4),
        (5, 2),
        (0, 6),
        (7, 8),
    ]
    target_df = spark.createDataFrame([(0,)], "node int")
    paths_df = graph.shortest_paths_to(create_edges_df(spark, edges), target_df)
    assert_same_rows(
        paths_df, [(0, 0, None), (1, 1, 0), (2, 1, 0), (3, 2, 1), (4, 3, 3), (5, 2, 2)]
    )


def test_connected_components_of_long_chain_star_cycle_and_self_loop(spark):
    chain = random.Random(2).sample(range(600), 600)
    star = range(1_000, 1_050)
    cycle = [2_002, 2_000, 2_001, 2_002]
    edges = [
        *pairwise(chain),
        *((star[-1], n) for n in star[:-1]),
        *pairwise(cycle),
        (3_000, 3_000),
    ]
    expected = {
        (node, min(component))
        for component in (chain, star, cycle, [3_000])
        for node in component
    }
    assert_same_rows(
        graph.connected_components(create_edges_df(spark, edges)), expected
    )


def test_recovers_planted_communities_despite_shared_hub_node(spark):
    rng = random.Random(3)
    edges = [("loner", "obscure"), (None, "hit")]
    for genre in "abcd":
        for fan in range(40):
            genre_songs = [f"{genre}{n}" for n in rng.sample(range(15), 6)]
            random_song = f"{rng.choice('abcd')}{rng.randrange(15)}"
            edges += [
                (f"{genre}-fan{fan}", song)
                for song in (*genre_songs, random_song, "hit")
            ]

    edges_df = spark.createDataFrame(edges, "fan string, song string")
    rows = collect_rows(bipartite_communities(edges_df, "fan", "song"))
    labels = {member: community for _, member, community, _, _ in rows}
    assert len(labels) == len(rows) == 4 * (40 + 15) + 3
    assert labels["loner"] == labels["obscure"] == "obscure"
    labels_by_genre = [
        {labels[member] for member in labels if member[0] == genre} for genre in "abcd"
    ]
    assert [len(communities) for communities in labels_by_genre] == [1, 1, 1, 1]
    assert len(set.union(*labels_by_genre)) == 4


def test_labels_all_nodes_in_many_disjoint_communities_and_long_chain(spark):
    edges = [
        (f"{n}/{a}", f"{n}/{b}") for n in range(300) for a in "abcde" for b in "vwxyz"
    ]
    edges += [
        (f"chain/fan{n}", f"chain/song{n + offset}")
        for n in range(100)
        for offset in (0, 1)
    ]
    edges_df = spark.createDataFrame(edges, "fan string, song string")
    rows = bipartite_communities(edges_df, "fan", "song").collect()
    assert len(rows) == 3_000 + 201
    assert all(row.community.split("/")[0] == row.member.split("/")[0] for row in rows)
    assert (
        len({row.community for row in rows if not row.member.startswith("chain")})
        == 300
    )


def test_community_detection_iterations_use_no_string_columns(spark, monkeypatch):
    edges = [(f"fan{n}", f"song{n + offset}") for n in range(8) for offset in (0, 1)]
    plans = []
    materialize_measured = scratch.materialize_measured

    def record_plan_and_materialize(df, directory, **aggregates):
        if "edges" not in aggregates:
            plans.append(physical_plan(df))
        return materialize_measured(df, directory, **aggregates)

    monkeypatch.setattr(
        "siftwell.operators.communities.materialize_measured",
        record_plan_and_materialize,
    )
    edges_df = spark.createDataFrame(
        [*edges, ("torn", "b"), ("torn", "é"), ("torn", "Z")]
    )
    rows = bipartite_communities(edges_df.toDF("fan", "song"), "fan", "song").collect()
    assert plans and not any(":string" in plan for plan in plans)
    assert {row.member for row in rows if row.community == "é"} == {
        "torn",
        "b",
        "é",
        "Z",
    }
