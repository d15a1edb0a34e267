"""Community detection in bipartite graphs, such as user-item graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.operators.aggregates import count_by
from siftwell.operators.joins import join_dimension
from siftwell.sources.scratch import materialize, materialize_measured, temporary_folder

NEIGHBOURS_PER_ROW = 1_024


def bipartite_communities(
    links: DataFrame, left_col: str, right_col: str, tolerance: float = 0.005
) -> DataFrame:
    """Detect communities by optimizing Barber's bipartite modularity (Physical Review E 76, 2007).

    Returns each node's `kind` (its input column name), `member`, `community`, `links` and
    `affinity`.

    Each right node seeds a community named after it. The two sides then alternate assigning nodes
    to the community where their edge count most exceeds the expected count, and communities are
    merged when that improves modularity. Iteration stops when no merges remain and the gain is
    below `tolerance`, so the data determines the number of communities.

    Every step is linear in the number of edges, and only scalar metrics reach the driver.
    Iterations use integer node ids and adjacency lists, so names are shuffled only before and
    after the loop.
    """
    with temporary_folder(links.sparkSession, "communities") as folder:
        distinct_edges = (
            links.select(left_col, right_col).dropna().distinct().toDF("left", "right")
        )
        edges, edge_metrics = materialize_measured(
            distinct_edges, folder, edges=F.count("*")
        )
        num_edges = max(edge_metrics["edges"], 1)

        node_index = {
            side: materialize(_index_nodes(edges, side), folder)
            for side in ("right", "left")
        }
        for side, nodes in node_index.items():
            endpoints = nodes.select("member", F.struct("node", "links").alias(side))
            edges = edges.withColumnRenamed(side, "member")
            edges = join_dimension(edges, endpoints, ["member"], "inner").drop("member")
        left_adjacency = materialize(
            _build_adjacency_lists(edges, "left", "right"), folder
        )
        edges = left_adjacency.select(
            F.struct("node", "links").alias("left"),
            F.explode(_neighbour_entries()).alias("right"),
        )
        right_adjacency = materialize(
            _build_adjacency_lists(edges, "right", "left"), folder
        )

        right_nodes = node_index["right"].select(
            "node", "links", F.col("node").alias("community")
        )
        modularity = 0.0
        while True:
            left_nodes = materialize(
                _assign_best_community(
                    _count_community_links(right_nodes, right_adjacency), num_edges
                ),
                folder,
            )
            link_counts = materialize(
                _count_community_links(left_nodes, left_adjacency), folder
            )
            right_nodes, assignment_metrics = materialize_measured(
                _assign_best_community(link_counts, num_edges),
                folder,
                surplus=F.sum("surplus"),
            )
            merges, merge_metrics = materialize_measured(
                _find_community_merges(link_counts, num_edges, left_nodes, right_nodes),
                folder,
                mergers=F.count("*"),
            )
            prev_modularity, modularity = (
                modularity,
                (assignment_metrics["surplus"] or 0) / num_edges,
            )
            if (
                not merge_metrics["mergers"]
                and modularity - prev_modularity < tolerance
            ):
                break
            if merge_metrics["mergers"]:
                right_nodes = materialize(
                    _apply_community_merges(right_nodes, merges), folder
                )

        assignments = (
            nodes.join(node_index[side].drop("links"), "node").select(
                F.lit(kind).alias("kind"),
                F.col("member").cast("string").alias("member"),
                F.col("community").alias("founder"),
                "links",
                (F.col("inside") / F.col("links")).alias("affinity"),
            )
            for kind, side, nodes in (
                (left_col, "left", left_nodes),
                (right_col, "right", right_nodes),
            )
        )
        community_names = (
            node_index["right"].select("node", "member").toDF("founder", "community")
        )
        result = join_dimension(
            DataFrame.union(*assignments), community_names, ["founder"], "inner"
        )
        return materialize(
            result.select("kind", "member", "community", "links", "affinity")
        )


def _index_nodes(edges: DataFrame, side: str) -> DataFrame:
    """Return each `member` of a side with its degree (`links`) and a `node` id in member order."""
    members = count_by(edges, [F.col(side).alias("member")], "links").orderBy("member")
    return members.withColumn("node", F.monotonically_increasing_id())


def _build_adjacency_lists(edges: DataFrame, side: str, other_side: str) -> DataFrame:
    """List the neighbours of each `node` on a side with their degrees, in rows of bounded size."""
    node, degree = (F.col(side)[name].alias(name) for name in ("node", "links"))
    salt = F.pmod(F.xxhash64(other_side), F.ceil(degree / NEIGHBOURS_PER_ROW)).alias(
        "piece"
    )
    adjacency = edges.groupBy(node, degree, salt).agg(
        F.collect_list(other_side).alias("list")
    )
    return adjacency.selectExpr(
        "node", "links", "list.node AS others", "list.links AS their_links"
    )


def _neighbour_entries() -> Column:
    """Return a (`node`, `links`) struct for each neighbour in a `_build_adjacency_lists` row."""
    return F.arrays_zip("others", "their_links").cast(
        "array<struct<node: long, links: long>>"
    )


def _count_community_links(assignments: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Count the edges from each node on the opposite side to each community, as `inside`."""
    volumes = assignments.groupBy("community").agg(F.sum("links").alias("volume"))
    assignments = join_dimension(
        assignments.select("node", "community"), volumes, ["community"], "inner"
    )
    community_edges = adjacency.join(assignments, "node").select(
        F.inline(_neighbour_entries()), "community", "volume"
    )
    return count_by(community_edges, community_edges.columns, "inside")


def _assign_best_community(link_counts: DataFrame, num_edges: int) -> DataFrame:
    """Assign each `node` to the community where its edge count most exceeds the expected count."""
    surplus = (F.col("inside") - F.col("links") * (F.col("volume") / num_edges)).alias(
        "surplus"
    )
    return (
        link_counts.groupBy("node", "links")
        .agg(F.max(F.struct(surplus, "community", "inside")).alias("best"))
        .select("node", "links", "best.*")
    )


def _find_community_merges(
    link_counts: DataFrame,
    num_edges: int,
    left_nodes: DataFrame,
    right_nodes: DataFrame,
) -> DataFrame:
    """Map each `community` to the merge target (`host`) with the highest modularity gain.

    A merge is returned only if the gain is positive and the target is the larger community.
    """
    cross_edges = link_counts.selectExpr("node", "community AS one", "inside")
    cross_edges = cross_edges.join(
        right_nodes.selectExpr("node", "community AS other"), "node"
    ).filter("one != other")
    symmetric_pair = F.explode(F.create_map("one", "other", "other", "one")).alias(
        "community", "host"
    )
    pairs = cross_edges.select(symmetric_pair, "inside").groupBy("community", "host")
    pairs = pairs.agg(F.sum("inside").alias("links"))

    edge_fractions = (
        F.coalesce(F.sum(side) / num_edges, F.lit(0.0)).alias(side)
        for side in ("left", "right")
    )
    volumes = (
        left_nodes.selectExpr("community", "links AS left", "NULL AS right")
        .union(right_nodes.selectExpr("community", "NULL", "links"))
        .groupBy("community")
        .agg(F.struct(*edge_fractions).alias("own"))
    )
    pairs = join_dimension(pairs, volumes, ["community"], "inner")
    pairs = join_dimension(pairs, volumes.toDF("host", "theirs"), ["host"], "inner")
    gain = F.col("links") - num_edges * F.expr(
        "own.left * theirs.right + own.right * theirs.left"
    )
    volume_diff = F.expr("(theirs.left + theirs.right) - (own.left + own.right)")
    is_larger = (volume_diff > 0) | (
        (volume_diff == 0) & (F.col("host") > F.col("community"))
    )
    best = F.max(
        F.struct(gain.alias("gain"), is_larger.alias("is_larger"), "host")
    ).alias("best")
    return (
        pairs.groupBy("community")
        .agg(best)
        .filter("best.gain > 0 AND best.is_larger")
        .select("community", "best.host")
    )


def _apply_community_merges(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    """Reassign nodes to their community's merge target, following up to two hops."""
    two_hop_merges = join_dimension(merges, merges.toDF("host", "next_host"), ["host"])
    joined = join_dimension(nodes, two_hop_merges, ["community"])
    community = F.coalesce("next_host", "host", "community")
    return joined.withColumn("community", community).select(nodes.columns)
