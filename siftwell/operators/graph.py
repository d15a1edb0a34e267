"""Graph algorithms over a DataFrame of distinct edges with the columns `src` and `dst`.

Every iteration is materialized to shared scratch storage, which truncates the lineage and lets a
job recover from executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.operators.joins import join_dimension
from siftwell.sources.scratch import (
    cached,
    materialize,
    materialize_measured,
    scratch_path,
    temporary_folder,
)

EDGES_PER_SHARD = 10_000


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each `node` with its `in_degree` and PageRank `score`, starting from uniform scores.

    The scores of dangling nodes are redistributed uniformly, so scores sum to 1. Edges are
    partitioned once for all iterations, and nodes with a high out-degree are split across shards.
    """
    spark = edges.sparkSession
    num_shards = F.ceil(F.col("out_degree") / edges_per_shard)
    with temporary_folder(spark, "pagerank") as temp_dir:
        edges = materialize(edges.select("src", "dst"), temp_dir)
        nodes, graph_stats = materialize_measured(
            _compute_degrees(edges), temp_dir, nodes=F.count("*")
        )
        out_degrees = nodes.select(F.col("node").alias("src"), "out_degree")
        sharded_edges = (
            join_dimension(edges, out_degrees, ["src"], "inner")
            .select("src", F.pmod(F.xxhash64("dst"), num_shards).alias("shard"), "dst")
            .repartition(
                int(spark.conf.get("spark.sql.shuffle.partitions")), "src", "shard"
            )
            .sortWithinPartitions("src", "shard")
        )

        zero_contribs = nodes.withColumn("received", F.lit(0.0))
        scores = _with_pagerank_score(zero_contribs, 0.0, graph_stats["nodes"], damping)
        with cached(sharded_edges):
            for _ in range(iterations if graph_stats["nodes"] else 0):
                shard_contribs = scores.filter(F.col("out_degree") > 0).select(
                    F.col("node").alias("src"),
                    F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
                    (F.col("score") / F.col("out_degree")).alias("received"),
                )
                edge_contribs = sharded_edges.join(shard_contribs, ["src", "shard"])
                node_contribs = (
                    edge_contribs.select(F.col("dst").alias("node"), "received")
                    .unionByName(zero_contribs, allowMissingColumns=True)
                    .groupBy("node")
                    .agg(
                        *(
                            F.sum(c).alias(c)
                            for c in ("in_degree", "out_degree", "received")
                        )
                    )
                )
                node_contribs, metrics = materialize_measured(
                    node_contribs, temp_dir, total=F.sum("received")
                )
                scores = _with_pagerank_score(
                    node_contribs, metrics["total"], graph_stats["nodes"], damping
                )
        return materialize(scores.select("node", "in_degree", "score"))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 1).alias("in_degree"),
        F.count_if(F.col("end") == 0).alias("out_degree"),
    )


def _with_pagerank_score(
    node_contribs: DataFrame, total_received: float, num_nodes: int, damping: float
) -> DataFrame:
    # Redistribute the rank mass lost to damping and dangling nodes uniformly.
    base_score = (1 - damping * total_received) / max(num_nodes, 1)
    return node_contribs.withColumn("score", base_score + damping * F.col("received"))


def shortest_paths_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each `node` that can reach one of `targets`, a DataFrame with a `node` column.

    `hops` is the shortest path length, and `via` is the smallest neighbour that is one hop closer.
    The breadth-first search stops when the frontier is empty. Outgoing edges of visited nodes are
    pruned at each level, so the many late iterations on a small-world graph read very little data.
    """
    output_dir = scratch_path(edges.sparkSession, "paths")
    null_node = F.lit(None).cast(targets.schema["node"].dataType)
    next_frontier = targets.select(
        "node", F.lit(0).alias("hops"), null_node.alias("via")
    )
    reader = edges.sparkSession.read.schema(next_frontier.schema).option(
        "recursiveFileLookup", True
    )
    with temporary_folder(edges.sparkSession, "open-edges") as edges_dir:
        for hops in count(1):
            frontier, metrics = materialize_measured(
                next_frontier, output_dir, nodes=F.count("*")
            )
            if not metrics["nodes"]:
                return reader.parquet(output_dir)
            nodes = frontier.select("node")
            edges = materialize(
                join_dimension(edges, nodes.toDF("src"), ["src"], "left_anti"),
                edges_dir,
            )
            next_frontier = (
                join_dimension(edges, nodes.toDF("dst"), ["dst"], "left_semi")
                .groupBy(F.col("src").alias("node"))
                .agg(F.lit(hops).alias("hops"), F.min("dst").alias("via"))
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `component`, labelled by the smallest node in it.

    Edges are treated as undirected. Uses the alternating large-star/small-star algorithm of
    Kiveris et al. (SoCC 2014), which converges in few iterations even on long chains.
    """
    canonical_edges = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        canonical_edges = materialize(canonical_edges, temp_dir)
        star_edges, changed = (
            canonical_edges.filter(F.col("high") != F.col("low")),
            True,
        )
        while changed:
            updated_edges = _small_star(materialize(_large_star(star_edges), temp_dir))
            star_edges, metrics = materialize_measured(
                updated_edges, temp_dir, moving=F.bool_or("moved")
            )
            changed = metrics["moving"]
        nodes = canonical_edges.select(
            F.explode(F.array("high", "low")).alias("high")
        ).distinct()
        labelled = nodes.join(star_edges, "high", "left")
        return materialize(
            labelled.select(
                F.col("high").alias("node"),
                F.coalesce("low", "high").alias("component"),
            )
        )


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_col)).agg(F.min("low").alias("least"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    updated_edges = join_dimension(
        edges, _min_neighbours(edges, "low"), ["low"]
    ).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )
    return _deduplicate_edges(updated_edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    needs_update = F.col("low") != F.col("least")
    updated_edges = join_dimension(
        edges, _min_neighbours(edges, "high"), ["high"], "inner"
    ).select(
        F.when(needs_update, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (needs_update | F.col("moved")).alias("moved"),
    )
    return _deduplicate_edges(updated_edges)
