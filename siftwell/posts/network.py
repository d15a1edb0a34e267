"""Graph analysis of account mentions in posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.text import extract_account_names
from siftwell.operators.aggregates import count_by
from siftwell.operators.graph import pagerank, shortest_paths_to
from siftwell.operators.ranking import top_k
from siftwell.sources.scratch import materialize


def build_mention_edges(posts: DataFrame) -> DataFrame:
    """Build distinct edges from authors (`src`) to mentioned accounts (`dst`), without self-loops."""
    mentions = posts.select(
        F.lower("user.screen_name").alias("src"),
        F.explode(extract_account_names(F.col("full_text"))).alias("dst"),
    ).withColumn("dst", F.lower("dst"))
    return mentions.filter(
        (F.col("src") != "") & (F.col("src") != F.col("dst"))
    ).distinct()


def compute_account_pagerank(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank `score` and in-degree in the mention graph."""
    return pagerank(build_mention_edges(posts), iterations).toDF(
        "account", "named_by", "score"
    )


def compute_account_hops(posts: DataFrame) -> DataFrame:
    """Compute the shortest path and hop count from each account to the most mentioned account."""
    edges = materialize(build_mention_edges(posts))
    hub = top_k(count_by(edges, [F.col("dst").alias("node")], "named_by"), "named_by")
    return shortest_paths_to(edges, hub).withColumnRenamed("node", "account")
