"""Hashtag rankings, trends and co-occurrence, computed from cleaned post records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.times import week_start
from siftwell.operators.aggregates import calendar_window, count_by
from siftwell.operators.cooccurrence import frequent_pairs
from siftwell.operators.graph import connected_components
from siftwell.operators.joins import join_dimension
from siftwell.operators.ranking import top_k_per_group
from siftwell.operators.sketches import build_hll_sketch
from siftwell.posts.cleaning import (
    POST_KEY,
    explode_tags,
    post_day,
    get_distinct_post_tags,
)


def _get_dated_tags(cleaned_posts: DataFrame) -> DataFrame:
    return (
        get_distinct_post_tags(cleaned_posts)
        .withColumn("day", post_day())
        .dropna(subset="day")
    )


def daily_top_hashtags(cleaned_posts: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` tags by post count, with their distinct author counts."""
    daily_counts = (
        _get_dated_tags(cleaned_posts)
        .groupBy("day", "tag")
        .agg(F.count("*").alias("posts"), F.count_distinct("username").alias("authors"))
    )
    ranked_tags = top_k_per_group(daily_counts, ["day"], [F.desc("posts"), "tag"], k)
    return ranked_tags.select("day", "position", "tag", "posts", "authors")


def find_trending_hashtags(
    cleaned_posts: DataFrame,
    lookback_days: int = 7,
    min_posts: int = 3,
    min_lift: float = 3.0,
) -> DataFrame:
    """Find days when a tag's post count is at least `min_lift` times its trailing daily average.

    Add-one smoothing of the prior count keeps the lift finite for new tags. The first
    `lookback_days` days of data are excluded because their lookback window is incomplete.
    """
    prior_posts = F.sum("posts").over(calendar_window("tag", "day", -lookback_days, -1))
    first_day = cleaned_posts.select(F.min(post_day())).scalar()
    return (
        count_by(_get_dated_tags(cleaned_posts), ["day", "tag"], "posts")
        .withColumn("prior_posts", F.coalesce(prior_posts, F.lit(0)))
        .withColumn("lift", lookback_days * F.col("posts") / (F.col("prior_posts") + 1))
        .filter((F.col("posts") >= min_posts) & (F.col("lift") >= min_lift))
        .filter(F.datediff("day", first_day) >= lookback_days)
    )


def find_hashtag_pairs(cleaned_posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Find tag pairs that co-occur in at least `min_posts` posts, with their Jaccard similarity."""
    post_tags = get_distinct_post_tags(cleaned_posts).select(
        F.struct(*POST_KEY).alias("post"), "tag"
    )
    union_count = F.col("count_a") + F.col("count_b") - F.col("together")
    return frequent_pairs(post_tags, "post", "tag", min_posts).select(
        F.col("item_a").alias("tag_a"),
        F.col("item_b").alias("tag_b"),
        F.col("together").alias("posts"),
        F.col("count_a").alias("posts_a"),
        F.col("count_b").alias("posts_b"),
        (F.col("together") / union_count).alias("jaccard"),
    )


def cluster_hashtags(
    cleaned_posts: DataFrame, min_posts: int = 2, min_jaccard: float = 0.1
) -> DataFrame:
    """Cluster all tags into connected components of similar pairs, labelled by their minimum tag."""
    similar_pairs = find_hashtag_pairs(cleaned_posts, min_posts).filter(
        F.col("jaccard") >= min_jaccard
    )
    edges = similar_pairs.select(
        F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")
    )
    components = connected_components(edges).toDF("tag", "cluster_tag")
    clusters = join_dimension(
        components,
        count_by(components, ["cluster_tag"], "cluster_size"),
        ["cluster_tag"],
    )
    tags = explode_tags(cleaned_posts).select("tag").distinct()
    return tags.join(clusters, "tag", "left").select(
        "tag",
        F.coalesce("cluster_tag", "tag").alias("cluster_tag"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def build_daily_author_sketches(cleaned_posts: DataFrame) -> DataFrame:
    """Build a bounded-size HLL `sketch` of authors per tag and day. Duplicates do not affect it."""
    post_tags = (
        explode_tags(cleaned_posts)
        .withColumn("day", post_day())
        .dropna(subset=["day", "username"])
    )
    # HLL sketches ignore empty strings, so add a prefix to ensure empty usernames are counted.
    author = F.concat(F.lit("@"), "username")
    return post_tags.groupBy("tag", "day").agg(build_hll_sketch(author).alias("sketch"))


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate each tag's daily, weekly and overall distinct authors from the daily sketches."""

    def estimate_for_period(period: str, period_sketches: DataFrame) -> DataFrame:
        author_count = F.hll_sketch_estimate("sketch").alias("authors")
        return period_sketches.select(
            "tag", F.lit(period).alias("period"), "period_start", author_count
        )

    def merge_sketches(period_start: Column) -> DataFrame:
        groups = sketches.groupBy("tag", period_start.alias("period_start"))
        return groups.agg(F.hll_union_agg("sketch").alias("sketch"))

    return (
        estimate_for_period("day", sketches.withColumnRenamed("day", "period_start"))
        .union(estimate_for_period("week", merge_sketches(week_start(F.col("day")))))
        .union(estimate_for_period("all", merge_sketches(F.lit(None).cast("date"))))
    )
