"""Hashtag recommendations based on the words in a post."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.times import timestamp_literal
from siftwell.operators.aggregates import count_by, sum_by
from siftwell.operators.joins import join_dimension
from siftwell.operators.ranking import top_k, top_k_per_group
from siftwell.posts.collection import entity_hashtags, is_repost
from siftwell.sources.scratch import materialize_measured

# Any token containing a # could leak the target hashtag into the features.
TAGGED_WORD_PATTERN = r"(?<!\S)[^\s#]*+#\S*+"
PLAIN_WORD_PATTERN = r"[^\s\p{Punct}]+"
# Pseudo-count of posts used to smooth each word's tag frequencies toward the prior.
SMOOTHING_POSTS = 15
# Scores are summed as fixed-point integers so that summation order cannot affect the ranking.
SCORE_SCALE = 1_000_000


def suggest_hashtags(
    posts: DataFrame,
    train_before: datetime,
    ignored_tags: Sequence[str] = (),
    k: int = 3,
    candidates: int = 50,
    min_evidence: float = 0.005,
) -> DataFrame:
    """Train on original posts before `train_before` and suggest `k` tags for each later one.

    Suggestions are limited to the `candidates` most frequent tags in the training set. A tag's
    score is its prior P(tag) plus a weight for each word in the post: the smoothed difference
    P(tag | word) - P(tag). Weights below `min_evidence` are dropped as noise. Tokens containing
    a # are excluded to prevent label leakage.
    """
    originals = posts.filter(~is_repost() & F.col("created_at").isNotNull())
    examples, metrics = materialize_measured(
        originals.select(
            "id",
            (F.col("created_at") < timestamp_literal(train_before)).alias("training"),
            _extract_tags(ignored_tags).alias("tags"),
            _extract_plain_words().alias("words"),
        ),
        training=F.count_if("training"),
    )
    train_df = examples.filter("training")
    inference_df = examples.filter(~F.col("training"))

    tag_counts = count_by(
        train_df.select(F.explode("tags").alias("tag")), ["tag"], "posts"
    )
    top_tags = top_k(tag_counts, "posts", candidates).collect()
    tags = F.lit([row.tag for row in top_tags]).cast("array<string>")
    priors = F.lit([row.posts / metrics["training"] for row in top_tags]).cast(
        "array<double>"
    )
    prior = F.map_from_arrays(tags, priors)[F.col("tag")]

    weights = _compute_word_tag_weights(
        train_df.withColumn("tags", F.array_intersect("tags", tags)),
        prior,
        min_evidence,
    )
    words = inference_df.select("id", F.explode("words").alias("word"))
    word_scores = join_dimension(words, weights, ["word"], "inner").select(
        "id", F.inline("cues")
    )
    fallback_scores = inference_df.select(
        "id", F.explode(F.slice(tags, 1, k)), F.lit(0)
    )
    tag_scores = sum_by(word_scores.union(fallback_scores), ["id", "tag"], "evidence")
    sort_order = [(F.col("evidence") + prior * SCORE_SCALE).desc(), "tag"]
    return top_k_per_group(tag_scores, ["id"], sort_order, k).select(
        "id", "position", "tag"
    )


def _extract_tags(ignored_tags: Sequence[str]) -> Column:
    tags = F.transform(F.array_compact(entity_hashtags()), lambda tag: F.lower(tag))
    return F.array_except(
        tags, F.array(*(F.lower(F.lit(tag)) for tag in ("", *ignored_tags)))
    )


def _extract_plain_words() -> Column:
    untagged_text = F.regexp_replace(F.lower("full_text"), TAGGED_WORD_PATTERN, "")
    return F.array_distinct(
        F.regexp_extract_all(untagged_text, F.lit(PLAIN_WORD_PATTERN), 0)
    )


def _compute_word_tag_weights(
    train_df: DataFrame, prior: Column, min_evidence: float
) -> DataFrame:
    """Return each word's associated tags and weights, with at most one entry per candidate tag."""
    words = train_df.select(F.explode("words").alias("word"), "tags")
    word_counts = count_by(words, ["word"], "with_word")
    pair_counts = count_by(
        words.withColumn("tag", F.explode("tags")), ["word", "tag"], "with_both"
    )
    excess_count = F.col("with_both") - prior * F.col("with_word")
    weight = excess_count / (F.col("with_word") + SMOOTHING_POSTS)
    tag_weight = F.struct("tag", F.floor(weight * SCORE_SCALE).alias("evidence"))
    return (
        pair_counts.join(word_counts, "word")
        .filter(weight >= min_evidence)
        .groupBy("word")
        .agg(F.collect_list(tag_weight).alias("cues"))
    )
