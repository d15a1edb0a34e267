"""Unsupervised topic modelling for posts."""

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.operators.projection import ensure_min_parallelism
from siftwell.operators.ranking import top_k_per_group
from siftwell.operators.topic_model import fit_topic_distribution
from siftwell.sources.scratch import (
    cached,
    materialize,
    materialize_measured,
    temporary_folder,
)

TRAINING_PASSES = 8


def fit_post_topics(
    posts: DataFrame,
    topics: int = 12,
    num_features: int = 1 << 16,
    words_per_topic: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) model and assign topics. Expects one row per post.

    Returns each post's key, topic distribution (`mix`) and dominant `topic` (a zero-based index
    into `mix`), with that topic's `weight` and top terms (`topic_words`). These four columns are
    null for posts with no terms.

    Each training pass scans all posts. The vocabulary is not pruned: all terms are hashed into
    `num_features` buckets, and common ones are down-weighted by inverse document frequency.
    """
    with temporary_folder(posts.sparkSession, "topics") as temp_dir:
        documents, metrics = materialize_measured(
            posts.select(
                "date", "username", "language", _extract_terms().alias("terms")
            ),
            temp_dir,
            any_term=F.bool_or(F.size("terms") > 0),
        )
        doc_topics = documents.withColumn("mix", F.lit(None).cast("array<double>"))
        if metrics["any_term"]:
            doc_topics = _add_topic_distribution(documents, topics, num_features, seed)
        doc_topics = materialize(doc_topics)

    dominant_topic = (F.array_position("mix", F.array_max("mix")) - 1).cast("int")
    return (
        doc_topics.withColumns({"topic": dominant_topic, "weight": F.array_max("mix")})
        .join(
            F.broadcast(_get_top_topic_words(doc_topics, topics, words_per_topic)),
            "topic",
            "left",
        )
        .select("date", "username", "language", "topic", "weight", "topic_words", "mix")
    )


def _extract_terms() -> Column:
    """Tokenize a post into words and hashtags, excluding URLs and mentions."""
    text = F.regexp_replace(F.lower("tweet"), r"https?://\S+|@\w+", " ")
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(r"#?\p{L}[\p{L}\p{N}_]+"), 0), F.array()
    )


def _add_topic_distribution(
    documents: DataFrame, topics: int, num_features: int, seed: int
) -> DataFrame:
    hasher = HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="held"
    )
    term_indices = F.unwrap_udt("held")["indices"]
    with cached(hasher.transform(ensure_min_parallelism(documents))) as hashed:
        idf = IDF(inputCol="held", outputCol="features").fit(hashed).idf.toArray()
        mix = fit_topic_distribution(
            hashed, term_indices, idf, topics, TRAINING_PASSES, seed
        )
    doc_topics = hashed.withColumn("mix", mix)
    mix = F.col("mix")
    # A post whose terms occur in every post has zero IDF weight, so use a uniform distribution.
    mix = F.when(F.array_max(mix) > 0, mix).otherwise(
        F.array_repeat(F.lit(1 / topics), topics)
    )
    mix = F.when(F.size("terms") > 0, mix)
    return doc_topics.select(*documents.columns, mix.alias("mix"))


def _get_top_topic_words(
    doc_topics: DataFrame, topics: int, words_per_topic: int
) -> DataFrame:
    """Return one row per `topic` with its most overrepresented terms, ranked by salience."""
    topic_counts = F.array(
        *(F.sum(F.col("mix")[topic]) for topic in range(topics))
    ).alias("uses")
    term_counts = (
        doc_topics.select("mix", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(topic_counts, F.count("*").alias("posts"))
        .select("term", "posts", F.posexplode("uses").alias("topic", "uses"))
    )
    topic_shares = term_counts.groupBy("topic").agg(
        (F.sum("uses") / F.sum("posts")).alias("share")
    )
    salience = F.col("uses") * F.ln(F.col("uses") / (F.col("posts") * F.col("share")))
    scored = term_counts.join(F.broadcast(topic_shares), "topic")
    ranked = top_k_per_group(
        scored, ["topic"], [F.desc(salience), "term"], words_per_topic
    )
    top_words = F.sort_array(F.collect_list(F.struct("position", "term")))["term"]
    return ranked.groupBy("topic").agg(top_words.alias("topic_words"))
