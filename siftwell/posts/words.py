"""Word frequencies and hashtag extraction for the text of nested posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.text import extract_hashtags, tokenize
from siftwell.operators.sketches import find_heavy_hitters


def count_word_usage(posts: DataFrame) -> DataFrame:
    """Count each word's total occurrences and the number of posts that contain it.

    Each post's tokens are exploded twice, once as is and once deduplicated. Both counts are then
    simple sums, so only the vocabulary is shuffled rather than every (post, word) pair.
    """
    tokenized = posts.select(tokenize(F.col("full_text")).alias("words"))
    token_arrays = tokenized.select(
        F.posexplode(F.array("words", F.array_distinct("words")))
    )
    words = token_arrays.select(
        (F.col("pos") == 1).alias("once"), F.explode("col").alias("word")
    )
    return words.groupBy("word").agg(
        F.count_if(~F.col("once")).alias("occurrences"),
        F.count_if("once").alias("posts"),
    )


def estimate_frequent_words(posts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate which words have a relative frequency of at least `min_share`, in bounded memory."""
    words = posts.select(F.explode(tokenize(F.col("full_text"))).alias("word"))
    return find_heavy_hitters(words, "word", min_share).withColumnRenamed(
        "total", "total_words"
    )


def text_hashtags(posts: DataFrame) -> DataFrame:
    """Extract hashtags from each post's text and add them as an underscore-separated `label`."""
    post_hashtags = posts.select(
        "id", extract_hashtags(F.col("full_text")).alias("hashtags")
    )
    return post_hashtags.withColumn("label", F.array_join("hashtags", "_"))
