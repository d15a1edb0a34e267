"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Spherical k-means fits
several centroids per language, so different scripts and registers are not averaged together. A text
is assigned the language of the most similar centroid, and is rejected if the similarity is too low.

Short texts have a low cosine with every centroid: n n-grams sampled from a centroid have an expected
cosine of about sqrt(n / (n + spread)) with it, where the spread is fitted per language. Rejection
therefore uses a *normalized similarity*: the observed cosine divided by the expected cosine.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from siftwell.llm.frames import materialize_step, unnest_rows, text_or_empty
from siftwell.sources.scratch import temporary_folder

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
# Caps the model at 256 MB, since every task needs a copy.
MAX_CENTROIDS = 2048
KMEANS_ITERATIONS = 6
MIN_SIMILARITY = 0.4
# Minimum expected cosine similarity between centroids of the same language and script.
SAME_LANGUAGE_THRESHOLD = 0.5
# A prime close to 2^32 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature `idf` weights and `centroids`, whose columns align with `languages` and `spreads`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    spreads: list[float]

    def predict(
        self, text: str, min_similarity: float = MIN_SIMILARITY
    ) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected."""
        features, counts = ngram_counts(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        cosines = _normalized_tfidf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        nearest = int(cosines.argmax())
        n_ngrams = counts.sum()
        expected_cosine = np.sqrt(n_ngrams / (n_ngrams + self.spreads[nearest]))
        cosine = min(float(cosines[nearest]), 1.0)
        return (
            self.languages[nearest],
            cosine,
            bool(cosine < min_similarity * expected_cosine),
        )


def ngram_counts(text: str) -> SparseVector:
    """Return the hashed character 2- to 4-grams of the lowercased text, and their counts.

    Each run of non-letters is treated as a single space. Text without letters has no n-grams.
    """
    characters = np.frombuffer(
        f" {text} ".lower().encode("utf-32-le", "replace"), "<U1"
    )
    is_letter = np.strings.isalpha(characters)
    masked_codes = characters.view("<u4") * is_letter + np.uint32(1)
    codes = masked_codes[is_letter | np.append(True, is_letter[:-1])]
    hashes, ngrams = codes * HASH_MULTIPLIER, []
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[offset:]) * HASH_MULTIPLIER
        ngrams.append(hashes)
    return np.unique(np.concatenate(ngrams) >> (32 - FEATURE_BITS), return_counts=True)


def fit_language_model(
    labelled_df: DataFrame,
    sample_per_language: int = 2000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Fit a model on `text` and `lang` only, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Centroids are fitted on at most
    `sample_per_language` distinct full texts per language. Texts are sampled by hash, so the model
    does not depend on row order.
    """
    train_df = labelled_df.where(
        F.col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        "text",
        (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    # Oversample by about 2x, and keep at least one text even if a language has only duplicates.
    cutoff = F.greatest(2 * sample_per_language / F.count("*"), F.min("draw")).alias(
        "cutoff"
    )
    with temporary_folder(labelled_df.sparkSession, "languages") as folder:
        cutoffs = materialize_step(train_df.groupBy("lang").agg(cutoff), folder)
        if cutoffs.count() * centroids_per_language > MAX_CENTROIDS:
            raise ValueError(
                f"the languages need more than {MAX_CENTROIDS} centroids in all"
            )
        idf = _inverse_document_frequencies(train_df, folder)

        def fit_centroids(sample: pd.DataFrame) -> pd.DataFrame:
            return _fit_spherical_kmeans(
                sample.sort_values("draw"), idf, centroids_per_language
            )

        schema = "lang string, members long, spread double, centroid binary"
        samples = _sample_per_language(train_df, cutoffs, sample_per_language).groupBy(
            "lang"
        )
        clusters = sorted(samples.applyInPandas(fit_centroids, schema).collect())

    centroids = np.array(
        [np.frombuffer(row.centroid, np.float32) for row in clusters], np.float32
    )
    centroids = centroids.reshape(-1, NUM_FEATURES)
    valid_indices = _select_valid_centroids(
        centroids, [(row.lang, row.members) for row in clusters]
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids[valid_indices].T),
        [clusters[index].lang for index in valid_indices],
        [clusters[index].spread for index in valid_indices],
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add the predicted language `lang_pred`, its cosine `score`, and a `rejected` flag.

    Predictions use only the full `text`. Ties resolve to the language that sorts first. Text that is
    null or has no letters is labelled `und`, scores 0 and is rejected. An empty model also labels
    all other texts `und`, but does not reject them.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(from_arrow_type(PREDICTION_TYPE))
    def predict_udf(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.array(
            [local_model.predict(text.as_py(), min_similarity) for text in texts],
            PREDICTION_TYPE,
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its output.
    prediction = predict_udf.asNondeterministic()(text_or_empty())
    predictions = documents.select(
        F.struct("*").alias("row"), prediction.alias("answer")
    )
    return unnest_rows(
        predictions, **{name: F.col("answer")[name] for name in PREDICTION_TYPE.names}
    )


def drop_rejected(
    documents: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Filter out documents rejected by `identify_languages`, leaving the rest unchanged."""
    nested_df = documents.select("text", F.struct("*").alias("document"))
    return (
        identify_languages(nested_df, model, min_similarity)
        .where("NOT rejected")
        .select("document.*")
    )


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(df: DataFrame, folder: str) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot at the end holds the total document count.
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[NUM_FEATURES] += len(batch)
            for text in batch["text"]:
                doc_freqs[ngram_counts(text.as_py())[0]] += 1
        nonzero = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": nonzero, "holders": doc_freqs[nonzero]})

    partial_counts = df.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = np.zeros(NUM_FEATURES + 1)
    for feature, doc_freq in materialize_step(
        partial_counts.groupBy("feature").sum("holders"), folder
    ).collect():
        totals[feature] = doc_freq
    return (
        1 + np.log((1 + totals[NUM_FEATURES]) / (1 + totals[:NUM_FEATURES]))
    ).astype(np.float32)


def _sample_per_language(df: DataFrame, cutoffs: DataFrame, limit: int) -> DataFrame:
    """Sample the lowest-`draw` texts per language. Only rows within the cutoff are shuffled."""
    candidates = (
        df.join(F.broadcast(cutoffs), "lang").where("draw <= cutoff").distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= limit)


def _fit_spherical_kmeans(
    sample: pd.DataFrame, idf: np.ndarray, n_clusters: int
) -> pd.DataFrame:
    """Fit spherical k-means on one language's sample, starting from a balanced random assignment."""
    vectors, ngram_totals = [], []
    for text in sample["text"]:
        features, counts = ngram_counts(text)
        if len(features):
            vectors.append((features, _normalized_tfidf(features, counts, idf)))
            ngram_totals.append(counts.sum())
    if not vectors:
        return pd.DataFrame()

    nearest = np.arange(len(vectors)) % n_clusters
    for _ in range(KMEANS_ITERATIONS):
        _, assignments, cluster_sizes = np.unique(
            nearest, return_inverse=True, return_counts=True
        )
        centroids = np.zeros((NUM_FEATURES, len(cluster_sizes)), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            centroids[features, cluster] += weights
        centroids /= np.linalg.norm(centroids, axis=0)
        cosines = np.array(
            [weights @ centroids.take(features, 0) for features, weights in vectors]
        )
        nearest = cosines.argmax(axis=1)
    spread = np.median(np.array(ngram_totals) * (1 / cosines.max(axis=1) ** 2 - 1))
    return pd.DataFrame(
        {
            "lang": sample["lang"].iloc[0],
            "members": cluster_sizes,
            "spread": max(float(spread), 0.0),
            "centroid": [centroid.tobytes() for centroid in centroids.T],
        }
    )


def _select_valid_centroids(
    centroids: np.ndarray, clusters: list[tuple[str, int]]
) -> list[int]:
    """Return the indices of the centroids to keep, given each cluster's language and size.

    Mislabelled texts form their own cluster, which would cause texts in their true language to be
    misclassified. A cluster is therefore dropped if its cosine with another language's largest
    cluster exceeds both `SAME_LANGUAGE_THRESHOLD` and its cosine with its own language's largest.
    """
    by_size = sorted(range(len(clusters)), key=lambda index: clusters[index][1])
    largest = {clusters[index][0]: index for index in by_size}
    cosines = centroids @ centroids.T

    def is_mislabelled(index: int, language: str) -> bool:
        threshold = max(cosines[index, largest[language]], SAME_LANGUAGE_THRESHOLD)
        return (
            index != largest[language]
            and cosines[index, list(largest.values())].max() > threshold
        )

    return [
        index
        for index, (lang, _) in enumerate(clusters)
        if not is_mislabelled(index, lang)
    ]
