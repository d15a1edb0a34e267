"""Latent Dirichlet allocation for large corpora of short documents, by online variational Bayes.

Implements Hoffman, Blei and Bach (NIPS 2010), and fits the same model as MLlib's `LDA` for a given
seed. MLlib runs inference one document at a time, which is mostly overhead for a dozen words. Here
each task vectorizes inference over hundreds of documents. Spark sums the sufficient statistics,
and only the fixed-size topic matrix passes through the driver.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEARNING_OFFSET = 0.01
LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its topic weights is at most this.
CONVERGENCE_TOLERANCE = 1e-3
GAMMA_SHAPE = 100.0
# The seed that a fitted MLlib model uses for inference, regardless of its training seed.
INFERENCE_SEED = 1_421_925_485
WORDS_PER_BATCH = 1 << 20
WORDS_PER_STEP = 8_192
EPSILON = 1e-100


def fit_topic_distribution(
    documents: DataFrame,
    word_ids: Column,
    vocab_weights: np.ndarray,
    topics: int,
    passes: int,
    seed: int,
) -> Column:
    """Fit an LDA model and return a column with each document's distribution over `topics` topics.

    `word_ids` is an array of distinct indices into `vocab_weights`. Each pass scans all documents,
    which should be cached, and trains on a bootstrap sample of them. A document with no weighted
    words gets an all-zero distribution.
    """
    spark = documents.sparkSession
    corpus = documents.select(
        F.monotonically_increasing_id().alias("row"), word_ids.alias("words")
    )
    partition_ids = range(corpus.rdd.getNumPartitions())
    dummy_df = spark.createDataFrame(
        [(Vectors.sparse(len(vocab_weights), {}),)], ["features"]
    )
    counts = (
        LDA(k=topics, maxIter=0, seed=seed)
        .fit(dummy_df.coalesce(1))
        .topicsMatrix()
        .toArray()
    )

    rng, step = spark._jvm.java.util.Random(seed), 0
    # Skip the first random number, which MLlib used to initialize the topic matrix.
    rng.nextLong()
    for _ in range(passes):
        sample = corpus.sample(True, 1.0, rng.nextLong())
        if sample.isEmpty():
            continue
        step, base_seed = step + 1, rng.nextLong()
        init_gammas = _init_topic_weights(
            spark, topics, [base_seed + i for i in partition_ids]
        )
        model = spark.sparkContext.broadcast(
            (_compute_word_probabilities(counts), vocab_weights)
        )
        expected_counts = _compute_expected_counts(sample, model, init_gammas)
        model.destroy()
        if expected_counts.any():
            learning_rate = (LEARNING_OFFSET + step) ** -LEARNING_DECAY
            counts = (1 - learning_rate) * counts + learning_rate * (
                expected_counts + 1 / topics
            )

    fitted_model = spark.sparkContext.broadcast(
        (_compute_word_probabilities(counts), vocab_weights)
    )
    (init_gamma,) = _init_topic_weights(spark, topics, [INFERENCE_SEED])

    @F.arrow_udf("array<double>")
    def infer_distribution(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for merged in _coalesce_batches(
            pa.record_batch({"words": batch}) for batch in batches
        ):
            distributions = np.zeros((len(merged), topics))
            for doc_ids, _, _, gamma in _infer_document_topics(
                merged["words"], *fitted_model.value, init_gamma
            ):
                distributions[doc_ids] = gamma / gamma.sum(axis=1, keepdims=True)
            yield pa.ListArray.from_arrays(
                np.arange(len(merged) + 1) * topics, distributions.ravel()
            )

    return infer_distribution(word_ids)


def _init_topic_weights(
    spark: SparkSession, topics: int, seeds: list[int]
) -> list[np.ndarray]:
    """Sample near-uniform initial topic weights for each seed, using the same RNG as MLlib."""
    distributions = spark._jvm.breeze.stats.distributions
    init_gammas = []
    gamma_cls = distributions.Gamma
    rand_basis_cls = distributions.RandBasis
    rng_cls = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    seed_ints = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    for seed in seeds:
        seed_ints[0], seed_ints[1] = np.array([seed], ">i8").view(">i4").tolist()
        distribution = gamma_cls(
            GAMMA_SHAPE, 1 / GAMMA_SHAPE, rand_basis_cls(rng_cls(seed_ints))
        )
        init_gammas.append(np.array([distribution.draw() for _ in range(topics)]))
    return init_gammas


def _compute_word_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(_exp_digamma(counts) / _exp_digamma(counts.sum(axis=0)))


def _compute_expected_counts(
    sample: DataFrame, model: Broadcast, init_gammas: list[np.ndarray]
) -> np.ndarray:
    """Compute the expected weighted word-topic counts for `sample` (the E-step)."""
    topic_cols = [f"topic_{topic}" for topic in range(len(init_gammas[0]))]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_probs, vocab_weights = model.value
        init_gamma = init_gammas[TaskContext.get().partitionId()]
        sums = np.zeros(word_probs.shape)
        for batch in _coalesce_batches(batches):
            _, first_indices, sample_counts = np.unique(
                batch["row"], return_index=True, return_counts=True
            )
            documents = batch["words"].take(first_indices)
            for doc_ids, word_ids, word_weights, gamma in _infer_document_topics(
                documents, word_probs, vocab_weights, init_gamma
            ):
                raw_phi = word_probs[word_ids] * _exp_digamma(gamma)[:, None]
                scales = (
                    word_weights
                    * sample_counts[doc_ids, None]
                    / (raw_phi @ np.ones(len(init_gamma)) + EPSILON)
                )
                flat_indices = word_ids[..., None] * len(init_gamma) + np.arange(
                    len(init_gamma)
                )
                np.add.at(
                    sums.ravel(),
                    flat_indices.ravel(),
                    (raw_phi * scales[..., None]).ravel(),
                )
        seen_word_ids = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [seen_word_ids, *sums[seen_word_ids].T], ["word", *topic_cols]
        )

    partial_counts = sample.mapInArrow(
        accumulate_counts,
        ", ".join(["word long", *(f"{name} double" for name in topic_cols)]),
    )
    totals = (
        partial_counts.groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in topic_cols))
        .toArrow()
    )
    counts = np.zeros(model.value[0].shape)
    counts[totals["word"].to_numpy()] = np.column_stack(
        [totals[name] for name in topic_cols]
    )
    return counts


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge batches into larger ones so that slowly converging documents are iterated together."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += len(batch) + len(batch["words"].values)
        if size >= WORDS_PER_BATCH:
            yield pa.concat_batches(pending)
            pending, size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _infer_document_topics(
    documents: pa.ListArray,
    word_probs: np.ndarray,
    vocab_weights: np.ndarray,
    init_gamma: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of (document indices, word ids, word weights, topic weights).

    Documents with no weighted words are skipped. The rest are bucketed by length and padded with
    zero-weight words.
    """
    flat_words = documents.flatten().to_numpy()
    lengths = documents.value_lengths().to_numpy()
    ends = np.cumsum(lengths)
    starts = ends - lengths
    cum_weighted = np.append(0, np.cumsum(vocab_weights[flat_words] > 0))
    valid_ids = np.flatnonzero(cum_weighted[ends] > cum_weighted[starts])
    buckets = np.ceil(np.log2(np.maximum(lengths[valid_ids], 16)))
    for doc_ids in (valid_ids[buckets == bucket] for bucket in np.unique(buckets)):
        offsets = np.arange(lengths[doc_ids].max())
        word_ids = flat_words.take(starts[doc_ids, None] + offsets, mode="clip").astype(
            np.int64
        )
        word_weights = vocab_weights[word_ids] * (offsets < lengths[doc_ids, None])
        block_size = max(WORDS_PER_STEP // len(offsets), 1)
        results = (
            doc_ids,
            word_ids,
            word_weights,
            _optimize_topic_weights(
                word_ids, word_weights, word_probs, init_gamma, block_size
            ),
        )
        for start in range(0, len(doc_ids), block_size):
            yield tuple(array[start : start + block_size] for array in results)


def _optimize_topic_weights(
    word_ids: np.ndarray,
    word_weights: np.ndarray,
    word_probs: np.ndarray,
    init_gamma: np.ndarray,
    block_size: int,
) -> np.ndarray:
    """Iterate each document's topic weights (gamma) from `init_gamma` until convergence.

    Up to `block_size` documents are processed at once, and a converged one frees its slot for the
    next. Documents lie along the last axis, which gives numpy long rows to vectorize over.
    """
    topics = len(init_gamma)
    final_gamma = np.empty((len(word_ids), len(init_gamma)))
    init_gamma, init_exp_elog_theta = (
        init_gamma[:, None],
        _exp_digamma(init_gamma)[:, None],
    )
    next_doc = min(block_size, len(word_ids))
    doc_ids = np.arange(next_doc)
    probs = word_probs[word_ids[doc_ids]].transpose(1, 2, 0).copy()
    weights = word_weights[doc_ids].T.copy()
    gamma = np.tile(init_gamma, next_doc)
    exp_elog_theta = np.tile(init_exp_elog_theta, next_doc)
    while len(doc_ids):
        ratios = weights / (np.einsum("wtd,td->wd", probs, exp_elog_theta) + EPSILON)
        prev_gamma = gamma
        gamma = exp_elog_theta * np.einsum("wtd,wd->td", probs, ratios) + 1 / topics
        exp_elog_theta = _exp_digamma(gamma)
        is_active = (
            np.abs(gamma - prev_gamma).sum(axis=0) / topics > CONVERGENCE_TOLERANCE
        )
        if is_active.all():
            continue
        free_slots = np.flatnonzero(~is_active)
        final_gamma[doc_ids[free_slots]] = gamma[:, free_slots].T
        free_slots = free_slots[: len(word_ids) - next_doc]
        new_ids = np.arange(next_doc, next_doc + len(free_slots))
        doc_ids[free_slots], is_active[free_slots], next_doc = (
            new_ids,
            True,
            next_doc + len(free_slots),
        )
        probs[..., free_slots] = word_probs[word_ids[new_ids]].transpose(1, 2, 0)
        weights[:, free_slots], gamma[:, free_slots], exp_elog_theta[:, free_slots] = (
            word_weights[new_ids].T,
            init_gamma,
            init_exp_elog_theta,
        )
        if not is_active.all():
            state = doc_ids, probs, weights, gamma, exp_elog_theta
            doc_ids, probs, weights, gamma, exp_elog_theta = (
                array.compress(is_active, -1) for array in state
            )
    return final_gamma


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(psi(x)), where psi is the digamma function.

    Uses the asymptotic series at x + 6 and six steps of the recurrence psi(x) = psi(x + 1) - 1 / x.
    """
    shifted, product = x + 6, x * (x + 5)
    inverse = 1 / shifted
    inverse_sq = inverse * inverse
    series = inverse_sq * (3617 / 8160)
    for coefficient in (
        -1 / 12,
        691 / 32760,
        -1 / 132,
        1 / 240,
        -1 / 252,
        1 / 120,
        -1 / 12,
    ):
        series += coefficient
        series *= inverse_sq
    series -= inverse / 2
    series -= (
        (2 * x + 5)
        * ((3 * product + 20) * product + 24)
        / (((product + 10) * product + 24) * product)
    )
    return shifted * np.exp(series)
