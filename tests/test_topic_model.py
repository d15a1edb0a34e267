"""Compare the topic model with MLlib's LDA, which runs inference one document at a time."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from siftwell.operators.topic_model import fit_topic_distribution
from siftwell.sources.scratch import cached


def test_batched_inference_matches_mllib_topic_distribution(spark):
    rng = random.Random(1)
    weights = np.array([0, *(rng.uniform(1, 6) for _ in range(199))])
    corpus = [sorted(rng.sample(range(200), rng.randint(1, 24))) for _ in range(3_000)]
    corpus += [[], [0], list(range(200))]
    rows = [
        (word_ids, Vectors.sparse(200, word_ids, weights[word_ids]))
        for word_ids in corpus
    ]
    df = spark.createDataFrame(rows, ["words", "features"]).coalesce(2)
    lda_params = {
        "subsamplingRate": 1.0,
        "learningOffset": 0.01,
        "optimizeDocConcentration": False,
    }
    with cached(df) as docs_df:
        model = LDA(k=3, maxIter=2, seed=7, **lda_params).fit(docs_df)
        dist = fit_topic_distribution(
            docs_df, F.col("words"), weights, topics=3, passes=2, seed=7
        )
        results = model.transform(docs_df).select(dist, "topicDistribution").collect()
    assert len(results) == len(corpus)
    for actual, expected in results:
        assert actual == pytest.approx(expected.toArray(), abs=1e-6)
