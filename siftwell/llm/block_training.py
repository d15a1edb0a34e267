"""Train the `extraction` block classifier on weak labels derived from HTML markup.

On pages that mark up a titled article, the markup identifies the content blocks. Each such page is
used twice, once unchanged and once with its label-revealing tags and names masked, so that the
classifier generalizes to pages without semantic markup.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm.extraction import (
    BLOCK_WEIGHTS,
    BOILERPLATE_TAGS,
    LANDMARK_TAGS,
    block_features,
)
from siftwell.llm.frames import get_shuffle_partitions
from siftwell.llm.html_blocks import parse_blocks

LABEL_TAGS = BOILERPLATE_TAGS | LANDMARK_TAGS
# Rounding to this precision leaves fewer than 300,000 distinct feature vectors.
FEATURE_DIGITS = 1
MAX_FIT_ITERATIONS = 1000


def fit_block_weights(
    pages: DataFrame,
    sample_size: int = 1000,
    prior: Mapping[str, float] = BLOCK_WEIGHTS,
    stiffness: float = 0.01,
) -> dict[str, float]:
    """Fit weights for `extract_main_text` by logistic regression on blocks of the `html` column.

    Samples at most `sample_size` distinct whole pages by hash, so the result is independent of row
    order. `stiffness` is the strength of an L2 penalty towards `prior`; weights with no evidence in
    the sample keep their prior values. Null pages and pages without article markup are ignored. If
    no pages remain, the prior is returned.
    """

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if examples := [
                example
                for html in batch["html"]
                for example in extract_labelled_blocks(html)
            ]:
                yield pd.DataFrame(examples, columns=["features", "content"])

    schema = "features array<double>, content boolean"
    blocks_df = _sample_pages(pages, sample_size).mapInPandas(label_batches, schema)
    example_counts = sorted(blocks_df.groupBy("features", "content").count().collect())
    weights = np.array([prior[name] for name in BLOCK_WEIGHTS], float)
    if example_counts:
        features, labels, counts = map(np.array, zip(*example_counts))
        weights = _fit_logistic_regression(
            features, labels, counts / counts.sum(), weights, stiffness
        )
    return dict(zip(BLOCK_WEIGHTS, weights.tolist()))


def extract_labelled_blocks(html: str) -> list[tuple[list[float], bool]]:
    """Return (features, is_content) for each block in the page's original and masked views."""
    elements, blocks = parse_blocks(html)
    original_view = list(block_features(elements, blocks))
    if not any(features["beside_article"] for features in original_view):
        return []
    labels = [
        not (features["beside_article"] or features["in_furniture"])
        for features in original_view
    ]
    for element in elements:
        element.tag, element.names = (
            "div" if element.tag in LABEL_TAGS else element.tag
        ), ""
    return [
        (
            [round(float(features[name]), FEATURE_DIGITS) for name in BLOCK_WEIGHTS],
            is_content,
        )
        for view in (original_view, block_features(elements, blocks))
        for features, is_content in zip(view, labels)
    ]


def _sample_pages(pages: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` pages with the smallest hashes, shuffling only about twice that many."""
    normalized_hash = F.xxhash64("html") / 2.0**64 + 0.5
    cutoff = 2 * limit / max(pages.count(), 1)
    sampled_df = (
        pages.select("html")
        .where(F.col("html").isNotNull() & (normalized_hash <= cutoff))
        .distinct()
    )
    return (
        sampled_df.orderBy(normalized_hash)
        .limit(limit)
        .repartition(get_shuffle_partitions(pages), "html")
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights by Newton steps, using a Hessian bound (Böhning 1992) to avoid overshooting."""
    inv_hessian = np.linalg.pinv(
        (features.T * sample_weights) @ features / 4 + l2_penalty * np.eye(len(prior))
    )
    weights = prior
    for _ in range(MAX_FIT_ITERATIONS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (sample_weights * (probs - labels)) @ features + l2_penalty * (
            weights - prior
        )
        weights = weights - inv_hessian @ gradient
    return weights
