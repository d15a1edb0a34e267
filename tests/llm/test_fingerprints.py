"""Tests that closed syncmer fingerprints satisfy their definition and matching guarantees."""

import random

import pytest
from pyspark.sql import functions as F

from siftwell.llm import fingerprints
from siftwell.llm.fingerprints import SyncmerConfig, fingerprint_documents
from siftwell.llm.neighbours import with_predecessor
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(4, 2, "character")]
)
def test_selects_kmers_whose_minimum_smer_is_first_or_last(spark, syncmers):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(1), 300))]
    tokenize = WORD_PATTERN.findall if syncmers.unit == "word" else list
    padding = [""] * (syncmers.k - 1)
    padded = [
        padding + tokenize(text) + padding if tokenize(text or "") else []
        for text in texts
    ]
    smer_rows = {(0, *smer) for tokens in padded for smer in zip(tokens, tokens[1:])}
    hashed = table(spark, smer_rows).select(
        F.struct("text", "lang"), F.xxhash64("text", "lang")
    )
    hash_by_smer = dict(collect_rows(hashed))

    actual = fingerprint_documents(
        with_conflicting_columns(table(spark, enumerate(texts))), syncmers
    ).collect()
    for row, tokens in zip(actual, padded, strict=True):
        smer_hashes, width = [
            hash_by_smer[smer] for smer in zip(tokens, tokens[1:])
        ], syncmers.k - 1
        kmers = [
            smer_hashes[n : n + width] for n in range(len(smer_hashes) - width + 1)
        ]
        expected_positions = [
            n for n, kmer in enumerate(kmers) if min(kmer) in (kmer[0], kmer[-1])
        ]
        assert [
            anchor.position + len(padding) for anchor in row.anchors
        ] == expected_positions
    assert_conflicting_columns_preserved(actual)


def test_alignment_finds_shift_of_shared_span_in_any_context(spark):
    rng, rows = random.Random(2), []
    for n in range(1, 60):
        span = random_words(rng, 7)
        rows += [
            (n, " ".join(random_words(rng, 3) + span + ["a"])),
            (-n, " ".join(random_words(rng, n) + span)),
        ]
    pairs = spark.range(1, 60).selectExpr("id AS doc_id", "-id AS other_id")
    aligned = fingerprints.align_pairs(pairs, fingerprint_documents(table(spark, rows)))
    assert_same_rows(
        aligned.select("doc_id", "shift"), [(n, n - 3) for n in range(1, 60)]
    )


def test_jaccard_similarity_estimates_long_text_overlap_without_python_udfs(spark):
    words = random_words(random.Random(3), 120_000)
    first = " ".join(words[:90_000])
    second = " ".join(words[30_000:])
    pairs = table(
        spark, [(0, first, second), (1, "a b", "a  b"), (2, "a", "b"), (3, None, "")]
    )
    left, right = (SyncmerConfig().anchors(F.col(name)) for name in ("text", "lang"))
    anchors_equal = fingerprints.anchors_to_hex(left) == fingerprints.anchors_to_hex(
        right
    )
    compared = pairs.coalesce(1).select(
        fingerprints.jaccard_similarity(left, right), anchors_equal
    )
    expected = [(pytest.approx(0.5, abs=0.01), False), (1, True), (0, False), (1, True)]
    assert [tuple(row) for row in compared.collect()] == expected
    assert "Python" not in physical_plan(compared)


@pytest.mark.parametrize(
    "ids", [[], [7], [None, -(2**63), *range(500), 3, 3, 499, 2**63 - 1]]
)
def test_pairs_each_row_with_its_predecessor(spark, ids):
    documents = with_conflicting_columns(table(spark, [(n, str(n)) for n in ids]))
    paired = with_predecessor(documents, fingerprint_documents, ["text"])
    sorted_ids = sorted(ids, key=lambda n: (n is not None, n))
    expected = [(n, str(sorted_ids[index - 1])) for index, n in enumerate(sorted_ids)]
    assert_same_rows(paired.select("doc_id", "previous.text"), expected)
