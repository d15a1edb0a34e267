"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa

from siftwell.llm import queries, set_links
from siftwell.llm.near_dedup import (
    TensoredBanding,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    ascii_lower,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SHINGLE_SET_SCHEMA = pa.schema(
    {"node": pa.int64(), "size": pa.int64(), "shingles": pa.list_(pa.int64())}
)


def brute_force_near_dedup(rows, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = WORD_PATTERN.findall(ascii_lower(text or ""))
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        )
    labels = list(range(len(rows)))
    eligible_indices = [
        n
        for n, (doc_id, _) in enumerate(rows)
        if shingle_sets[n] and doc_id is not None
    ]
    for i, j in combinations(eligible_indices, 2):
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= threshold_percent * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            old_label, new_label = labels[i], labels[j]
            labels = [new_label if label == old_label else label for label in labels]
    for n, (doc_id, _) in enumerate(rows):
        min_doc_id = min(
            row[0] for row, label in zip(rows, labels) if label == labels[n]
        )
        yield doc_id, len(shingle_sets[n]), min_doc_id, min_doc_id == doc_id


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    base, passage, chain_words, boundary_words = (
        random_words(rng, n_words) for n_words in (120, 90, 400, 104)
    )
    near_duplicates = [
        [word if rng.random() > 0.02 else f"typo{n}" for word in base]
        for n in range(120)
    ]
    partial_overlaps = [
        passage + random_words(rng, rng.randrange(5, 40)) for _ in range(60)
    ]
    chain = [chain_words[n : n + 100] for n in range(0, 300, 6)]
    # The first two share exactly 80 of 100 shingles, and the third falls one short.
    at_threshold = [boundary_words, boundary_words[:84], boundary_words[21:]]
    texts = [
        " ".join(words)
        for words in (*near_duplicates, *partial_overlaps, *chain, *at_threshold)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "Two  WORDS",
        "two\nwords",
        "two",
        " ".join(random_words(rng, 100_000)),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, "two"), (5, texts[5]), (6, texts[7])]
    actual = find_near_duplicate_clusters(with_conflicting_columns(table(spark, rows)))
    assert_same_rows(actual, brute_force_near_dedup(rows, 80))


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, ""),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert_same_rows([row[:2] for row in deduplicated], rows[2:])
    support.assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(table(spark, [])).collect() == []


def test_large_cluster_generates_few_candidate_pairs_per_member(spark):
    def make_unique_shingles(node, count):
        return [1_000 * (node + 1) + n for n in range(count)]

    near_duplicates = [
        [*range(n % 90), *range(n % 90 + 4, 100), *make_unique_shingles(n, 4)]
        for n in range(1_000)
    ]
    partial_overlaps = [
        [*range(200, 260), *make_unique_shingles(n, 40)] for n in range(1_000, 2_000)
    ]
    rows = [
        (node, 100, shingles)
        for node, shingles in enumerate(near_duplicates + partial_overlaps)
    ]
    shingle_sets = table(spark, rows, SHINGLE_SET_SCHEMA)
    prefix_index = set_links.build_prefix_index(shingle_sets, 80)
    assert (
        999
        <= set_links.pivot_candidate_pairs(prefix_index, 80).distinct().count()
        < 5_000
    )
    components = spark.range(1_000).selectExpr("id AS node", "0L AS component")
    assert set_links.remaining_candidate_pairs(prefix_index, components, 80).isEmpty()


def test_copies_edited_at_different_positions_are_pruned_without_set_comparison(spark):
    def make_edited_shingles(node):
        start = node % 14 * 5
        return [
            *range(start),
            *range(start + 5, 70),
            *(1_000 * (node + 1) + n for n in range(5)),
        ]

    shingle_sets = table(
        spark,
        [(node, 70, make_edited_shingles(node)) for node in range(280)],
        SHINGLE_SET_SCHEMA,
    )
    components = spark.range(280).selectExpr("id AS node", "id % 14 AS component")
    assert set_links.remaining_candidate_pairs(
        set_links.build_prefix_index(shingle_sets, 80), components, 80
    ).isEmpty()


def test_collection_size_is_minimal_for_false_negative_bound():
    banding = TensoredBanding(percent=85)
    false_negative_bounds = [
        2 * (1 - 0.85**3) ** (banding.collection_size - delta) for delta in (0, 1)
    ]
    assert false_negative_bounds[0] <= banding.miss_chance < false_negative_bounds[1]


def test_query_matches_reference_sql_on_sample(spark, sample):
    support.assert_query_matches_sql(spark, queries.near_duplicates, sample)
