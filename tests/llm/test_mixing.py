"""Tests for target allocation, the splitting tree and the resulting source mix."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftwell.llm import mixing, queries
from siftwell.llm.splitting_tree import SplittingTree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def test_excess_over_cap_is_redistributed_by_weight():
    assert mixing.allocate_capped_shares(
        Fraction(90), [5, 2, 1, 0], [10, 50, 99, 9]
    ) == [10, 50, 30, 0]
    assert mixing.allocate_capped_shares(Fraction(90), [1, 1], [10, 0]) == [10, 0]


@pytest.mark.parametrize("shards", [1, 2, 13, 500])
def test_shards_are_balanced_and_each_block_is_assigned_once(shards):
    tree = SplittingTree((300, 0, 1, 64), shards)
    shard_blocks = [list(zip(*tree.blocks(shard))) for shard in range(shards)]
    expected = [
        (source, n) for source, quota in enumerate(tree.quotas) for n in range(quota)
    ]
    assert sorted(sum(shard_blocks, [])) == expected
    assert max(map(len, shard_blocks)) - min(map(len, shard_blocks)) <= 1


def test_source_block_count_per_shard_is_hypergeometric():
    counts = [
        SplittingTree((300, 700), 5, seed).share(3)[1][0] for seed in range(2_000)
    ]
    assert np.mean(counts) == pytest.approx(200 * 0.3, rel=0.01)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_mix_meets_targets_regardless_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_CELL", 50)
    rng = random.Random(1)
    weights = {"hot": 1, "rare": 5, None: 1, "blank": 3}
    sources = ["hot"] * 400 + ["rare"] * 20 + [None] * 300 + ["unwanted"] * 5
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randint(1, 40))) for _ in sources),
    ]
    rows = [
        (n, text, None, source) for n, (text, source) in enumerate(zip(texts, sources))
    ]
    rows += [rows[405], (None, "no id", None, "rare"), (-1, "", None, "blank")]
    documents = with_conflicting_columns(table(spark, rows))
    options = {"scale": 1.2, "block_words": 100, "shard_words": 4_000}
    plan = mixing.plan_mix(documents, weights, **options)
    ledger = plan.ledger().collect()

    source_words, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        source_words[source] += len(WORD_PATTERN.findall(text or ""))
    share = (1.2 * source_words.total() - 2 * source_words["rare"]) / 2
    targets = {
        "hot": share,
        None: share,
        "rare": 2 * source_words["rare"],
        "unwanted": 0,
        "blank": 0,
    }
    assert len(ledger) == len(rows)
    for row in ledger:
        assert row.source_size == source_words[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 20 for source, target in targets.items()
    )

    mixed = (
        plan.apply(documents).withColumn("partition", F.spark_partition_id()).collect()
    )
    shard_assignments = [(row.doc_id, shard) for row in ledger for shard in row.shards]
    assert_same_rows([(row.doc_id, row.partition) for row in mixed], shard_assignments)
    assert_conflicting_columns_preserved(mixed)
    source_changes = sum(
        previous.source != current.source for previous, current in zip(mixed, mixed[1:])
    )
    assert plan.shards == 5 and source_changes > 0.4 * len(mixed)

    reversed_input_plan = mixing.plan_mix(table(spark, rows[::-1]), weights, **options)
    assert_same_rows(reversed_input_plan.draws, collect_rows(plan.draws))


@pytest.mark.parametrize("scale", [0.4, 1.5])
def test_copies_of_heavily_duplicated_row_are_sampled_individually(
    spark, monkeypatch, scale
):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_CELL", 64)
    rng = random.Random(2)
    rows = [
        (n, " ".join(random_words(rng, 10)), None, "web") for n in (None, *range(20))
    ]
    rows += [rows[0]] * 9 + [rows[1]] * 1000
    documents = table(spark, rows).repartition(5)
    plan = mixing.plan_mix(
        documents, {"web": 1}, scale=scale, block_words=100, shard_words=1_000
    )
    ledger = plan.ledger().collect()
    assert len(ledger) == len(rows)
    assert abs(sum(row.taken for row in ledger) - scale * 10 * len(rows)) <= 5

    mixed = plan.apply(documents.repartition(3)).select(
        "doc_id", F.spark_partition_id()
    )
    shard_assignments = [(row.doc_id, shard) for row in ledger for shard in row.shards]
    assert_same_rows([tuple(row) for row in mixed.collect()], shard_assignments)
    assert {shard for doc_id, shard in shard_assignments if doc_id == 0} == set(
        range(plan.shards)
    )


def test_empty_input_returns_empty_mix(spark):
    assert mixing.mix_sources(table(spark, []), {"web": 1}).collect() == []


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        mixing.plan_mix(table(spark, [(1, "a", None, "x"), (2, "b")]), {})


def test_each_sample_source_is_within_tolerance_of_target(spark, sample):
    ledger = queries.source_mix(spark, sample)
    source_totals = (
        ledger.groupBy("source", "source_size", "target").sum("taken").collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row[1] for row in source_totals)
    )
    assert all(
        sampled_words == pytest.approx(target, rel=0.05)
        for *_, target, sampled_words in source_totals
    )
