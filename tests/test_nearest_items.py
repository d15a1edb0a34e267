"""Test each item's top co-occurring items against brute-force pair counts."""

import random
from collections import Counter
from itertools import permutations

import pytest

from siftwell.operators.cooccurrence import top_cooccurring_items
from tests.support import assert_same_rows, settings, shuffled_columns


def test_top_cooccurring_items_with_large_and_small_groups(spark):
    rng = random.Random(5)
    groups = [rng.sample(range(90), size) for size in (70, 60, 40, 30, *[4] * 40)]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    expected = []
    for item in item_counts:
        ranked = sorted(
            (-n, other)
            for (source, other), n in pair_counts.items()
            if source == item and n >= 2
        )
        for position, (neg_count, other) in enumerate(ranked[:3], 1):
            expected.append(
                (
                    item,
                    other,
                    item_counts[item],
                    item_counts[other],
                    -neg_count,
                    position,
                )
            )

    rows = [
        (basket_id, item) for basket_id, group in enumerate(groups) for item in group
    ]
    df = spark.createDataFrame(rows, "basket int, product int")
    assert_same_rows(
        top_cooccurring_items(df, "basket", "product", 3, 2, tile_items=10), expected
    )


def test_unranked_pairs_are_shuffled_without_item_names(spark):
    df = spark.range(60).selectExpr("id % 3 AS basket", "string(id DIV 3) AS product")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = shuffled_columns(
            top_cooccurring_items(df, "basket", "product", 3, 2)
        )
    unranked = [
        cols for cols in shuffles if "together" in cols and "position" not in cols
    ]
    assert unranked == [{"a", "b", "together"}]


@pytest.mark.parametrize("tile_items", [10, 512])
def test_ties_break_by_code_point_across_partitions_with_nulls_and_duplicates(
    spark, tile_items
):
    names = ["😀", "\uffee", "é", "a", "Z", "", *map(str, range(40))]
    rows = [(basket, name) for basket in (1, 2, 2, None) for name in (*names, None)]
    expected = [
        (name, other, 2, 2, 2, position)
        for name in names
        for position, other in enumerate(sorted(set(names) - {name})[:44], 1)
    ]
    df = spark.createDataFrame(rows, "basket int, product string")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            top_cooccurring_items(df, "basket", "product", 44, 2, tile_items), expected
        )
