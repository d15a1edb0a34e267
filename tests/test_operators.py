"""Test generic operators against brute force on random rows with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftwell.operators import cooccurrence, joins, ranking, sequences
from siftwell.operators.dedupe import dedupe, merge_history
from siftwell.operators.regression import fit_least_squares
from siftwell.operators.sketches import find_heavy_hitters
from tests.support import assert_same_rows, collect_rows, settings, utc


def nulls_last(row):
    return [(value is None, value) for value in row]


@pytest.fixture
def draw():
    return random.Random(5)


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedupe_is_independent_of_row_order(spark, draw, partitions):
    rows = [tuple(draw.choices([None, 1, 2, 3], k=3)) for _ in range(60)]
    random.Random(partitions).shuffle(rows)
    df = spark.createDataFrame(rows, "key int, a int, b int").repartition(partitions)
    expected_by_key = {
        row[0]: row for row in sorted(rows, key=nulls_last, reverse=True)
    }
    assert_same_rows(dedupe(df, ["key"]), expected_by_key.values())


def test_merge_history_is_idempotent(spark):
    history_df = spark.createDataFrame([(1, "b"), (None, "x")], "key int, value string")
    batch_df = spark.createDataFrame(
        [("a", 1), ("c", 2), ("y", None)], "value string, key int"
    )
    merged_df = merge_history(
        merge_history(history_df, batch_df, ["key"]), batch_df, ["key"]
    )
    assert_same_rows(merged_df, [(1, "a"), (2, "c"), (None, "x")])


def test_null_measures_rank_lowest_and_ties_break_by_name(spark):
    rows = [(None, 5), ("b", 5), ("a", 5), ("z", None), ("c", 1)]
    df = spark.createDataFrame(rows, "name string, units int")
    assert collect_rows(ranking.top_k(df, "units", 3)) == [
        ("a", 5),
        ("b", 5),
        (None, 5),
    ]
    assert collect_rows(ranking.bottom_k(df, "units", 2)) == [("z", None), ("c", 1)]


@pytest.mark.parametrize("k", [2, 1_500])
def test_top_rows_per_group_for_small_and_large_k(spark, k):
    df = spark.range(4_000).withColumn("small", F.col("id") < 3)
    top_df = ranking.top_k_per_group(df, ["small"], [F.desc("id")], k)
    groups = {True: range(2, -1, -1), False: range(3_999, 2, -1)}
    expected = [
        (n, key, rank)
        for key, ids in groups.items()
        for rank, n in enumerate(ids[:k], 1)
    ]
    assert_same_rows(top_df, expected)


def test_count_matches_returns_full_count_for_every_dimension_row(spark):
    tracks_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    plays_df = spark.createDataFrame([("a",), ("a",), ("A",), (None,)], "track string")
    counts_df = joins.count_matches(tracks_df, plays_df, "id", "track")
    assert_same_rows(counts_df, [("a", 2), ("a", 2), ("b", 0), (None, 0)])


def test_filter_new_keys_is_null_safe(spark):
    incoming_df = spark.createDataFrame(
        [("", 1), (None, 1), (None, None)], "a string, b int"
    )
    existing_df = spark.createDataFrame(
        [(None, 1), (None, 1), ("", 0)], "a string, b int"
    )
    assert_same_rows(
        joins.filter_new_keys(incoming_df, existing_df, ["a", "b"]),
        [("", 1), (None, None)],
    )


def test_asof_join_finds_latest_prior_row_across_days(spark, draw):
    def generate_event():
        time = utc("2020-01-01") + timedelta(hours=6 * draw.randrange(60))
        return draw.choice(["hot", "hot", "a", "b", None]), draw.choice(
            [time] * 9 + [None]
        )

    left = [generate_event() for _ in range(200)]
    right = [(*generate_event(), draw.choice([None, 1, 2])) for _ in range(70)]

    def find_asof_match(key, time):
        candidates = [
            row[1:] for row in right if key and row[0] == key and time and row[1]
        ]
        candidates = [row for row in candidates if row[0] <= time]
        return max(
            candidates, key=lambda row: (row[0], row[1] or 0), default=(None, None)
        )

    joined_df = joins.asof_join(
        spark.createDataFrame(left, "key string, asked timestamp"),
        spark.createDataFrame(right, "key string, seen timestamp, value int"),
        ["key"],
        "asked",
        "seen",
    )
    assert_same_rows(joined_df, [(*row, *find_asof_match(*row)) for row in left])


def test_running_totals_accumulate_across_partitions(spark, draw):
    units = [draw.randint(1, 4) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(units)), "id int, units int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = sequences.add_running_total(df, [F.desc("units"), "id"], "units")
    sorted_rows = sorted(enumerate(units), key=lambda row: -row[1])
    running_totals = accumulate(value for _, value in sorted_rows)
    expected = [
        (*row, position, next(running_totals), sum(units))
        for position, row in enumerate(sorted_rows, 1)
    ]
    assert_same_rows(totals_df, expected)


def test_finds_gaps_within_and_between_blocks_of_every_size(spark):
    boundaries = [
        -(2**62),
        -(2**16),
        0,
        2**16,
        2**17,
        2**32,
        2**33,
        2**48,
        2**49,
        2**63 - 4,
    ]
    numbers = {
        "unbroken_at_edges": [
            boundary + offset for boundary in boundaries for offset in (-1, 0, 0, 3)
        ],
        "broken_at_edges": [
            boundary + offset for boundary in boundaries for offset in (-2, 1)
        ],
        "alone": [7],
    }
    rows = [(key, number, str(number)) for key in numbers for number in numbers[key]]
    df = spark.createDataFrame(rows, "key string, number bigint, label string")
    expected = [
        (key, before + 1, after - 1, str(after))
        for key in numbers
        for before, after in pairwise(numbers[key])
        if after - before > 1
    ]
    assert_same_rows(
        sequences.find_sequence_gaps(df, "key", "number", "label"), expected
    )


def create_memberships_df(spark, groups):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(groups) for item in items
    ]
    return spark.createDataFrame(
        [*rows, *rows[:9], (None, 1), (1, None)], "basket int, item int"
    )


@pytest.mark.parametrize(
    ("min_count", "tile_items"), [(1, 4), (2, 4), (3, 1), (4, 6), (2, 512)]
)
def test_pair_counts_are_exact_for_any_min_count_and_tile_size(
    spark, draw, min_count, tile_items
):
    groups = [
        draw.sample(range(40), size) for size in [38, 30, 30, 20, 9, *[1, 2, 3, 4] * 12]
    ]
    item_counts = Counter(item for items in groups for item in items)
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    ]
    df = create_memberships_df(spark, groups)
    pairs_df = cooccurrence.frequent_pairs(df, "basket", "item", min_count, tile_items)
    assert_same_rows(pairs_df, expected)


def test_frequent_pairs_counts_oversized_group_without_pair_explosion(spark):
    large_group_df = spark.range(200_000).select(F.lit(99), F.col("id").cast("int"))
    df = create_memberships_df(spark, [[1, 2], [1, 2, 3]]).union(large_group_df)
    pairs_df = cooccurrence.frequent_pairs(df, "basket", "item", 2)
    assert_same_rows(pairs_df, [(1, 2, 3, 3, 3), (1, 3, 2, 3, 2), (2, 3, 2, 3, 2)])


def test_finds_frequent_itemsets_of_every_size(spark, draw):
    groups = [
        range(12),
        *[range(6)] * 3,
        *(draw.sample(range(12), 4) for _ in range(36)),
    ]
    subset_iters = (
        combinations(sorted(items), size) for items in groups for size in range(2, 13)
    )
    counts = Counter(subset for subsets in subset_iters for subset in subsets)
    expected = [(subset, n, n / 40) for subset, n in counts.items() if n >= 4]
    itemsets_df = cooccurrence.frequent_itemsets(
        create_memberships_df(spark, groups), "basket", "item", 2, 0.1
    )
    assert max(len(subset) for subset, _, _ in expected) == 6
    assert_same_rows(itemsets_df, expected)


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark, draw):
    items = [str(int(draw.paretovariate(0.25))) for _ in range(30_000)]
    df = spark.createDataFrame([(item,) for item in [*items, None]], "item string")
    estimates = {
        item: (n, total)
        for item, n, total in collect_rows(find_heavy_hitters(df, "item", 0.02))
    }
    exact_counts = Counter(items)
    assert len(exact_counts) > 3_000
    assert {item for item, n in exact_counts.items() if n >= 600} <= estimates.keys()
    for item, (estimate, total) in estimates.items():
        assert (
            exact_counts[item] >= 300
            and abs(estimate - exact_counts[item]) < 150
            and total == 30_000
        )


def fit(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, y double")
    return collect_rows(fit_least_squares(df, F.col("y"), ["a", "b"]))


def test_least_squares_matches_numpy(spark, draw):
    rows = [(draw.gauss(1_000, 1), draw.random(), draw.random()) for _ in range(50)]
    data = np.array(rows)
    expected = np.linalg.lstsq(np.column_stack([np.ones(50), data[:, :2]]), data[:, 2])[
        0
    ]
    terms, coefficients, observations = zip(
        *fit(spark, [*rows, (None, 1.0, 1.0)]), strict=True
    )
    assert terms == ("intercept", "a", "b") and set(observations) == {50}
    assert coefficients == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 5.0, 1.0), (2.0, 3.0, 2.0)],
        [(n / 10, 0.1, n % 2.0) for n in range(9)],
        [(n / 10, 3 * n / 10 + 1, n % 2.0) for n in range(9)],
    ],
    ids=["none", "too few", "constant", "dependent"],
)
def test_least_squares_returns_nulls_for_rank_deficient_input(spark, rows):
    assert fit(spark, rows) == [
        (term, None, len(rows)) for term in ("intercept", "a", "b")
    ]


def test_exact_medians_of_groups_spanning_multiple_partitions(spark, draw):
    groups = {
        key: [draw.randint(-50, 50) for _ in range(key)]
        for key in (1, 2, 3, 8, 600, 601)
    }
    rows = [(key, value) for key in groups for value in groups[key]] + [
        (1, None),
        (9, None),
    ]
    df = spark.createDataFrame(rows, "key long, value long")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_rows(sequences.compute_exact_medians(df, "key", "value"))
    assert_same_rows(
        actual, [(key, float(statistics.median(groups[key]))) for key in groups]
    )
