"""Test shared window detection against a Python reference. All texts and keys are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from siftwell.llm.compact_windows import WINDOW_DTYPE
from siftwell.llm.hashing import bulk_word_hashes, word_hashes
from siftwell.llm.passages import MATCH_SCHEMA
from siftwell.llm.shared_windows import (
    SOURCE_SPAN_COLUMNS,
    SPAN_COLUMNS,
    OverlapGroups,
    find_shared_windows,
)
from tests.llm.support import EDGE_CASE_TEXTS, table


def test_shared_windows_resolve_to_earliest_span_despite_key_skew(spark):
    def batch_to_windows(batch):
        windows = np.zeros(len(batch), WINDOW_DTYPE)
        for name in batch.schema.names:
            windows[name] = batch[name].to_numpy()
        return windows

    def collect_matches(shared):
        columns = [*SPAN_COLUMNS, *SOURCE_SPAN_COLUMNS, "key", "holders"]
        schema = f"{MATCH_SCHEMA}, key long, holders long"
        matches_df = shared.summed_up(
            lambda windows: {name: windows[name] for name in columns}, schema
        )
        return sorted(map(tuple, matches_df.collect()))

    rng = random.Random(1)
    spans_by_key = defaultdict(list)
    for key in [-(2**63), 7, 2**63 - 1] * 600 + [
        rng.randrange(-500, 500) for _ in range(1000)
    ]:
        span = (
            rng.randrange(-9, 9),
            rng.randrange(-2, 2),
            rng.randrange(9),
            rng.randint(9, 20),
        )
        spans_by_key[key].append(span)
    rows = [(*span, key) for key, spans in spans_by_key.items() for span in spans]
    schema = pa.schema(dict.fromkeys([*SPAN_COLUMNS, "key"], pa.int64()))
    shared = find_shared_windows(
        table(spark, rows, schema).repartition(3), batch_to_windows, 5
    )

    expected = [
        (*span, *min(spans_by_key[key]), key, len(spans_by_key[key]))
        for *span, key in rows
    ]
    expected = sorted(row for row in expected if row[-1] > 1)
    assert collect_matches(shared) == expected
    for keys in ([-(2**63), 7, 7, 10**6, *range(-40, 0, 5)], [10**6]):
        keys_df = table(spark, zip(keys), pa.schema({"key": pa.int64()}))
        assert collect_matches(shared.with_keys(keys_df)) == [
            row for row in expected if row[-2] in keys
        ]


def test_source_lookup_skips_source_and_covered_windows_except_for_hot_keys(spark):
    def batch_to_windows(batch):
        windows = np.zeros(len(batch), WINDOW_DTYPE)
        for name in batch.schema.names:
            windows[name] = np.asarray(batch[name])
        return windows

    rare_key_rows = [(1, 0, False), (1, 0, False), (1, 1, True), (1, 2, False)]
    hot_key_rows = [(2, doc_id, doc_id == 5) for doc_id in range(5, 205)]
    schema = pa.schema({"key": pa.int64(), "doc_id": pa.int64(), "covered": pa.bool_()})
    shared = find_shared_windows(
        table(spark, rare_key_rows + hot_key_rows, schema).coalesce(1),
        batch_to_windows,
        5,
    )
    matches_df = shared.seeking().summed_up(
        lambda windows: {
            name: windows[name] for name in ("key", "doc_id", "source_id")
        },
        "key long, doc_id long, source_id long",
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (1, 2, 0),
        *((2, n, 5) for n in range(5, 205)),
    ]
    assert shared.parcels.count() == 5


def test_merges_only_overlapping_or_adjacent_windows_in_same_text():
    spans = [
        (1, 0, 9, 12),
        (1, 0, 0, 9),
        (1, 0, 2, 3),
        (1, 0, 13, 14),
        (1, 5, 1, 2),
        (2, 0, 0, 4),
    ]
    windows = np.zeros(len(spans) + 1, WINDOW_DTYPE)
    windows[SPAN_COLUMNS] = [*spans, spans[0]]
    groups = OverlapGroups(windows)
    merged = pa.table(
        groups.spans() | {"ends": groups.places("end", groups.windows["start"] > 0)}
    )
    assert sorted(tuple(row.values()) for row in merged.to_pylist()) == [
        (1, 0, 0, 12, [3, 12]),
        (1, 0, 13, 14, [14]),
        (1, 5, 1, 2, [2]),
        (2, 0, 0, 4, []),
    ]


def test_bulk_word_hashes_match_per_text_hashes():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    texts += [b" A a\x1cb\x1f \x0b a ", b"deliberately \xff\x85 invalid\xa0 \xc3"]
    for batch in ([], texts, *([text] for text in texts)):
        expected = [value for text in batch for value in word_hashes(text).tolist()]
        assert bulk_word_hashes(batch).tolist() == expected
