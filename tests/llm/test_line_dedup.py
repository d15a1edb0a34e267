"""Tests for line deduplication against Python and SQL reference implementations."""

import random
from collections import defaultdict

import pytest

from siftwell.llm import queries
from siftwell.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings


def brute_force_line_dedup(rows, min_chars, min_documents, select_retained_id):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    retained_ids = {
        line: select_retained_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, retained_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("keeper", "batch_rows"), [(max, "10000"), (min, "7")])
def test_line_dedup_matches_brute_force_regardless_of_batch_size(
    spark, keeper, batch_rows
):
    rng = random.Random(1)
    lines = [f"line {n}" for n in range(150)] + ["éééé", "ééééé", "ÉÉÉÉÉ", ""] * 5
    lines += ["Cookie notice", "\t cookie NOTICE\r"] * 30
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(200)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -50))
    rows += [
        rows[3],
        (4, texts[9]),
        (None, "Cookie notice"),
        (60, "a\nCookie notice\n" * 500),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        documents = with_conflicting_columns(table(spark, rows))
        options = {"min_chars": 5, "min_documents": 4, "keep_largest": keeper is max}
        deduplicated = drop_duplicate_lines(documents, **options).collect()
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in deduplicated
    ]
    assert_same_rows(actual, brute_force_line_dedup(rows, 5, 4, keeper))
    support.assert_conflicting_columns_preserved(deduplicated)


def test_keep_bitmap_of_long_text_is_run_length_encoded(spark):
    rows = [(1, "own\n" * 100_000 + "common\n" * 50_000 + "own"), (2, "common")]
    bitmaps = build_keep_bitmaps(table(spark, rows), min_chars=4, min_documents=2)
    assert_same_rows(bitmaps.drop("variant"), [(1, ((0, 100_000), (150_000, 1)))])


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(table(spark, [])).collect() == []


def test_query_matches_reference_sql_on_sample(spark, sample):
    support.assert_query_matches_sql(spark, queries.deduplicated_lines, sample)
