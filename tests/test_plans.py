"""Test each plan against its reference SQL on sample, edge-case and empty input."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import siftwell.plans
from siftwell.plans.expected import load_expected_sql
from siftwell.plans.registry import discover_plans
from tests.archives import write_archive
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_sql,
    utc,
)

PLANS = discover_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if load_expected_sql(plan)]
PLANS_WITHOUT_SQL = [name for name in PLANS if name not in PLANS_WITH_SQL]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, name, sample, odd, empty):
    def check_plan(archive):
        result_df = PLANS[name](spark, archive)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
        )
        assert_matches_sql(result_df, archive, load_expected_sql(PLANS[name]))

    # Inputs this small leave most cores idle, so check the three archives concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_plan, [sample, odd, empty]))


@pytest.mark.parametrize(
    "name", [name for name in PLANS_WITHOUT_SQL if name != "fatality_regression"]
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty, name):
    assert PLANS[name](spark, empty).collect() == []


def test_sort_returns_rows_in_order(spark, sample):
    _, expected = run_sql(sample, load_expected_sql(PLANS["sort"]))
    actual = collect_rows(PLANS["sort"](spark, sample))
    assert [(row[3], row[1]) for row in actual] == [
        (row[3], row[1]) for row in expected
    ]


def test_count_matches_returns_count_for_every_catalog_row(spark, tmp_path):
    values = [b"d|u|/track/A", b"d|u|/track/A", b"d|u|no link", None]
    archive = write_archive(
        tmp_path,
        track_catalog=[{"id": track} for track in ("A", "A", "B", "", None)],
        topic_messages=[{"value": value} for value in values],
    )
    expected = [("A", 2), ("A", 2), ("B", 0), ("", 0), (None, 0)]
    assert_same_rows(PLANS["count_matches"](spark, archive), expected)


def test_case_files_table_drops_only_header_and_blank_lines(spark, tmp_path):
    # These malformed lines are synthetic test data.
    files = {
        "a": ["head", "A,North", "\x01", "", " \t", " \x1a", "head"],
        "b": ["\x02", "B"],
    }
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "delivered_at": utc("2020-12-01"),
            "line": line,
        }
        for name in files
        for line_no, line in enumerate(files[name], 1)
    ]
    result_df = PLANS["case_files_table"](
        spark, write_archive(tmp_path, case_file_lines=lines)
    )
    expected = [
        ("A", "North"),
        ("\x01", None),
        (" \x1a", None),
        ("head", None),
        ("B", None),
    ]
    assert_same_rows(result_df.select("iso_code", "continent"), expected)


def test_every_sql_file_belongs_to_a_plan():
    files = Path(siftwell.plans.__file__).parent.glob("*/*.sql")
    assert {file.stem for file in files if file.parent.name != "shared"} == set(
        PLANS_WITH_SQL
    )


@pytest.mark.parametrize(
    "found",
    [[], [("a", 1.0), ("a", 1.0)], [("A", 1.0)], [("a", 1.00001)], [("a", None)]],
)
def test_assert_same_rows_detects_mismatches(found):
    with pytest.raises(AssertionError):
        assert_same_rows(found, [("a", 1.0)])
