"""Test SCD Type 2 follower history with late runs, replays and interruptions. Data is synthetic."""

import pytest

from siftwell.posts.followers import VERSION_COLUMNS
from siftwell.posts.jobs import merge_follower_counts
from siftwell.sources.schemas import COLLECTED_POST
from siftwell.sources.tables import Table
from tests.support import assert_same_rows, data_files, utc

FIRST, SECOND, THIRD, FOURTH = (utc(f"2020-{month:02}-10") for month in (8, 9, 10, 11))


@pytest.fixture
def load(spark, database):
    def merge_counts(*counts):
        records = [
            {"username": "b'ana'", "run_at": run_at, "followers": n}
            for run_at, n in counts
        ]
        batch_df = spark.createDataFrame(records, COLLECTED_POST).coalesce(1)
        return merge_follower_counts(batch_df, database).followers

    return merge_counts


def assert_versions(table, *versions):
    assert_same_rows(
        table.read().select(*VERSION_COLUMNS), [("ana", *row) for row in versions]
    )


def test_late_arriving_run_splits_existing_version(load):
    load((FIRST, "5"), (THIRD, "5.9"), (FOURTH, "5"))
    table = load((SECOND, "7"), (SECOND, "6"), (SECOND, "1.2K"))
    assert_versions(
        table,
        (FIRST, SECOND, FIRST, 5),
        (SECOND, THIRD, SECOND, 7),
        (THIRD, None, FOURTH, 5),
    )


def test_new_run_does_not_rewrite_closed_version_files(load):
    table = load((FIRST, "1"), (SECOND, "2"), (THIRD, "3"))
    closed_version_files = {
        file for file in data_files(table.location) if "week=2020" in str(file)
    }
    load((FOURTH, "4"))
    assert len(closed_version_files) == 2 and closed_version_files < data_files(
        table.location
    )


@pytest.mark.parametrize("step", ["replace_partitions", "clear_partition"])
def test_rerun_completes_interrupted_merge_of_two_versions(load, monkeypatch, step):
    def raise_interrupted(*args):
        raise InterruptedError

    load((FIRST, "5"), (SECOND, "3"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, step, raise_interrupted)
        load((SECOND, "5"))
    assert_versions(load((SECOND, "5")), (FIRST, None, SECOND, 5))
