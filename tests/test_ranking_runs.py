"""Test monthly ranking runs and reads of the stored ranking."""

import pytest

from siftwell import commands
from siftwell.plans.tracks import queries as plans
from siftwell.sources.archive import get_archived_topic, read_feed
from siftwell.sources.tables import Table
from siftwell.tracks.catalog import clean_catalog
from siftwell.tracks.jobs import TrackTables
from tests.support import collect_rows, settings, utc

NOVEMBER_RUN = utc("2020-11-01 01:00")
NOVEMBER_MENTIONS_SQL = """
    SELECT DISTINCT date, username, urls, id_song FROM parsed_messages
    WHERE arrived_at < TIMESTAMP '2020-11-01 01:00:00'
"""


@pytest.fixture
def land(spark, odd, database, tmp_path):
    def land_messages(with_position):
        tables = TrackTables(spark, database)
        tables.catalog.replace(clean_catalog(read_feed(spark, odd, "track_catalog")))
        commands.land(
            spark,
            get_archived_topic(odd),
            tables.landing.name,
            str(tmp_path),
            with_position,
        )
        return tables

    return land_messages


def test_run_rankings_rejects_messages_without_arrival_times(spark, database, land):
    land(with_position=False)
    with pytest.raises(ValueError, match="arrival times"):
        commands.run_rankings(spark, database)


def test_ranked_tracks_are_sorted_regardless_of_storage_order(spark, database):
    sorted_rows = [
        ("B", "x", "n", 7),
        ("A", "x", "z", 2),
        ("A", "y", "a", 2),
        ("A", None, "a", 2),
    ]
    sorted_rows += [("C", "x", None, 0)] * 50 + [(None, "x", "n", 0)]
    ranks = [1, 2, 2, 2] + [5] * 51
    tables = TrackTables(spark, database)
    ranking_df = spark.createDataFrame(
        sorted_rows, "id string, artists string, name string, total long"
    )
    tables.ranking.replace(ranking_df.repartition(5))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_rows(tables.ranked_tracks())
    assert actual == [
        (index + 1, ranks[index], *row) for index, row in enumerate(sorted_rows)
    ]
