"""Test the streaming jobs with out-of-order data, restarts and replayed batches."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siftwell.plans.expected import load_expected_sql
from siftwell.plans.streams import queries as plans
from siftwell.sources.archive import FEED_SCHEMAS, read_feed
from siftwell.sources.files import stream_folder, write_csv
from siftwell.sources.schemas import MESSAGE, POST_EXPORT
from siftwell.sources.tables import Table
from siftwell.sources.topics import FolderTopic, KafkaTopic
from siftwell.streaming import (
    charts,
    file_reports,
    follow_ups,
    landing,
    load,
    monitoring,
    sessions,
    state,
)
from siftwell.streaming.batches import await_all
from siftwell.streaming.publishing import start_publishing
from tests.support import (
    query_rows,
    assert_matches_sql,
    assert_same_rows,
    data_files,
    collect_rows,
    utc,
)

DELIVERIES = 3


class ReplayHarness:
    """Feeds an archive to a job in arbitrary batches, restarting for each and replaying one."""

    def __init__(self, spark, archive: str, base_dir: Path) -> None:
        self.spark, self.archive = spark, archive
        self.topic = FolderTopic(str(base_dir / "topic"))
        self.inbox = str(base_dir / "inbox")
        self.checkpoint = str(base_dir / "checkpoint")

    def part(self, feed: str, batch_id: int):
        df = read_feed(self.spark, self.archive, feed)
        return df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(DELIVERIES)) == batch_id)

    def messages(self, batch_id: int) -> None:
        self.topic.deliver(self.part("topic_messages", batch_id))

    def files(self, feed: str):
        return (
            lambda batch_id: self.part(feed, batch_id)
            .write.mode("append")
            .parquet(self.inbox)
        )

    def watch(self, feed: str):
        return stream_folder(self.spark, self.inbox, FEED_SCHEMAS[feed], "parquet")

    def run(self, start, *producers) -> None:
        for batch_id in range(DELIVERIES):
            for produce in producers or [self.messages]:
                produce(batch_id)
            queries = start()
            await_all(queries if isinstance(queries, list) else [queries])
            if batch_id == 1:
                self._forget_commit(batch_id)

    def _forget_commit(self, batch_id: int) -> None:
        """Delete the batch's commit files to simulate a crash just after its output was written."""
        commits = list(Path(self.checkpoint).rglob(f"commits/{batch_id}"))
        assert commits
        for commit in commits:
            commit.unlink()
            commit.with_name(f".{batch_id}.crc").unlink()

    def check(self, result_df, plan) -> None:
        assert_matches_sql(result_df, self.archive, load_expected_sql(plan))


@pytest.fixture
def drill(spark, odd, tmp_path):
    return ReplayHarness(spark, odd, tmp_path)


def messages(spark, *values):
    rows = [(n, 0, utc("2020-11-01"), None, value) for n, value in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE).coalesce(1)


def test_publishing(spark, drill):
    drill.run(
        lambda: start_publishing(
            drill.watch("api_posts"), drill.topic, drill.checkpoint
        ),
        drill.files("api_posts"),
    )
    published_df = drill.topic.read(spark).selectExpr(
        "bigint(msg_key) id", "string(value) value"
    )
    drill.check(published_df, plans.share_publish_stream)


def test_landing_keeps_malformed_messages_and_ignores_uncommitted_files(
    spark, drill, database
):
    # These malformed messages are synthetic test data.
    drill.topic.deliver(
        messages(spark, b'\xef\xbb\xbf#|\xff| \x00"\r\n', b"", None, b"||")
    )
    table = Table(spark, f"{database}.landed")
    landing.start_landing(
        spark, drill.topic, table.name, drill.checkpoint
    ).awaitTermination()
    (committed_file,) = data_files(table.location)
    shutil.copy(committed_file, committed_file.with_name("part-of-a-failed-task.csv"))
    assert collect_rows(table.read()) == [
        ("\ufeff#", "\ufffd", ' \x00"\r\n', ""),
        ("", None, None, None),
        (None, None, None, None),
        ("", "", "", ""),
    ]


def test_deduplicated_landing(spark, drill, database):
    table = Table(spark, f"{database}.landed")
    drill.run(
        lambda: landing.start_deduplicated_landing(
            spark, drill.topic, table.name, drill.checkpoint
        )
    )
    drill.check(
        landing.read_deduplicated_mentions(spark, table.name),
        plans.stream_mentions_dedupe,
    )


def test_partition_load(spark, drill, database):
    table = f"{database}.load"
    drill.run(
        lambda: load.start_load_monitor(spark, drill.topic, table, drill.checkpoint)
    )
    drill.check(spark.table(table), plans.stream_partition_load)


def test_load_monitor_subscribes_with_custom_kafka_options(
    spark, drill, database, monkeypatch
):
    def fake_subscribe(topic, session, checkpoint, start):
        options.update(topic.source_options(start))
        return drill.topic.subscribe(session, checkpoint, start)

    options, table = {}, f"{database}.load"
    monkeypatch.setattr(KafkaTopic, "subscribe", fake_subscribe)
    config = {
        "fetch.max.bytes": "9",
        "kafka.group.id": "watch",
        "failOnDataLoss": "false",
    }
    for keys in (["b", "b", "a", "", "", ""], ["a", None]):
        rows = [
            (n, 0, utc("2020-11-01"), key, b"\xff\xfe") for n, key in enumerate(keys)
        ]
        drill.topic.deliver(spark.createDataFrame(rows, MESSAGE).coalesce(1))
        topic = KafkaTopic("broker:9092", "links")
        load.start_load_monitor(
            spark, topic, table, drill.checkpoint, config
        ).awaitTermination()

    expected = {
        "kafka.fetch.max.bytes": "9",
        "kafka.group.id": "watch",
        "failOnDataLoss": "false",
    }
    assert options.items() >= (expected | {"startingOffsets": "earliest"}).items()
    assert collect_rows(spark.table(table).drop("day")) == [(0, 8, 16, 2, 16, "a", 2)]


def test_word_count(spark, drill, tmp_path, capsys):
    output = str(tmp_path / "counts")
    drill.run(
        lambda: monitoring.start_word_count(
            spark, drill.topic, output, drill.checkpoint, start="earliest"
        )
    )
    drill.check(monitoring.read_word_counts(spark, output), plans.stream_word_count)
    assert capsys.readouterr().out.count("occurrences") == DELIVERIES + 1


def test_live_tail_skips_backlog_and_resumes_without_data_loss(
    spark, drill, tmp_path, capsys
):
    output = str(tmp_path / "seen")
    drill.topic.deliver(messages(spark, b"backlog"))
    query = monitoring.start_tail(
        spark, drill.topic, drill.checkpoint, "latest", output, every="1 second"
    )
    drill.topic.deliver(messages(spark, b"while running"))
    query.processAllAvailable()
    query.stop()
    drill.topic.deliver(messages(spark, b"while stopped"))
    monitoring.start_tail(
        spark, drill.topic, drill.checkpoint, "latest", output
    ).awaitTermination()

    tailed_df = monitoring.read_tailed_messages(spark, output).select("value")
    assert_same_rows(tailed_df, [("while running",), ("while stopped",)])
    assert "while running" in capsys.readouterr().out


def test_lateness(spark, drill, database):
    drill.run(
        lambda: monitoring.start_lateness_monitor(
            spark, drill.topic, database, drill.checkpoint
        )
    )
    tables = monitoring.LatenessTables(spark, database)
    drill.check(tables.hours.read(), plans.stream_late_messages)
    expected_sql = """SELECT msg_partition, msg_offset FROM parsed_messages
              WHERE arrived_at > shared_at + INTERVAL 10 MINUTE"""
    late_df = tables.late.read().select("msg_partition", "msg_offset")
    assert_same_rows(late_df, query_rows(drill.archive, expected_sql))


def test_leaderboard(spark, drill, database, monkeypatch):
    # Make the replayed batch also compact the report.
    monkeypatch.setattr(state, "BATCHES_PER_COMPACTION", 2)
    catalog_df = read_feed(spark, drill.archive, "track_catalog")
    drill.run(
        lambda: charts.start_leaderboard(
            catalog_df, drill.topic, database, drill.checkpoint
        )
    )
    report_df = charts.LeaderboardTables(spark, database).report.read()
    drill.check(report_df, plans.stream_track_leaderboard)


def test_trending(spark, drill, database):
    drill.run(
        lambda: charts.start_trending(spark, drill.topic, database, drill.checkpoint)
    )
    report_df = charts.TrendingTables(spark, database).report.read()
    drill.check(report_df, plans.stream_trending_tracks)


def test_sessions(spark, drill, database):
    drill.run(
        lambda: sessions.start_sessions(spark, drill.topic, database, drill.checkpoint)
    )
    drill.check(
        sessions.SessionTables(spark, database).sessions(),
        plans.stream_sharing_sessions,
    )


def test_late_mention_merges_two_multi_week_sessions(spark, drill, database):
    times = [utc("2020-10-01") + timedelta(minutes=30 * n) for n in range(1_500)]
    values = [
        f"{time:%Y-%m-%d %H:%M:%S}|bot|/track/T{time.hour}".encode() for time in times
    ]
    tables = sessions.SessionTables(spark, database)
    for batch, expected_sessions in (
        (values[:700] + values[701:], 2),
        ([values[700]], 1),
    ):
        drill.topic.deliver(messages(spark, *batch))
        sessions.start_sessions(
            spark, drill.topic, database, drill.checkpoint
        ).awaitTermination()
        assert tables.sessions().count() == expected_sessions
    assert collect_rows(tables.sessions()) == [("bot", times[0], times[-1], 1_500, 24)]


def test_stream_handles_boundary_timestamps(spark, drill, database):
    times = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    for _ in range(2):
        drill.topic.deliver(
            messages(spark, *(f"{time}|ana|/track/T1".encode() for time in times))
        )
        sessions.start_sessions(
            spark, drill.topic, database, drill.checkpoint
        ).awaitTermination()
    sessions_df = sessions.SessionTables(spark, database).sessions()
    starts_df = sessions_df.select(
        F.unix_seconds("session_start").cast("double"), "mentions"
    )
    assert_same_rows(starts_df, [(utc(time).timestamp(), 1) for time in times])


def test_follow_ups(spark, drill, database):
    drill.run(
        lambda: follow_ups.start_follow_ups(
            drill.watch("api_posts"), drill.topic, database, drill.checkpoint
        ),
        drill.files("api_posts"),
        drill.messages,
    )
    report_df = follow_ups.FollowUpTables(spark, database).report.read()
    drill.check(report_df, plans.stream_post_share_join)


def test_language_counts(spark, drill, database):
    def export_batch(batch_id):
        posts_df = drill.part("scraped_posts", batch_id).select(POST_EXPORT.names)
        write_csv(posts_df, drill.inbox, "append")

    drill.run(
        lambda: file_reports.start_language_counts(
            spark, drill.inbox, database, drill.checkpoint
        ),
        export_batch,
    )
    report_df = file_reports.LanguageTables(spark, database).report.read()
    drill.check(report_df, plans.stream_language_daily)


def test_case_reports(spark, drill, database):
    feed = "case_file_lines"
    drill.run(
        lambda: file_reports.start_case_reports(
            drill.watch(feed), database, drill.checkpoint
        ),
        drill.files(feed),
    )
    report_df = file_reports.LiveCaseTables(spark, database).report.read()
    drill.check(report_df, plans.stream_case_reports)


def test_landing_splits_large_batch_into_multiple_files(spark, drill, database):
    drill.topic.deliver(messages(spark, *[b"a|b|c"] * 100))
    table = Table(spark, f"{database}.landed")
    options = {"checkpoint": drill.checkpoint, "messages_per_file": 10}
    landing.start_landing(spark, drill.topic, table.name, **options).awaitTermination()
    assert (len(data_files(table.location)), table.read().count()) == (10, 100)


@pytest.mark.parametrize("job", ["leaderboard", "trending", "sessions"])
def test_small_batch_appends_few_rows_without_rewriting_files(
    spark, drill, database, job
):
    catalog_df = spark.range(1_000).selectExpr(
        "concat('T', id) AS id", "'name' AS name"
    )
    start, first_argument = {
        "leaderboard": (charts.start_leaderboard, catalog_df),
        "trending": (charts.start_trending, spark),
        "sessions": (sessions.start_sessions, spark),
    }[job]
    times = [
        f"{utc('2020-10-01') + timedelta(hours=n):%Y-%m-%d %H:%M:%S}"
        for n in range(1_000)
    ]
    backlog = [
        f"{time}|{name}|/track/T{n}" for n, time in enumerate(times) for name in "ab"
    ]

    file_sets = []
    for batch in (backlog, [f"{times[500]}|late|/track/T500", backlog[0]]):
        drill.topic.deliver(messages(spark, *map(str.encode, batch)))
        start(
            first_argument, drill.topic, database, drill.checkpoint
        ).awaitTermination()
        file_sets.append(data_files(spark.catalog.getDatabase(database).locationUri))
    assert file_sets[0] < file_sets[1]
    assert 2 <= spark.read.parquet(*map(str, file_sets[1] - file_sets[0])).count() <= 20


def test_history_read_prunes_files_by_slot(spark, database):
    history = state.HistoryTable(spark, f"{database}.history")
    df = spark.range(300).selectExpr("id", "id DIV 100 AS slot")
    history.declare(df.schema)
    for slot in range(3):
        history.append(df.filter(F.col("slot") == slot), slot)
    slot_df = history.read([1])
    assert len(slot_df.collect()) == 100
    scan = slot_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100
