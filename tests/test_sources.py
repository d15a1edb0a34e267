"""Test files, tables, topics and scratch space. The malformed text is synthetic test data."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from siftwell.plans.streams.queries import stream_source
from siftwell.sources import files, scratch, upserts
from siftwell.sources.archive import read_feed
from siftwell.sources.schemas import COUNT, INVOICE_LINE, MESSAGE, TEXT, build_struct
from siftwell.sources.tables import Table
from siftwell.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.support import (
    assert_same_rows,
    data_files,
    local_path,
    collect_rows,
    settings,
    utc,
)

MONDAY = date(2020, 11, 2)
NEXT_MONDAY = date(2020, 11, 9)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(1)
    characters = [*"a ,\"'\\\t\n\r#é😀", "\r\n", "\x00", "\ufeff", "\u2028"]
    rows = [
        tuple(
            "".join(rng.choices(characters, k=rng.randrange(5))) or None
            for _ in range(3)
        )
        for _ in range(3_000)
    ]
    files.write_csv(
        spark.createDataFrame(rows, "a string, b string, c string"), f"{tmp_path}/out"
    )
    assert_same_rows(files.read_csv(spark, f"{tmp_path}/out"), rows)


@pytest.mark.parametrize("target", ["", "/notes.txt"], ids=["folder", "file"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("stays")
    with pytest.raises(FileExistsError, match="notes.txt"):
        files.replace_csv_export(spark.range(1), f"{tmp_path}{target}")


def test_read_csv_strips_crlf_from_last_field(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'text,lang\r\n"say ""hi""\rnow",en\r\n')
    assert collect_rows(files.read_csv(spark, str(tmp_path))) == [
        ('say "hi"\rnow', "en")
    ]


@pytest.mark.parametrize(("infer_types", "price"), [(False, "2.5"), (True, 2.5)])
def test_columns_resolve_by_header_and_codes_remain_strings(
    spark, tmp_path, infer_types, price
):
    (tmp_path / "in.csv").write_text("Quantity,Unit.Price,StockCode\n3,2.5,007\n")
    lines_df = files.read_typed_csv(
        spark, str(tmp_path), INVOICE_LINE, infer_types=infer_types
    )
    assert lines_df.columns == ["quantity", "Unit.Price", "stockcode"]
    assert collect_rows(lines_df) == [(3, price, "007")]


def test_integer_columns_accept_decimal_point(spark, tmp_path):
    (tmp_path / "in.csv").write_text("customerid,quantity\n17850.0,many\n")
    assert collect_rows(files.read_typed_csv(spark, str(tmp_path), INVOICE_LINE)) == [
        (17850, None)
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("stockcode,country\nA,UK\n")
    (tmp_path / "other.csv").write_text("country,stockcode\nUK,A\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_typed_csv(spark, str(tmp_path), INVOICE_LINE).collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_parsing_is_independent_of_file_size(spark, tmp_path, multi_line):
    records = '5" pipe,"x\ny",6" pipe\n   \n\n1,"a ""b"", c",3\n'
    for copies in (1, 300):
        (tmp_path / f"{copies}.csv").write_text("a,b,c\n" + records * copies)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        small_df, large_df = (
            files.read_csv(spark, f"{tmp_path}/{n}.csv", multi_line=multi_line)
            for n in (1, 300)
        )
        assert (large_df.rdd.getNumPartitions() == 1) == multi_line
        assert (('5" pipe', "x\ny", '6" pipe') in collect_rows(small_df)) == multi_line
        assert_same_rows(large_df, collect_rows(small_df) * 300)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 501)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = files.read_file_lines(spark, str(tmp_path))
    expected = [(name, n, str(n)) for name in ("a.txt", "b.txt") for n in range(1, 501)]
    assert_same_rows(lines_df.drop("delivered_at"), expected)


@pytest.fixture
def weekly(spark, database):
    return Table(spark, f"{database}.weekly", partition_by="week")


def create_scores_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, score int, week date")


def best_score(rows):
    return rows.groupBy("key", "week").agg(F.max("score").alias("score"))


@pytest.mark.parametrize("name", ["table", "a.b.c", "a.b; DROP TABLE c", "a.../b"])
def test_rejects_invalid_table_names(spark, name):
    with pytest.raises(ValueError, match="database.table"):
        Table(spark, name)


def test_reading_unwritten_table_raises(weekly):
    with pytest.raises(LookupError, match="not been written"):
        weekly.read()


def test_replace_drops_all_partitions_in_dynamic_overwrite_mode(spark, weekly):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        weekly.replace(create_scores_df(spark, ("a", 1, MONDAY)))
        weekly.replace(create_scores_df(spark, ("b", 2, None)))
    assert collect_rows(weekly.read()) == [("b", 2, None)]


def test_table_missing_from_catalog_is_recovered_from_its_location(spark, tmp_path):
    spark.sql(
        "CREATE DATABASE forgetful LOCATION :path", {"path": str(tmp_path / "a folder")}
    )
    table = Table(spark, "forgetful.scores", partition_by="week")
    table.append(create_scores_df(spark, ("a", 1, MONDAY)))
    table.replace_partitions(create_scores_df(spark, ("b", 2, None)))
    spark.sql(f"DROP TABLE {table.name}")
    table.append(create_scores_df(spark, ("c", 3, MONDAY)))
    assert_same_rows(table.read(), [("a", 1, MONDAY), ("b", 2, None), ("c", 3, MONDAY)])
    assert [path.name for path in tmp_path.iterdir()] == ["a folder"]


def test_append_new_inserts_only_new_keys(spark, weekly):
    upserts.append_new(
        weekly, create_scores_df(spark, ("a", 1, MONDAY), (None, 1, None)), ["key"]
    )
    batch_df = create_scores_df(
        spark, ("a", 1, MONDAY), (None, 1, None), ("b", 2, MONDAY), ("b", 2, MONDAY)
    )
    upserts.append_new(weekly, batch_df, ["key"])
    assert_same_rows(
        weekly.read(), [("a", 1, MONDAY), (None, 1, None), ("b", 2, MONDAY)]
    )


def test_merge_rewrites_only_affected_partitions(spark, weekly):
    weekly.replace(
        create_scores_df(
            spark, ("a", 1, MONDAY), ("b", 5, NEXT_MONDAY), ("c", 5, NEXT_MONDAY)
        )
    )
    files_before = data_files(f"{weekly.location}/week={MONDAY}")
    upserts.merge(
        weekly,
        create_scores_df(spark, ("b", 7, NEXT_MONDAY), ("d", 1, None)),
        best_score,
    )
    assert data_files(f"{weekly.location}/week={MONDAY}") == files_before
    expected = [
        ("a", 1, MONDAY),
        ("b", 7, NEXT_MONDAY),
        ("c", 5, NEXT_MONDAY),
        ("d", 1, None),
    ]
    assert_same_rows(weekly.read(), expected)


def test_merge_interrupted_during_overwrite_recovers_without_data_loss(
    spark, weekly, monkeypatch
):
    def delete_files_and_fail(table, rows):
        for file in data_files(table.location):
            file.unlink()
        raise InterruptedError

    weekly.replace(create_scores_df(spark, ("a", 1, MONDAY), ("b", 1, MONDAY)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", delete_files_and_fail)
        upserts.merge(weekly, create_scores_df(spark, ("b", 2, MONDAY)), best_score)

    for change in (("c", 3, MONDAY), ("d", 4, MONDAY)):
        upserts.merge(weekly, create_scores_df(spark, change), best_score)
    assert_same_rows(
        weekly.read().drop("week"), [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    )


def test_interrupted_merge_is_not_replayed_after_rebuild(spark, weekly, monkeypatch):
    def fail_write(table, rows):
        raise InterruptedError

    weekly.replace(create_scores_df(spark, ("old", 1, MONDAY)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", fail_write)
        upserts.merge(weekly, create_scores_df(spark, ("old", 2, MONDAY)), best_score)

    upserts.rebuild(weekly, create_scores_df(spark, ("new", 1, MONDAY)))
    upserts.merge(weekly, create_scores_df(spark, ("new", 2, MONDAY)), best_score)
    assert collect_rows(weekly.read()) == [("new", 2, MONDAY)]


def test_append_new_does_not_duplicate_rows_in_unregistered_partition(spark, weekly):
    df = create_scores_df(spark, ("a", 1, MONDAY))
    upserts.append_new(weekly, df, ["key"])
    spark.sql(f"ALTER TABLE {weekly.name} DROP PARTITION (week = '{MONDAY}')")
    upserts.append_new(weekly, df, ["key"])
    assert collect_rows(weekly.read()) == [("a", 1, MONDAY)]


def test_archive_supports_parquet_directories(spark, odd, tmp_path):
    messages_df = read_feed(spark, odd, "topic_messages")
    messages_df.repartition(3).write.parquet(str(tmp_path / "topic_messages.parquet"))
    assert stream_source(spark, str(tmp_path)).count() == messages_df.count()


def test_compact_rejects_same_source_and_target(spark, weekly):
    weekly.replace(create_scores_df(spark, ("a", 1, MONDAY)))
    with pytest.raises(ValueError, match="into itself"):
        upserts.compact(weekly, ["key"], weekly)


def test_load_preserves_declared_types_and_column_order(spark, database):
    table = Table(spark, f"{database}.typed")
    table.declare(build_struct(key=TEXT, score=COUNT))
    for score in (1, 2):
        table.load(spark.createDataFrame([(score, "a")], "score int, key string"))
    assert table.read().dtypes == [("key", "string"), ("score", "bigint")]
    assert collect_rows(table.read()) == [("a", 2)]


def test_scratch_uses_checkpoint_dir_and_release_preserves_unrelated_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "foreign.txt").write_text("not ours")
    scratch_files = [
        local_path(file) for file in scratch.materialize(spark.range(3)).inputFiles()
    ]
    database = scratch.scratch_database(spark)
    assert scratch_files and all(
        checkpoint_dir in file.parents for file in scratch_files
    )

    scratch.release_scratch(spark)
    assert not any(file.exists() for file in scratch_files)
    assert not spark.catalog.databaseExists(database)
    assert (checkpoint_dir / "foreign.txt").exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_rejects_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_open_topic_parses_paths_and_kafka_uris():
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    assert open_topic("kafka://a:9092,b:9092/links") == KafkaTopic(
        "a:9092,b:9092", "links"
    )
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        open_topic("kafka://a:9092")


def test_kafka_source_sets_and_validates_starting_offsets():
    topic = KafkaTopic("a:9092", "links")
    options = topic.source_options("latest")
    assert (options["subscribe"], options["startingOffsets"]) == ("links", "latest")
    with pytest.raises(ValueError, match="earliest"):
        topic.source_options("middle")


def test_kafka_uri_options_are_passed_to_connector():
    topic = open_topic(
        "kafka://a:9092/links?kafka.security.protocol=SSL&minPartitions=500"
    )
    source = topic.source_options("earliest")
    sink = topic.sink_options()
    assert source["kafka.security.protocol"] == sink["kafka.security.protocol"] == "SSL"
    assert source["subscribe"] == sink["topic"] == "links"
    assert source["minPartitions"] == "500" and "minPartitions" not in sink


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.createDataFrame(
        [(b"7", b"hi", "links", 2, 9, utc("2020-01-01"))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema == MESSAGE
    assert collect_rows(messages_df) == [(9, 2, utc("2020-01-01"), "7", b"hi")]
