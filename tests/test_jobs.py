"""Test the batch jobs on real files, mostly through the CLI. All records are synthetic."""

import csv
import json
import os
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from siftwell.cases import jobs as cases
from siftwell.cli import build_parser
from siftwell.plans.expected import load_expected_sql
from siftwell.plans.registry import discover_plans
from siftwell.posts import jobs as posts
from siftwell.retail.jobs import RetailTables
from siftwell.sources.archive import read_feed
from siftwell.sources.schemas import CASE_REPORT
from siftwell.tracks import jobs as tracks
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    collect_rows,
    utc,
)

POSTS_CSV = """\
date,tweet,username,all_hashtags,followers,languange
2020-08-24 08:00:00,"Stay home, ""please"" 😀",b'ana',"['flu', 'health']",120,en
2020-08-24 08:00:00,Two texts in one second,b'ana',[],121,en
2020-08-24 09:00:00,Later,b'ana',[],121,en
2020-08-25 08:00:00,Hello,b'bob',[],5,en
2020-08-25 08:00:00,Halo,bob,[],5,in
"""
CASES_CSV = f"""\
{",".join(CASE_REPORT.names)}
X,North,A,2020-01-01,5,5.0,0,0
X,North,A,2020-01-03,21,8,3,2
X,North,A,2020-01-02,13,8,1,1
X,North,A,2020-01-04,21,n/a,3,0
X,North,"B, The",2020-01-01,,,,
"""
SALES_CSV = """\
InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1,S1,red mug.,4,3/7/2011 9:05,1.5,1,UK
1,S1,RED  MUG,9,3/7/2011 9:05,1.5,1,UK
2,S1,Red Mug,6,3/8/2011 10:00,1.5,1,FR
3,S1,RED MUG,-1,3/8/2011 11:00,1.5,1,UK
4,S2,TIN,9,3/9/2011 12:00,2.5,1,DE
"""
CATALOG_CSV = """\
id,name,artists,year
T1,One 😀,"['Ab', 'Cd']",1999
T2,Two,['Ab'],2001
T3,Three,[],
"""


@pytest.fixture
def run(spark):
    def run_command(name, /, *flags, **options):
        option_args = (
            f"--{key.replace('_', '-')}={value}" for key, value in options.items()
        )
        parsed_args = vars(build_parser().parse_args([name, *flags, *option_args]))
        del parsed_args["master"], parsed_args["conf"]
        parsed_args.pop("command")(spark, **parsed_args)

    return run_command


@pytest.fixture
def file(tmp_path):
    def write_file(name, text):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(text, encoding="utf-8")
        return path

    return write_file


def make_post_json(post_id, text="", tags=(), name="ana", track="T1"):
    fields = {
        "id": post_id,
        "created_at": f"2020-08-24T08:00:{post_id:02}",
        "fetched_at": "2020-08-24T10:00:00Z",
        "full_text": text,
        "lang": "en",
        "user": {"screen_name": name, "followers_count": 3},
        "entities": {
            "hashtags": [{"text": tag} for tag in tags],
            "urls": [{"expanded_url": f"https://m.example/track/{track}"}],
        },
    }
    return json.dumps(fields) + "\n"


def test_export_is_named_after_hashtags_and_overwrites_previous_export(
    run, file, tmp_path
):
    tagged_posts = [make_post_json(n, ' a,"b"\r\nc', ["FLU", "café"]) for n in (1, 2)]
    source = file(
        "posts.json", "".join([*tagged_posts, make_post_json(3, tags=["flu"])])
    )
    unrelated_file = file("out/notes.txt", "stays")
    output = tmp_path / "out"
    for limit in (5, 1):
        run(
            "collect-posts",
            input_path=source,
            output=output,
            phrase="#flu #café",
            limit=limit,
        )

    (export_path,) = output.glob("flu_caf*/*.csv")
    with export_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["date", "tweet", "username", "all_hashtags", "followers", "languange"],
            [
                "2020-08-24 08:00:02",
                ' a,"b"\r c',
                "b'ana'",
                "['FLU', 'café']",
                "3",
                "en",
            ],
        ]
    assert unrelated_file.exists()


def test_rejects_phrase_without_hashtags_before_overwriting_output(run, file, tmp_path):
    source = file("posts.json", make_post_json(1))
    with pytest.raises(ValueError, match="no #hashtag"):
        run("collect-posts", input_path=source, output=tmp_path, phrase="flu")
    assert source.exists()


def test_posts_job_appends_history_and_deduplicates_snapshot(
    spark, run, file, database
):
    for _ in range(2):
        run("report-posts", input_path=file("posts.csv", POSTS_CSV), database=database)
    tables = posts.PostTables(spark, database)
    assert (tables.history.read().count(), tables.snapshot.read().count()) == (10, 4)
    first_post = (
        "2020-08-24 08:00:00",
        "ana",
        "en",
        'Stay home, "please" ',
        "flu, health",
        "120",
    )
    assert first_post in collect_rows(tables.snapshot.read())
    assert collect_rows(tables.all_reports()) == [
        ("language_total", "in", None, 1),
        ("top_language", "en", None, 3),
        ("busiest_day", "en", date(2020, 8, 24), 2),
    ]


def test_quarantines_long_malformed_line_without_affecting_others(
    spark, run, file, database
):
    long_text = '""x' * 50_000
    source = file(
        "posts.csv", f'{POSTS_CSV}d,"{long_text}\nd,"{long_text}",u,[],1,en\n'
    )
    run("check-posts", input_path=source, database=database)
    tables = posts.PostTables(spark, database)
    assert collect_rows(tables.quarantine.read()) == [
        ("posts.csv", 7, f'd,"{long_text}', "bad_quotes")
    ]
    assert tables.records.read().filter("line_no = 8").first().tweet == '"x' * 50_000


def test_merge_collection_runs_is_idempotent_and_order_independent(
    spark, odd, database
):
    posts_df = read_feed(spark, odd, "scraped_posts")
    is_recent = F.col("run_at") >= utc("2020-11-02")
    for batch_filter in (is_recent, ~is_recent, is_recent):
        tables = posts.merge_collection_runs(posts_df.filter(batch_filter), database)
    expected_sql = load_expected_sql(discover_plans()["posts_incremental_merge"])
    assert_matches_sql(tables.sightings.read().drop("week"), odd, expected_sql)


def test_interrupted_backfill_resumes_unfinished_runs(
    spark, odd, database, monkeypatch
):
    def raise_interrupted(tables):
        raise InterruptedError

    api_posts_df = read_feed(spark, odd, "api_posts")
    run_at = utc("2020-11-02 01:00")
    tables = posts.run_collection(
        api_posts_df, database, first_run=run_at, last_run=run_at
    )
    assert collect_rows(tables.run_log.read().select("run_at")) == [(run_at,)]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(posts, "publish_snapshot", raise_interrupted)
        posts.run_collection(api_posts_df, database)
    posts.run_collection(api_posts_df, database)

    run_log_df = tables.run_log.read()
    assert_matches_sql(
        run_log_df, odd, load_expected_sql(discover_plans()["posts_scheduled_runs"])
    )
    assert (
        tables.snapshot.read().count()
        == run_log_df.agg(F.max("snapshot_posts")).first()[0]
    )


def test_each_run_exports_only_latest_posts(spark, run, file, database):
    source = file(
        "posts.json", "".join(make_post_json(n, tags=["flu"]) for n in range(1, 6))
    )
    run("run-collection", input_path=source, database=database, phrase="#flu", limit=2)
    assert_same_rows(
        posts.PostTables(spark, database).history.read().select("id"), [(4,), (5,)]
    )


def test_coverage_exported_count_matches_distinct_posts_in_history(
    spark, odd, database
):
    history = posts.run_collection(
        read_feed(spark, odd, "api_posts"), database, limit=3
    ).history
    coverage_df = discover_plans()["collection_coverage"](spark, odd, limit=3)
    found_count, exported_count = coverage_df.agg(
        F.sum("found"), F.sum("exported")
    ).first()
    assert (
        found_count > exported_count == history.read().select("id").distinct().count()
    )


def test_cases_job_is_idempotent(spark, run, file, database, capsys):
    source = file("cases.csv", CASES_CSV)
    for _ in range(2):
        run("report-cases", input_path=source, database=database)
    tables = cases.CaseTables(spark, database)
    assert source.exists() and tables.cases.read().count() == 5
    assert_same_rows(tables.averages.read(), [("A", 7.0), ("B, The", None)])
    assert collect_rows(tables.peaks.read()) == [("A", date(2020, 1, 2), 8, 1, 1)]
    assert {path.suffix for path in data_files(tables.peaks.location)} == {".orc"}
    assert "2020-01-02" in capsys.readouterr().out


def test_older_revision_does_not_overwrite_newer_revision(spark, run, file, database):
    older = file(
        "older.csv", "header\nX,North,A,2020-01-02,13,70\nX,North,New,2020-02-01,1,1\n"
    )
    newer = file("newer.csv", "header\nX,North,A,2020-01-02,13,\nX,North,A,soon\n")
    os.utime(older, (1_000, 1_000))
    cases.load_cases(spark, str(file("cases.csv", CASES_CSV)), database)
    for revision in (newer, older, newer):
        run("revise-cases", input_path=revision, database=database)

    tables = cases.CaseTables(spark, database)
    daily_df = tables.days.read().select("location", "new_cases", "source_file")
    assert daily_df.count() == 6
    assert_same_rows(
        daily_df.dropna(subset="source_file"),
        [("A", None, "newer.csv"), ("New", 1, "older.csv")],
    )
    quarantine_df = tables.quarantine.read().select("source_file", "line_no", "line")
    assert collect_rows(quarantine_df) == [("newer.csv", 3, "X,North,A,soon")]

    cases.load_cases(
        spark, str(file("next.csv", CASES_CSV.replace(",A,", ",Z,"))), database
    )
    assert {row.location for row in tables.days.read().collect()} == {"Z", "B, The"}


def test_second_posts_load_preserves_existing_history_files(spark, run, file, database):
    options = {"input_path": file("posts.csv", POSTS_CSV), "database": database}
    tables = posts.PostTables(spark, database)
    run("report-posts", **options)
    initial_files = data_files(tables.history.location)
    run("report-posts", "--no-multi-line", total_language="en", **options)
    assert initial_files < data_files(tables.history.location)
    assert collect_rows(spark.table(f"{database}.language_total")) == [("en", 3)]


def test_external_table_includes_newly_added_files(spark, run, file, database):
    for name, count in (("first", "1.0"), ("second", "NaN")):
        input_dir = file(
            f"in/{name}.csv", f"header\nX,North,{name},2020-01-01,,{count}\n"
        ).parent
        run("declare-case-files", input_path=input_dir, table=f"{database}.files")
        actual = collect_rows(
            spark.sql(f"SELECT location, new_cases FROM {database}.files")
        )
    assert_same_rows(actual, [("first", 1), ("second", None)])


def test_retail_job_drills_down_into_top_or_specified_product(
    spark, run, file, database
):
    source = file("sales.csv", SALES_CSV)
    tables = RetailTables(spark, database)
    run("report-retail", input_path=source, database=database)
    assert collect_rows(tables.all_reports()) == [
        ("top_item", "RED MUG", 9),
        ("top_stock", "S1", 9),
        ("top_day", "2011-03-08", 5),
        ("top_country", "FR", 6),
        ("lowest_country", "UK", 3),
    ]
    for report in tables.reports.values():
        assert {path.suffix for path in data_files(report.location)} == {".orc"}
    product = {"stock_code": "S2", "description": "NO SUCH ITEM"}
    run(
        "report-retail",
        "--infer-types",
        input_path=source,
        database=database,
        **product,
    )
    assert collect_rows(tables.all_reports())[2:] == [
        ("top_day", "2011-03-09", 9),
        ("top_country", "DE", 9),
    ]


def test_load_catalog_preserves_extra_columns(spark, run, file, database):
    source = file("tracks.csv", CATALOG_CSV)
    table = f"{database}.tracks"
    run("load-catalog", "--infer-types", input_path=source, table=table)
    assert_same_rows(
        spark.table(table),
        [
            ("T1", "One ", "Ab, Cd", 1999),
            ("T2", "Two", "Ab", 2001),
            ("T3", "Three", "", None),
        ],
    )


def test_track_pipeline_resumes_after_interruption(
    spark, run, file, database, tmp_path, monkeypatch, capsys
):
    def raise_interrupted(*args):
        raise InterruptedError

    link_text = "see tunes.com/track"
    options = {
        "input_path": file(
            "posts/1.json",
            make_post_json(1, link_text) * 2 + make_post_json(2, "no link"),
        ).parent,
        "catalog_path": file("tracks.csv", CATALOG_CSV),
        "topic": tmp_path / "topic",
        "database": database,
        "checkpoint": tmp_path / "checkpoint",
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tracks, "run_ranking_job", raise_interrupted)
        run("run-track-system", **options)
    new_posts = [
        make_post_json(1, link_text, name="bob"),
        make_post_json(3, link_text, track="T2"),
        make_post_json(4, link_text, track="T9"),
    ]
    file("posts/2.json", "".join(new_posts))
    run("run-track-system", **options)

    tables = tracks.TrackTables(spark, database)
    assert (tables.landing.read().count(), tables.mentions.read().count()) == (5, 4)
    ranked_rows = collect_rows(tables.ranked_tracks().select("id", "total"))
    assert ranked_rows == [("T1", 2), ("T2", 1), ("T3", 0)]
    assert re.findall(r"\bT\d\b", capsys.readouterr().out) == ["T1", "T2", "T3"]


def test_overlapping_incremental_and_scheduled_loads_do_not_double_count(
    spark, odd, database
):
    messages_df = read_feed(spark, odd, "topic_messages")
    scheduled_df = messages_df.filter(F.col("arrived_at") < utc("2020-12-01 01:00"))
    tables = tracks.store_track_totals(
        read_feed(spark, odd, "track_catalog"), scheduled_df, database
    )
    for batch_filter in ("msg_partition <= 1", "msg_partition >= 1"):
        tracks.add_recent_mentions(messages_df.filter(batch_filter), database)
    expected_sql = load_expected_sql(discover_plans()["track_popularity_incremental"])
    assert_matches_sql(tables.current_totals(), odd, expected_sql)


def test_quarantine_contains_exactly_the_invalid_messages(spark, odd, database):
    counts_df = tracks.validate_messages(
        read_feed(spark, odd, "topic_messages"), database
    )
    invalid_counts_df = (
        counts_df.filter("status != 'ok'").groupBy("status").sum("messages")
    )
    quarantine_df = tracks.TrackTables(spark, database).quarantine.read()
    assert {"msg_partition", "msg_offset", "value"} <= set(quarantine_df.columns)
    assert_same_rows(
        quarantine_df.groupBy("status").count(), collect_rows(invalid_counts_df)
    )


def test_plan_command_writes_result_as_parquet(spark, run, odd, tmp_path):
    run("plan", name="top_language", archive=odd, output=tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).first().language == "en"
