"""Test the physical plan properties that determine how jobs scale on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from siftwell.operators.aggregates import count_by
from siftwell.operators.joins import join_dimension
from siftwell.plans.registry import discover_plans
from siftwell.posts.runs import RunSchedule, assign_runs
from siftwell.sources.archive import read_feed
from siftwell.tracks.tastes import co_shared_tracks
from tests.support import physical_plan, settings, utc

PLANS = discover_plans()


def columns_read(plan: str) -> set[str]:
    scans = re.findall(r"FileScan.*?\[(.*?)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(scans)))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("average_new_cases", {"location", "new_cases"}),
        ("case_rolling_average", {"location", "date", "new_cases", "population"}),
        ("top_language", {"date", "username", "languange"}),
        ("daily_top_hashtags", {"date", "username", "languange", "all_hashtags"}),
        ("text_hashtags", {"id", "full_text", "fetched_at"}),
        ("topic_offset_gaps", {"msg_partition", "msg_offset", "arrived_at"}),
        ("unlisted_tracks", {"value", "id"}),
    ],
)
def test_scans_prune_unused_columns(spark, odd, name, columns):
    assert columns_read(physical_plan(PLANS[name](spark, odd))) == columns


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_mentions", 0),
        ("clean_sales", 1),
        ("approx_track_sharers", 1),
        ("post_word_count", 2),
        ("case_death_lag", 2),
        ("case_waves", 2),
        ("case_calendar_fill", 2),
        ("stock_drilldown", 3),
    ],
)
def test_no_unnecessary_shuffles(spark, odd, name, shuffles):
    assert physical_plan(PLANS[name](spark, odd)).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_posts",
        "peak_new_cases",
        "text_hashtags",
        "case_hotspots",
        "monthly_track_chart",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(PLANS[name](spark, odd))
    )


@pytest.mark.parametrize("name", ["top_item", "bottom_k", "hashtag_search"])
def test_top_k_avoids_global_sort(spark, odd, name):
    plan = physical_plan(PLANS[name](spark, odd))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["returns_matching", "track_audience_reach", "topic_offset_gaps"]
)
def test_branches_reuse_common_exchange(spark, odd, name):
    result_df = PLANS[name](spark, odd)
    result_df.collect()
    assert "ReusedExchange" in physical_plan(result_df)


def test_hashtag_search_excludes_full_text_from_ranking_shuffle(spark, odd, capsys):
    PLANS["hashtag_search"](spark, odd).explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    (ranking_columns,) = (columns for columns in shuffles if "matches" in columns)
    assert "full_text" not in ranking_columns


def test_co_shared_tracks_avoids_pair_explosion_for_large_accounts(spark):
    shares_df = spark.range(300_000).selectExpr(
        "string(id % 3) AS username", "lpad(string(id DIV 3), 6, '0') AS id_song"
    )
    actual = (
        co_shared_tracks(shares_df)
        .groupBy("other_song", "common_sharers")
        .count()
        .collect()
    )
    assert sorted(actual) == [
        *((f"{n:06}", 3, 99_999) for n in range(5)),
        ("000005", 3, 5),
    ]


def test_messages_are_parsed_once_despite_downstream_filters(spark, odd):
    plan = physical_plan(PLANS["monthly_track_chart"](spark, odd))
    assert (
        plan.count("split(")
        == plan.count("regexp_extract(")
        == plan.count("RLIKE(")
        == 1
    )


def test_run_range_filter_is_pushed_down_to_scan(spark, odd):
    posts_df = read_feed(spark, odd, "api_posts")
    plan = physical_plan(
        assign_runs(posts_df, RunSchedule(), utc("2020-11-01"), utc("2020-11-02"))
    )
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(fetched_at" in pushed_filters
        and "LessThan(fetched_at" in pushed_filters
    )


def test_join_dimension_triggers_skew_join_unlike_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000).alias("key")
    facts_df = spark.range(0, 120_000, 1, 8).select(
        key, F.xxhash64("id").alias("payload")
    )
    counts_df = count_by(facts_df, ["key"], "facts")

    def get_executed_plan(joined_df) -> str:
        result_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("facts"))
        result_df.collect()
        return physical_plan(result_df)

    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" not in get_executed_plan(
            facts_df.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            join_dimension(facts_df, counts_df, ["key"])
        )
