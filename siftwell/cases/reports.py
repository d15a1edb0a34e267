"""Case count summaries by location, region, date and source file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.cases.parsing import DAILY_COUNTS, DAY_KEY, has_day_key, latest_revision
from siftwell.functions.numbers import rate
from siftwell.functions.times import week_start
from siftwell.operators.aggregates import avg_by, count_by, sum_by
from siftwell.operators.dedupe import dedupe


def average_new_cases(cases_df: DataFrame) -> DataFrame:
    """Compute mean new cases over all rows for each location."""
    return avg_by(cases_df, ["location"], "new_cases")


def peak_new_cases(cases_df: DataFrame) -> DataFrame:
    """Return the row with the most new cases for each location.

    Ties are broken by earliest date. Locations with only null counts are omitted.
    """
    candidates_df = cases_df.select(
        "location",
        F.col("date").alias("peak_date"),
        "new_cases",
        "new_deaths",
        "total_deaths",
    )
    return dedupe(
        candidates_df.filter(F.col("new_cases").isNotNull()),
        ["location"],
        [F.desc("new_cases")],
    )


def drop_aggregate_locations(daily_df: DataFrame) -> DataFrame:
    """Drop aggregate rows (null continent), such as world totals, to avoid double counting."""
    return daily_df.filter(F.col("continent").isNotNull())


def weekly_rollup(daily_df: DataFrame) -> DataFrame:
    """Roll up weekly cases, deaths and test positivity at location, continent and world level.

    Positivity uses only the days that report both cases and tests.
    """
    has_cases_and_tests = F.col("new_cases").isNotNull() & (F.col("new_tests") > 0)
    measures = ("new_cases", "new_deaths", "tested_cases", "tests")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    by_location_df = (
        drop_aggregate_locations(daily_df)
        .withColumn("tested_cases", F.when(has_cases_and_tests, F.col("new_cases")))
        .withColumn("tests", F.when(has_cases_and_tests, F.col("new_tests")))
        .groupBy(week_start(F.col("date")).alias("week_start"), "continent", "location")
        .agg(*sum_exprs)
    )
    level = (
        F.when(F.col("continent").isNull(), "world")
        .when(F.col("location").isNull(), "continent")
        .otherwise("location")
    )
    hierarchy = ["week_start", "continent", "location"]
    return (
        by_location_df.groupingSets(
            [hierarchy[:depth] for depth in (1, 2, 3)], *hierarchy
        )
        .agg(F.count_distinct("location").alias("locations"), *sum_exprs)
        .select(
            level.alias("level"),
            "continent",
            "location",
            "week_start",
            "locations",
            "new_cases",
            "new_deaths",
            rate(F.col("tested_cases"), F.col("tests")).alias("positivity"),
        )
    )


def join_daily_posts_and_cases(posts_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Full outer join daily post counts with daily new cases. `posts_df` has each post's `day`."""
    post_counts_df = count_by(posts_df.dropna(subset="day"), ["day"], "posts")
    case_counts_df = sum_by(
        drop_aggregate_locations(daily_df), [F.col("date").alias("day")], "new_cases"
    )
    joined_df = post_counts_df.join(case_counts_df, "day", "full").fillna(0, "posts")
    return joined_df.withColumn(
        "posts_per_1000_cases", rate(F.col("posts"), F.col("new_cases"), 1_000)
    )


def summarize_revision_impact(
    daily_df: DataFrame, revisions_df: DataFrame
) -> DataFrame:
    """Summarize, per source file, how applying the parsed revisions would change the daily counts.

    Each line counts as `rejected`, `superseded` by a later line, `inserted` for a new key, or
    `changed` or `confirmed` for an existing key. `new_cases_added` is the file's net change.
    """
    counts = F.struct(*DAILY_COUNTS)
    joined_df = latest_revision(revisions_df.filter(has_day_key())).join(
        daily_df.select(*DAY_KEY, counts.alias("before")), list(DAY_KEY), "left"
    )
    new_cases_delta = F.coalesce("new_cases", F.lit(0)) - F.coalesce(
        "before.new_cases", F.lit(0)
    )
    impact_df = joined_df.groupBy("source_file").agg(
        F.count_if(F.isnull("before")).alias("inserted"),
        F.count_if(F.col("before") != counts).alias("changed"),
        F.count_if(F.col("before") == counts).alias("confirmed"),
        F.sum(new_cases_delta).alias("new_cases_added"),
    )
    line_counts_df = revisions_df.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(~has_day_key()).alias("rejected")
    )
    summary_df = line_counts_df.join(impact_df, "source_file", "left").fillna(0)
    superseded_count = F.expr("lines - rejected - inserted - changed - confirmed")
    return summary_df.withColumn("superseded", superseded_count)
