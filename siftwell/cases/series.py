"""Time series analysis of case counts. All inputs must have one row per location and date.

Window frames span calendar days rather than rows, so a missing date is not treated as zero and
does not extend the frame.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siftwell.functions.numbers import rate, widen_to_decimal
from siftwell.operators.aggregates import calendar_window
from siftwell.operators.ranking import argmax, top_k_per_group

MILLION = 1_000_000


def _location_window() -> WindowSpec:
    return Window.partitionBy("location").orderBy("date")


def _trailing_window(days: int) -> WindowSpec:
    return calendar_window("location", "date", 1 - days, 0)


def rolling_average(daily_df: DataFrame) -> DataFrame:
    """Compute the 7-day rolling mean of reported new cases, absolute and per million people."""
    smoothed_df = daily_df.select(
        "location",
        "date",
        "new_cases",
        F.count("new_cases").over(_trailing_window(7)).alias("reported_days"),
        F.avg("new_cases").over(_trailing_window(7)).alias("average_7d"),
        "population",
    )
    per_million = rate(F.col("average_7d"), F.col("population"), MILLION)
    return smoothed_df.withColumn("average_per_million", per_million).drop("population")


def fill_calendar(daily_df: DataFrame) -> DataFrame:
    """Add rows for missing dates within each location's date range and forward-fill the totals.

    `days_stale` is the number of days since `total_cases` was last reported.
    """

    def forward_fill(column: Column) -> Column:
        return F.last(column, ignorenulls=True).over(_location_window())

    intervals_df = daily_df.select(
        "location",
        F.col("date").alias("reported_on"),
        F.coalesce(
            F.date_sub(F.lead("date").over(_location_window()), 1), "date"
        ).alias("holds_until"),
        forward_fill(F.col("total_cases")).alias("total_cases"),
        forward_fill(F.col("total_deaths")).alias("total_deaths"),
        forward_fill(F.when(F.col("total_cases").isNotNull(), F.col("date"))).alias(
            "counted_on"
        ),
    )
    return intervals_df.withColumn(
        "date", F.explode(F.sequence("reported_on", "holds_until"))
    ).select(
        "location",
        "date",
        (F.col("date") == F.col("reported_on")).alias("reported"),
        "total_cases",
        "total_deaths",
        F.datediff("date", "counted_on").alias("days_stale"),
    )


def reconcile_totals(daily_df: DataFrame) -> DataFrame:
    """Find dates where the cumulative and daily counts of cases or deaths are inconsistent."""
    is_consecutive = F.datediff("date", F.lag("date").over(_location_window())) == 1
    measure_structs = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.when(
                is_consecutive, F.lag(f"total_{measure}").over(_location_window())
            ).alias("previous_total"),
            F.col(f"new_{measure}").alias("new_value"),
            F.col(f"total_{measure}").alias("total_value"),
        )
        for measure in ("cases", "deaths")
    )
    previous_total = F.col("previous_total")
    new_count = F.col("new_value")
    total = F.col("total_value")
    problem = (
        F.when(total < previous_total, "total_fell")
        .when(new_count < 0, "negative_new")
        .when(total != widen_to_decimal(previous_total) + new_count, "mismatch")
    )
    return (
        daily_df.withColumn("measures", F.array(*measure_structs))
        .select("location", "date", F.inline("measures"))
        .select(
            "location",
            "date",
            "measure",
            problem.alias("problem"),
            previous_total,
            new_count,
            total,
        )
        .dropna(subset="problem")
    )


def find_hotspots(daily_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` locations for each date by cases per million over the last 14 days."""
    per_million = F.call_function(
        "div", widen_to_decimal(F.col("cases_14d")) * MILLION, F.col("population")
    )
    candidates_df = (
        daily_df.withColumn("cases_14d", F.sum("new_cases").over(_trailing_window(14)))
        .filter((F.col("cases_14d") > 0) & (F.col("population") > 0))
        .withColumn("per_million", per_million)
    )
    ranked_df = top_k_per_group(
        candidates_df, ["date"], [F.desc("per_million"), "location"], k
    )
    return ranked_df.select("date", "position", "location", "cases_14d", "per_million")


def detect_waves(
    daily_df: DataFrame, weekly_per_100k: int = 50, max_gap_days: int = 7
) -> DataFrame:
    """Detect periods of high incidence for each location, with their start, end and peak.

    A day has high incidence if its trailing 7-day case rate reaches `weekly_per_100k`. Such days
    at most `max_gap_days` apart belong to the same wave.
    """
    cases_7d = F.col("cases_7d")
    population = F.col("population")
    is_high_incidence = (population > 0) & (
        widen_to_decimal(cases_7d) * 100_000
        >= widen_to_decimal(population) * weekly_per_100k
    )
    gap_days = F.datediff("date", F.lag("date").over(_location_window()))
    return (
        daily_df.withColumn("cases_7d", F.sum("new_cases").over(_trailing_window(7)))
        .filter(is_high_incidence)
        .withColumn(
            "opening",
            F.when(gap_days.isNull() | (gap_days > max_gap_days), F.col("date")),
        )
        .withColumn("wave_start", F.max("opening").over(_location_window()))
        .groupBy("location", "wave_start")
        .agg(
            F.max("date").alias("wave_end"),
            F.count("*").alias("high_days"),
            argmax("date", cases_7d).alias("peak_date"),
            F.max(cases_7d).alias("peak_cases_7d"),
        )
    )


def death_lag_correlation(
    daily_df: DataFrame, max_lag: int = 21, min_pairs: int = 14
) -> DataFrame:
    """Correlate each location's new cases with its new deaths 0 to `max_lag` days later.

    A forward-looking window pairs the dates with one shuffle and no self-join.
    """
    deaths = F.struct(F.col("date").alias("died_on"), "new_deaths")
    future_deaths = F.collect_list(F.when(F.col("new_deaths").isNotNull(), deaths))
    pairs_df = (
        daily_df.withColumn(
            "ahead", future_deaths.over(calendar_window("location", "date", 0, max_lag))
        )
        .filter(F.col("new_cases").isNotNull())
        .select("location", "date", "new_cases", F.inline("ahead"))
    )
    # Spark's built-in `corr` fails in ANSI mode when either column has zero variance.
    stddev_product = F.sqrt(F.var_pop("new_cases") * F.var_pop("new_deaths"))
    correlation = F.round(
        F.try_divide(F.covar_pop("new_cases", "new_deaths"), stddev_product), 9
    )
    return (
        pairs_df.groupBy("location", F.datediff("died_on", "date").alias("lag_days"))
        .agg(F.count("*").alias("pairs"), correlation.alias("correlation"))
        .filter(F.col("pairs") >= min_pairs)
    )
