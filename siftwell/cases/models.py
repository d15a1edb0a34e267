"""Short-term forecasting of new cases, and regression of case fatality on location features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.operators.aggregates import calendar_window
from siftwell.operators.ranking import first_row_per_group
from siftwell.operators.regression import fit_least_squares

FATALITY_FEATURES = ("median_age", "diabetes_prevalence", "hospital_beds_per_thousand")

HALF_LIFE_DAYS = 3.0
TREND_DAMPING = 0.8
MAX_TREND_DAYS = 14
# Pseudo-count that shrinks each weekday effect, as if this many extra weeks had zero effect.
WEEKDAY_SMOOTHING = 2


def forecast_new_cases(
    daily_df: DataFrame,
    last_training_day: date,
    horizon_days: int = 7,
    min_days: int = 14,
) -> DataFrame:
    """Forecast new cases after `last_training_day`, with the `actual` count where available.

    Each location with at least `min_days` reported days gets its own model of log new cases:
    day-of-week effects plus a damped trend weighted towards recent days.
    """
    trends_df = _fit_trends(
        daily_df.filter(F.col("date") <= last_training_day), last_training_day
    )
    horizon_df = trends_df.filter(F.col("days") >= min_days).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("ahead")
    )
    drift = F.col("slope") * F.least(
        F.col("ahead") - F.col("centre"), F.lit(MAX_TREND_DAYS)
    )
    log_estimate = (
        F.col("level") + TREND_DAMPING * drift + F.get("effects", F.weekday("date"))
    )
    clipped_estimate = F.greatest(
        F.least(log_estimate, F.col("highest") + 1), F.lit(0.0)
    )
    forecasts_df = horizon_df.withColumn(
        "date", F.date_add(F.lit(last_training_day), "ahead")
    ).withColumn("forecast", F.expm1(clipped_estimate))
    actuals_df = daily_df.filter(F.col("date") > last_training_day).select(
        "location", "date", F.col("new_cases").alias("actual")
    )
    joined_df = forecasts_df.join(actuals_df, ["location", "date"], "left")
    return joined_df.select("location", "date", "actual", "forecast")


def _fit_trends(training_df: DataFrame, origin_date: date) -> DataFrame:
    """Fit weekday `effects` and a weighted linear trend for each location.

    The trend line passes through `level` at `centre`, an offset in days from `origin_date`.
    """
    weekday_window = Window.partitionBy("location", F.weekday("date"))
    weekday_effect = F.sum("unusual").over(weekday_window) / (
        F.count("*").over(weekday_window) + WEEKDAY_SMOOTHING
    )
    age_days = F.max("day").over(Window.partitionBy("location")) - F.col("day")
    centred_window = calendar_window("location", "date", -3, 3)
    observations_df = (
        training_df.filter(F.col("new_cases").isNotNull())
        .withColumn("day", F.datediff("date", F.lit(origin_date)).cast("double"))
        .withColumn("observed", F.log1p(F.greatest("new_cases", F.lit(0))))
        .withColumn(
            "unusual", F.col("observed") - F.avg("observed").over(centred_window)
        )
        .withColumn("effect", weekday_effect)
        .withColumn("weight", F.pow(0.5, age_days / HALF_LIFE_DAYS))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("weight") * value) / F.sum("weight")

    day = F.col("day")
    adjusted = F.col("observed") - F.col("effect")
    # Add 1 to the variance to regularize the slope when a single observation has all the weight.
    variance = weighted_mean(day * day) - weighted_mean(day) ** 2 + 1
    effect_cols = (
        F.max(F.when(F.weekday("date") == weekday, F.col("effect")))
        for weekday in range(7)
    )
    return observations_df.groupBy("location").agg(
        F.count("*").alias("days"),
        F.max("observed").alias("highest"),
        weighted_mean(day).alias("centre"),
        weighted_mean(adjusted).alias("level"),
        (
            (
                weighted_mean(day * adjusted)
                - weighted_mean(day) * weighted_mean(adjusted)
            )
            / variance
        ).alias("slope"),
        F.array(*(F.coalesce(effect, F.lit(0.0)) for effect in effect_cols)).alias(
            "effects"
        ),
    )


def fatality_regression(
    daily_df: DataFrame, feature_cols: Sequence[str] = FATALITY_FEATURES
) -> DataFrame:
    """Regress log case fatality rate on the features, using each location's latest valid row."""
    valid_df = daily_df.filter((F.col("total_cases") > 0) & (F.col("total_deaths") > 0))
    latest_df = first_row_per_group(
        valid_df.dropna(subset=list(feature_cols)), ["location"], [F.desc("date")]
    )
    return fit_least_squares(
        latest_df, F.ln(F.col("total_deaths") / F.col("total_cases")), feature_cols
    )
