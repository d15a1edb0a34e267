"""Product analytics on cleaned sales: descriptions, drill-downs, ABC classes and forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.numbers import widen_to_decimal
from siftwell.functions.text import empty_to_null
from siftwell.functions.times import utc_week
from siftwell.operators.aggregates import count_by, sum_by
from siftwell.operators.ranking import argmax
from siftwell.operators.sequences import add_running_total
from siftwell.retail.sellers import sale_day
from siftwell.sources.scratch import materialize

# Exponential decay factor for past demand, with a half-life of eight weeks.
WEEKLY_DECAY = 0.5 ** (1 / 8)
MAX_GROWTH = 1.5


def build_product_drilldown(sales: DataFrame) -> DataFrame:
    """Return each product's total quantity, best day, and best and worst countries."""
    lines = sales.dropna(subset=["stockcode", "quantity"])
    grouping_sets = [["stockcode", "day"], ["stockcode", "country"]]
    subtotals = (
        lines.select("stockcode", sale_day(), "country", "quantity")
        .groupingSets(grouping_sets, "stockcode", "day", "country")
        .agg(
            F.sum("quantity").alias("subtotal"),
            (F.grouping("day") == 0).alias("is_daily"),
        )
    )
    subtotal = F.col("subtotal")
    day_subtotal = F.when(F.col("day").isNotNull(), subtotal)
    country_subtotal = F.when(F.col("country").isNotNull(), subtotal)
    return subtotals.groupBy("stockcode").agg(
        F.sum(F.when(F.col("is_daily"), subtotal)).alias("quantity"),
        argmax("day", subtotal).alias("best_day"),
        F.max(day_subtotal).alias("best_day_quantity"),
        argmax("country", subtotal).alias("best_country"),
        F.max(country_subtotal).alias("best_country_quantity"),
        argmax("country", -subtotal).alias("worst_country"),
        F.min(country_subtotal).alias("worst_country_quantity"),
    )


def build_description_master(sales: DataFrame) -> DataFrame:
    """Return the most frequent description and the number of variants for each stock code."""
    description = empty_to_null(F.col("description")).alias("description")
    variants = count_by(
        sales.dropna(subset="stockcode"), ["stockcode", description], "uses"
    )
    non_null_count = F.when(F.col("description").isNotNull(), F.col("uses")).otherwise(
        0
    )
    return variants.groupBy("stockcode").agg(
        argmax("description", F.col("uses")).alias("description"),
        F.max(non_null_count).alias("description_lines"),
        F.count("description").alias("variants"),
        F.sum("uses").alias("lines"),
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by units and assign ABC classes by the cumulative share of higher ranks."""
    totals = sum_by(sales.dropna(subset="stockcode"), ["stockcode"], "quantity")
    ranked = add_running_total(
        totals.filter(F.col("quantity") > 0),
        [F.desc("quantity"), "stockcode"],
        "quantity",
    )
    preceding_scaled = (
        widen_to_decimal(F.col("running_total") - F.col("quantity")) * 100
    )
    total = widen_to_decimal(F.col("grand_total"))
    abc_class = (
        F.when(preceding_scaled < total * a_percent, "A")
        .when(preceding_scaled < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stockcode",
        "quantity",
        "position",
        F.col("running_total").alias("cumulative_quantity"),
        abc_class.alias("abc_class"),
    )


def forecast_demand(
    sales: DataFrame, first_week: date, weeks: int = 4, min_weeks_sold: int = 8
) -> DataFrame:
    """Forecast weekly units starting at `first_week` (a Monday), alongside the `actual` units.

    Demand is lumpy, so rare bulk orders would skew a simple mean. Each product's level is the
    squared exponentially weighted mean of the square roots of past weekly quantities. After its
    first sale, weeks without sales count as zero. The level is then scaled by the shop-wide trend.
    """
    if first_week.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    week_offset = (
        F.datediff(utc_week(F.col("invoiced_at")), F.lit(first_week)) / 7
    ).cast("int")
    weekly = materialize(
        sales.filter(F.col("quantity") > 0)
        .groupBy("stockcode", week_offset.alias("week"))
        .agg(F.sum("quantity").alias("quantity"), F.count("*").alias("lines"))
    ).dropna()

    is_past = F.col("week") < 0
    total_weight = (1 - F.pow(WEEKLY_DECAY, -F.min("week"))) / (1 - WEEKLY_DECAY)
    # Sum as decimals so that the result does not depend on row order.
    weighted_sqrt_sum = F.sum(
        F.when(is_past, (_week_weight() * F.sqrt("quantity")).cast("decimal(28, 12)"))
    )
    actuals = (
        F.sum(F.when(F.col("week") == weeks_ahead, F.col("quantity")).otherwise(0))
        for weeks_ahead in range(weeks)
    )
    return (
        weekly.groupBy("stockcode")
        .agg(
            F.count_if(is_past).alias("weeks_sold"),
            F.pow(F.try_divide(weighted_sqrt_sum, total_weight), 2).alias("level"),
            F.array(*actuals).alias("actuals"),
        )
        .filter(F.col("weeks_sold") >= min_weeks_sold)
        .select("stockcode", "level", F.posexplode("actuals").alias("ahead", "actual"))
        .select(
            "stockcode",
            F.date_add(F.lit(first_week), 7 * F.col("ahead")).alias("week_start"),
            "actual",
            (
                F.col("level") * _estimate_shop_growth(weekly.filter(is_past), weeks)
            ).alias("forecast"),
        )
    )


def _week_weight() -> Column:
    return F.pow(WEEKLY_DECAY, -F.col("week") - 1)


def _estimate_shop_growth(history: DataFrame, weeks: int) -> Column:
    """Return the clamped ratio of linearly projected weekly line count to its weighted past mean."""
    projected = (
        F.regr_intercept("lines", "week")
        + F.regr_slope("lines", "week") * (weeks - 1) / 2
    )
    baseline = F.try_divide(
        F.sum(_week_weight() * F.col("lines")), F.sum(_week_weight())
    )
    growth = F.coalesce(F.round(F.try_divide(projected, baseline), 6), F.lit(1.0))
    clamped_growth = F.least(
        F.greatest(growth, F.lit(1 / MAX_GROWTH)), F.lit(MAX_GROWTH)
    )
    return sum_by(history, ["week"], "lines").select(clamped_growth).scalar()
