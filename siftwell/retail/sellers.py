"""Sales rankings from cleaned invoice lines. Quantities are signed, so returns reduce totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.times import utc_day, utc_month
from siftwell.operators.aggregates import sum_by
from siftwell.operators.ranking import bottom_k, top_k, top_k_per_group


def sale_day() -> Column:
    """Return the UTC invoice date, aliased as `day`."""
    return utc_day(F.col("invoiced_at")).alias("day")


def sale_month() -> Column:
    """Return the first day of the UTC invoice month, aliased as `month`."""
    return utc_month(F.col("invoiced_at")).alias("month")


def units_sold() -> Column:
    """Sum the positive quantities as `units_sold`."""
    return F.sum(F.greatest("quantity", F.lit(0))).alias("units_sold")


def units_returned() -> Column:
    """Sum the absolute values of negative quantities as `units_returned`."""
    return (-F.sum(F.least("quantity", F.lit(0)))).alias("units_returned")


def _filter_sales(sales: DataFrame, column: str, value: str | None) -> DataFrame:
    return sales.filter(F.col(column).eqNullSafe(value))


def top_item(sales: DataFrame) -> DataFrame:
    """Return the item description with the highest net quantity."""
    return top_k(sum_by(sales, ["description"], "quantity"), "quantity")


def top_stock_code(sales: DataFrame) -> DataFrame:
    """Return the stock code with the highest net quantity."""
    return top_k(sum_by(sales, ["stockcode"], "quantity"), "quantity")


def top_day_for_stock(sales: DataFrame, stock_code: str | None) -> DataFrame:
    """Return the day with the highest net quantity for a stock code."""
    lines = _filter_sales(sales, "stockcode", stock_code)
    return top_k(sum_by(lines, [sale_day()], "quantity"), "quantity")


def top_country_for_stock(sales: DataFrame, stock_code: str | None) -> DataFrame:
    """Return the country with the highest net quantity for a stock code."""
    lines = _filter_sales(sales, "stockcode", stock_code)
    return top_k(sum_by(lines, ["country"], "quantity"), "quantity")


def lowest_country_for_item(sales: DataFrame, description: str | None) -> DataFrame:
    """Return the country with the lowest net quantity among those with lines for the item."""
    lines = _filter_sales(sales, "description", description)
    return bottom_k(sum_by(lines, ["country"], "quantity"), "quantity")


def get_report_key(report: DataFrame) -> str | None:
    """Return the grouping key of a single-row report, or `None` if it is null or has no row."""
    row = report.first()
    return row[0] if row else None


def rank_monthly_bestsellers(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` items by net quantity for each country and month."""
    lines = sales.select("country", sale_month(), "description", "quantity")
    totals = sum_by(lines, ["country", "month", "description"], "quantity").dropna()
    positive_totals = totals.filter(F.col("quantity") > 0)
    ranked = top_k_per_group(
        positive_totals, ["country", "month"], [F.desc("quantity"), "description"], k
    )
    return ranked.select("country", "month", "position", "description", "quantity")


def build_volume_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of line, invoice, customer and unit counts by country and month.

    `level` distinguishes subtotal rows from groups with a null country or month.
    """
    # Pre-aggregate to invoice level to reduce the number of rows the cube expands.
    invoices = sales.groupBy("invoiceno", "customerid", "country", sale_month()).agg(
        F.count("*").alias("lines"), units_sold(), units_returned()
    )
    levels = F.lit(["country_month", "country", "month", "total"])
    cube = invoices.cube("country", "month").agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        F.sum("lines").alias("lines"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.count_distinct("customerid").alias("customers"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("units_returned").alias("units_returned"),
    )
    return cube.select("level", *cube.drop("level").columns)
