"""Plans that clean and analyze the archived invoice lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siftwell.retail import (
    baskets,
    cleaning,
    customers,
    jobs,
    products,
    returns,
    sellers,
)
from siftwell.sources.archive import as_csv_files, read_feed
from siftwell.sources.scratch import scratch_database


def _read_invoice_lines(spark: SparkSession, archive: str) -> DataFrame:
    return read_feed(spark, archive, "invoice_lines")


def _read_clean_sales(spark: SparkSession, archive: str) -> DataFrame:
    return cleaning.clean_sales(_read_invoice_lines(spark, archive))


def _read_purchases(spark: SparkSession, archive: str) -> DataFrame:
    return customers.extract_purchases(_read_invoice_lines(spark, archive))


def retail_reports(spark: SparkSession, archive: str) -> DataFrame:
    """Run the retail job and return its five best- and worst-seller reports, one row each."""
    with as_csv_files(_read_invoice_lines(spark, archive)) as csv_dir:
        return jobs.run_retail_job(
            spark, csv_dir, scratch_database(spark)
        ).all_reports()


def invoice_lines_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Publish and return the table of cleaned, deduplicated invoice lines."""
    return jobs.publish_clean_sales(
        _read_invoice_lines(spark, archive), scratch_database(spark)
    ).sales.read()


def invoice_duplicate_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report the lines removed by deduplication and any conflicts between duplicates."""
    return cleaning.audit_duplicates(_read_invoice_lines(spark, archive))


def top_item(spark: SparkSession, archive: str) -> DataFrame:
    """Return the best-selling item by description."""
    return sellers.top_item(_read_clean_sales(spark, archive))


def top_stock_code(spark: SparkSession, archive: str) -> DataFrame:
    """Return the best-selling stock code."""
    return sellers.top_stock_code(_read_clean_sales(spark, archive))


def top_day_for_stock(spark: SparkSession, archive: str) -> DataFrame:
    """Return the peak sales day for the best-selling stock code."""
    stock_code = sellers.get_report_key(top_stock_code(spark, archive))
    return sellers.top_day_for_stock(_read_clean_sales(spark, archive), stock_code)


def top_country_for_stock(spark: SparkSession, archive: str) -> DataFrame:
    """Return the country with the highest sales of the best-selling stock code."""
    stock_code = sellers.get_report_key(top_stock_code(spark, archive))
    return sellers.top_country_for_stock(_read_clean_sales(spark, archive), stock_code)


def lowest_country_for_item(spark: SparkSession, archive: str) -> DataFrame:
    """Return the country with the lowest sales of the best-selling item."""
    item_description = sellers.get_report_key(top_item(spark, archive))
    return sellers.lowest_country_for_item(
        _read_clean_sales(spark, archive), item_description
    )


def stock_drilldown(spark: SparkSession, archive: str) -> DataFrame:
    """Return each product's total sales, peak day, and top and bottom country."""
    return products.build_product_drilldown(_read_clean_sales(spark, archive))


def country_monthly_bestsellers(spark: SparkSession, archive: str) -> DataFrame:
    """Return the five best-selling items per country and month."""
    return sellers.rank_monthly_bestsellers(_read_clean_sales(spark, archive))


def retail_volume_cube(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate units, returns, invoices and customers by country and month, with all subtotals."""
    return sellers.build_volume_cube(_read_clean_sales(spark, archive))


def stock_description_master(spark: SparkSession, archive: str) -> DataFrame:
    """Return the most common description for each stock code."""
    return products.build_description_master(_read_clean_sales(spark, archive))


def stock_abc_classes(spark: SparkSession, archive: str) -> DataFrame:
    """Rank products by units sold and assign ABC classes."""
    return products.assign_abc_classes(_read_clean_sales(spark, archive))


def stock_demand_forecast(
    spark: SparkSession, archive: str, first_week: date = date(2020, 11, 9)
) -> DataFrame:
    """Return a four-week demand forecast and actuals for each product with enough history."""
    return products.forecast_demand(_read_clean_sales(spark, archive), first_week)


def returns_matching(spark: SparkSession, archive: str) -> DataFrame:
    """Match each return line to its most likely original purchase."""
    return returns.match_returns(_read_clean_sales(spark, archive))


def stock_return_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the units sold and returned per product."""
    return returns.compute_return_rates(_read_clean_sales(spark, archive))


def basket_pairs(spark: SparkSession, archive: str) -> DataFrame:
    """Find pairs of products bought together, with confidence and lift."""
    return baskets.find_basket_pairs(_read_invoice_lines(spark, archive))


def frequent_baskets(spark: SparkSession, archive: str) -> DataFrame:
    """Find all frequent itemsets of products bought together."""
    return baskets.find_frequent_itemsets(_read_invoice_lines(spark, archive))


def customer_cohort_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Compute retention by month for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(_read_purchases(spark, archive))


def customer_segments(spark: SparkSession, archive: str) -> DataFrame:
    """Group customers into five segments by purchase recency, frequency and product variety."""
    return customers.segment_customers(_read_purchases(spark, archive))


def customer_repurchase(
    spark: SparkSession, archive: str, cutoff: date = date(2020, 10, 1)
) -> DataFrame:
    """Return each customer's two-month repurchase probability and the actual outcome."""
    return customers.predict_repurchase(_read_purchases(spark, archive), cutoff)
