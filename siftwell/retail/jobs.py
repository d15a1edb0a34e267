"""Batch jobs for invoice lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.retail import sellers
from siftwell.retail.cleaning import clean_sales
from siftwell.sources.files import read_typed_csv
from siftwell.sources.schemas import INVOICE_LINE
from siftwell.sources.tables import Table

REPORTS = ("top_item", "top_stock", "top_day", "top_country", "lowest_country")


class RetailTables:
    """Output tables of the retail jobs in a given database."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.sales = Table(spark, f"{database}.clean_invoice_lines")
        self.reports = {
            name: Table(spark, f"{database}.{name}", "orc") for name in REPORTS
        }

    def all_reports(self) -> DataFrame:
        """Union the five reports into rows of report name, string key (`winner`) and quantity."""
        report_dfs = (
            table.read()
            .toDF("winner", "quantity")
            .select(
                F.lit(name).alias("report"), F.col("winner").cast("string"), "quantity"
            )
            for name, table in self.reports.items()
        )
        return reduce(DataFrame.union, report_dfs)


def publish_clean_sales(raw: DataFrame, database: str) -> RetailTables:
    """Overwrite the sales table with cleaned, deduplicated invoice lines."""
    tables = RetailTables(raw.sparkSession, database)
    tables.sales.replace(clean_sales(raw))
    return tables


def run_retail_job(
    spark: SparkSession,
    input_path: str,
    database: str,
    stock_code: str | None = None,
    description: str | None = None,
    infer_types: bool = False,
    multi_line: bool = True,
) -> RetailTables:
    """Clean invoice lines from CSV files once and publish five reports from the result.

    Three reports drill down into a single product, selected by `stock_code` or normalized
    `description`. Each defaults to the corresponding best seller.
    """
    raw = read_typed_csv(
        spark, input_path, INVOICE_LINE, infer_types=infer_types, multi_line=multi_line
    )
    tables = publish_clean_sales(raw, database)
    sales = tables.sales.read()
    reports = tables.reports

    reports["top_item"].replace(sellers.top_item(sales))
    reports["top_stock"].replace(sellers.top_stock_code(sales))
    if description is None:
        description = sellers.get_report_key(reports["top_item"].read())
    if stock_code is None:
        stock_code = sellers.get_report_key(reports["top_stock"].read())

    reports["top_day"].replace(sellers.top_day_for_stock(sales, stock_code))
    reports["top_country"].replace(sellers.top_country_for_stock(sales, stock_code))
    reports["lowest_country"].replace(
        sellers.lowest_country_for_item(sales, description)
    )
    return tables
