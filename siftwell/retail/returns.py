"""Product returns: matching returns to purchases and computing return rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.numbers import rate
from siftwell.operators.joins import asof_join
from siftwell.retail.sellers import units_returned, units_sold
from siftwell.sources.scratch import materialize


def match_returns(sales: DataFrame) -> DataFrame:
    """Join each return to the customer's latest purchase of that product as of the return time.

    Ties are broken by highest invoice number, then highest quantity. Unmatched returns are kept
    with null purchase columns.
    """
    lines = materialize(
        sales.select("invoiceno", "stockcode", "customerid", "quantity", "invoiced_at")
    )
    returns = lines.filter(F.col("quantity") < 0).withColumnRenamed(
        "invoiced_at", "returned_at"
    )
    purchases = lines.filter(F.col("quantity") > 0).withColumnsRenamed(
        {
            "invoiceno": "purchase_invoiceno",
            "quantity": "purchase_quantity",
            "invoiced_at": "purchased_at",
        }
    )
    join_keys = ["customerid", "stockcode"]
    return asof_join(
        returns, purchases, join_keys, "returned_at", "purchased_at"
    ).select(
        *returns.columns, "purchase_invoiceno", "purchased_at", "purchase_quantity"
    )


def compute_return_rates(sales: DataFrame) -> DataFrame:
    """Compute units sold, units returned and the return rate for each product.

    Unlike the rankings, this does not net out returns. `return_rate` is null if nothing was sold.
    """
    products = sales.filter(F.col("stockcode").isNotNull()).groupBy("stockcode")
    return products.agg(units_sold(), units_returned()).withColumn(
        "return_rate", rate(F.col("units_returned"), F.col("units_sold"))
    )
