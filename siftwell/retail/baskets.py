"""Market basket analysis. A basket is the set of products purchased on one invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.operators.cooccurrence import (
    frequent_itemsets,
    frequent_pairs_from_members,
    materialize_memberships,
)


def extract_basket_items(raw: DataFrame) -> DataFrame:
    """Return the invoice number and stock code of each valid purchase line."""
    is_purchase = (
        (F.col("quantity") > 0)
        & (F.col("invoiceno") != "")
        & (F.col("stockcode") != "")
    )
    return raw.filter(is_purchase).select("invoiceno", "stockcode")


def find_basket_pairs(raw: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs in at least `min_baskets` baskets, with their confidence and lift."""
    memberships = materialize_memberships(
        extract_basket_items(raw), "invoiceno", "stockcode"
    )
    total_baskets = memberships.select(F.count_distinct("group")).scalar()
    confidence = F.col("together") / F.col("count_a")
    return frequent_pairs_from_members(memberships, min_baskets).select(
        F.col("item_a").alias("stock_a"),
        F.col("item_b").alias("stock_b"),
        F.col("together").alias("baskets"),
        F.col("count_a").alias("baskets_a"),
        F.col("count_b").alias("baskets_b"),
        confidence.alias("confidence"),
        (confidence * total_baskets / F.col("count_b")).alias("lift"),
    )


def find_frequent_itemsets(
    raw: DataFrame, min_baskets: int = 5, min_support: float = 0.005
) -> DataFrame:
    """Find all itemsets of two or more products that meet both `min_baskets` and `min_support`."""
    itemsets = frequent_itemsets(
        extract_basket_items(raw), "invoiceno", "stockcode", min_baskets, min_support
    )
    return itemsets.select(
        F.col("items").alias("stockcodes"),
        F.size("items").alias("set_size"),
        F.col("count").alias("baskets"),
        "support",
    )
