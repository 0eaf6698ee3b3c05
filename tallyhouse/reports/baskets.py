"""Market basket analysis for cross-selling and product bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import SALES
from tallyhouse.functions.common import all_not_null
from tallyhouse.layers import open_layers
from tallyhouse.operators.itemsets import Baskets

MIN_ORDERS = 5
MAX_BUNDLE_SIZE = 4


def report_basket_pairs(
    spark: SparkSession, location: str, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with lift and confidence in both directions."""
    baskets = _read_order_baskets(spark, location)
    return baskets.frequent_pairs(min_orders).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "support AS pair_orders",
        "support_a AS orders_a",
        "support_b AS orders_b",
        "support / support_a AS confidence_a_to_b",
        "support / support_b AS confidence_b_to_a",
        f"double(support) * {baskets.count()} / (double(support_a) * support_b) AS lift",
    )


def frequent_bundles(
    spark: SparkSession, location: str, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return itemsets of three or four products that co-occur in at least ``min_orders`` orders."""
    bundles = _read_order_baskets(spark, location).frequent_sets(
        min_orders, MAX_BUNDLE_SIZE
    )
    product_exprs = [
        f"get(members, {index}) AS product_{index + 1}"
        for index in range(MAX_BUNDLE_SIZE)
    ]
    return bundles.selectExpr(*product_exprs, "support AS order_count")


def _read_order_baskets(spark: SparkSession, location: str) -> Baskets:
    """Read one basket per order. Resent lines do not change a basket's items, so deduplication is unnecessary."""
    lines = (
        open_layers(spark, location)
        .underlying(SALES)
        .selectExpr("sls_ord_num AS basket", "sls_prd_key AS item")
    )
    return Baskets(lines.filter(all_not_null(lines.columns)))
