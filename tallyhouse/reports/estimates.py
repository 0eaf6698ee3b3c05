"""Approximate reports that use mergeable sketches with known error bounds to avoid shuffling raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import SALES
from tallyhouse.functions.common import truncate_to_month
from tallyhouse.layers import open_layers
from tallyhouse.operators.sketches import (
    distinct_sketch,
    estimate_frequent_values,
    estimate_quantiles,
)
from tallyhouse.reports.orders import aggregate_orders

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers per country for each month and the rolling twelve months ending with it.

    The rolling estimate merges the monthly HyperLogLog sketches, so sales lines are scanned once.
    """
    layers = open_layers(spark, location)
    dated_lines = layers.sales_lines("order_date").select("customer_id", "order_date")
    lines = layers.with_customers(dated_lines, "country").filter("is_known_customer")
    monthly_sketches = lines.groupBy(
        "country", truncate_to_month("order_date").alias("order_month")
    ).agg(
        F.expr("count(*) AS line_count"), distinct_sketch("customer_id").alias("buyers")
    )
    month_index = F.expr("year(order_month) * 12 + month(order_month)")
    rolling_year_window = (
        Window.partitionBy("country").orderBy(month_index).rangeBetween(-11, 0)
    )
    return monthly_sketches.withColumns(
        {
            "month_customers": F.hll_sketch_estimate("buyers"),
            "year_customers": F.hll_sketch_estimate(
                F.hll_union_agg("buyers").over(rolling_year_window)
            ),
        }
    ).drop("buyers")


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    orders = aggregate_orders(open_layers(spark, location).sales_lines("order_number"))
    dated_orders = orders.filter("order_date IS NOT NULL").withColumn(
        "order_month", truncate_to_month("order_date")
    )
    monthly_quantiles = estimate_quantiles(
        dated_orders, "total_sales", ORDER_VALUE_QUANTILES, per=["order_month"]
    )
    return monthly_quantiles.withColumnRenamed("rows", "order_count")


def approx_heavy_sellers(
    spark: SparkSession, location: str, min_share: float = 0.004
) -> DataFrame:
    """Find product and customer keys that account for approximately ``min_share`` or more of the raw sales rows.

    These hot keys cause join skew. A frequent-items sketch finds both key types in a single scan.
    """
    unpivot_expr = "stack(2, 'product', sls_prd_key, 'customer', string(sls_cust_id)) AS (dimension, key_value)"
    key_values = open_layers(spark, location).bronze(SALES).selectExpr(unpivot_expr)
    return estimate_frequent_values(
        key_values, "key_value", min_share, per=["dimension"]
    )
