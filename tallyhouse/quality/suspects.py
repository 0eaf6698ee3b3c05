"""Data quality checks that return the failing records so they can be fixed in the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import PRODUCTS
from tallyhouse.functions.common import all_not_null, ascii_upper
from tallyhouse.layers import open_layers
from tallyhouse.operators.joins import Lookup, look_up
from tallyhouse.operators.medians import mark_median_rows
from tallyhouse.operators.near_match import match_within_one_edit
from tallyhouse.session import materialize


def quality_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Return customers and products referenced by sales but missing from the dimensions, with the affected revenue."""
    layers = open_layers(spark, location)
    keys = {"customer": "customer_id", "product": "product_number"}
    # Pre-aggregate by key so that hot keys do not skew the join.
    sales_by_key = (
        layers.sales_lines()
        .groupingSets([[key] for key in keys.values()], *keys.values())
        .agg(
            F.expr("if(grouping(customer_id) = 0, 'customer', 'product') AS dimension"),
            F.expr("count(*) AS line_count"),
            F.expr("sum(sales_amount) AS total_sales"),
            F.expr("min(order_date) AS first_order_date"),
        )
        .withColumn(
            "missing_value", F.expr("coalesce(string(customer_id), product_number)")
        )
    )
    dimension_keys = (
        layers.star.customers("customer_id")
        .selectExpr("'customer' AS dimension", "string(customer_id) AS missing_value")
        .union(
            layers.star.products("product_number").selectExpr(
                "'product'", "product_number"
            )
        )
    )
    return sales_by_key.join(
        dimension_keys, ["dimension", "missing_value"], "left_anti"
    ).drop(*keys.values())


def quality_price_outliers(
    spark: SparkSession, location: str, factor: int = 3, min_lines: int = 10
) -> DataFrame:
    """Return sales lines priced more than ``factor`` times above or below their product's median for the year.

    Amount repair assumes the price is correct, so it cannot catch these. Products with fewer than
    ``min_lines`` lines in a year are skipped. Outliers are detected on a price histogram first,
    and only those prices are joined back to the lines.
    """
    layers = open_layers(spark, location)
    group_keys = ["sls_prd_key", "order_year"]
    lines = layers.for_rereading(
        layers.sales_lines("order_number", "product_number", "order_date")
        .filter("price > 0")
        .select("order_number", "product_number", F.year("order_date"), "price")
        .toDF("sls_ord_num", *group_keys, "sls_price")
    )
    histogram = mark_median_rows(
        lines.groupBy(*group_keys, "sls_price").count(),
        group_keys,
        "sls_price",
        "count",
    )
    window = Window.partitionBy(group_keys)
    join_key = F.struct(*group_keys, "sls_price").alias("priced")
    outliers = materialize(
        histogram.withColumn("median_price", F.avg("middle").over(window))
        .withColumn("group_lines", F.sum("count").over(window))
        .filter(f"group_lines >= {min_lines:d}")
        .filter(
            f"sls_price > {factor:d} * median_price OR {factor:d}L * sls_price < median_price"
        )
        .select(join_key, "median_price", "group_lines")
    )
    joined = look_up(
        lines.select("*", join_key),
        "priced",
        Lookup(outliers, "priced", outliers.count()),
    )
    return joined.filter("group_lines IS NOT NULL").drop("priced")


def quality_duplicate_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return pairs of likely duplicate customers: the same birthdate, and names within an edit distance of 1."""
    name_columns = ["first_name", "last_name"]
    customers = (
        open_layers(spark, location)
        .star.customers("customer_id", "birthdate", *name_columns)
        .filter(all_not_null(["customer_id", "birthdate"]))
        .filter("first_name != '' AND last_name != ''")
        .withColumns({column: ascii_upper(column) for column in name_columns})
    )
    pairs = match_within_one_edit(customers, "customer_id", "birthdate", name_columns)
    return pairs.withColumnsRenamed({"a": "customer_id_a", "b": "customer_id_b"})


def quality_product_versions(spark: SparkSession, location: str) -> DataFrame:
    """Return product versions with invalid effective dates, each with the first ``finding`` that applies.

    An ``undated`` version has no start date and stays current indefinitely. A ``never_valid`` version
    was superseded on its start date. A ``doubles_sales`` version shares its product number with another
    current version, which duplicates that product's sales lines in the fact table.
    """
    layers = open_layers(spark, location)
    versions = layers.silver(PRODUCTS)
    duplicates = (
        versions.filter("prd_end_dt IS NULL")
        .groupBy("prd_key")
        .count()
        .filter("count > 1")
    )
    finding_expr = """CASE
        WHEN prd_start_dt IS NULL THEN 'undated'
        WHEN prd_end_dt < prd_start_dt THEN 'never_valid'
        WHEN prd_end_dt IS NULL AND count > 1 THEN 'doubles_sales'
    END AS finding"""
    flagged = look_up(
        versions,
        "prd_key",
        Lookup(duplicates, "prd_key", layers.underlying(PRODUCTS).count()),
    ).selectExpr(
        "prd_id AS product_id",
        "cat_id AS category_id",
        "prd_key AS product_number",
        "prd_start_dt AS start_date",
        finding_expr,
    )
    return flagged.filter("finding IS NOT NULL")
