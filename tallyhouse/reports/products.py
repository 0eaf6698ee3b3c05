"""Product reports: performance, hierarchy, profit, portfolio and best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null
from tallyhouse.layers import open_layers
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ordering import rank_descending, add_preceding_aggregates
from tallyhouse.reports.measures import MEASURES, subtotals, totals
from tallyhouse.session import materialize

#: Exclusive upper bound for each class on the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def report_product_performance(spark: SparkSession, location: str) -> DataFrame:
    """Publish each current product's sales, quantity, order and buyer counts, and category rank to gold."""
    layers = open_layers(spark, location)
    star = layers.star
    products = star.per_product(
        ["product_key", "product_number", "category"],
        ["order_number", star.customer, "order_date", *MEASURES],
        *totals(),
        # A product appears at most once per order, and a second distinct count would make Spark expand every row.
        F.count("order_number").alias("order_count"),
        F.count_distinct(star.customer).alias("buyer_count"),
        F.max("order_date").alias("last_order_date"),
    )
    products = materialize(products.fillna(0, ["order_count", "buyer_count"]))
    ranked = rank_descending(products, ["category"], "total_sales", "category_rank")
    return layers.publish("gold.report_product_performance", ranked)


def report_product_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    """Roll up sales by category, subcategory and product line. ``depth`` 0 is the grand total."""
    levels = ["category", "subcategory", "product_line"]
    # Pre-aggregate by product so the rollup does not duplicate every fact row for each level.
    sales = (
        open_layers(spark, location)
        .star.per_product(levels, MEASURES, *subtotals())
        .filter("line_count > 0")
    )
    depth = F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    rolled_up = sales.rollup(levels).agg(
        depth, F.expr("sum(line_count) AS line_count"), *totals()
    )
    return rolled_up.select(
        "depth", *levels, "line_count", "total_sales", "total_quantity"
    )


def report_product_profit(spark: SparkSession, location: str) -> DataFrame:
    """Compute profit and margin per product at current cost, using lines with a non-null amount and quantity."""
    product_columns = ["product_key", "product_number", "cost"]
    products = open_layers(spark, location).star.per_product(
        product_columns,
        MEASURES,
        F.expr("sum(sales_amount) FILTER (WHERE quantity IS NOT NULL) AS total_sales"),
        F.expr("sum(quantity) FILTER (WHERE sales_amount IS NOT NULL) AS units"),
    )
    return (
        products.filter("total_sales IS NOT NULL")
        .selectExpr(*product_columns, "total_sales", "units * cost AS total_cost")
        .withColumn("profit", F.expr("total_sales - total_cost"))
        .withColumn("margin", F.try_divide("profit", "total_sales"))
    )


def report_product_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate total and unsold product counts, mean cost and sales by category and maintenance requirement."""
    star = open_layers(spark, location).star
    group_columns = ["category", "maintenance_required"]
    return (
        star.per_product([*group_columns, "cost"], MEASURES, *subtotals())
        .groupBy(group_columns)
        .agg(
            F.expr("count(*) AS product_count"),
            F.expr("count_if(line_count IS NULL) AS unsold_products"),
            F.expr("avg(cost) AS average_cost"),
            *totals(),
        )
    )


def report_top_products(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """Return the ``top`` best-selling products per country and year, with their share of that market's sales."""
    market_keys = ["country", "order_year"]
    star = open_layers(spark, location).star
    product_sales = materialize(
        star.matched_sales(
            "country", "order_date", "product_key", "product_number", "sales_amount"
        )
        .filter(all_not_null(["order_date", "sales_amount"]))
        .groupBy(
            "country",
            F.year("order_date").alias("order_year"),
            "product_key",
            "product_number",
        )
        .agg(F.expr("sum(sales_amount) AS total_sales"))
    )
    # Join market totals afterwards: a window with only a filtered row_number allows limit pushdown,
    # so each task keeps only its local top products before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(market_keys).orderBy(F.desc("total_sales"), "product_key")
    )
    top_products = product_sales.withColumn("position", row_number).filter(
        f"position <= {top:d}"
    )
    market_totals = product_sales.groupBy(market_keys).agg(
        F.expr("sum(total_sales) AS market_sales")
    )
    return join_null_safe(top_products, market_totals, market_keys).selectExpr(
        *market_keys,
        "position",
        "product_key",
        "product_number",
        "total_sales",
        "try_divide(total_sales, market_sales) AS sales_share",
    )


def report_product_abc(spark: SparkSession, location: str) -> DataFrame:
    """Classify each product number with positive sales as A, B or C by cumulative revenue share."""
    sales = (
        open_layers(spark, location)
        .sales_lines("product_number")
        .groupBy("product_number")
        .agg(F.expr("sum(sales_amount) AS total_sales"))
        .filter("total_sales > 0")
    )
    order_by = [F.desc("total_sales"), "product_number"]
    ranked = add_preceding_aggregates(
        sales,
        [],
        order_by,
        sums={"better_products": F.lit(1), "better_sales": "total_sales"},
    )
    class_cases = [
        F.when(F.expr(f"better_sales * 100BD < revenue * {percent}BD"), name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    return ranked.withColumn(
        "revenue", ranked.agg(F.sum("total_sales")).scalar()
    ).select(
        "product_number",
        "total_sales",
        F.expr("better_products + 1 AS position"),
        F.expr("(better_sales + total_sales) / revenue AS cumulative_share"),
        F.coalesce(*class_cases, F.lit("C")).alias("abc_class"),
    )
