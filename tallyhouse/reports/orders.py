"""Order and fulfilment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import truncate_to_month, total
from tallyhouse.layers import open_layers
from tallyhouse.operators.medians import mark_median_rows
from tallyhouse.operators.ordering import add_preceding_aggregates
from tallyhouse.reports.measures import PURCHASE_COLUMNS, totals


def gold_fact_orders(spark: SparkSession, location: str) -> DataFrame:
    """Publish ``gold.fact_orders``, with one row per order for order value and fulfilment analysis."""
    layers = open_layers(spark, location)
    return layers.publish(
        "gold.fact_orders", aggregate_orders(layers.sales_lines("order_number"))
    )


def aggregate_orders(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines to one row per order.

    Conflicts resolve to the minimum customer ID, earliest order and due dates, and latest shipping date.
    """
    return lines.groupBy("order_number").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.max("shipping_date").alias("last_shipping_date"),
        F.min("due_date").alias("due_date"),
        F.expr("count(*) AS line_count"),
        *totals(),
        F.expr("count_if(shipping_date > due_date) AS late_lines"),
    )


def report_order_sequence(spark: SparkSession, location: str) -> DataFrame:
    """Compute each order's sequence number, days since the previous order and cumulative sales per customer.

    A marketplace account can have a large share of all orders, so customer histories are split
    across tasks to handle skew.
    """
    orders = (
        open_layers(spark, location)
        .sales_lines(*PURCHASE_COLUMNS)
        .groupBy("customer_id", "order_number")
        .agg(
            F.min("order_date").alias("order_date"),
            total("sales_amount").alias("order_sales"),
        )
    )
    sequenced_orders = add_preceding_aggregates(
        orders,
        within=["customer_id"],
        order=["order_date", "order_number"],
        sums={"earlier_orders": F.lit(1), "earlier_sales": "order_sales"},
        maxima={"previous_date": "order_date"},
    )
    return sequenced_orders.selectExpr(
        *orders.columns,
        "earlier_orders + 1 AS order_index",
        "datediff(order_date, previous_date) AS days_since_previous",
        "earlier_sales + order_sales AS lifetime_sales",
    )


def report_fulfilment(spark: SparkSession, location: str) -> DataFrame:
    """Compute mean and exact median days to ship, and the count and share of late lines, per order month."""
    sales = open_layers(spark, location).star.sales(
        "order_date", "shipping_date", "due_date"
    )
    lead_time_counts = sales.groupBy(
        truncate_to_month("order_date").alias("order_month"),
        F.datediff("shipping_date", "order_date").alias("days"),
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr("count(shipping_date > due_date) AS dated"),
        F.expr("count_if(shipping_date > due_date) AS late"),
    )
    return (
        mark_median_rows(lead_time_counts, ["order_month"], "days", "lines")
        .groupBy("order_month")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr(
                "sum(days * lines) / sum(lines) FILTER (WHERE days IS NOT NULL) AS average_days"
            ),
            F.expr("avg(middle) AS median_days"),
            F.expr("sum(dated) AS dated_lines"),
            F.expr("sum(late) AS late_lines"),
            F.expr("try_divide(sum(late), sum(dated)) AS late_share"),
        )
    )


def report_open_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Compute the daily backlog of ordered but unshipped lines: count, sales value and overdue count.

    A line changes the backlog on at most three days: when it is ordered, becomes overdue and ships.
    A running sum of these deltas avoids a range join between lines and the days they are open.
    """
    lines = (
        open_layers(spark, location)
        .sales_lines()
        .filter("shipping_date >= order_date")
        .withColumn(
            "overdue_from", F.expr("greatest(order_date, date_add(due_date, 1))")
        )
        .withColumn(
            "overdue",
            F.expr("int(due_date IS NOT NULL AND overdue_from < shipping_date)"),
        )
    )
    measures = ["open_lines", "open_sales", "overdue_lines"]
    deltas = lines.selectExpr(
        f"""stack(3, order_date, 1, sales_amount, 0,
                     overdue_from, 0, 0L, overdue,
                     shipping_date, -1, -sales_amount, -overdue) AS (day, {", ".join(measures)})"""
    ).filter("open_lines != 0 OR overdue_lines != 0")
    daily_deltas = deltas.groupBy("day").agg(
        *[total(measure).alias(measure) for measure in measures]
    )
    preceding_sums = {f"earlier_{measure}": measure for measure in measures}
    balances = add_preceding_aggregates(
        daily_deltas, [], ["day"], sums=preceding_sums, maxima={"previous_day": "day"}
    )
    # Fill date gaps by expanding each row to include the preceding days with no changes.
    backlog = balances.withColumn(
        "backlog_date",
        F.expr("explode(sequence(coalesce(previous_day + 1, day), day))"),
    )
    balance_exprs = [
        f"earlier_{measure} + if(backlog_date = day, {measure}, 0) AS {measure}"
        for measure in measures
    ]
    return backlog.selectExpr("backlog_date", *balance_exprs)
