"""Customer reports: purchase profiles, demographic segments, RFM scores and cohorts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cleaning import UNKNOWN
from tallyhouse.functions.common import (
    calendar_months_between,
    truncate_to_month,
    total,
)
from tallyhouse.layers import open_layers
from tallyhouse.operators.ordering import add_preceding_aggregates
from tallyhouse.reports.measures import MEASURES, PURCHASE_COLUMNS, subtotals, totals
from tallyhouse.session import materialize

#: Age band labels and their exclusive upper bounds, in completed years.
AGE_BANDS = {"under 30": 30, "30-44": 45, "45-59": 60}
OLDEST_BAND = "60+"

RFM_LEVELS = 5


def report_customer_sales(spark: SparkSession, location: str) -> DataFrame:
    """Publish each customer's sales, order and product counts, and first and last order dates to gold.

    Customers with no purchases are included.
    """
    layers = open_layers(spark, location)
    profiles = (
        layers.star.per_customer(
            ["customer_key", "customer_id", "country"],
            ["product_key", "order_number", "order_date", *MEASURES],
            *totals(),
            F.count_distinct("order_number").alias("order_count"),
            F.count_distinct("product_key").alias("product_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .fillna(0, ["order_count", "product_count"])
        .withColumn("average_order_value", F.try_divide("total_sales", "order_count"))
    )
    return layers.publish("gold.report_customer_sales", profiles)


def report_customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate customer counts, buyer counts and sales by country, gender, marital status and age band."""
    layers = open_layers(spark, location)
    segment_columns = ["country", "gender", "marital_status"]
    return (
        layers.star.per_customer(
            [*segment_columns, "birthdate"], MEASURES, *subtotals()
        )
        .groupBy(
            *segment_columns,
            age_band(F.col("birthdate"), layers.as_of).alias("age_band"),
        )
        .agg(
            F.expr("count(*) AS customer_count"),
            F.expr("count(line_count) AS buyer_count"),
            *totals(),
        )
    )


def age_band(birthdate: Column, as_of: date) -> Column:
    band = F.when(birthdate.isNull(), UNKNOWN)
    for label, age_limit in AGE_BANDS.items():
        band = band.when(birthdate > F.add_months(F.lit(as_of), -12 * age_limit), label)
    return band.otherwise(OLDEST_BAND)


def report_customer_rfm(spark: SparkSession, location: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value. Ties get the same score.

    The score is a quintile based on the fraction of buyers with a strictly worse value. Scores are
    monotonic, so the ranking is only used to find the minimum value for each score. These
    thresholds (at most fifteen) are collected and applied without a join.
    """
    buyers = compute_rfm_measures(
        open_layers(spark, location).sales_lines(*PURCHASE_COLUMNS)
    )
    metrics = {
        "r_score": F.expr("-bigint(recency_days)"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    counts = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    quintile = F.expr(f"1 + {RFM_LEVELS} * worse DIV {buyers.count() or 1} AS level")
    ranked = add_preceding_aggregates(
        counts, ["score"], ["merit"], sums={"worse": "count"}
    )
    thresholds = sorted(
        ranked.groupBy("score", quintile).agg(F.min("merit")).collect(), reverse=True
    )

    def build_score_column(name: str) -> Column:
        cases = [
            F.when(metrics[name] >= min_value, level)
            for metric, level, min_value in thresholds
            if metric == name
        ]
        return F.coalesce(*cases, F.lit(1))

    return buyers.withColumns({name: build_score_column(name) for name in metrics})


def compute_rfm_measures(purchases: DataFrame) -> DataFrame:
    """Compute recency, frequency (distinct orders) and monetary value (total sales) per customer.

    Recency is the number of days from the customer's last order to the latest order in ``purchases``.
    """
    buyers = materialize(
        purchases.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_number").alias("frequency"),
            total("sales_amount").alias("monetary"),
        )
    )
    as_of = F.lit(buyers.agg(F.max("last_order")).first()[0])
    return buyers.select(
        "customer_id",
        F.datediff(as_of, "last_order").alias("recency_days"),
        "frequency",
        "monetary",
    )


def report_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by month of first purchase."""
    # Pre-aggregate to one row per customer and month to reduce the input to the windows below.
    monthly = (
        open_layers(spark, location)
        .sales_lines(*PURCHASE_COLUMNS)
        .groupBy("customer_id", truncate_to_month("order_date").alias("order_month"))
        .agg(F.sum("sales_amount").alias("sales_amount"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
    )
    return (
        monthly.groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "order_month").alias(
                "months_since"
            ),
        )
        .agg(
            F.expr("count(*) AS active_customers"),
            F.expr("sum(sales_amount) AS total_sales"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.expr("active_customers / cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "total_sales",
        )
    )


def report_customer_movements(
    spark: SparkSession, location: str, active_months: int = 6
) -> DataFrame:
    """Count new, returned (reactivated), lapsed (churned) and active customers per month.

    A purchase keeps a customer active for ``active_months`` calendar months, including the month of
    purchase, so active = previous month's active + new + returned - lapsed.
    Months with no active or newly lapsed customers are omitted.
    """
    window = Window.partitionBy("customer_id").orderBy("order_month")
    gap_months = calendar_months_between(
        F.lag("order_month").over(window), "order_month"
    )
    # Each row covers the months before the next purchase, extending at most through the month the customer lapses.
    span = F.least(
        calendar_months_between("order_month", F.lead("order_month").over(window)),
        F.lit(active_months + 1),
    )
    activity_periods = materialize(
        open_layers(spark, location)
        .sales_lines(*PURCHASE_COLUMNS)
        .select("customer_id", truncate_to_month("order_date").alias("order_month"))
        .distinct()
        .withColumns(
            {
                "is_new": gap_months.isNull(),
                "is_back": gap_months > active_months,
                "span": span,
            }
        )
        .groupBy("order_month", "is_new", "is_back", "span")
        .count()
    )
    status_conditions = {
        "new_customers": "months_on = 0 AND is_new",
        "returned_customers": "months_on = 0 AND is_back",
        "lapsed_customers": f"months_on = {active_months:d}",
        "active_customers": f"months_on < {active_months:d}",
    }
    return (
        activity_periods.withColumn(
            "months_on", F.expr("explode(sequence(0, span - 1))")
        )
        .groupBy(F.add_months("order_month", "months_on").alias("month"))
        .agg(
            *[
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in status_conditions.items()
            ]
        )
        .filter(F.col("month") <= activity_periods.agg(F.max("order_month")).scalar())
    )
