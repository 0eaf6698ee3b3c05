"""Reconciliation audits across layers, loads and source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    SALES,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tallyhouse.functions.common import (
    all_not_null,
    calendar_months_between,
    truncate_to_month,
    timestamp,
    total,
)
from tallyhouse.layers import open_layers
from tallyhouse.operators.tallies import count_rows, union_all
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.watermarks import read_watermarks


def watermark_status(spark: SparkSession, location: str) -> DataFrame:
    """Return each silver table's watermark and its backlog of pending bronze rows and files."""
    layers = open_layers(spark, location)
    watermarks = read_watermarks(layers.snapshot)
    bronze = union_all(
        layers.bronze(feed).select(
            F.lit(feed.silver_table).alias("table_name"),
            "file_source",
            "ingestion_timestamp",
            (
                timestamp(watermarks[feed.silver_table]) < F.col("ingestion_timestamp")
            ).alias("pending"),
        )
        for feed in FEEDS
    )
    backlog = bronze.groupBy("table_name").agg(
        F.expr("count_if(pending) AS pending_rows"),
        F.expr("count(DISTINCT if(pending, file_source, NULL)) AS pending_files"),
        F.expr("min(if(pending, ingestion_timestamp, NULL)) AS oldest_pending"),
        F.expr("max(ingestion_timestamp) AS newest_ingestion"),
    )
    watermark_rows = [
        (feed.silver_table, watermarks[feed.silver_table]) for feed in FEEDS
    ]
    status = create_local_dataframe(
        spark, watermark_rows, build_schema(table_name=TEXT, watermark=TIMESTAMP)
    )
    return status.join(backlog, "table_name", "left").fillna(
        0, ["pending_rows", "pending_files"]
    )


def audit_layer_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the sales rows in bronze and in silver."""
    layers = open_layers(spark, location)
    counts = count_rows(
        {
            SALES.name: {
                "bronze_count": layers.bronze(SALES),
                "silver_count": layers.silver(SALES),
            }
        }
    )
    return counts.drop("table_name")


def audit_revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile row counts and revenue at each stage from raw sales to the star query.

    The differences come from deduplication, amount repair, join fan-out on products with multiple
    current versions, and orphaned fact rows.
    """
    layers = open_layers(spark, location)
    bronze, star = layers.bronze(SALES), layers.star
    fact = star.sales("sales_amount", star.customer, star.product)
    amounts = union_all(
        [
            bronze.selectExpr("1 AS step", "sls_sales AS amount"),
            layers.model(SALES)
            .deduplicate(bronze)
            .selectExpr("2 AS step", "sls_sales AS amount"),
            layers.silver(SALES).selectExpr("3 AS step", "sls_sales AS amount"),
            fact.withColumn(
                "matched", all_not_null([star.customer, star.product])
            ).selectExpr("4 AS step", "sales_amount AS amount", "matched"),
        ]
    )
    stage_filters = dict(
        bronze="step = 1",
        deduplicated="step = 2",
        silver="step = 3",
        fact="step = 4",
        star="matched",
    )
    revenues = [
        total(F.expr(f"if({condition}, amount, 0)"))
        for condition in stage_filters.values()
    ]
    stage_metrics = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count_if(F.expr(condition)).alias("row_count"),
            revenue.alias("total_sales"),
            (revenue - previous_revenue).alias("sales_change"),
        )
        for (stage, condition), revenue, previous_revenue in zip(
            stage_filters.items(), revenues, [None, *revenues]
        )
    ]
    return amounts.agg(F.array(*stage_metrics).alias("stages")).select(
        F.inline("stages")
    )


def audit_sales_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return every correction that a later load made to a sales line, with its revenue impact.

    Lines are deduplicated within each load first, so the window sees one row per load, however
    often a line was sent.
    """
    layers = open_layers(spark, location)
    model = layers.model(SALES)
    tracked_fields = ["cust_id", "sales", "quantity", "price"]
    versions = model.per_load(layers.bronze(SALES)).select(
        *model.keys,
        F.expr("ingestion_timestamp AS changed_at"),
        F.struct(*[f"sls_{name}" for name in tracked_fields]).alias("new"),
    )
    return (
        versions.withColumn(
            "old",
            F.lag("new").over(Window.partitionBy(*model.keys).orderBy("changed_at")),
        )
        .filter("old != new")
        .selectExpr(
            *model.keys,
            "changed_at",
            *[
                f"{version}.sls_{name} AS {version}_{name}"
                for name in tracked_fields
                for version in ("old", "new")
            ],
            "coalesce(new.sls_sales, 0) - coalesce(old.sls_sales, 0) AS sales_change",
        )
    )


def audit_late_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Summarize sales lines by order month and first-arrival lag in months, to show when a month is complete."""
    layers = open_layers(spark, location)
    model = layers.model(SALES)
    bronze = layers.bronze(SALES).filter(all_not_null(model.keys))
    lines = model.clean(
        model.winners(bronze, arrived_at=F.min("ingestion_timestamp")), "arrived_at"
    )
    arrivals = (
        lines.groupBy(
            truncate_to_month("sls_order_dt").alias("order_month"),
            calendar_months_between("sls_order_dt", "arrived_at").alias("months_late"),
        )
        .agg(F.expr("count(*) AS line_count"), F.expr("sum(sls_sales) AS total_sales"))
        .filter("order_month IS NOT NULL")
    )
    window = Window.partitionBy("order_month")
    cumulative_share = F.sum("line_count").over(window.orderBy("months_late")) / F.sum(
        "line_count"
    ).over(window)
    return arrivals.withColumn("arrived_share", cumulative_share)


def audit_demographic_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct cleaned ERP demographic records. ``variants > 1`` indicates a conflict."""
    layers = open_layers(spark, location)
    cleaned = layers.model(DEMOGRAPHICS).clean(layers.bronze(DEMOGRAPHICS))
    records = cleaned.groupBy(cleaned.columns).agg(F.expr("count(*) AS raw_rows"))
    # Window partitions are bounded: a customer number has at most three records per birthdate, whatever its raw count.
    return records.withColumn(
        "variants",
        F.when(F.isnotnull("cid"), F.count("*").over(Window.partitionBy("cid"))),
    )


def audit_source_match(spark: SparkSession, location: str) -> DataFrame:
    """Return customer numbers that are missing from CRM or ERP, are duplicated in CRM or have conflicting genders."""
    layers = open_layers(spark, location)
    source_records = union_all(
        [
            layers.silver(CUSTOMERS).selectExpr(
                "cst_key AS customer_number", "cst_gndr"
            ),
            layers.silver(DEMOGRAPHICS, keyed=True).selectExpr(
                "cid AS customer_number", "gen"
            ),
            layers.silver(LOCATIONS, keyed=True).selectExpr(
                "cid AS customer_number", "true AS located"
            ),
        ]
    )
    conflicts_expr = """CASE
        WHEN bool_or(gen = 'Female') THEN count_if(cst_gndr = 'Male')
        WHEN bool_or(gen = 'Male') THEN count_if(cst_gndr = 'Female')
        ELSE 0
    END AS gender_conflicts"""
    return (
        source_records.filter("customer_number IS NOT NULL")
        .groupBy("customer_number")
        .agg(
            F.expr("count(cst_gndr) AS crm_customers"),
            F.expr("count(gen) > 0 AS in_demographics"),
            F.expr("count(located) > 0 AS in_locations"),
            F.expr(conflicts_expr),
        )
        .filter(
            "crm_customers != 1 OR NOT in_demographics OR NOT in_locations OR gender_conflicts > 0"
        )
    )
