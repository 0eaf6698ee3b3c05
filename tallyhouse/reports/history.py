"""Historical reports: point-in-time product costs, customer change history and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, PRODUCTS, SALES
from tallyhouse.functions.common import is_blank
from tallyhouse.layers import open_layers
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import Lookup, prepare_for_skew_join
from tallyhouse.operators.validity import join_as_of
from tallyhouse.plans.gold import sales_lines
from tallyhouse.session import materialize

TRACKED_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_material_status",
    "cst_gndr",
)


def gold_sales_at_version(spark: SparkSession, location: str) -> DataFrame:
    """Compute each sales line's profit using the product version that was valid on its order date.

    This gives point-in-time profit, whereas the fact table uses the current cost for all history.
    """
    layers = open_layers(spark, location)
    lines = layers.sales_lines().select(
        "order_number", "product_number", "order_date", "sales_amount", "quantity"
    )
    # Validity intervals are contiguous, so once empty ones are dropped, the as-of join only needs the start date.
    versions = (
        layers.silver(PRODUCTS)
        .filter("prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt")
        .select("prd_key", "prd_id", "prd_start_dt", "prd_cost")
        .toDF("product_number", "product_id", "version_start", "unit_cost")
    )
    lookup = Lookup(
        versions, "product_number", at_most=layers.underlying(PRODUCTS).count()
    )
    return join_as_of(
        lines,
        lookup,
        "order_date",
        "version_start",
        sales_lines(layers.underlying(SALES)),
    ).selectExpr(
        *lines.columns,
        "product_id",
        "version_start",
        "unit_cost",
        "sales_amount - bigint(quantity) * unit_cost AS profit",
    )


def gold_customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Build SCD Type 2 customer history from bronze, since silver overwrites earlier versions.

    Each load that changes a tracked attribute starts a new version. Records are first deduplicated
    to one per customer and load to reduce the input to the window functions.
    """
    layers = open_layers(spark, location)
    deduplicated = layers.model(CUSTOMERS).per_load(layers.bronze(CUSTOMERS))
    window = Window.partitionBy("cst_id").orderBy("ingestion_timestamp")
    record = F.struct(*TRACKED_ATTRIBUTES)
    changes = deduplicated.withColumn(
        "resent", record.eqNullSafe(F.lag(record).over(window))
    ).filter("NOT resent")
    return changes.select(
        "cst_id",
        F.row_number().over(window).cast("bigint").alias("version"),
        *TRACKED_ATTRIBUTES,
        F.expr("ingestion_timestamp AS valid_from"),
        F.lead("ingestion_timestamp").over(window).alias("valid_to"),
    )


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group customer IDs linked directly or transitively by any customer number they have ever shared.

    Each group is identified by its minimum ID. Edges connect an ID only to the minimum ID for each
    of its customer numbers, so the edge count stays linear even if all rows share one number.
    """
    records = (
        open_layers(spark, location).bronze(CUSTOMERS).filter("cst_id IS NOT NULL")
    )
    key_ids = records.filter(~is_blank("cst_key")).select("cst_key", "cst_id")
    id_ranges = key_ids.groupBy("cst_key").agg(
        F.min("cst_id").alias("least_id"), F.max("cst_id").alias("greatest_id")
    )
    edges = key_ids.join(
        prepare_for_skew_join(id_ranges.filter("least_id < greatest_id")), "cst_key"
    )
    components = connected_components(edges, "cst_id", "least_id").toDF(
        "cst_id", "group_id"
    )
    group_sizes = materialize(
        components.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    )
    return (
        records.select("cst_id")
        .distinct()
        .join(components.join(group_sizes, "group_id"), "cst_id", "left")
        .selectExpr(
            "cst_id",
            "coalesce(group_id, cst_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
