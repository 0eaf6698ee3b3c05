"""Dry runs of the gold load and of the end-to-end pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, FEEDS, PRODUCTS, SALES
from tallyhouse.functions.common import timestamp
from tallyhouse.layers import ExportLayers, WarehouseLayers
from tallyhouse.loads.gold import load_gold, write_star
from tallyhouse.loads.key_map import find_key_changes, load_customer_keys
from tallyhouse.loads.run import load_warehouse
from tallyhouse.loads.silver import load_silver
from tallyhouse.loads.stable_fact import load_stable_fact
from tallyhouse.operators.tallies import union_all
from tallyhouse.plans.star import LiveStar
from tallyhouse.quality.lineage import compute_restatements
from tallyhouse.rehearsals.stage import Stage
from tallyhouse.schemas import (
    ACCEPTED_SALES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    QUARANTINED_SALES,
    SCHEMAS,
)
from tallyhouse.sources.catalog import publish_layer
from tallyhouse.sources.export import Export
from tallyhouse.sources.warehouse import Snapshot
from tallyhouse.sources.watermarks import read_watermarks


def gold_dim_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build and publish the customer dimension from the full bronze history."""
    layers = ExportLayers(Export(spark, export_dir))
    return layers.publish(
        DIM_CUSTOMERS, layers.star.customers(*SCHEMAS[DIM_CUSTOMERS].fieldNames())
    )


def gold_dim_products(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build and publish the product dimension from the full bronze history."""
    layers = ExportLayers(Export(spark, export_dir))
    return layers.publish(
        DIM_PRODUCTS, layers.star.products(*SCHEMAS[DIM_PRODUCTS].fieldNames())
    )


def gold_fact_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build and publish the star schema from the full bronze history, and return its fact table."""
    return _build_and_publish_star(spark, export_dir, quarantine=False).read(FACT_SALES)


def gold_quarantine_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Publish the star schema with fact rows split into accepted and quarantined, and return both with their flags."""
    gold = _build_and_publish_star(spark, export_dir, quarantine=True)
    tables = (QUARANTINED_SALES, ACCEPTED_SALES)
    dfs = [
        gold.read(table).withColumn("is_quarantined", F.lit(table == QUARANTINED_SALES))
        for table in tables
    ]
    return union_all(dfs).fillna(False)


def merge_fact_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Apply the next merge to the fact table with stable surrogate keys, and return it with each row's ``change``."""
    feeds = [CUSTOMERS, PRODUCTS, SALES]
    stage = Stage(spark, export_dir, silver=feeds)
    load_stable_fact(stage.warehouse)
    load_silver(stage.warehouse, stage.run_time, feeds)
    return load_stable_fact(stage.warehouse)


def audit_restatements(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report how the next merge restates monthly sales by country and category.

    The difference is broken down into master data changes, corrections and new lines.
    """
    stage = Stage(spark, export_dir, silver=FEEDS)
    before = WarehouseLayers(stage.warehouse)
    load_silver(stage.warehouse, stage.run_time)
    return compute_restatements(before, WarehouseLayers(stage.warehouse))


def gold_refresh(spark: SparkSession, export_dir: str) -> DataFrame:
    """Publish gold, merge the pending rows into silver, then refresh gold.

    Returns the new fact table with the customer id and product number joined from the new
    dimensions, which shows that surrogate keys were reassigned consistently across all three tables.
    """
    stage = Stage(spark, export_dir, silver=FEEDS)
    load_gold(stage.warehouse)
    load_silver(stage.warehouse, stage.run_time)
    load_gold(stage.warehouse)
    star = WarehouseLayers(stage.warehouse).star
    return star.sales(
        *SCHEMAS[FACT_SALES].fieldNames(), "customer_id", "product_number"
    )


def gold_stable_customer_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the stable customer surrogate keys after the next run; ``is_new`` flags the keys that it assigns."""
    stage = Stage(spark, export_dir)
    watermark = read_watermarks(stage.export)[CUSTOMERS.silver_table]
    load_customer_keys(stage.warehouse, watermark)
    keys = load_customer_keys(stage.warehouse, stage.run_time)
    return keys.select(
        "customer_id",
        "customer_key",
        (F.col("dwh_create_date") > timestamp(watermark)).alias("is_new"),
    )


def gold_key_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the surrogate keys that merging the pending rows would change, for remapping downstream extracts."""
    feeds = [CUSTOMERS, PRODUCTS]
    stage = Stage(spark, export_dir, silver=feeds)
    before = WarehouseLayers(stage.warehouse)
    load_silver(stage.warehouse, stage.run_time, feeds)
    return find_key_changes(
        LiveStar(before), LiveStar(WarehouseLayers(stage.warehouse))
    )


def run_warehouse(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the pending files through bronze, silver and gold, and return the published fact table."""
    stage = Stage(spark, export_dir, silver=FEEDS)
    load_warehouse(
        stage.warehouse, stage.deliver(), stage.run_time, allow_backdated=True
    )
    return stage.warehouse.read(FACT_SALES)


def _build_and_publish_star(
    spark: SparkSession, export_dir: str, quarantine: bool
) -> Snapshot:
    layers = ExportLayers(Export(spark, export_dir))
    with layers.output.change() as txn:
        write_star(txn, layers, quarantine)
    publish_layer(layers.output, "gold")
    return layers.output.snapshot()
