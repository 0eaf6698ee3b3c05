"""Dry runs of initial loads, merges, rebuilds and repairs of the silver layer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from tallyhouse.functions.common import timestamp
from tallyhouse.layers import Layers, WarehouseLayers
from tallyhouse.loads.retract import retract_files
from tallyhouse.loads.silver import load_silver, reload_silver
from tallyhouse.operators.tallies import compare_rows, union_all
from tallyhouse.quality.files import audit_duplicate_drops
from tallyhouse.rehearsals.stage import Stage
from tallyhouse.schemas import WATERMARKS
from tallyhouse.sources.warehouse import Snapshot
from tallyhouse.sources.watermarks import read_watermarks


def load_silver_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run the initial customer load: keep the latest record per id, trim names and map codes to labels."""
    return _run_initial_load(spark, export_dir, CUSTOMERS)


def load_silver_products(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run the initial product load: split the product key and derive each version's end date from the next."""
    return _run_initial_load(spark, export_dir, PRODUCTS)


def load_silver_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run the initial sales load: deduplicate by order and product, parse dates and repair amounts."""
    return _run_initial_load(spark, export_dir, SALES)


def load_silver_demographics(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run the initial load of ERP birthdates and genders, normalizing customer numbers to the CRM format."""
    return _run_initial_load(spark, export_dir, DEMOGRAPHICS)


def load_silver_locations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run the initial load of ERP countries, normalizing customer numbers to the CRM format."""
    return _run_initial_load(spark, export_dir, LOCATIONS)


def load_silver_categories(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run the initial load of the category lookup: keep the latest row per id, with values unmodified."""
    return _run_initial_load(spark, export_dir, CATEGORIES)


def merge_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return silver customers after the next merge. Existing customers keep their stored creation date."""
    return _run_next_merge(spark, export_dir, CUSTOMERS)


def merge_products(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return silver products after the next merge. New and late-arriving versions end-date their predecessors."""
    return _run_next_merge(spark, export_dir, PRODUCTS)


def merge_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return silver sales after the next merge. Corrected lines keep their stored dates."""
    return _run_next_merge(spark, export_dir, SALES)


def merge_demographics(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return silver demographics after the next merge."""
    return _run_next_merge(spark, export_dir, DEMOGRAPHICS)


def merge_locations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return silver locations after the next merge."""
    return _run_next_merge(spark, export_dir, LOCATIONS)


def merge_categories(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the silver category lookup after the next merge."""
    return _run_next_merge(spark, export_dir, CATEGORIES)


def load_silver_all(spark: SparkSession, export_dir: str) -> DataFrame:
    """Merge all six tables and return each table's watermarks and counts of rows read, inserted and updated."""
    stage = Stage(spark, export_dir, silver=FEEDS)
    return load_silver(stage.warehouse, stage.run_time).summary()


def load_silver_restart(spark: SparkSession, export_dir: str) -> DataFrame:
    """Simulate failure recovery: fail a load after only its CRM tables are written, restart it, then load a day later.

    Returns the row count, last write time and watermark visible to readers for each table after each phase.
    """
    stage = Stage(spark, export_dir, silver=FEEDS)
    with stage.outage(
        *[feed.silver_table for feed in FEEDS if feed.source_system == "ERP"],
        WATERMARKS,
    ) as failing_warehouse:
        load_silver(failing_warehouse, stage.run_time)
    phase_results = [_read_visible_state("failed", stage.warehouse.snapshot())]
    for phase, run_time in (
        ("restarted", stage.run_time),
        ("next", stage.run_time + timedelta(days=1)),
    ):
        load_silver(stage.warehouse, run_time)
        phase_results.append(_read_visible_state(phase, stage.warehouse.snapshot()))
    return union_all(phase_results)


def rebuild_silver(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the merged silver tables from the full bronze history, and count the drifted rows per table."""
    stage = Stage(spark, export_dir, silver=FEEDS)
    load_silver(stage.warehouse, stage.run_time)
    merged = WarehouseLayers(stage.warehouse)
    reload_silver(stage.warehouse, stage.run_time)
    return _compare_silver_tables(merged, WarehouseLayers(stage.warehouse))


def retract_duplicate_drops(spark: SparkSession, export_dir: str) -> DataFrame:
    """Retract duplicate files that were loaded under a different name, and count the affected silver rows.

    A late duplicate of an old file overwrites any intervening corrections and duplicates its null-key rows.
    """
    stage = Stage(spark, export_dir, silver=FEEDS)
    load_silver(stage.warehouse, stage.run_time)
    with_duplicates = WarehouseLayers(stage.warehouse)
    duplicate_files = audit_duplicate_drops(spark, export_dir).withColumnRenamed(
        "file_source", "file_name"
    )
    retract_files(stage.warehouse, duplicate_files, stage.run_time)
    return _compare_silver_tables(with_duplicates, WarehouseLayers(stage.warehouse))


def _compare_silver_tables(before: Layers, after: Layers) -> DataFrame:
    return union_all(
        compare_rows(before.silver(feed), after.silver(feed)).selectExpr(
            f"'{feed.silver_table}' AS table_name", "*"
        )
        for feed in FEEDS
    )


def _run_initial_load(spark: SparkSession, export_dir: str, feed: Feed) -> DataFrame:
    stage = Stage(spark, export_dir)
    reload_silver(stage.warehouse, stage.run_time, [feed])
    return WarehouseLayers(stage.warehouse).silver(feed)


def _run_next_merge(spark: SparkSession, export_dir: str, feed: Feed) -> DataFrame:
    stage = Stage(spark, export_dir, silver=[feed])
    load_silver(stage.warehouse, stage.run_time, [feed])
    return stage.warehouse.read(feed.silver_table)


def _read_visible_state(phase: str, snapshot: Snapshot) -> DataFrame:
    watermarks = read_watermarks(snapshot)
    return union_all(
        snapshot.read(table).select(
            F.expr(f"'{phase}' AS phase"),
            F.expr(f"'{table}' AS table_name"),
            F.expr("count(*) AS silver_rows"),
            F.expr("max(dwh_create_date) AS last_written"),
            timestamp(watermarks[table]).alias("watermark"),
        )
        for table in (feed.silver_table for feed in FEEDS)
    )
