"""Dry runs that query a warehouse through the catalog between loads, as an analyst's session would.

They replace ``bronze.*``, ``silver.*``, ``control.*`` and ``gold.*`` in the session catalog.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS
from tallyhouse.functions.common import timestamp
from tallyhouse.loads.bronze import load_bronze
from tallyhouse.loads.gold import create_gold_views
from tallyhouse.loads.silver import load_silver
from tallyhouse.operators.tallies import count_rows, union_all
from tallyhouse.rehearsals.stage import EARLIER_RUN_TIME, Stage
from tallyhouse.schemas import FILE_LOG, WATERMARKS
from tallyhouse.session import prefer_hash_joins, materialize
from tallyhouse.sources.catalog import CATALOG_LOCK
from tallyhouse.sources.landing import STATUS_SUCCESS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.watermarks import NEVER_LOADED

_STAR_QUERY = """
    SELECT country, category, subcategory,
           count(*) AS line_count, sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity
    FROM gold.fact_sales JOIN gold.dim_customers USING (customer_key) JOIN gold.dim_products USING (product_key)
    GROUP BY ALL"""


def run_live_layers(
    spark: SparkSession, export_dir: str, first_run: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Query each feed's row counts, logged files and watermark via the catalog before and after each of two loads."""
    return _read_between_loads(
        spark, export_dir, first_run, _read_layer_metrics, live_gold=False
    )


def gold_live_views(
    spark: SparkSession, export_dir: str, first_run: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Define gold as views, load bronze and silver twice, and run the star query before and after each load."""
    return _read_between_loads(
        spark,
        export_dir,
        first_run,
        lambda session: session.sql(_STAR_QUERY),
        live_gold=True,
    )


def _read_between_loads(
    spark: SparkSession,
    export_dir: str,
    first_run: datetime,
    query_fn: Callable[[SparkSession], DataFrame],
    live_gold: bool,
) -> DataFrame:
    """Return the results of ``query_fn`` before loading (``start``) and after each load (``first``, ``second``)."""
    stage = Stage(spark, export_dir, silver=FEEDS)
    warehouse = Warehouse(spark, stage.warehouse.root)

    def run_query() -> DataFrame:
        with prefer_hash_joins(spark):
            return materialize(query_fn(spark))

    with CATALOG_LOCK:
        create_gold_views(warehouse, live_gold)
        phase_results = {"start": run_query()}
        for phase, (landing_dir, run_time) in zip(
            ("first", "second"), stage.two_runs(first_run), strict=True
        ):
            load_bronze(warehouse, landing_dir, run_time, allow_backdated=True)
            load_silver(warehouse, run_time)
            phase_results[phase] = run_query()
    return union_all(
        df.selectExpr(f"'{phase}' AS phase", "*") for phase, df in phase_results.items()
    )


def _read_layer_metrics(spark: SparkSession) -> DataFrame:
    loaded_files = spark.table(FILE_LOG).filter(F.col("status") == STATUS_SUCCESS)
    dfs_by_table = {
        feed.silver_table: {
            "bronze_count": spark.table(feed.bronze_table),
            "silver_count": spark.table(feed.silver_table),
            "logged_files": loaded_files.filter(
                F.col("table_name") == feed.bronze_table
            ),
        }
        for feed in FEEDS
    }
    metrics = count_rows(dfs_by_table).join(
        spark.table(WATERMARKS), "table_name", "left"
    )
    return metrics.select(
        F.substring_index("table_name", ".", -1).alias("feed"),
        "bronze_count",
        "silver_count",
        "logged_files",
        F.coalesce("last_loaded_timestamp", timestamp(NEVER_LOADED)).alias("watermark"),
    )
