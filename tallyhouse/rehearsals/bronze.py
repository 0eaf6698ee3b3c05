"""Dry runs of the bronze load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    BIGINT,
    CUSTOMERS,
    DATE,
    FEEDS,
    INT,
    PRODUCTS,
    SALES,
    TEXT,
    Feed,
    build_schema,
)
from tallyhouse.functions.common import timestamp
from tallyhouse.loads.bronze import load_bronze
from tallyhouse.loads.maintenance import compact_table
from tallyhouse.operators.tallies import count_rows, union_all
from tallyhouse.rehearsals.stage import EARLIER_RUN_TIME, Stage
from tallyhouse.schemas import FILE_LOG, LINEAGE_COLUMNS, REJECTED_FILES
from tallyhouse.session import map_concurrently, create_local_dataframe
from tallyhouse.sources.files import list_file_uris
from tallyhouse.sources.landing import FILE_KEY_COLUMNS, STATUS_SUCCESS
from tallyhouse.sources.warehouse import Snapshot
from tallyhouse.sources.watermarks import read_watermarks
from tallyhouse.streaming.arrivals import load_on_arrival

# Allow backdating so that a dry run loads at its own run time, regardless of the exported watermarks.
_load = partial(load_bronze, allow_backdated=True)
_ROWS_PER_FILE = 1_000_000


def load_bronze_all(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load all six feeds and return the new file log entries, one per loaded file."""
    stage = Stage(spark, export_dir)
    _load(stage.warehouse, stage.deliver(), stage.run_time)
    last_id = stage.export.read(FILE_LOG).agg(F.zeroifnull(F.max("log_id"))).scalar()
    new_entries = stage.warehouse.read(FILE_LOG).filter(F.col("log_id") > last_id)
    return new_entries.select(*FILE_KEY_COLUMNS, "status", "rows_loaded", "log_id")


def load_bronze_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the pending customer files and return the rows appended to bronze, with source text unmodified."""
    return _load_and_get_appended_rows(spark, export_dir, [CUSTOMERS])[CUSTOMERS]


def load_bronze_products(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the pending product files and return the rows appended to bronze."""
    return _load_and_get_appended_rows(spark, export_dir, [PRODUCTS])[PRODUCTS]


def load_bronze_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the pending sales files and return the rows appended to bronze."""
    return _load_and_get_appended_rows(spark, export_dir, [SALES])[SALES]


def load_bronze_erp(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the pending ERP files and return the rows appended to their three bronze tables, with ``table_name``."""
    feeds = [feed for feed in FEEDS if feed.source_system == "ERP"]
    return _union_feeds(_load_and_get_appended_rows(spark, export_dir, feeds))


def load_bronze_strict(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load each feed all-or-nothing, retry without the rejected files, and return the outcome of both attempts."""
    stage = Stage(spark, export_dir)
    initial = _load(stage.warehouse, stage.deliver(), stage.run_time, strict=True)
    valid_files = stage.export.landing_files().join(
        initial.rejected, "file_path", "left_anti"
    )
    retry = _load(
        stage.warehouse,
        stage.deliver(valid_files, to="redelivered"),
        stage.run_time,
        strict=True,
    )
    return create_local_dataframe(
        spark,
        [
            (attempt, *outcome)
            for attempt, result in enumerate([initial, retry], 1)
            for outcome in result.feeds
        ],
        build_schema(
            attempt=INT,
            table_name=TEXT,
            outcome=TEXT,
            invalid_files=BIGINT,
            files_loaded=BIGINT,
            rows_loaded=BIGINT,
        ),
    )


def load_bronze_restart(spark: SparkSession, export_dir: str) -> DataFrame:
    """Simulate failure recovery: fail a load before it logs its files, restart it, then rerun it.

    Returns the row and logged file counts visible to readers for each table after each phase.
    """
    stage = Stage(spark, export_dir)
    landing_dir = stage.deliver()
    with stage.outage(FILE_LOG) as failing_warehouse:
        _load(failing_warehouse, landing_dir, stage.run_time)
    phase_results = [_count_visible_rows("stopped", stage.warehouse.snapshot())]
    for phase in ("restarted", "rerun"):
        _load(stage.warehouse, landing_dir, stage.run_time)
        phase_results.append(_count_visible_rows(phase, stage.warehouse.snapshot()))
    return union_all(phase_results)


def ingest_rejection_log(
    spark: SparkSession, export_dir: str, first_run: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Batch load the earlier files, then stream all files, and return the rejections logged by both runs."""
    stage = Stage(spark, export_dir)
    runs = stage.two_runs(first_run)
    _load(stage.warehouse, *next(runs))
    landing_dir, run_time = next(runs)
    load_on_arrival(
        stage.warehouse, landing_dir, run_time=run_time
    ).bronze.awaitTermination()
    return stage.warehouse.read(REJECTED_FILES)


def compact_bronze(spark: SparkSession, export_dir: str) -> DataFrame:
    """Split bronze into files by ingestion date, compact it, and return its rows with an ``is_pending`` flag.

    ``stored_files`` is the number of files in the row's table after compaction.
    """
    warehouse = Stage(spark, export_dir).warehouse
    tables = [feed.bronze_table for feed in FEEDS]
    with warehouse.change() as txn:
        map_concurrently(
            spark,
            lambda table: txn.overwrite(
                table, _partition_by_ingestion_date(txn.read(table))
            ),
            tables,
        )
    map_concurrently(spark, partial(compact_table, warehouse), tables)

    compacted = warehouse.snapshot()
    watermarks = read_watermarks(compacted)

    def read_compacted(feed: Feed) -> DataFrame:
        df = compacted.read(feed.bronze_table)
        is_pending = F.col("ingestion_timestamp") > timestamp(
            watermarks[feed.silver_table]
        )
        return df.withColumns(
            {
                "is_pending": is_pending,
                "stored_files": F.expr(f"{len(list_file_uris(df))}L"),
            }
        )

    return _union_feeds(
        {feed: read_compacted(feed) for feed in FEEDS}, "is_pending", "stored_files"
    )


def _partition_by_ingestion_date(bronze: DataFrame) -> DataFrame:
    """Repartition by ingestion date, splitting large dates further. Collects one count per date to the driver."""
    with_date = bronze.withColumn("night", F.to_date("ingestion_timestamp"))
    ranges, offset = [], 0
    for ingestion_date, row_count in with_date.groupBy("night").count().collect():
        ranges.append((ingestion_date, offset, -(-row_count // _ROWS_PER_FILE)))
        offset += ranges[-1][2]
    ranges_df = F.broadcast(
        create_local_dataframe(
            bronze.sparkSession, ranges, build_schema(night=DATE, first=INT, files=INT)
        )
    )
    partition_id = F.col("first") + F.pmod(F.hash(*bronze.columns), F.col("files"))
    return with_date.join(ranges_df, "night").repartitionById(
        max(offset, 1), partition_id
    )


def _union_feeds(feed_dfs: Mapping[Feed, DataFrame], *extra_columns: str) -> DataFrame:
    """Union the bronze rows of several feeds, tagged with ``table_name``. Columns missing from a feed are null."""
    combined = union_all(
        feed_dfs[feed].withColumn("table_name", F.lit(feed.bronze_table))
        for feed in feed_dfs
    )
    columns = dict.fromkeys(name for feed in feed_dfs for name in feed.columns)
    return combined.select("table_name", *columns, *LINEAGE_COLUMNS, *extra_columns)


def _load_and_get_appended_rows(
    spark: SparkSession, export_dir: str, feeds: Sequence[Feed]
) -> dict[Feed, DataFrame]:
    stage = Stage(spark, export_dir)
    _load(stage.warehouse, stage.deliver(), stage.run_time, feeds)
    after = stage.warehouse.snapshot()
    return {
        feed: after.appended_since(stage.export, feed.bronze_table) for feed in feeds
    }


def _count_visible_rows(phase: str, snapshot: Snapshot) -> DataFrame:
    loaded_files = snapshot.read(FILE_LOG).filter(f"status = '{STATUS_SUCCESS}'")
    tables = [feed.bronze_table for feed in FEEDS]
    dfs_by_table = {
        table: {
            "bronze_rows": snapshot.read(table),
            "logged_files": loaded_files.filter(f"table_name = '{table}'"),
        }
        for table in tables
    }
    return count_rows(dfs_by_table).selectExpr(f"'{phase}' AS phase", "*")
