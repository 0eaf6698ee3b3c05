"""Start streaming jobs by table name, reading bronze rows from an inbox directory.

An inbox has one folder per feed, such as ``crm_sales_details``, where a replication process
writes Parquet files with the feed's bronze columns. The jobs themselves accept any streaming source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import CUSTOMERS, FEEDS, SALES, Feed
from tallyhouse.plans.silver import MODELS
from tallyhouse.schemas import bronze_schema
from tallyhouse.session import utc_now
from tallyhouse.sources.files import literal_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import customers, sales
from tallyhouse.streaming.silver import live_table, maintain_silver
from tallyhouse.streaming.sink import ANY_FILE_AGE

LIVE_TABLES = (
    *map(live_table, FEEDS),
    customers.LIVE_CUSTOMERS,
    customers.CUSTOMER_WAITS,
    sales.DAILY_SALES,
    sales.LOAD_MONITOR,
)


def read_inbox(spark: SparkSession, inbox_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's bronze rows as a streaming DataFrame."""
    reader = spark.readStream.schema(bronze_schema(feed)).options(**ANY_FILE_AGE)
    return reader.parquet(
        literal_path(f"{inbox_dir}/{feed.name}"), recursiveFileLookup=True
    )


def start_live_table_stream(
    warehouse: Warehouse,
    table: str,
    inbox_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the streaming query that maintains one of the ``LIVE_TABLES``."""

    def read_feed(feed: Feed) -> DataFrame:
        return read_inbox(warehouse.spark, inbox_dir, feed)

    match table:
        case customers.LIVE_CUSTOMERS:
            return customers.maintain_customers(
                warehouse,
                {feed: read_feed(feed) for feed in customers.FEEDS},
                trigger_interval,
            )
        case customers.CUSTOMER_WAITS:
            return customers.maintain_customer_waits(
                warehouse, read_feed(SALES), read_feed(CUSTOMERS), trigger_interval
            )
        case sales.DAILY_SALES:
            return sales.maintain_daily_sales(
                warehouse, read_feed(SALES), trigger_interval
            )
        case sales.LOAD_MONITOR:
            return sales.maintain_load_monitor(
                warehouse, read_feed(SALES), trigger_interval
            )
    feed = {live_table(feed): feed for feed in FEEDS}[table]
    return maintain_silver(
        warehouse, MODELS[feed](utc_now().date()), read_feed(feed), trigger_interval
    )
