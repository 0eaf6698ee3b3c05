"""Tables that join the customer stream with other streams.

A stream-stream join would have to evict state after a watermark delay, and a customer record can be
years late. So each side is persisted in a table, and a batch reprocesses only the affected customers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, Feed
from tallyhouse.functions.common import all_not_null
from tallyhouse.operators.joins import Lookup, broadcast_if_small
from tallyhouse.operators.tallies import union_all
from tallyhouse.operators.upsert import replace_by_key
from tallyhouse.plans.gold import integrate_customers
from tallyhouse.plans.silver import MODELS
from tallyhouse.schemas import DIM_CUSTOMERS, SCHEMAS
from tallyhouse.session import map_concurrently, materialize, utc_now
from tallyhouse.sources.merge import merge_into
from tallyhouse.sources.warehouse import Transaction, Snapshot, Warehouse
from tallyhouse.streaming.sink import create_table, start_once_per_batch
from tallyhouse.streaming.state import upsert_bronze_batch

LIVE_CUSTOMERS = "live.customers"
CUSTOMER_WAITS = "live.customer_waits"

#: The source feeds of an integrated customer record.
FEEDS = (CUSTOMERS, DEMOGRAPHICS, LOCATIONS)

_CUSTOMER_KEY_COLUMNS = ["customer_id"]


def maintain_customers(
    warehouse: Warehouse,
    streams: Mapping[Feed, DataFrame],
    trigger_interval: str | None = None,
    as_of: date | None = None,
) -> StreamingQuery:
    """Maintain one integrated record per customer id in ``live.customers``.

    ``streams`` holds the bronze rows of the customer, demographics and location feeds. Birthdates
    are validated against ``as_of``, which defaults to the processing date of each batch.
    """
    create_table(warehouse, LIVE_CUSTOMERS, SCHEMAS[DIM_CUSTOMERS][1:])
    tagged_df = union_all(
        streams[feed].withColumn("feed", F.lit(feed.name)) for feed in FEEDS
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_row_count = batch_df.count()

        def upsert_feed(feed: Feed) -> tuple[DataFrame, DataFrame]:
            """Upsert the feed's rows and return its updated table and its distinct keys in this batch."""
            model = MODELS[feed](as_of or utc_now().date())
            table = f"{LIVE_CUSTOMERS}_{feed.name}"
            feed_df = batch_df.filter(f"feed = '{feed.name}'").filter(
                all_not_null(model.keys)
            )
            upsert_bronze_batch(txn, table, model, feed_df)
            batch_keys_df = model.clean(feed_df).select(*model.keys).distinct()
            return txn.read(table).select(model.columns), broadcast_if_small(
                batch_keys_df, batch_row_count
            )

        (crm_df, crm_keys_df), *erp_results = map_concurrently(
            warehouse.spark, upsert_feed, FEEDS
        )
        erp_affected_dfs = [
            crm_df.join(erp_keys_df, F.expr("cst_key = cid"), "left_semi")
            for _, erp_keys_df in erp_results
        ]
        affected_df = materialize(
            union_all(
                [crm_df.join(crm_keys_df, "cst_id", "left_semi"), *erp_affected_dfs]
            ).distinct()
        )
        integrated_df = _join_erp_attributes(
            affected_df, [erp_df for erp_df, _ in erp_results]
        )
        merge_into(
            txn,
            LIVE_CUSTOMERS,
            integrated_df,
            _CUSTOMER_KEY_COLUMNS,
            partial(replace_by_key, keys=_CUSTOMER_KEY_COLUMNS),
        )

    return start_once_per_batch(
        warehouse, LIVE_CUSTOMERS, tagged_df, process_batch, trigger_interval
    )


def maintain_customer_waits(
    warehouse: Warehouse,
    sales_df: DataFrame,
    customers_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track sales that arrive before their customer record; :func:`find_early_arriving_sales` reads the result.

    ``live.customer_waits`` has one row per customer and load time, up to the customer record's arrival.
    The arrival time can only move earlier, so later sales are dropped immediately.
    """
    sales_events_df = sales_df.selectExpr(
        "sls_cust_id AS customer_id",
        "ingestion_timestamp",
        "1L AS sales",
        "false AS arrived",
    )
    events_df = sales_events_df.union(
        customers_df.selectExpr("cst_id", "ingestion_timestamp", "0L", "true")
    )
    create_table(warehouse, CUSTOMER_WAITS, events_df.schema)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        merge_into(
            txn,
            CUSTOMER_WAITS,
            _aggregate_per_load(batch_df.filter(all_not_null(_CUSTOMER_KEY_COLUMNS))),
            _CUSTOMER_KEY_COLUMNS,
            _keep_loads_until_arrival,
        )

    return start_once_per_batch(
        warehouse, CUSTOMER_WAITS, events_df, process_batch, trigger_interval
    )


def find_early_arriving_sales(snapshot: Snapshot) -> DataFrame:
    """Return customers whose sales arrived before their record, with the early row count and delay in days."""
    return (
        snapshot.read(CUSTOMER_WAITS)
        .groupBy(_CUSTOMER_KEY_COLUMNS)
        .agg(
            F.expr("sum(sales) FILTER (WHERE NOT arrived) AS early_rows"),
            F.expr("min(ingestion_timestamp) AS first_sale_at"),
            F.expr(
                "min(ingestion_timestamp) FILTER (WHERE arrived) AS customer_arrived_at"
            ),
        )
        .filter("early_rows > 0")
        .withColumn("waited_days", F.datediff("customer_arrived_at", "first_sale_at"))
    )


def _join_erp_attributes(
    customers_df: DataFrame, erp_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Join ERP attributes to a small set of customers without shuffling the full ERP tables."""
    customer_count = customers_df.count()
    join_keys_df = broadcast_if_small(
        customers_df.selectExpr("cst_key AS cid").distinct(), customer_count
    )
    erp_lookups = [
        Lookup(erp_df.join(join_keys_df, "cid", "left_semi"), "cid", customer_count)
        for erp_df in erp_dfs
    ]
    return materialize(integrate_customers(customers_df, erp_lookups))


def _aggregate_per_load(events: DataFrame) -> DataFrame:
    return events.groupBy(*_CUSTOMER_KEY_COLUMNS, "ingestion_timestamp").agg(
        F.sum("sales").alias("sales"), F.bool_or("arrived").alias("arrived")
    )


def _keep_loads_until_arrival(stored: DataFrame, events: DataFrame) -> DataFrame:
    prior_loads_window = (
        Window.partitionBy(_CUSTOMER_KEY_COLUMNS)
        .orderBy("ingestion_timestamp")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    loads_df = _aggregate_per_load(stored.unionByName(events)).withColumn(
        "known", F.bool_or("arrived").over(prior_loads_window)
    )
    return loads_df.filter("known IS NOT TRUE").drop("known")
