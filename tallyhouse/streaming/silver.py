"""Maintain any feed's silver table incrementally from a stream of its bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import Feed
from tallyhouse.plans.silver import SilverModel
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.sink import create_table, start_once_per_batch
from tallyhouse.streaming.state import upsert_bronze_batch, state_schema


def live_table(feed: Feed) -> str:
    return f"live.{feed.name}"


def maintain_silver(
    warehouse: Warehouse,
    model: SilverModel,
    bronze_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live.<feed>`` so that it matches a silver table merged after every load."""
    table = live_table(model.feed)
    create_table(warehouse, table, state_schema(model, bronze_df))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upsert_bronze_batch(txn, table, model, batch_df)

    return start_once_per_batch(
        warehouse, table, bronze_df, process_batch, trigger_interval
    )
