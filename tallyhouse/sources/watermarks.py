"""Watermarks: the ingestion time up to which each table has processed bronze."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed
from tallyhouse.functions.common import isin_strings, timestamp
from tallyhouse.schemas import SCHEMAS, WATERMARKS
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.warehouse import Transaction, Snapshot

#: The initial watermark of a table that has never been loaded.
NEVER_LOADED = datetime(1900, 1, 1)


def read_watermarks(snapshot: Snapshot) -> dict[str, datetime]:
    """Return one watermark per table, keyed by table name. Missing tables default to 1900-01-01."""
    rows = (
        snapshot.read(WATERMARKS)
        .select("table_name", "last_loaded_timestamp")
        .collect()
    )
    return defaultdict(lambda: NEVER_LOADED, rows)


def set_watermarks(
    txn: Transaction, watermarks: Mapping[str, datetime], now: datetime
) -> None:
    """Upsert the given watermarks, leaving those of other tables unchanged."""
    if watermarks:
        updates_df = create_local_dataframe(
            txn.spark,
            [(*item, now) for item in watermarks.items()],
            SCHEMAS[WATERMARKS],
        )
        unchanged_df = txn.read(WATERMARKS).filter(
            ~isin_strings("table_name", watermarks)
        )
        txn.overwrite(WATERMARKS, unchanged_df.unionByName(updates_df).coalesce(1))


def read_bronze_delta(
    snapshot: Snapshot, feed: Feed, after: datetime | None, until: datetime
) -> DataFrame:
    """Read the feed's rows ingested between ``after`` (exclusive, if given) and ``until`` (inclusive).

    Folders from earlier loads are pruned without being listed, and the bounds are pushed down to the scan.
    """
    ingested_at = F.col("ingestion_timestamp")
    df = snapshot.read(
        feed.bronze_table, snapshot.paths(feed.bronze_table, loaded_after=after)
    )
    df = df.filter(ingested_at <= timestamp(until))
    return df if after is None else df.filter(ingested_at > timestamp(after))
