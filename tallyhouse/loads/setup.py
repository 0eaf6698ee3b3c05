"""Initialize a warehouse, either empty or from an export of an existing one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.loads.silver import write_silver
from tallyhouse.plans.silver import MODELS
from tallyhouse.schemas import SCHEMAS
from tallyhouse.session import map_concurrently
from tallyhouse.sources.export import Export
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.watermarks import (
    NEVER_LOADED,
    read_bronze_delta,
    read_watermarks,
    set_watermarks,
)


def create_tables(warehouse: Warehouse, now: datetime) -> None:
    """Create any missing tables in all four layers and initialize any missing watermarks."""
    with warehouse.change() as txn:
        for table, schema in SCHEMAS.items():
            txn.ensure(table, schema)
        watermarks = read_watermarks(txn)
        uninitialized_tables = [
            feed.silver_table for feed in FEEDS if feed.silver_table not in watermarks
        ]
        set_watermarks(txn, dict.fromkeys(uninitialized_tables, NEVER_LOADED), now)


def adopt_export(
    warehouse: Warehouse, export: Export, as_of: date, silver: Sequence[Feed] = FEEDS
) -> None:
    """Bootstrap a new warehouse from an export, so that loads resume from the exported state.

    Bronze and control tables are referenced in place rather than copied, so the export must be retained.
    The ``silver`` tables are rebuilt up to their watermarks, with birthdates validated against
    ``as_of``. Rows ingested after the watermarks are left for the next silver load.
    """
    if warehouse.exists():
        raise FileExistsError(f"{warehouse.root} already holds a warehouse")
    with warehouse.change() as txn:
        txn.tables.update(export.tables)
        watermarks = read_watermarks(txn) if silver else {}

        def rebuild_silver_table(feed: Feed) -> None:
            watermark = watermarks[feed.silver_table]
            write_silver(
                txn,
                MODELS[feed](as_of),
                read_bronze_delta(txn, feed, None, watermark),
                watermark,
            )

        map_concurrently(warehouse.spark, rebuild_silver_table, silver)
