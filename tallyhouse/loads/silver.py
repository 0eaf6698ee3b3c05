"""Silver loads: an incremental merge of bronze rows since each table's watermark, or a full refresh."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, TEXT, TIMESTAMP, Feed, build_schema
from tallyhouse.functions.common import timestamp
from tallyhouse.operators.key_filter import split_duplicate_candidates
from tallyhouse.operators.tallies import count_rows
from tallyhouse.plans.silver import MODELS, SilverModel
from tallyhouse.schemas import SCHEMAS
from tallyhouse.session import (
    map_concurrently,
    create_local_dataframe,
    run_concurrently,
)
from tallyhouse.sources.merge import cluster_rows, merge_into
from tallyhouse.sources.warehouse import Transaction, Snapshot, Warehouse
from tallyhouse.sources.watermarks import (
    NEVER_LOADED,
    read_bronze_delta,
    read_watermarks,
    set_watermarks,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverLoadResult:
    """The result of a silver load, with warehouse snapshots from before and after it."""

    before: Snapshot
    after: Snapshot
    old_watermarks: Mapping[Feed, datetime]
    run_time: datetime

    def summary(self) -> DataFrame:
        """Return each table's old and new watermarks and its read, inserted, updated and total row counts.

        Counts are computed on demand from the stored tables, so they add no cost to the load itself.
        """
        dfs_to_count = {
            feed.silver_table: {
                "delta_rows": read_bronze_delta(
                    self.after, feed, watermark, self.run_time
                ),
                "earlier_rows": self.before.read(feed.silver_table),
                "silver_rows": (silver_df := self.after.read(feed.silver_table)),
                "written_rows": silver_df.filter(
                    F.col("dwh_create_date") > timestamp(watermark)
                ),
            }
            for feed, watermark in self.old_watermarks.items()
        }
        new_watermarks = read_watermarks(self.after)
        watermarks_df = create_local_dataframe(
            self.after.spark,
            [
                (feed.silver_table, old_watermark, new_watermarks[feed.silver_table])
                for feed, old_watermark in self.old_watermarks.items()
            ],
            build_schema(
                table_name=TEXT, old_watermark=TIMESTAMP, new_watermark=TIMESTAMP
            ),
        )
        return watermarks_df.join(count_rows(dfs_to_count), "table_name").selectExpr(
            "table_name",
            "old_watermark",
            "delta_rows",
            "silver_rows - earlier_rows AS inserted_rows",
            "written_rows - (silver_rows - earlier_rows) AS updated_rows",
            "silver_rows",
            "new_watermark",
        )


def load_silver(
    warehouse: Warehouse,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
    strict_dates: bool = False,
    redo_from: Snapshot | None = None,
) -> SilverLoadResult:
    """Upsert rows ingested after each table's watermark and up to ``run_time``, then advance the watermark.

    All tables and watermarks are committed atomically. Watermarks never move backward, so reruns
    are idempotent. With ``redo_from``, the load starts from that earlier snapshot's silver tables
    and watermarks, and reprocesses everything since then as a single delta.
    """
    with warehouse.change() as txn:
        base_snapshot = redo_from or txn.base
        stored_watermarks = read_watermarks(base_snapshot)
        watermarks = {feed: stored_watermarks[feed.silver_table] for feed in feeds}
        pending_feeds = [feed for feed in feeds if watermarks[feed] < run_time]

        def merge_delta(feed: Feed) -> None:
            table = feed.silver_table
            if txn.paths(table) != base_snapshot.paths(table):
                txn.create(table, SCHEMAS[table], base_snapshot.paths(table))
                record_rewrite(txn, feed)
            delta_df = read_bronze_delta(txn, feed, watermarks[feed], run_time)
            paths_after_watermark, paths_after_run = (
                txn.paths(feed.bronze_table, cutoff)
                for cutoff in (watermarks[feed], run_time)
            )
            if paths_after_watermark != paths_after_run or not delta_df.isEmpty():
                model = MODELS[feed](run_time.date(), strict_dates)
                source_df = _add_create_date(model.reduce(delta_df), run_time)
                merge_into(
                    txn,
                    table,
                    source_df,
                    model.keys,
                    model.merge,
                    model.cluster_by(),
                    model.related_by,
                )
                logger.info(
                    "%s: merged the rows ingested after %s", table, watermarks[feed]
                )

        map_concurrently(warehouse.spark, merge_delta, pending_feeds)
        set_watermarks(
            txn, {feed.silver_table: run_time for feed in pending_feeds}, run_time
        )
    return SilverLoadResult(base_snapshot, txn, watermarks, run_time)


def reload_silver(
    warehouse: Warehouse,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
    strict_dates: bool = False,
) -> None:
    """Fully refresh silver tables from all bronze rows as a single delta, and set new watermarks.

    This is equivalent to an initial load. It removes drift from repeated incremental merges, whose
    results depend on batch boundaries. Readers see the old tables until the new ones are complete.
    """
    with warehouse.change() as txn:
        reset_silver(
            txn, [feed for feed in feeds if feed.silver_table in txn.tables], run_time
        )

        def reload_table(feed: Feed) -> tuple[str, datetime]:
            bronze_df = txn.read(feed.bronze_table)
            model = MODELS[feed](run_time.date(), strict_dates)
            max_future_time_df = bronze_df.filter(
                F.col("ingestion_timestamp") > timestamp(run_time)
            ).agg(F.max("ingestion_timestamp"))
            write_table = partial(write_silver, txn, model, bronze_df, run_time)
            _, (max_future_time,) = run_concurrently(
                warehouse.spark, write_table, max_future_time_df.first
            )
            return feed.silver_table, max_future_time or run_time

        set_watermarks(
            txn, dict(map_concurrently(warehouse.spark, reload_table, feeds)), run_time
        )


def reset_silver(change: Transaction, feeds: Sequence[Feed], now: datetime) -> None:
    """Recreate silver tables empty and reset their watermarks, since older rows would otherwise never be reloaded."""
    for feed in feeds:
        change.create(feed.silver_table, SCHEMAS[feed.silver_table])
    set_watermarks(change, {feed.silver_table: NEVER_LOADED for feed in feeds}, now)


def write_silver(
    change: Transaction, model: SilverModel, bronze: DataFrame, written_at: datetime
) -> None:
    """Overwrite the silver table with the result of processing ``bronze`` as a single delta."""
    silver_df = (
        model.build(bronze)
        if change.warehouse.is_small(bronze)
        else _build_clustered(model, bronze)
    )
    change.overwrite(model.feed.silver_table, _add_create_date(silver_df, written_at))
    record_rewrite(change, model.feed)


def record_rewrite(change: Transaction, feed: Feed) -> None:
    """Record a change to a silver table that cannot be detected from its row timestamps."""
    change.notes[f"rewrite of {feed.silver_table}"] = uuid.uuid4().hex


def get_rewrite_marker(snapshot: Snapshot, feed: Feed) -> str | None:
    """Return the silver table's rewrite marker, which incremental merges leave unchanged."""
    return snapshot.notes.get(f"rewrite of {feed.silver_table}")


def _build_clustered(model: SilverModel, bronze: DataFrame) -> DataFrame:
    """Return the same rows as ``model.build``, clustered so that later merges rewrite few files.

    Deduplicating and then clustering would shuffle and sort every row twice. Rows with a unique key
    skip both steps: they have no duplicates and are already colocated with the rest of their load.
    """
    cluster_by = model.cluster_by()
    sort_cols = (model.related_by or model.keys)[:1]
    if cluster_by is None or model.related_by:
        return cluster_rows(model.build(bronze), cluster_by, sort_cols)
    unique_df, duplicate_candidates_df = split_duplicate_candidates(
        bronze, model.key_digest()
    )
    return model.clean(unique_df).unionByName(
        cluster_rows(model.build(duplicate_candidates_df), cluster_by, sort_cols)
    )


def _add_create_date(df: DataFrame, written_at: datetime) -> DataFrame:
    return df.withColumn("dwh_create_date", timestamp(written_at))
