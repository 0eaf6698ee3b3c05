"""Retract ingested files from the warehouse, such as a stale batch that was reloaded over later corrections."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.functions.common import all_not_null, timestamp
from tallyhouse.loads.silver import record_rewrite
from tallyhouse.operators.joins import broadcast_if_small, join_null_safe
from tallyhouse.operators.upsert import replace_by_key
from tallyhouse.plans.silver import MODELS, SilverModel
from tallyhouse.schemas import FILE_LOG
from tallyhouse.session import map_concurrently, materialize
from tallyhouse.sources.merge import merge_into
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.sources.watermarks import read_bronze_delta, read_watermarks

logger = logging.getLogger(__name__)


def retract_files(
    warehouse: Warehouse, files_df: DataFrame, run_time: datetime
) -> None:
    """Delete the given files' rows from bronze and rebuild the affected silver records.

    ``files_df`` has a bronze ``table_name`` and a ``file_name``. Each affected record is recomputed from
    its remaining bronze rows as a single delta, or deleted if none remain; other records are unchanged.
    Insert-only columns keep their stored values, unless those came only from retracted rows, in which
    case they are taken from the record's earliest remaining load.

    The files stay in the file log with a row count of zero, so they are not ingested again. All
    changes are committed atomically. Gold is updated on its next load.
    """
    files_df = materialize(files_df.select("table_name", "file_name").distinct())
    file_counts = dict(files_df.groupBy("table_name").count().collect())
    with warehouse.change() as txn:
        watermarks = read_watermarks(txn)

        def retract_feed_files(feed: Feed) -> None:
            table = feed.bronze_table
            file_names_df = files_df.filter(F.col("table_name") == table).selectExpr(
                "file_name AS file_source"
            )
            file_names_df = broadcast_if_small(file_names_df, file_counts[table])
            retracted_df = txn.read(table).join(
                file_names_df, "file_source", "left_semi"
            )
            merge_into(txn, table, file_names_df, file_names_df.columns, _exclude_keys)
            _repair_silver(
                txn,
                MODELS[feed](run_time.date()),
                retracted_df,
                watermarks[feed.silver_table],
            )
            logger.info("%s: retracted %d files", table, file_counts[table])

        map_concurrently(
            warehouse.spark,
            retract_feed_files,
            [feed for feed in FEEDS if feed.bronze_table in file_counts],
        )
        _mark_retracted_in_log(txn, files_df, run_time)


def _exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return join_null_safe(rows, keys, keys.columns, "left_anti")


def _repair_silver(
    txn: Transaction, model: SilverModel, retracted_df: DataFrame, watermark: datetime
) -> None:
    """Recompute the silver records that share a key with a retracted row, using null-safe key comparison."""
    cleaned_retracted_df = materialize(model.clean(retracted_df))
    keys_df = broadcast_if_small(
        cleaned_retracted_df.select(*model.keys).distinct(),
        cleaned_retracted_df.count(),
    )
    bronze_df = read_bronze_delta(txn, model.feed, None, watermark)
    keyed_df = bronze_df.withColumn("raw", F.struct("*")).withColumns(model.rules)
    remaining_df = materialize(
        join_null_safe(keyed_df, keys_df, model.keys, "left_semi").select("raw.*")
    )
    repaired_df = materialize(model.reduce(remaining_df))

    def replace_records(target_df: DataFrame, _: DataFrame) -> DataFrame:
        records_df = (
            _restore_insert_only_columns(model, repaired_df, remaining_df, target_df)
            if model.insert_only
            else repaired_df
        )
        timestamped_df = records_df.withColumn("dwh_create_date", timestamp(watermark))
        return model.relate(
            _exclude_keys(target_df, keys_df).unionByName(timestamped_df)
        )

    table = model.feed.silver_table
    affected_df = cleaned_retracted_df.unionByName(repaired_df)
    merge_into(
        txn,
        table,
        affected_df,
        model.keys,
        replace_records,
        model.cluster_by(),
        model.related_by or model.keys,
    )
    record_rewrite(txn, model.feed)


def _restore_insert_only_columns(
    model: SilverModel,
    repaired_df: DataFrame,
    remaining_df: DataFrame,
    target_df: DataFrame,
) -> DataFrame:
    """Restore the insert-only columns of repaired records whose key columns are all non-null."""
    keys = list(model.keys)
    columns = [*model.keys, *model.insert_only]
    has_complete_key = all_not_null(model.keys)
    source_values_df = model.clean(remaining_df).select(columns).distinct()
    still_valid_df = join_null_safe(
        target_df.filter(has_complete_key), source_values_df, columns, "left_semi"
    )
    # Stored values take precedence because their null ingestion timestamp sorts first.
    candidates_df = model.per_load(remaining_df).unionByName(
        still_valid_df.select(columns), allowMissingColumns=True
    )
    earliest_df = candidates_df.groupBy(keys).agg(
        F.min(F.struct("ingestion_timestamp", *model.insert_only)).alias("first")
    )
    restored_df = repaired_df.join(earliest_df, keys).withColumns(
        {name: F.col(f"first.{name}") for name in model.insert_only}
    )
    return repaired_df.filter(~has_complete_key).unionByName(restored_df.drop("first"))


def _mark_retracted_in_log(
    txn: Transaction, files_df: DataFrame, run_time: datetime
) -> None:
    log_entries_df = txn.read(FILE_LOG).join(files_df, files_df.columns, "left_semi")
    updates_df = log_entries_df.withColumns(
        {
            "rows_loaded": F.expr("0L"),
            "error_message": F.lit(f"Retracted at {run_time}"),
        }
    )
    merge_into(
        txn, FILE_LOG, updates_df, ["log_id"], partial(replace_by_key, keys=["log_id"])
    )
