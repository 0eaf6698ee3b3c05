"""Warehouse maintenance: compaction and obsolete file detection. Loads add files but never delete them."""

from __future__ import annotations

import logging
import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import TEXT, build_schema
from tallyhouse.plans.silver import MODELS
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.files import estimate_size_bytes, literal_path, path_of
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def compact_table(
    warehouse: Warehouse,
    table: str,
    small_file_bytes: int = 16 * 2**20,
    file_bytes: int = 128 * 2**20,
) -> int:
    """Compact a table's small files into files of about ``file_bytes``, and return the number replaced.

    Row contents and larger files are unchanged. Bronze rows stay clustered by load and silver rows
    by their model's clustering key, which preserves data skipping for incremental reads and merges.
    """
    with warehouse.change() as txn:
        if not txn.paths(table):
            return 0
        table_df = txn.read(table)
        is_small = F.col("_metadata.file_size") < small_file_bytes
        load_time_expr = (
            "ingestion_timestamp"
            if "ingestion_timestamp" in table_df.columns
            else "NULL"
        )
        grouped_by_file = table_df.filter(is_small).groupBy(
            "_metadata.file_path", "_metadata.file_size"
        )
        summary_df = grouped_by_file.agg(
            F.expr(f"max({load_time_expr}) AS last")
        ).selectExpr("count(*)", "sum(file_size)", "max(last)")
        file_count, total_bytes, last_load_time = summary_df.first()
        if file_count < 2:
            return 0
        txn.retain(
            table,
            (
                _list_scanned_files(table_df.filter(~is_small))
                if total_bytes < estimate_size_bytes(table_df)
                else []
            ),
        )
        sort_cols = _storage_order(table, table_df)
        num_partitions = math.ceil(total_bytes / file_bytes)
        compacted_df = (
            table_df.filter(is_small)
            .repartitionByRange(num_partitions, *sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        txn.append(table, compacted_df, last_load_time)
    logger.info("%s: compacted %d small files", table, file_count)
    return file_count


def obsolete_files(
    warehouse: Warehouse,
    keep_commits: int = 100,
    min_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return the ``path`` and ``length`` of data files not referenced by the last ``keep_commits`` commits.

    These files were replaced, or written by a failed load. Files newer than ``min_age`` are excluded
    because a running load may be about to commit them. Deletion is left to the operator.
    """
    latest_version = warehouse.snapshot().version
    retained_snapshots = map(
        warehouse.snapshot,
        range(latest_version, max(latest_version - max(keep_commits, 1), 0), -1),
    )
    referenced_paths = {
        (path,)
        for snapshot in retained_snapshots
        for table in snapshot.tables
        for path in snapshot.paths(table)
    }
    referenced_df = create_local_dataframe(
        warehouse.spark, referenced_paths, build_schema(used=TEXT)
    )
    files_df = warehouse.spark.read.load(
        literal_path(warehouse.root),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
    )
    return (
        files_df.filter(
            F.col("modificationTime") <= F.current_timestamp() - F.lit(min_age)
        )
        .join(referenced_df, F.expr("path = used"), "left_anti")
        .join(
            referenced_df,
            F.regexp_replace("path", "/[^/]*$", "") == F.col("used"),
            "left_anti",
        )
        .select("path", "length")
    )


def _list_scanned_files(df: DataFrame) -> list[str]:
    return sorted(
        path_of(uri) for (uri,) in df.select("_metadata.file_path").distinct().collect()
    )


def _storage_order(table: str, df: DataFrame) -> list[Column | str]:
    """Return the table's clustering columns, followed by a row hash so skewed keys can be split across partitions."""
    row_hash = F.xxhash64(*df.columns)
    if "ingestion_timestamp" in df.columns:
        return ["ingestion_timestamp", df.columns[0], row_hash]
    cluster_cols = [
        model().cluster_by()
        for feed, model in MODELS.items()
        if table.endswith(f".{feed.name}")
    ]
    return [*(col for col in cluster_cols if col is not None), df.columns[0], row_hash]
