"""Copy-on-write merges whose cost scales with the size of the change rather than the table."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null
from tallyhouse.operators.joins import Lookup, fits_broadcast, look_up
from tallyhouse.operators.key_filter import flag_bloom_matches
from tallyhouse.operators.key_ranges import build_range_filter
from tallyhouse.session import materialize
from tallyhouse.sources.files import (
    estimate_size_bytes,
    list_file_uris,
    list_files_df,
    path_of,
)
from tallyhouse.sources.warehouse import Transaction

Combine = Callable[[DataFrame, DataFrame], DataFrame]

#: Below this many target bytes per source row, scanning all target keys is cheaper than computing key ranges.
_MIN_BYTES_FOR_RANGES = 256


class MergeResult(NamedTuple):
    """The rows that a merge removed from a table, and the rows that replaced them."""

    removed: DataFrame
    added: DataFrame


class _MatchedFiles(NamedTuple):
    """The ``files`` that contain matched target ``rows``, and the unmatched ``other_rows`` of those files."""

    files: list[str]
    rows: DataFrame
    other_rows: DataFrame


def merge_into(
    txn: Transaction,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    combine: Combine,
    cluster_by: Column | None = None,
    group_keys: Sequence[str] = (),
    reread_source: bool = False,
) -> MergeResult:
    """Replace the table's rows with ``combine(target, source)``.

    ``combine`` may only modify target rows that share their ``keys`` with a source row or, if given,
    their ``group_keys`` with a changed row. Only the ``group_keys`` comparison is null-safe.
    A small table is rewritten in full. For a large table:

    1. the source is materialized, and a scan of the target keys finds the affected rows and their
       files. It shuffles only the keys that pass a Bloom filter of the source keys. Unless the source
       is large relative to the table, it also prunes row groups using ranges of the first key;
    2. the affected rows are read once, and only they are shuffled and combined with the source;
    3. the remaining rows of those files are copied in their stored order, and all other files are untouched.

    ``cluster_by`` co-locates rows that tend to change together, so that fewer files are rewritten.
    Files are sorted by key, so that fewer row groups are read. With ``reread_source`` the source is
    not materialized, which suits a simple, deterministic scan.
    """
    txn.ensure(table, source.schema)
    target = txn.read(table)
    sort_columns = (group_keys or keys)[:1]
    if txn.warehouse.is_small(target):
        merged_df = combine(target, source)
        is_small_source = txn.warehouse.is_small(source)
        return MergeResult(
            target,
            txn.overwrite(
                table,
                (
                    merged_df
                    if is_small_source
                    else cluster_rows(merged_df, cluster_by, sort_columns)
                ),
            ),
        )

    if not reread_source:
        source = materialize(source)
    matches = _find_matching_rows(
        txn, table, source.filter(all_not_null(keys)), keys, may_be_hot=False
    )
    if group_keys:
        affected_groups = matches.rows.select(*group_keys).union(
            source.select(*group_keys)
        )
        matches = _find_matching_rows(
            txn, table, affected_groups, group_keys, may_be_hot=True
        )
    txn.retain(table, list_paths_excluding(txn, table, matches.files))
    added_df = txn.append(
        table, cluster_rows(combine(matches.rows, source), cluster_by, sort_columns)
    )
    if matches.files:
        txn.append(table, matches.other_rows)
    return MergeResult(matches.rows, added_df)


def cluster_rows(
    df: DataFrame, cluster_by: Column | None, sort_columns: Sequence[str]
) -> DataFrame:
    """Rebalance by ``cluster_by`` and sort within partitions. Spark splits large partitions and coalesces small ones."""
    if cluster_by is not None:
        df = (
            df.withColumn("_cluster", cluster_by)
            .hint("rebalance", "_cluster")
            .drop("_cluster")
        )
    return df.sortWithinPartitions(*sort_columns)


def list_paths_excluding(
    txn: Transaction, table: str, files: Collection[str]
) -> list[str]:
    """Return the table's paths excluding ``files``. Only folders with an excluded file are expanded into files."""
    affected_paths = {*files, *map(posixpath.dirname, files)}
    paths = txn.paths(table)
    expanded_paths = map(
        path_of,
        list_file_uris(
            txn.read(table, [path for path in paths if path in affected_paths])
        ),
    )
    return [path for path in (*paths, *expanded_paths) if path not in affected_paths]


def _find_matching_rows(
    txn: Transaction,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    may_be_hot: bool,
) -> _MatchedFiles:
    """Find the target rows that match ``source`` on ``keys``. Only their file names and counts are collected.

    Each row is shuffled as two numbers: a hash of its keys and a checksum of its file path. A collision
    in either is harmless: a row is combined, or a file copied, unnecessarily. With ``may_be_hot``,
    keys may contain nulls and may be heavily skewed in the target.
    """
    target = txn.read(table)
    key_hash = F.xxhash64(*keys)
    source_count = source.count()
    is_bulk = source_count * _MIN_BYTES_FOR_RANGES > estimate_size_bytes(target)
    in_range = F.lit(True) if is_bulk else build_range_filter(source, keys[0])
    if not may_be_hot:
        in_range &= all_not_null(keys)
    target_hashes = target.filter(in_range).select(
        key_hash.alias("_sought"), F.expr("crc32(_metadata.file_path) AS file")
    )
    source_hashes = source.select(key_hash.alias("_sought"))
    bloom_matches = (
        flag_bloom_matches(
            target_hashes, F.col("_sought"), source_hashes, source_count, "_likely"
        )
        .filter("_likely")
        .drop("_likely")
    )
    matched_hashes = materialize(
        bloom_matches.distinct().join(source_hashes.distinct(), "_sought")
    )
    file_lookup = list_files_df(target).selectExpr("crc32(uri) AS file", "uri")
    matches_per_file = (
        matched_hashes.groupBy("file")
        .count()
        .join(file_lookup, "file", "left")
        .collect()
    )
    if not all(file.uri for file in matches_per_file):
        raise RuntimeError("A scan read a file that its listing does not name.")

    files = sorted(path_of(file.uri) for file in matches_per_file)
    hash_lookup = Lookup(
        matched_hashes.select("_sought").distinct(),
        "_sought",
        sum(file["count"] for file in matches_per_file),
    )
    candidates_df, unmatched_df = _split_by_key_digest(
        txn.read(table, files).withColumn("_digest", key_hash), hash_lookup
    )
    # Use a flag: as a filter, the ranges would be evaluated on every row here and on every table joined to these rows.
    flagged_df = materialize(
        candidates_df.select(
            *target.columns, (F.isnotnull("_sought") & in_range).alias("_affected")
        )
    )
    return _MatchedFiles(
        files,
        flagged_df.filter("_affected").select(target.columns),
        unmatched_df.select(target.columns).union(
            flagged_df.filter("_affected IS NOT TRUE").select(target.columns)
        ),
    )


def _split_by_key_digest(
    df: DataFrame, hash_lookup: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``hash_lookup``, with ``_sought`` set on actual matches, and the rest.

    The rest are never shuffled: if the lookup is too large to broadcast, a Bloom filter is applied first.
    """
    if fits_broadcast(hash_lookup.rows, hash_lookup.at_most):
        joined_df = look_up(df, "_digest", hash_lookup)
        return joined_df.filter("_sought IS NOT NULL"), joined_df.filter(
            "_sought IS NULL"
        )
    flagged_df = flag_bloom_matches(
        df, F.col("_digest"), hash_lookup.rows, hash_lookup.at_most, "_likely"
    )
    return look_up(
        flagged_df.filter("_likely"), "_digest", hash_lookup
    ), flagged_df.filter("NOT _likely")
