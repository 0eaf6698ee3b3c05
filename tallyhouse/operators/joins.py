"""Join helpers for null and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tallyhouse.operators.sketches import estimate_frequent_values
from tallyhouse.session import get_broadcast_limit, materialize

# Estimated bytes in a broadcast row: hash table overhead, each value, and a 50-character string.
_ROW_BYTES, _VALUE_BYTES, _TEXT_BYTES = 24, 8, 56
#: Target size of a hot key's salt buckets, as a fraction of an average join partition.
_SALT_PARTITION_FRACTION = 1 / 4
#: Minimum share of rows for a key to count as hot. This caps hot keys at 20,000, few enough to broadcast.
_MIN_HOT_SHARE = 1e-4


class Lookup(NamedTuple):
    """A lookup table with its join ``key`` and a known upper bound on its row count."""

    rows: DataFrame
    key: str
    at_most: int


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``max_rows`` rows with this schema are estimated to fit within the broadcast limit."""
    return max_rows * (
        _ROW_BYTES + _estimate_type_bytes(df.schema)
    ) <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast the smaller side of a join if ``max_rows`` rows fit, otherwise apply :func:`prepare_for_skew_join`."""
    return (
        F.broadcast(df) if fits_broadcast(df, max_rows) else prepare_for_skew_join(df)
    )


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key when the other side may be skewed.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. An aggregate that is already partitioned by the join key would skip that shuffle,
    leaving each hot key in a single task. A ``coalesce`` that does not reduce the partition count
    moves no data, but makes Spark discard the known output partitioning.
    """
    return df.coalesce(2**31 - 1)


def look_up(
    df: DataFrame, key: str, lookup: Lookup, similar_rows: DataFrame | None = None
) -> DataFrame:
    """Left-join a large table, possibly skewed on ``key``, to a smaller lookup table.

    A small enough lookup is broadcast to avoid shuffling ``df``. A larger one is joined with the
    hot keys salted. Detecting those requires a scan of the key column; if ``df`` is expensive to
    compute, pass ``similar_rows`` with a similar key distribution to scan instead. The salt hashes
    every column of ``df``, so select only the required columns first.
    """
    lookup_df = lookup.rows.withColumnRenamed(lookup.key, "_key")
    if fits_broadcast(lookup_df, lookup.at_most):
        joined = df.join(F.broadcast(lookup_df), F.expr(f"{key} = _key"), "left")
    else:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        use_shuffle_hash = fits_broadcast(
            lookup_df, lookup.at_most // num_partitions + 1
        )
        hot_keys = _find_hot_keys(df if similar_rows is None else similar_rows, key)
        joined = _join_salted(df, key, lookup_df, hot_keys, use_shuffle_hash)
    return (
        joined.drop("_key")
        if key == lookup.key
        else joined.withColumnRenamed("_key", lookup.key)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _estimate_type_bytes(data_type: DataType) -> int:
    """Estimate a value's size in bytes. Arrays are sized as one element, so row bounds must count every element."""
    if isinstance(data_type, StructType):
        return _VALUE_BYTES + sum(
            _estimate_type_bytes(field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return _VALUE_BYTES + _estimate_type_bytes(data_type.elementType)
    return _VALUE_BYTES + (_TEXT_BYTES if isinstance(data_type, StringType) else 0)


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the hash of each hot join key and the number of salt buckets it needs (``_pieces``).

    The result is approximate, so it is materialized to give both sides of the join the same hot keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_share = max(_SALT_PARTITION_FRACTION / num_partitions, _MIN_HOT_SHARE)
    num_buckets = F.ceil(F.col("estimated_rows") / F.col("total_rows") / bucket_share)
    frequent_keys = estimate_frequent_values(
        df.selectExpr(f"xxhash64({key}) AS _hot"), "_hot", bucket_share
    )
    return materialize(frequent_keys.select("_hot", num_buckets.alias("_pieces")))


def _join_salted(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    hot_keys: DataFrame,
    use_shuffle_hash: bool,
) -> DataFrame:
    """Left-join with hot keys salted, replicating only their lookup rows, once per salt bucket.

    The salt is derived from a row's values and partition id, so duplicate rows are spread too and
    task retries assign the same salts. Null keys never match, so they are spread without replication.
    With ``use_shuffle_hash`` each task holds its lookup partition in memory, which avoids sorting ``df``.
    """
    row_hash = f"hash(spark_partition_id(), {', '.join(df.columns)})"
    salt = f"CASE WHEN {key} IS NULL THEN {row_hash} WHEN _pieces > 1 THEN pmod({row_hash}, _pieces) ELSE 0 END AS _salt"
    all_salts = "explode(sequence(0, coalesce(_pieces, 1) - 1)) AS _copy"
    broadcast_keys = F.broadcast(hot_keys)
    salted = df.join(
        broadcast_keys, F.expr(f"xxhash64({key}) = _hot"), "left"
    ).selectExpr(*df.columns, salt)
    replicated = lookup_df.join(
        broadcast_keys, F.expr("xxhash64(_key) = _hot"), "left"
    ).selectExpr(*lookup_df.columns, all_salts)
    if use_shuffle_hash:
        replicated = replicated.hint("shuffle_hash")
    return salted.join(
        replicated, F.expr(f"{key} = _key AND _salt = _copy"), "left"
    ).drop("_salt", "_copy")
