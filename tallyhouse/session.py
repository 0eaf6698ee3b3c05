"""Spark session configuration, shared scratch space and concurrent job execution."""

from __future__ import annotations

import operator
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles hundreds of generated classes. These two settings let jobs and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}

#: Config key for the broadcast threshold, in bytes, for tables of known size.
MAX_BROADCAST_BYTES = "spark.tallyhouse.maxBroadcastBytes"
#: Config key for the maximum size, in bytes, of a table that a merge rewrites in full.
SMALL_TABLE_BYTES = "spark.tallyhouse.smallTableBytes"
_DEFAULT_BYTES = 128 * 2**20
#: Default heap fraction per broadcast. It is small because a job may hold multiple copies of several broadcasts.
_BROADCAST_SHARE_OF_HEAP = 1 / 32

_CHECKPOINT_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse. Jobs produce the same results in any other session."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the warehouse stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_configured_bytes(
    spark: SparkSession, key: str, default: int = _DEFAULT_BYTES
) -> int:
    """Return a config value in bytes, accepting Spark size strings such as ``1048576``, ``1024k`` or ``1m``."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key, str(default))
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or -1 if broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not spark._jsc.isLocal():
        heap = min(heap, spark._jsc.sc().executorMemory() * 2**20)
    return get_configured_bytes(
        spark,
        MAX_BROADCAST_BYTES,
        min(_DEFAULT_BYTES, int(heap * _BROADCAST_SHARE_OF_HEAP)),
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Concurrent jobs in the session also see these settings, so they must only affect performance.
    """
    missing_keys = settings.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let AQE choose hash joins when one side fits within :func:`get_broadcast_limit`.

    Intended for SQL over the gold views, where dimension sizes are unknown at planning time. Spark
    would otherwise shuffle and sort the fact table for each dimension larger than 10 MB.
    """
    # Spark measures only the row data; the hash table roughly doubles the memory needed.
    limit = get_broadcast_limit(spark) // 2
    thresholds = (
        ("autoBroadcastJoinThreshold", "maxShuffledHashJoinLocalMapThreshold")
        if limit > 0
        else ()
    )
    return defaults(spark, {f"spark.sql.adaptive.{name}": limit for name in thresholds})


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    with _CHECKPOINT_LOCK:
        return _set_checkpoint_dir(
            spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
        )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame of control values that is visible to the optimizer and needs no Python workers."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, so small jobs can use the cores a large one leaves idle.

    Waits for all jobs to finish before raising the first exception, if any.
    """
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, operator.call, jobs)


@lru_cache(maxsize=1)
def _set_checkpoint_dir(context: SparkContext, configured: str | None) -> str:
    """Set and return the checkpoint directory. Only local mode can fall back to a temporary directory."""
    if configured:
        context.setCheckpointDir(configured)
    elif context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return context.getCheckpointDir()
