"""Helpers for building inputs and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import Warehouse, build_session
from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.schemas import FILE_LOG, SCHEMAS, WATERMARKS, bronze_schema
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.export import LANDING_FILES_SCHEMA

DAY_1, DAY_2, DAY_3 = (datetime(2024, 1, day) for day in (1, 2, 3))

EXPORT_SCHEMAS = {
    **{feed.name: bronze_schema(feed) for feed in FEEDS},
    "file_processing_log": SCHEMAS[FILE_LOG],
    "etl_watermark": SCHEMAS[WATERMARKS],
    "landing_files": LANDING_FILES_SCHEMA,
}


def start_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    default_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    spark = build_session("local[*]", {**default_conf, **(extra_conf or {})})
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    records = [
        dict(zip(EXPORT_SCHEMAS[name].fieldNames(), row, strict=True)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(EXPORT_SCHEMAS[name])), path
    )


def write_export(export_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write an export with the given rows and return its path. Unspecified tables are empty."""
    for name in EXPORT_SCHEMAS:
        write_table(export_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(export_dir)


def connect_duckdb(export_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the export's tables registered as views."""
    connection = duckdb.connect()
    for name in EXPORT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
    return connection


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def write_landing_file(
    landing_dir: Path, feed: Feed, suffix: str, *records: str
) -> Path:
    path = landing_dir / feed.folder / f"{feed.file_prefix}{suffix}.csv"
    path.write_bytes("".join(f"{line}\n" for line in ("header", *records)).encode())
    return path


def add_bronze(
    warehouse: Warehouse, feed: Feed, loaded_at: datetime, *rows: Sequence
) -> None:
    bronze_df = create_local_dataframe(
        warehouse.spark,
        [(*row, loaded_at, "drop.csv") for row in rows],
        bronze_schema(feed),
    )
    with warehouse.change() as change:
        change.append(feed.bronze_table, bronze_df.coalesce(1), loaded_at=loaded_at)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_cases_concurrently(task: Callable, cases: Iterable) -> dict[object, Future]:
    """Run a task for each case concurrently, since query planning dominates Spark job time on small inputs."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(task, case) for case in cases}
