"""Exports: the raw state of a warehouse as a folder of Parquet tables.

An export contains the six bronze tables, the file log, the watermarks and, in ``landing_files``, the
contents of the landing folders, each as ``<name>.parquet``. Silver and gold are omitted because they
are derived from these. Use an export to migrate a warehouse, or for analysis or dry runs on a copy.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, TEXT, TIMESTAMP, build_schema
from tallyhouse.schemas import FILE_LOG, SCHEMAS, WATERMARKS
from tallyhouse.session import map_concurrently, materialize
from tallyhouse.sources.files import Folder, list_file_uris, literal_path, path_of
from tallyhouse.sources.landing import Landing, get_feed_folders
from tallyhouse.sources.warehouse import Snapshot, ManifestEntry

#: The time of the next run, for exports that do not specify one.
DEFAULT_RUN_TIME = datetime(2025, 4, 1)

LANDING_FILES_SCHEMA = build_schema(
    file_path=TEXT, modified_at=TIMESTAMP, file_content=TEXT
)

_TABLES = (FILE_LOG, WATERMARKS, *(feed.bronze_table for feed in FEEDS))
_RUN_TIME_FILE = "run_time.txt"
#: Number of concurrent writes or moves, which have high latency on an object store.
_NUM_WORKERS = 16


class Export(Snapshot):
    """Reads an export using the warehouse's table names. ``run_time`` is the time of the next run."""

    def __init__(self, spark: SparkSession, folder: str):
        root = Folder(spark, folder)
        self.folder = root.path
        run_time_text = (
            root.read_text(_RUN_TIME_FILE).strip()
            if root.holds(_RUN_TIME_FILE)
            else None
        )
        self.run_time = (
            datetime.fromisoformat(run_time_text) if run_time_text else DEFAULT_RUN_TIME
        )
        tables = {
            table: ManifestEntry(
                SCHEMAS[table].json(), {_table_path(self.folder, table): None}
            )
            for table in _TABLES
        }
        super().__init__(spark, 0, tables, {})

    def landing_files(self) -> DataFrame:
        return self.spark.read.schema(LANDING_FILES_SCHEMA).parquet(
            literal_path(_table_path(self.folder, "landing_files"))
        )


def write_export(
    snapshot: Snapshot, landing_dir: str, export_dir: str, run_time: datetime
) -> Export:
    """Copy a warehouse's raw state and its landing folders into a new export for the run at ``run_time``."""
    spark = snapshot.spark
    folder = Folder(spark, export_dir)
    tables = {table: snapshot.read(table) for table in _TABLES}
    tables["landing_files"] = (
        Landing(spark, landing_dir).contents().select(LANDING_FILES_SCHEMA.names)
    )
    map_concurrently(
        spark,
        lambda table: tables[table].write.parquet(_table_path(folder.path, table)),
        tables,
    )
    folder.create_text(_RUN_TIME_FILE, run_time.isoformat())
    return Export(spark, export_dir)


def unpack_landing(landing_files: DataFrame, landing_dir: str) -> None:
    """Write each row of ``landing_files`` as a file under ``landing_dir``, on the executors.

    Paths that could escape the folder are skipped; they do not match any feed.
    """
    folder = Folder(landing_files.sparkSession, landing_dir)
    for name in get_feed_folders():
        folder.make_folder(name)
    safe_files = landing_files.filter(
        "NOT arrays_overlap(split(file_path, '/'), array('', '.', '..'))"
    )
    write = _write_to_mount if folder.path.startswith("file:") else _write_with_spark
    write(safe_files.select("file_path", "file_content").hint("rebalance"), folder)


def _write_to_mount(files: DataFrame, folder: Folder) -> None:
    """Write to a folder that is mounted on every node."""
    root = Path(folder.path.removeprefix("file:"))

    def write_files(batches):
        for batch in batches:
            for path, content in zip(
                batch["file_path"], batch["file_content"], strict=True
            ):
                target = root / path.as_py()
                target.parent.mkdir(parents=True, exist_ok=True)
                target.write_bytes(content.as_buffer())
        yield from ()

    files.mapInArrow(write_files, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def _write_with_spark(files: DataFrame, folder: Folder) -> None:
    """Write to storage that only Spark is configured to access.

    Spark chooses its own output file names, so files are staged, partitioned by target path, and
    then moved into place. Spark also ends every file with a line separator, so each file's last
    character is used as the separator to preserve its content.
    """
    spark = files.sparkSession
    staging_dir = f"{folder.path}/unpacking-{uuid.uuid4().hex}"
    body_expr = "left(file_content, length(file_content) - 1) AS body"
    ending_expr = "right(file_content, 1) AS ending"
    split_df = materialize(files.selectExpr("file_path", body_expr, ending_expr))
    endings = [row.ending for row in split_df.select("ending").distinct().collect()]

    def stage_files(last_char: str) -> None:
        writer = (
            split_df.filter(F.col("ending") == last_char)
            .drop("ending")
            .write.partitionBy("file_path")
        )
        writer.text(
            f"{staging_dir}/{last_char.encode().hex() or 'empty'}",
            compression="none",
            lineSep=last_char or None,
        )

    def move_to_target(uri: str) -> None:
        staged_path = path_of(uri).removeprefix(f"{folder.path}/")
        _, ending_dir, partition_dir, _ = staged_path.split("/")
        target_path = unquote(partition_dir.removeprefix("file_path="))
        folder.make_folder(posixpath.dirname(target_path))
        if ending_dir == "empty":
            folder.create_text(target_path, "")
        else:
            folder.move(staged_path, target_path)

    if endings:
        _for_each_concurrently(spark, stage_files, endings)
        _for_each_concurrently(
            spark,
            move_to_target,
            list_file_uris(
                spark.read.text(literal_path(staging_dir), recursiveFileLookup=True)
            ),
        )


def _for_each_concurrently(
    spark: SparkSession, func: Callable[[str], None], items: Sequence[str]
) -> None:
    map_concurrently(
        spark,
        lambda chunk: [func(item) for item in chunk],
        [items[start::_NUM_WORKERS] for start in range(_NUM_WORKERS)],
    )


def _table_path(export_dir: str, table: str) -> str:
    return f"{export_dir}/{table.rpartition('.')[2]}.parquet"
