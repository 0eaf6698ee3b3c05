"""Streaming ingestion of files as they arrive in the landing folders."""

from __future__ import annotations

import threading
from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import FILE_SUFFIX
from tallyhouse.loads.bronze import load_files
from tallyhouse.loads.gold import load_gold
from tallyhouse.loads.setup import create_tables
from tallyhouse.loads.silver import load_silver
from tallyhouse.operators.tallies import union_all
from tallyhouse.schemas import REJECTED_FILES
from tallyhouse.session import defaults, materialize, utc_now
from tallyhouse.sources.files import literal_path
from tallyhouse.sources.landing import SCAN_OPTIONS, Landing, get_feed_folders
from tallyhouse.sources.warehouse import Snapshot, Warehouse
from tallyhouse.streaming.sink import ANY_FILE_AGE, start

#: Spark runs one listing task per file in a batch, capped by this setting (10,000 by default).
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamingLoad:
    """A running stream of files into bronze, and its downstream silver and gold loads."""

    def __init__(
        self,
        warehouse: Warehouse,
        landing_dir: str,
        every: str | None,
        run_time: datetime | None,
        max_files: int,
        refresh_every: timedelta,
    ):
        self._warehouse = warehouse
        self._landing_dir = landing_dir
        self._run_time = run_time
        self._pause = refresh_every.total_seconds() if every else None
        # Prevents a watermark from advancing past the ingestion timestamp of a batch that is still being written.
        self._one_load = threading.Lock()
        self._had_batch = False
        self._listed: tuple[Landing, DataFrame] | None = None
        create_tables(warehouse, self._now())
        self._run_start = run_time and _get_run_start_snapshot(warehouse, run_time)
        with ExitStack() as stack:
            cores = warehouse.spark.sparkContext.defaultParallelism
            stack.enter_context(
                defaults(warehouse.spark, {_LISTING_PARALLELISM_KEY: 4 * cores})
            )
            #: The bronze streaming query. Awaiting it directly does not refresh silver or gold.
            self.bronze: StreamingQuery = start(
                warehouse, "landing", self._arrivals(max_files), self._on_batch, every
            )
            self._settings = stack.pop_all()

    def awaitTermination(self) -> DataFrame:
        """Refresh silver and gold until the stream terminates, then return the files that are still rejected."""
        with self._settings:
            while self._pause and not self.bronze.awaitTermination(self._pause):
                self._refresh()
            self.bronze.awaitTermination()
        self._refresh()
        return self._warehouse.read(REJECTED_FILES)

    def stop(self) -> None:
        with self._settings:
            self.bronze.stop()

    def _now(self) -> datetime:
        return self._run_time or utc_now()

    def _arrivals(self, max_files: int) -> DataFrame:
        options = {
            "pathGlobFilter": f"*{FILE_SUFFIX}",
            "maxFilesPerTrigger": max_files,
            **ANY_FILE_AGE,
        }
        return union_all(
            self._warehouse.spark.readStream.format("binaryFile")
            .schema(
                "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
            )
            .load(
                literal_path(f"{self._landing_dir}/{folder}"), **SCAN_OPTIONS, **options
            )
            .selectExpr("_metadata.file_path AS uri")
            for folder in get_feed_folders()
        )

    def _on_batch(self, batch_df: DataFrame, _: int) -> None:
        with self._one_load:
            self._load(batch_df)
            self._had_batch = True

    def _load(self, batch_df: DataFrame | None) -> None:
        """Load the batch's files plus any empty files in the listing, which the stream never emits."""
        landing, non_empty_files = self._listing()
        other_batch_files = (
            non_empty_files
            if batch_df is None
            else non_empty_files.join(batch_df, "uri", "left_anti")
        )
        files = landing.files().join(other_batch_files, "uri", "left_anti")
        load_files(
            self._warehouse,
            landing,
            files,
            self._now(),
            allow_backdated=self._run_time is not None,
        )

    def _listing(self) -> tuple[Landing, DataFrame]:
        """Return the listing and its non-empty files. A catch-up stream reuses the first, which has all its files."""
        if self._listed is None or self._pause is not None:
            landing = Landing(self._warehouse.spark, self._landing_dir)
            self._listed = landing, materialize(landing.filled_files())
        return self._listed

    def _refresh(self) -> None:
        with self._one_load:
            if not self._had_batch:
                self._load(None)
            self._had_batch = False
            load_silver(self._warehouse, self._now(), redo_from=self._run_start)
        load_gold(self._warehouse)


def load_on_arrival(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = None,
    run_time: datetime | None = None,
    max_files: int = 100_000,
    refresh_every: timedelta = timedelta(hours=1),
) -> StreamingLoad:
    """Watch both landing folders, append each batch of new files to bronze, then refresh silver and gold.

    A batch contains up to ``max_files`` files per folder, oldest first. It is read and validated as in a
    bronze load: an invalid file is rejected entirely, and the file log makes batch replays idempotent.

    Silver and gold cost far more than a batch, so ``awaitTermination`` loads them once, when the
    stream has caught up, even if no files arrived. With a trigger interval ``every``, such as
    ``"5 minutes"``, the stream keeps running, and they are loaded at intervals of ``refresh_every``.

    By default each batch is stamped with the current time. With a fixed ``run_time`` all batches form
    one run, even across restarts, and silver ends up as if they had been processed as a single delta.
    """
    return StreamingLoad(
        warehouse, landing_dir, every, run_time, max_files, refresh_every
    )


def _get_run_start_snapshot(warehouse: Warehouse, run_time: datetime) -> Snapshot:
    """Return the snapshot from when this run first started. Its version is persisted to survive restarts."""
    with warehouse.change() as txn:
        version = txn.notes.setdefault(
            f"start of run {run_time.isoformat()}", txn.version
        )
    return warehouse.snapshot(version)
