"""Temporary warehouse and landing directories for rehearsal runs."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed
from tallyhouse.functions.common import timestamp
from tallyhouse.loads.setup import adopt_export
from tallyhouse.sources.export import Export, unpack_landing
from tallyhouse.sources.files import Folder
from tallyhouse.sources.warehouse import Warehouse

#: Default time of the first run in a two-run rehearsal.
EARLIER_RUN_TIME = datetime(2025, 3, 15)


class InjectedWriteError(OSError):
    """A write failure injected to test recovery."""


class FailingWarehouse(Warehouse):
    """A warehouse that raises :class:`InjectedWriteError` on writes to any of ``failing_tables``."""

    def __init__(self, warehouse: Warehouse, failing_tables: Collection[str]):
        super().__init__(
            warehouse.spark,
            warehouse.root,
            warehouse.small_table_bytes,
            warehouse.named,
        )
        self.failing = failing_tables

    def write_part(self, table: str, df: DataFrame) -> str:
        if table in self.failing:
            raise InjectedWriteError(f"Writing {table} failed")
        return super().write_part(table, df)


class Stage:
    """A warehouse in the shared directory, seeded from an export with the given ``silver`` tables restored."""

    def __init__(
        self, spark: SparkSession, export_dir: str, silver: Sequence[Feed] = ()
    ):
        self.export = Export(spark, export_dir)
        self.run_time = self.export.run_time
        self.folder = Folder.for_application(spark, "rehearsal")
        self.warehouse = Warehouse(spark, f"{self.folder}/warehouse", named=False)
        adopt_export(self.warehouse, self.export, self.run_time.date(), silver)

    def deliver(self, files: DataFrame | None = None, to: str = "landing") -> str:
        """Write ``files`` (default: the export's landing files) to a landing directory and return its path."""
        landing_dir = f"{self.folder}/{to}"
        unpack_landing(
            self.export.landing_files() if files is None else files, landing_dir
        )
        return landing_dir

    def two_runs(self, first_run_time: datetime) -> Iterator[tuple[str, datetime]]:
        """Deliver the files in two batches, yielding ``(landing_dir, run_time)`` after each.

        The first batch contains files modified before ``first_run_time``; the second adds the rest.
        """
        files = self.export.landing_files()
        in_first_batch = F.col("modified_at") < timestamp(first_run_time)
        yield self.deliver(files.filter(in_first_batch)), first_run_time
        yield self.deliver(files.filter(~in_first_batch)), self.run_time

    @contextmanager
    def outage(self, *tables: str) -> Iterator[Warehouse]:
        """Yield a warehouse that fails writes to ``tables``. The injected error exits the block and is suppressed."""
        with suppress(InjectedWriteError):
            yield FailingWarehouse(self.warehouse, tables)
