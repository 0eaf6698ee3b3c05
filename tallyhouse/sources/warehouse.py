"""Warehouse tables: plain Parquet folders, committed atomically through a small manifest.

Spark cannot update Parquet in place or commit several tables at once. A load therefore only writes
new folders, then commits by writing the next manifest version, a JSON file that lists the folders of
every table. Readers use the latest manifest, so they never see a partial load, and a failed load
needs no rollback.
"""

from __future__ import annotations

import json
import posixpath
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import SCHEMAS
from tallyhouse.session import (
    SMALL_TABLE_BYTES,
    get_configured_bytes,
    create_local_dataframe,
)
from tallyhouse.sources.catalog import publish_all
from tallyhouse.sources.files import Folder, estimate_size_bytes, literal_path

_COMMIT_LOCK = threading.Lock()


class ConcurrentLoadError(RuntimeError):
    """Another load committed a table that this one also changed."""


@dataclass(frozen=True)
class ManifestEntry:
    """A manifest entry. ``parts`` maps folders or files to the latest load time of their rows, if known."""

    schema: str
    parts: dict[str, str | None] = field(default_factory=dict)


class Snapshot:
    """All tables as of one commit, isolated from later commits."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: Mapping[str, ManifestEntry],
        notes: Mapping[str, object],
    ):
        self.spark = spark
        self.version = version
        self.tables = dict(tables)
        self.notes = dict(notes)

    def schema(self, table: str) -> StructType:
        if table in self.tables:
            return StructType.fromJson(json.loads(self.tables[table].schema))
        if table in SCHEMAS:
            return SCHEMAS[table]
        raise KeyError(f"The warehouse has no table {table}")

    def paths(self, table: str, loaded_after: datetime | None = None) -> list[str]:
        """Return the table's folders and files, skipping those known to be loaded at or before ``loaded_after``."""
        parts = self.tables[table].parts if table in self.tables else {}
        return [
            path
            for path, loaded_at in parts.items()
            if None in (loaded_at, loaded_after)
            or datetime.fromisoformat(loaded_at) > loaded_after
        ]

    def read(self, table: str, paths: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or a subset of its paths."""
        paths = self.paths(table) if paths is None else list(paths)
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema(table))
        return self.spark.read.schema(self.schema(table)).parquet(
            *map(literal_path, paths)
        )

    def appended_since(self, base: Snapshot, table: str) -> DataFrame:
        """Return the rows added to an append-only table since the ``base`` snapshot."""
        return self.read(table, sorted(set(self.paths(table)) - set(base.paths(table))))


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until it commits."""

    def __init__(self, warehouse: Warehouse, base: Snapshot):
        super().__init__(base.spark, base.version, base.tables, base.notes)
        self.warehouse = warehouse
        self.base = base

    def create(self, table: str, schema: StructType, paths: Iterable[str] = ()) -> None:
        """Create or replace a table, either empty or backed by existing Parquet files, which are never modified."""
        self.tables[table] = ManifestEntry(schema.json(), dict.fromkeys(paths))

    def ensure(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist. A schema declared in ``SCHEMAS`` takes precedence."""
        if table not in self.tables:
            self.create(table, SCHEMAS.get(table, schema))

    def append(
        self, table: str, df: DataFrame, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, and return a DataFrame over the written files."""
        self.ensure(table, df.schema)
        path = self.warehouse.write_part(
            table, df.select(self.schema(table).fieldNames())
        )
        parts = {**self.tables[table].parts, path: loaded_at and loaded_at.isoformat()}
        self.tables[table] = replace(self.tables[table], parts=parts)
        return self.read(table, [path])

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, and return a DataFrame over the written files."""
        self.create(table, SCHEMAS.get(table, df.schema))
        return self.append(table, df)

    def retain(self, table: str, paths: Iterable[str]) -> None:
        """Keep only the given folders and files in a table. The others stay on disk for earlier snapshots."""
        parts = self.tables[table].parts
        retained_parts = {
            path: parts.get(path) or parts.get(posixpath.dirname(path))
            for path in paths
        }
        self.tables[table] = replace(self.tables[table], parts=retained_parts)


class Warehouse:
    """The tables under one root folder.

    A merge fully rewrites a table of up to ``small_table_bytes``, and only the affected files of
    a larger one. The threshold defaults to the session configuration.

    Each commit is published under the session's table names, such as ``silver.crm_cust_info``.
    Open a scratch copy with ``named=False`` to leave the session catalog unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        small_table_bytes: int | None = None,
        named: bool = True,
    ):
        if small_table_bytes is None:
            small_table_bytes = get_configured_bytes(spark, SMALL_TABLE_BYTES)
        self.spark = spark
        self.small_table_bytes = small_table_bytes
        self.named = named
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    def exists(self) -> bool:
        return self._is_committed(1)

    def is_small(self, df: DataFrame) -> bool:
        """Return whether ``df`` is too small, by estimated size, to be worth clustering into separate files."""
        return estimate_size_bytes(df) <= self.small_table_bytes

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version, by default the latest."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, 0, {}, {})
        manifest = json.loads(self._folder.read_text(_manifest_name(version)))
        tables = {
            name: self._from_entry(entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, tables, manifest["notes"])

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits. Nothing is committed if the block raises."""
        txn = Transaction(self, self.snapshot())
        yield txn
        self._commit(txn)
        if self.named:
            publish_all(self)

    def write_part(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder of the table. It is not visible to readers until committed."""
        path = f"{self.root}/{table.replace('.', '/')}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def _commit(self, txn: Transaction) -> None:
        """Commit the changes on top of the latest version, so that loads of different tables can run concurrently."""
        tables = _get_changed_entries(txn.tables, txn.base.tables)
        notes = _get_changed_entries(txn.notes, txn.base.notes)
        committed = not (tables or notes)
        while not committed:
            with _COMMIT_LOCK:
                latest = self.snapshot()
                if (
                    conflicts := tables.keys()
                    & _get_changed_entries(latest.tables, txn.base.tables).keys()
                ):
                    raise ConcurrentLoadError(
                        f"Another load changed {', '.join(sorted(conflicts))}; run again."
                    )
                entries = {
                    name: self._to_entry(entry)
                    for name, entry in (latest.tables | tables).items()
                }
                manifest = json.dumps(
                    {"tables": entries, "notes": latest.notes | notes}, indent=1
                )
                committed = self._folder.create_text(
                    _manifest_name(latest.version + 1), manifest
                )

    def _to_entry(self, entry: ManifestEntry) -> dict:
        """Serialize an entry. Paths under the root are made relative, so that a warehouse can be copied or moved."""
        parts = {
            path.removeprefix(f"{self.root}/"): loaded_at
            for path, loaded_at in entry.parts.items()
        }
        return {"schema": entry.schema, "parts": parts}

    def _from_entry(self, entry: dict) -> ManifestEntry:
        parts = entry["parts"]
        return ManifestEntry(
            entry["schema"],
            {
                path if ":/" in path else f"{self.root}/{path}": parts[path]
                for path in parts
            },
        )

    def _is_committed(self, version: int) -> bool:
        return self._folder.holds(_manifest_name(version))

    def _newest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no listing is needed."""
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._is_committed(version),
        )


def _manifest_name(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _get_changed_entries(new: Mapping, old: Mapping) -> dict:
    return {name: value for name, value in new.items() if old.get(name) != value}
