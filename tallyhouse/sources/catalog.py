"""Catalog views for querying warehouse tables by name, as in ``SELECT * FROM gold.fact_sales``."""

from __future__ import annotations

import posixpath
import threading
from collections import defaultdict
from collections.abc import Sequence
from typing import TYPE_CHECKING
from weakref import WeakKeyDictionary

from pyspark import SparkContext

from tallyhouse.functions.common import sql_text
from tallyhouse.plans.views import star_views
from tallyhouse.schemas import SCHEMAS
from tallyhouse.sources.files import literal_path

if TYPE_CHECKING:
    from tallyhouse.sources.warehouse import Snapshot, Warehouse

#: Layers whose tables are joined with each other and must therefore be published atomically.
JOINED_LAYERS = ("silver", "gold")
#: Snapshot metadata flag, true when the star schema is served by views over silver rather than materialized tables.
GOLD_IS_LIVE = "gold follows silver"

#: Serializes catalog updates across threads.
CATALOG_LOCK = threading.RLock()
#: Cache of the last SQL definition this process applied to each view.
_VIEW_DEFINITIONS: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()


def publish_table(warehouse: Warehouse, table: str) -> None:
    """Point the table's view at the latest snapshot."""
    with CATALOG_LOCK:
        _define_view(warehouse, table, _rows_sql(warehouse.snapshot(), table))


def publish_layer(warehouse: Warehouse, layer: str) -> None:
    """Atomically switch the views of all declared tables in a layer to the latest snapshot."""
    with CATALOG_LOCK:
        _define_layer(warehouse, warehouse.snapshot(), layer)


def publish_all(warehouse: Warehouse) -> None:
    """Create or update a view for every warehouse table, skipping views that are up to date."""
    with CATALOG_LOCK:
        snapshot = warehouse.snapshot()
        published_tables = [
            table
            for layer in JOINED_LAYERS
            for table in _define_layer(warehouse, snapshot, layer)
        ]
        for table in {*SCHEMAS, *snapshot.tables}.difference(published_tables):
            _define_view(warehouse, table, _rows_sql(snapshot, table))


def _define_layer(warehouse: Warehouse, snapshot: Snapshot, layer: str) -> list[str]:
    """Define views for the layer's declared tables and return their names.

    The catalog updates one view at a time, so the tables are unioned into a single view,
    ``<layer>.dwh_release``, that can be switched atomically. Each table's view is a fixed query on
    it, and the optimizer prunes the other union branches. Readers therefore always see facts and
    dimensions from the same load.
    """
    release_view = f"{layer}.dwh_release"
    tables = [table for table in SCHEMAS if table.startswith(f"{layer}.")]
    if not _view_exists(warehouse, release_view):
        # Spark opens a view's files when defining a dependent view, so start with an empty release view.
        _define_view(
            warehouse, release_view, _release_sql(warehouse.snapshot(0), tables)
        )
    live_queries = star_views() if snapshot.notes.get(GOLD_IS_LIVE) else {}
    for table in tables:
        snapshot_query = f"SELECT {_release_column_name(table)}.* FROM {release_view} WHERE dwh_table = '{table}'"
        _define_view(warehouse, table, live_queries.get(table, snapshot_query))
    _define_view(warehouse, release_view, _release_sql(snapshot, tables))
    return tables


def _view_exists(warehouse: Warehouse, view: str) -> bool:
    return (
        warehouse.spark._jsparkSession.sharedState()
        .externalCatalog()
        .tableExists(*view.split("."))
    )


def _define_view(warehouse: Warehouse, view: str, query: str) -> None:
    """Create the view or alter it in place. ``CREATE OR REPLACE`` would briefly drop it."""
    spark = warehouse.spark
    layer = view.partition(".")[0]
    cached_definitions = _VIEW_DEFINITIONS.setdefault(spark.sparkContext, {})
    if not (exists := _view_exists(warehouse, view)):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {sql_text(f'{warehouse.root}/{layer}')}"
        )
    if not exists or cached_definitions.get(view) != query:
        spark.sql(f"{'ALTER' if exists else 'CREATE'} VIEW {view} AS {query}")
        cached_definitions[view] = query


def _release_column_name(table: str) -> str:
    """Return the name of the struct column that holds the table's rows in the release view."""
    return table.partition(".")[2]


def _release_sql(snapshot: Snapshot, tables: Sequence[str]) -> str:
    def build_union_branch(table: str) -> str:
        columns = ", ".join(
            f"{'struct(*)' if other == table else 'NULL'} AS {_release_column_name(other)}"
            for other in tables
        )
        return f"SELECT '{table}' AS dwh_table, {columns} FROM ({_rows_sql(snapshot, table)})"

    return " UNION ALL ".join(map(build_union_branch, tables))


def _rows_sql(snapshot: Snapshot, table: str) -> str:
    """Build a query that reads the table's rows, with one scan per parent directory."""
    schema = snapshot.schema(table)
    names_by_parent = defaultdict(list)
    for path in snapshot.paths(table):
        parent, name = posixpath.split(literal_path(path).replace("`", "``"))
        names_by_parent[parent].append(name)
    if not names_by_parent:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return f"SELECT {null_columns} WHERE false"
    return " UNION ALL ".join(
        f"SELECT {', '.join(schema.names)} FROM parquet.`{parent}/{{{','.join(names)}}}`"
        for parent, names in names_by_parent.items()
    )
