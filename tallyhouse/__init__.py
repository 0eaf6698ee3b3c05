"""Tallyhouse: an incremental sales warehouse on PySpark."""

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.layers import open_layers
from tallyhouse.loads.maintenance import compact_table, obsolete_files
from tallyhouse.loads.retract import retract_files
from tallyhouse.loads.run import load_warehouse
from tallyhouse.loads.setup import adopt_export, create_tables
from tallyhouse.loads.silver import load_silver, reload_silver
from tallyhouse.loads.stable_fact import load_stable_fact
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import publish_all
from tallyhouse.sources.export import Export, write_export
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.arrivals import load_on_arrival

__all__ = [
    "FEEDS",
    "Export",
    "Feed",
    "Warehouse",
    "adopt_export",
    "build_session",
    "compact_table",
    "create_tables",
    "load_on_arrival",
    "load_silver",
    "load_stable_fact",
    "load_warehouse",
    "obsolete_files",
    "open_layers",
    "publish_all",
    "reload_silver",
    "retract_files",
    "write_export",
]
