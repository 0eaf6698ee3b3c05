"""Command-line interface. Run ``python -m tallyhouse``, or ``spark-submit`` with ``tallyhouse/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from tallyhouse.feeds import FEEDS, TEXT, build_schema
from tallyhouse.jobs import all_jobs, parse_parameters
from tallyhouse.loads.bronze import load_bronze
from tallyhouse.loads.gold import create_gold_views, load_gold
from tallyhouse.loads.key_map import load_customer_keys
from tallyhouse.loads.maintenance import compact_table, obsolete_files
from tallyhouse.loads.retract import retract_files
from tallyhouse.loads.run import load_warehouse
from tallyhouse.loads.setup import adopt_export, create_tables
from tallyhouse.loads.silver import load_silver, reload_silver
from tallyhouse.loads.stable_fact import load_stable_fact
from tallyhouse.session import build_session, create_local_dataframe, utc_now
from tallyhouse.sources.catalog import publish_all
from tallyhouse.sources.export import Export, write_export
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.arrivals import load_on_arrival
from tallyhouse.streaming.inbox import LIVE_TABLES, start_live_table_stream

#: Exit code for a load that completed with rejected files.
EXIT_FILES_REJECTED = 3

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return args.command(args) or 0


def run(args: Arguments) -> int:
    """Load new files into bronze, merge silver and refresh gold."""
    result = load_warehouse(
        _warehouse(args),
        args.landing,
        args.run_time,
        args.strict,
        strict_dates=args.strict_dates,
    )
    return _report_rejected(result.bronze.rejected)


def bronze(args: Arguments) -> int:
    """Load new files into bronze."""
    warehouse = _warehouse(args)
    create_tables(warehouse, args.run_time)
    return _report_rejected(
        load_bronze(warehouse, args.landing, args.run_time, strict=args.strict).rejected
    )


def silver(args: Arguments) -> None:
    """Merge bronze rows newer than the watermarks into silver."""
    load_silver(
        _open_existing_warehouse(args), args.run_time, strict_dates=args.strict_dates
    )


def gold(args: Arguments) -> None:
    """Rebuild the star schema from silver."""
    load_gold(_open_existing_warehouse(args), force=True, quarantine=args.quarantine)


def views(args: Arguments) -> None:
    """Expose the star schema as live views over silver, or switch back to stored tables."""
    create_gold_views(_open_existing_warehouse(args), live=not args.stored)


def fact(args: Arguments) -> None:
    """Merge silver changes into the fact table with stable surrogate keys."""
    load_stable_fact(_open_existing_warehouse(args))


def watch(args: Arguments) -> int:
    """Load files through bronze, silver and gold as they arrive."""
    refresh_interval = timedelta(minutes=args.refresh_minutes)
    stream = load_on_arrival(
        _warehouse(args), args.landing, args.every, refresh_every=refresh_interval
    )
    return _report_rejected(stream.awaitTermination())


def follow(args: Arguments) -> None:
    """Stream bronze rows from an inbox to keep a live table up to date."""
    start_live_table_stream(
        _warehouse(args), args.table, args.inbox, args.every
    ).awaitTermination()


def rebuild(args: Arguments) -> None:
    """Run a full refresh of silver from bronze."""
    reload_silver(
        _open_existing_warehouse(args), args.run_time, strict_dates=args.strict_dates
    )


def retract(args: Arguments) -> None:
    """Roll back loaded files from bronze and silver."""
    warehouse = _open_existing_warehouse(args)
    table_by_file = {
        name: feed.bronze_table
        for name in args.files
        for feed in FEEDS
        if name.startswith(feed.file_prefix)
    }
    if unmatched_files := [name for name in args.files if name not in table_by_file]:
        sys.exit(f"No feed has files named like {', '.join(unmatched_files)}")
    files = create_local_dataframe(
        warehouse.spark,
        table_by_file.items(),
        build_schema(file_name=TEXT, table_name=TEXT),
    )
    retract_files(warehouse, files, args.run_time)


def keys(args: Arguments) -> None:
    """Assign stable surrogate keys to new customers."""
    load_customer_keys(_open_existing_warehouse(args), args.run_time)


def sql(args: Arguments) -> None:
    """Register the warehouse tables and run a SQL query against them."""
    warehouse = _open_existing_warehouse(args)
    publish_all(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def job(args: Arguments) -> None:
    """Run a report, check, audit, model or dry run."""
    job_func = all_jobs()[args.name]
    try:
        parameters = parse_parameters(job_func, args.set)
    except ValueError as error:
        sys.exit(f"{args.name}: {error}")
    _write_or_show(job_func(build_session(), args.location, **parameters), args)


def jobs(_: Arguments) -> None:
    """List the available jobs."""
    for name, job_func in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job_func).splitlines()[0]}")


def export(args: Arguments) -> None:
    """Copy the raw state of a warehouse into a new export."""
    write_export(
        _open_existing_warehouse(args).snapshot(),
        args.landing,
        args.export,
        args.run_time,
    )


def adopt(args: Arguments) -> None:
    """Bootstrap a warehouse from an export of an existing one."""
    warehouse = _warehouse(args)
    adopt_export(warehouse, Export(warehouse.spark, args.export), args.run_time.date())


def compact(args: Arguments) -> None:
    """Compact each table's small files into fewer, larger files."""
    warehouse = _open_existing_warehouse(args)
    for table in warehouse.snapshot().tables:
        compact_table(warehouse, table)


def obsolete(args: Arguments) -> None:
    """List files no longer referenced by recent commits."""
    _write_or_show(obsolete_files(_open_existing_warehouse(args)), args)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "warehouse": {"help": "root folder of the warehouse"},
        "landing": {"help": "folder that holds source_crm and source_erp"},
        "export": {"help": "folder of an export"},
        "inbox": {"help": "folder that holds a folder of Parquet files per feed"},
        "table": {"help": "the table to keep current", "choices": LIVE_TABLES},
        "files": {"help": "names of loaded files, without their folder", "nargs": "+"},
        "statement": {"help": "Spark SQL, such as: SELECT * FROM gold.fact_sales"},
        "name": {
            "help": "a name that the command 'jobs' lists",
            "choices": all_jobs(),
            "metavar": "name",
        },
        "location": {"help": "root folder of a warehouse, or folder of an export"},
        "--run-time": {
            "help": "time of the run, by default now",
            "type": _utc_time,
            "default": utc_now(),
        },
        "--strict": {
            "help": "hold back a whole feed if one of its files is invalid",
            "action": "store_true",
        },
        "--strict-dates": {
            "help": "fail on an impossible sales date instead of storing null",
            "action": "store_true",
        },
        "--every": {
            "help": "keep watching at this interval, such as '5 minutes'; by default stop when caught up"
        },
        "--refresh-minutes": {
            "help": "with --every, how often silver and gold follow",
            "type": float,
            "default": 60,
        },
        "--quarantine": {
            "help": "also split the fact into accepted and quarantined rows",
            "action": "store_true",
        },
        "--stored": {
            "help": "go back to the tables that gold loads store",
            "action": "store_true",
        },
        "--set": {
            "help": "a parameter of the job",
            "metavar": "NAME=VALUE",
            "action": "append",
            "default": [],
        },
        "--output": {
            "help": "write all rows as Parquet to this new folder instead of showing some"
        },
        "--rows": {"help": "how many rows to show", "type": int, "default": 50},
    }
    commands: dict[Callable, list[str]] = {
        run: ["warehouse", "landing", "--run-time", "--strict", "--strict-dates"],
        bronze: ["warehouse", "landing", "--run-time", "--strict"],
        silver: ["warehouse", "--run-time", "--strict-dates"],
        gold: ["warehouse", "--quarantine"],
        views: ["warehouse", "--stored"],
        fact: ["warehouse"],
        watch: ["warehouse", "landing", "--every", "--refresh-minutes"],
        follow: ["warehouse", "inbox", "table", "--every"],
        rebuild: ["warehouse", "--run-time", "--strict-dates"],
        retract: ["warehouse", "files", "--run-time"],
        keys: ["warehouse", "--run-time"],
        sql: ["warehouse", "statement", "--output", "--rows"],
        job: ["name", "location", "--set", "--output", "--rows"],
        jobs: [],
        export: ["warehouse", "landing", "export", "--run-time"],
        adopt: ["warehouse", "export", "--run-time"],
        compact: ["warehouse"],
        obsolete: ["warehouse", "--output", "--rows"],
    }
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="An incremental sales warehouse on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **options[name])
    return parser


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _open_existing_warehouse(args: Arguments) -> Warehouse:
    """Open the warehouse or exit if it is missing, so a mistyped path is not treated as an empty warehouse."""
    warehouse = _warehouse(args)
    if not warehouse.exists():
        sys.exit(f"{args.warehouse} holds no warehouse")
    return warehouse


def _report_rejected(rejected_files: DataFrame) -> int:
    exit_code = 0
    for file in rejected_files.toLocalIterator():
        print(
            f"rejected {file.file_path}: {file.fault} fault in line {file.first_bad_line}",
            file=sys.stderr,
        )
        exit_code = EXIT_FILES_REJECTED
    return exit_code


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
