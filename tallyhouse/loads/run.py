"""The end-to-end warehouse load pipeline."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from tallyhouse.loads.bronze import BronzeLoad, load_bronze
from tallyhouse.loads.gold import load_gold
from tallyhouse.loads.setup import create_tables
from tallyhouse.loads.silver import SilverLoadResult, load_silver
from tallyhouse.session import utc_now
from tallyhouse.sources.warehouse import Warehouse


class RunResult(NamedTuple):
    """The bronze and silver load results of a pipeline run."""

    bronze: BronzeLoad
    silver: SilverLoadResult


def load_warehouse(
    warehouse: Warehouse,
    landing_dir: str,
    run_time: datetime | None = None,
    strict: bool = False,
    allow_backdated: bool = False,
    strict_dates: bool = False,
) -> RunResult:
    """Load new files into bronze, merge the deltas into silver and refresh gold.

    Each layer commits independently and skips completed work, so a run interrupted at any point can
    be restarted with the same result. ``run_time`` defaults to now; the other options are passed
    to :func:`load_bronze` and :func:`load_silver`.
    """
    run_time = run_time or utc_now()
    create_tables(warehouse, run_time)
    bronze_result = load_bronze(
        warehouse, landing_dir, run_time, strict=strict, allow_backdated=allow_backdated
    )
    silver_result = load_silver(warehouse, run_time, strict_dates=strict_dates)
    load_gold(warehouse)
    return RunResult(bronze_result, silver_result)
