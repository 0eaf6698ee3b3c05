"""Scalability tests that run jobs on skewed tables and inspect the Spark event log.

The session config is scaled down to match the data: only fixed-size inputs may be broadcast, and
partitions are a few kilobytes each. Every skewed table has hot keys that each hold a third of its rows.
"""

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field, replace
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tallyhouse.feeds import FEEDS, SALES
from tallyhouse.jobs import all_jobs
from tallyhouse.session import SMALL_TABLE_BYTES
from tallyhouse.sql_definitions import list_definition_names, sql_for
from tests.support import (
    to_multiset,
    connect_duckdb,
    run_cases_concurrently,
    start_session,
    write_export,
)

ROWS = 30_000
PARTITIONS = 24
#: Maximum rows a task may read above an even split of its stage. A deduplicated hot key has twice this many rows.
MAX_EXCESS_ROWS = ROWS // 10

SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.files.maxPartitionBytes": "48k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    SMALL_TABLE_BYTES: "16k",
}

# Synthetic data. hot(n) selects a third of the rows, independently for each n; pick(n, size) is an integer in [0, size).
COLUMNS = {
    "crm_sales_details": """
        if(hot(1), 'O0', 'O' || i // 3) AS sls_ord_num,
        CASE WHEN hot(2) THEN 'P0' WHEN NOT hot(3) THEN 'P' || pick(4, 20000) END AS sls_prd_key,
        CASE WHEN hot(5) THEN 1 WHEN NOT hot(6) THEN pick(7, 2000) END::BIGINT AS sls_cust_id,
        (20230101 + pick(8, 2) * 10000 + pick(9, 12) * 100 + pick(10, 20))::INT AS sls_order_dt,
        sls_order_dt + pick(11, 8)::INT AS sls_ship_dt, sls_order_dt + 5 AS sls_due_dt,
        20 AS sls_sales, 1 + pick(12, 3)::INT AS sls_quantity, 1 + pick(13, 50)::INT AS sls_price""",
    "crm_cust_info": """
        if(hot(1), 1, i) AS cst_id, if(hot(2), 'K0', 'K' || i) AS cst_key, 'Ann' AS cst_firstname,
        md5(i::TEXT)[:8] AS cst_lastname, 'S' AS cst_material_status, 'F' AS cst_gndr,
        DATE '2020-01-01' AS cst_create_date""",
    "crm_prd_info": """
        if(hot(1), NULL, i) AS prd_id, 'AA-BB-P' || if(hot(2), 0, i) AS prd_key, 'Tent ' || i AS prd_nm,
        5 AS prd_cost, 'R' AS prd_line, TIMESTAMP '2020-01-01' + to_days(pick(3, 5)::INT) AS prd_start_dt,
        NULL::TIMESTAMP AS prd_end_dt""",
    "erp_cust_az12": """
        if(hot(3), 'NASK0', 'K' || i) AS cid, DATE '1980-01-01' + if(hot(4), 0, pick(5, 300))::INT AS bdate,
        'F' AS gen""",
    "erp_loc_a101": "if(hot(6), NULL, 'K-' || i) AS cid, if(hot(7), 'DE', 'Land ' || pick(8, 3)) AS cntry",
}


@dataclass
class JobTrace:
    """A job's execution trace: shuffle records read per task in each stage, plan nodes and result."""

    stages: list[list[int]] = field(default_factory=list)
    nodes: set[str] = field(default_factory=set)
    result: pa.Table | None = None


def write_skewed_export(folder: Path) -> str:
    loaded_at = datetime(2024, 1, 1)
    tables = {
        "erp_px_cat_g1v2": [("AA_BB", "Camp", "Tents", "No", loaded_at, "drop.csv")],
        "etl_watermark": [
            (feed.silver_table, datetime(2024, 1, 20), None) for feed in FEEDS
        ],
    }
    records = "".join(
        f"N{number},P0,1,20240101,20240102,20240103,20,2,10\n"
        for number in range(ROWS // 3)
    )
    tables["landing_files"] = [
        (f"{SALES.folder}/{SALES.file_prefix}.csv", loaded_at, f"header\n{records}")
    ]
    write_export(folder, tables)
    db = duckdb.connect()
    db.execute(
        "CREATE MACRO pick(i, n, size) AS (hash(i || '/' || n) % size::UBIGINT)::BIGINT"
    )
    lineage = (
        "TIMESTAMP '2024-01-01' + to_days(pick(20, 30)::INT) AS ingestion_timestamp, "
    )
    lineage += "if(hot(21), 'large', pick(22, 100)::TEXT) || '.csv' AS file_source"
    for name, columns in COLUMNS.items():
        select = re.sub(
            r"hot\((\d+)\)", r"(pick(\1, 3) = 0)", f"{columns}, {lineage}"
        ).replace("pick(", "pick(i, ")
        db.execute(
            f"COPY (SELECT {select} FROM range({ROWS}) r(i)) TO '{folder}/{name}.parquet' (ROW_GROUP_SIZE 2048)"
        )
    return str(folder)


def plan_nodes(plan: dict) -> set[str]:
    return {plan["simpleString"]}.union(*map(plan_nodes, plan["children"]))


def read_traces(event_log: Path) -> dict[str, JobTrace]:
    traces = defaultdict(JobTrace)
    stages = {}
    executions = {}
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            event_type = event["Event"].rpartition("SparkListener")[2]
            if event_type == "StageSubmitted":
                trace = traces[event["Properties"].get("job")]
                trace.stages.append(
                    stages.setdefault(event["Stage Info"]["Stage ID"], [])
                )
                trace.nodes |= executions.get(
                    event["Properties"].get("spark.sql.execution.id"), set()
                )
            elif event_type == "TaskEnd" and "Task Metrics" in event:
                stages[event["Stage ID"]].append(
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
            elif event_type == "SQLExecutionStart":
                executions[str(event["executionId"])] = plan_nodes(
                    event["sparkPlanInfo"]
                )
    return traces


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    return write_skewed_export(tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="module")
def traces(request, export, tmp_path_factory) -> dict[str, JobTrace]:
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    event_log_dir = tmp_path_factory.mktemp("events")
    event_log_conf = {
        "enabled": "true",
        "dir": str(event_log_dir),
        "compress": "false",
        "rolling.enabled": "false",
    }
    # The JVM keeps its first session's settings as defaults, so start a standard session first.
    start_session().stop()
    with start_session(
        SMALL_CLUSTER_CONF
        | {f"spark.eventLog.{key}": value for key, value in event_log_conf.items()}
    ) as spark:

        def run_job(name: str) -> pa.Table:
            spark.sparkContext.setLocalProperty("job", name)
            return all_jobs()[name](spark, export).toArrow()

        futures = run_cases_concurrently(run_job, sorted(job_names))
    logged_traces = read_traces(next(event_log_dir.glob("local-*")))
    return {
        name: replace(logged_traces[name], result=futures[name].result())
        for name in job_names
    }


# The reference SQL for duplicate customers compares all pairs sharing a birthdate, which takes minutes on these tables.
@pytest.mark.parametrize(
    "name",
    sorted(
        all_jobs().keys() & list_definition_names() - {"quality_duplicate_customers"}
    ),
)
def test_jobs_match_reference_sql_on_skewed_data(traces, export, name):
    assert to_multiset(traces[name].result) == to_multiset(
        connect_duckdb(export).sql(sql_for(name)).to_arrow_table()
    )


# Compaction intentionally uses a single task for a table this small. Its own tests cover splitting larger tables.
# Views cannot salt keys. They rely on Spark's skew join optimization, which limits bytes per task rather than rows.
@pytest.mark.parametrize(
    "name", sorted(all_jobs().keys() - {"compact_bronze", "gold_live_views"})
)
def test_shuffle_skew_stays_within_limit(traces, name):
    excess_rows = max(
        max(task_row_counts, default=0) - sum(task_row_counts) // PARTITIONS
        for task_row_counts in traces[name].stages
    )
    assert excess_rows <= MAX_EXCESS_ROWS


@pytest.mark.parametrize("name", all_jobs())
def test_plans_have_no_cross_joins_python_udfs_or_unpartitioned_windows(traces, name):
    unpartitioned_window = r"Window .*windowspecdefinition\(([^,]* NULLS|specified)"
    forbidden_pattern = rf"CartesianProduct|BroadcastNestedLoopJoin|\w+EvalPython|{unpartitioned_window}"
    assert traces[name].nodes
    assert not [
        node for node in traces[name].nodes if re.match(forbidden_pattern, node)
    ]


@pytest.mark.parametrize("name", ["ingest_validate_files"])
def test_each_table_is_scanned_once(traces, name):
    scan_matches = [
        re.match(r"FileScan parquet \[([a-z_]+)", node) for node in traces[name].nodes
    ]
    first_columns = [scan[1] for scan in scan_matches if scan]
    assert first_columns and len(first_columns) == len(set(first_columns))


@pytest.mark.parametrize("name", ["merge_sales"])
def test_watermark_filters_are_pushed_down(traces, name):
    scans = [
        node
        for node in traces[name].nodes
        if node.startswith("FileScan") and "file_source" in node
    ]
    pushdown_pattern = (
        r"PushedFilters: \[[^]]*(LessThanOrEqual|GreaterThan)\(ingestion_timestamp"
    )
    assert scans and all(re.search(pushdown_pattern, scan) for scan in scans)
