"""Tests that jobs return the same rows when shuffle output is lost mid-job, simulating executor loss.

Tasks that have already read their shuffle partition keep it, so results are only correct if recomputed rows
go to the same partitions as before. These jobs number, salt and distribute rows by position within a partition.
"""

import threading
from collections import Counter

import pytest

from tallyhouse.jobs import all_jobs
from tallyhouse.sql_definitions import sql_for
from tests.support import to_multiset, connect_duckdb, settings

MANY_SHUFFLES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def lose_shuffle_output(spark, done: threading.Event, struck: set[int]) -> None:
    """Drop all shuffle output when a job's final stage is partially complete, and add the stage ID to `struck`."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    host = spark_env.blockManager().blockManagerId().host()
    while not done.wait(0.002):
        for job_id in tracker.getActiveJobsIds():
            *upstream_ids, final_stage_id = sorted(tracker.getJobInfo(job_id).stageIds)
            stage = tracker.getStageInfo(final_stage_id)
            if (
                upstream_ids
                and final_stage_id not in struck
                and stage
                and 0 < stage.numCompletedTasks < stage.numTasks
            ):
                map_output_tracker.removeOutputsOnHost(host)
                struck.add(final_stage_id)


def run_with_executor_losses(
    spark, job_name: str, export: str, task_waves: int
) -> tuple[Counter, bool]:
    """Run a job while dropping shuffle output, and return its rows and whether any affected stage was retried."""
    partition_conf = {
        "spark.sql.shuffle.partitions": task_waves
        * spark.sparkContext.defaultParallelism
    }
    done = threading.Event()
    affected_stage_ids = set()
    fault_injector = threading.Thread(
        target=lose_shuffle_output, args=(spark, done, affected_stage_ids)
    )
    fault_injector.start()
    try:
        with settings(spark, MANY_SHUFFLES_CONF | partition_conf):
            rows = to_multiset(all_jobs()[job_name](spark, export))
    finally:
        done.set()
        fault_injector.join()
    stages = map(spark.sparkContext.statusTracker().getStageInfo, affected_stage_ids)
    return rows, any(stage and stage.currentAttemptId for stage in stages)


@pytest.mark.parametrize(
    "name", ["merge_sales", "gold_dim_products", "report_order_sequence"]
)
def test_recomputed_shuffles_do_not_drop_or_duplicate_rows(spark, hostile_export, name):
    expected = to_multiset(
        connect_duckdb(hostile_export).sql(sql_for(name)).to_arrow_table()
    )
    # A stage may finish before the shuffle loss affects it. If so, rerun the job with more tasks per stage.
    for task_waves in (8, 32, 128, 512):
        rows, was_retried = run_with_executor_losses(
            spark, name, hostile_export, task_waves
        )
        assert rows == expected
        if was_retried:
            break
    assert was_retried
