"""Tests for file listing overhead when loading many files. All test files are synthetic."""

from tallyhouse.feeds import LOCATIONS
from tallyhouse.sources.landing import Landing
from tallyhouse.streaming import arrivals
from tests.support import DAY_1, to_multiset, write_landing_file


def write_location_files(landing, file_count: int) -> list[tuple[str]]:
    for i in range(file_count):
        write_landing_file(landing, LOCATIONS, f"_{i}", f"K{i},DE")
    return [(f"K{i}",) for i in range(file_count)]


def test_stream_processes_backlog_with_one_listing_and_fewer_tasks_than_files(
    spark, warehouse, landing, monkeypatch
):
    listing_calls, sc = [], spark.sparkContext
    monkeypatch.setattr(
        arrivals, "Landing", lambda *args: listing_calls.append(args) or Landing(*args)
    )
    files_per_batch = 4 * sc.defaultParallelism + 40
    expected = write_location_files(landing, files_per_batch + 1)
    load = arrivals.load_on_arrival(
        warehouse, str(landing), run_time=DAY_1, max_files=files_per_batch
    )
    load.bronze.awaitTermination()
    load.stop()
    assert to_multiset(
        warehouse.read(LOCATIONS.bronze_table).select("cid")
    ) == to_multiset(expected)
    assert len(listing_calls) == 1
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(load.bronze.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < files_per_batch
