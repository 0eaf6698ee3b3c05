"""Cluster requirements for the operators: no task skew from hot keys, and identical results after shuffle output loss."""

import random
import re
import threading

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.chat import format_turns
from tests.llm.corpus import generate_prose, table
from tests.support import to_multiset, run_cases_concurrently, settings, start_session
from tests.test_lost_executors import MANY_SHUFFLES_CONF, lose_shuffle_output
from tests.test_scale import SMALL_CLUSTER_CONF, read_traces

ROWS, PARTITIONS = 12_000, 12
JOBS = {
    "near_duplicates": queries.near_duplicate_components,
    "mixing": queries.source_mix,
    "packing": queries.packed_pieces,
    "articles": queries.page_articles,
    "chat": lambda spark, corpus_dir: format_turns(
        queries.read_table(spark, corpus_dir, "conversations")
    ).drop("segments"),
}


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Write synthetic tables where a single text, source, host and conversation each account for a third of the rows."""
    spark = start_session()
    corpus_dir = tmp_path_factory.mktemp("skewed")
    rng = random.Random(1)
    duplicate_text = generate_prose(rng, 30)
    shared_prefix = generate_prose(rng, 12)

    def choose_skewed(hot_value, other_value):
        return hot_value if rng.random() < 1 / 3 else other_value

    documents = [
        (
            i,
            choose_skewed(duplicate_text, f"{shared_prefix} {generate_prose(rng, 30)}"),
            choose_skewed("hot", f"s{i % 50}"),
        )
        for i in range(ROWS)
    ]
    pages = [
        (
            i,
            f"http://{choose_skewed('hot', i % 500)}.example/",
            f"<p>{generate_prose(rng, 5)}",
        )
        for i in range(ROWS)
    ]
    turns = [(choose_skewed(0, i // 4), i, "user", "hello") for i in range(ROWS)]
    for name, rows, schema in (
        ("documents", documents, "doc_id long, text string, source string"),
        ("pages", pages, "page_id long, url string, html string"),
        ("conversations", turns, "conv_id long, turn long, role string, text string"),
    ):
        table(spark, rows, schema, partitions=8).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def undisturbed(skewed, tmp_path_factory):
    """Return each job's baseline trace and result rows, using a session scaled down to match the data."""
    event_log_dir = tmp_path_factory.mktemp("events")
    event_log_conf = {
        "enabled": "true",
        "dir": str(event_log_dir),
        "compress": "false",
        "rolling.enabled": "false",
    }
    cluster_conf = SMALL_CLUSTER_CONF | {
        "spark.sql.shuffle.partitions": str(PARTITIONS)
    }
    start_session().stop()
    with start_session(
        cluster_conf
        | {f"spark.eventLog.{key}": value for key, value in event_log_conf.items()}
    ) as spark:

        def run_job(name):
            spark.sparkContext.setLocalProperty("job", name)
            return to_multiset(JOBS[name](spark, skewed).toArrow())

        futures = run_cases_concurrently(run_job, JOBS)
    traces = read_traces(next(event_log_dir.glob("local-*")))
    return {name: (traces[name], futures[name].result()) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_have_no_skewed_tasks_or_cross_joins(undisturbed, name):
    trace, _ = undisturbed[name]
    assert (
        max(max(tasks, default=0) - sum(tasks) // PARTITIONS for tasks in trace.stages)
        <= ROWS // 5
    )
    assert not [
        node
        for node in trace.nodes
        if re.match("CartesianProduct|BroadcastNestedLoopJoin", node)
    ]


def test_mixing_uses_no_python_udfs(undisturbed):
    trace, _ = undisturbed["mixing"]
    assert trace.nodes and not [
        node for node in trace.nodes if re.match(r"\w*(Python|Pandas|Arrow)", node)
    ]


@pytest.mark.parametrize("name", ["near_duplicates", "packing"])
def test_results_are_unchanged_after_shuffle_recomputation(skewed, undisturbed, name):
    spark, injected_failures = start_session(), set()
    # A stage can finish before the failure is injected. If so, rerun the job with longer stages.
    for partitions in (32, 256, 2048):
        done = threading.Event()
        fault_injector = threading.Thread(
            target=lose_shuffle_output, args=(spark, done, injected_failures)
        )
        fault_injector.start()
        try:
            with settings(
                spark, MANY_SHUFFLES_CONF | {"spark.sql.shuffle.partitions": partitions}
            ):
                assert (
                    to_multiset(JOBS[name](spark, skewed).toArrow())
                    == undisturbed[name][1]
                )
        finally:
            done.set()
            fault_injector.join()
        if injected_failures:
            break
    assert injected_failures
