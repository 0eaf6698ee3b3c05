"""Tests for shared storage, broadcast limits, concurrent jobs and the job registry."""

import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tallyhouse.jobs import all_jobs
from tallyhouse.session import (
    MAX_BROADCAST_BYTES,
    get_broadcast_limit,
    map_concurrently,
    materialize,
    get_shared_folder,
)
from tallyhouse.sources.export import unpack_landing
from tallyhouse.sql_definitions import sql_for
from tests.support import to_multiset, connect_duckdb, settings


@contextmanager
def shared_at(spark, folder):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": folder}):
            yield


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with shared_at(spark, tmp_path):
        df = materialize(spark.range(0, 5, numPartitions=2))
        assert get_shared_folder(spark).startswith(f"file:{tmp_path}/")
    assert len(list(tmp_path.glob("*/rdd-*/part-*"))) == 2
    assert df.count() == 5


@pytest.mark.parametrize("name", ["load_bronze_erp"])
def test_jobs_support_shared_folder_on_hadoop_filesystem(
    spark, tmp_path, hostile_export, name
):
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    with shared_at(spark, f"viewfs://{mount_table}/shared"):
        rows = to_multiset(all_jobs()[name](spark, hostile_export))
    assert rows == to_multiset(
        connect_duckdb(hostile_export).sql(sql_for(name)).to_arrow_table()
    )
    assert list(tmp_path.glob("*/rehearsal-*/warehouse/_commits"))


def test_unpack_landing_preserves_bytes_on_local_and_hadoop_filesystems(
    spark, tmp_path
):
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    contents = [
        "",
        "\n",
        "h\n1",
        "h\r\n1\r\n",
        "h\n1\r",
        "\N{BYTE ORDER MARK}h\né😀",
        "h\n\n",
        " ",
    ]
    files = {
        f"source_crm/{index} +%.csv": content for index, content in enumerate(contents)
    }
    files_df = spark.createDataFrame(
        list(files.items()), "file_path string, file_content string"
    )
    for name, root in (
        ("mount", tmp_path),
        ("store", f"viewfs://{mount_table}/shared"),
    ):
        unpack_landing(files_df, f"{root}/{name}")
        assert {
            path: (tmp_path / name / path).read_bytes().decode() for path in files
        } == files


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_broadcast_limit_respects_session_config_and_smallest_heap(spark):
    assert get_broadcast_limit(spark) == 128 * 2**20
    with settings(spark, {MAX_BROADCAST_BYTES: "2k"}):
        assert get_broadcast_limit(spark) == 2048
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert get_broadcast_limit(spark) < 0
    default_cluster_jsc = SimpleNamespace(isLocal=lambda: False, sc=spark._jsc.sc)
    assert (
        get_broadcast_limit(
            SimpleNamespace(conf=spark.conf, _jvm=spark._jvm, _jsc=default_cluster_jsc)
        )
        == 2**25
    )


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    completed_counts = []

    def run_job(divisor: int) -> None:
        completed_counts.append(spark.range(10 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(completed_counts) == [5, 10]


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in all_jobs() if f"| `{name}`" not in job_docs] == []
