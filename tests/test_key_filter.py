"""Tests for Bloom filters on keys and how they reduce shuffling in large merges. All test data is synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhouse import Warehouse
from tallyhouse.operators.key_filter import flag_bloom_matches
from tallyhouse.operators.upsert import upsert
from tallyhouse.session import MAX_BROADCAST_BYTES, materialize
from tallyhouse.sources.merge import merge_into
from tests.support import to_multiset, settings
from tests.test_data_movement import count_shuffled_rows
from tests.test_large_reloads import RecordingWarehouse


@pytest.mark.parametrize(
    ("limit", "most_others"), [("1m", 200), ("1k", 9000), ("0", 9000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, most_others):
    key_hashes = spark.range(1000).select(F.xxhash64("id"))
    with settings(spark, {MAX_BROADCAST_BYTES: limit}):
        flagged = flag_bloom_matches(
            spark.range(10_000), F.xxhash64("id"), key_hashes, 1000, "likely"
        ).filter("likely")
    assert flagged.filter("id < 1000").count() == 1000
    assert flagged.filter("id >= 1000").count() <= most_others


def test_merge_avoids_shuffling_all_target_keys_when_source_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        "tallyhouse.sources.merge.materialize",
        lambda df: materialized.append(df) or materialize(df),
    )
    warehouse = Warehouse(spark, str(tmp_path), small_table_bytes=0, named=False)
    updates = spark.range(0, 20_000, 100)
    inserts = spark.range(20_000, 22_000)
    source = updates.union(inserts).selectExpr("id", "1 AS value")
    broadcast_conf = {
        MAX_BROADCAST_BYTES: "40k",
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    with settings(spark, broadcast_conf), warehouse.change() as change:
        change.append("live.items", spark.range(20_000).selectExpr("id", "0 AS value"))
        merge_into(change, "live.items", source, ["id"], partial(upsert, keys=["id"]))
        assert (
            max(count for df in materialized for count in count_shuffled_rows(df))
            < 3000
        )
    expected = [(key, int(key % 100 == 0 or key >= 20_000)) for key in range(22_000)]
    assert to_multiset(warehouse.read("live.items")) == to_multiset(expected)


def test_merge_avoids_shuffling_unchanged_rows_when_updates_exceed_broadcast_limit(
    spark, tmp_path
):
    warehouse = RecordingWarehouse(spark, tmp_path)
    updated_keys = range(0, 20_000, 20)
    source = spark.range(
        updated_keys.start, updated_keys.stop, updated_keys.step
    ).selectExpr("id", "1 AS value")
    broadcast_conf = {
        MAX_BROADCAST_BYTES: "8k",
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    with settings(spark, broadcast_conf), warehouse.change() as change:
        change.append("live.items", spark.range(20_000).selectExpr("id", "0 AS value"))
        merge_result = merge_into(
            change, "live.items", source, ["id"], partial(upsert, keys=["id"])
        )
        assert max(count_shuffled_rows(warehouse.written["live.items"])) < 2 * len(
            updated_keys
        )
    assert to_multiset(merge_result.removed) == to_multiset(
        (key, 0) for key in updated_keys
    )
    assert to_multiset(warehouse.read("live.items")) == to_multiset(
        (key, int(key in updated_keys)) for key in range(20_000)
    )
