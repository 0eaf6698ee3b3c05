"""Tests for shuffle and sort behavior in gold loads with large dimensions. All test data is synthetic."""

import pytest
from tallyhouse.operators.joins import Lookup, look_up
from tallyhouse.session import MAX_BROADCAST_BYTES
from tests.support import to_multiset, settings


@pytest.mark.parametrize(
    ("limit", "join"), [("20k", "ShuffledHashJoin"), ("1k", "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_when_lookup_partitions_are_too_large_to_hash(
    spark, limit, join
):
    lookup = Lookup(spark.range(1000).selectExpr("id", "-id AS value"), "id", 1000)
    with settings(
        spark, {MAX_BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        joined = look_up(spark.range(1100), "id", lookup)
        assert to_multiset(joined) == to_multiset(
            (key, -key if key < 1000 else None) for key in range(1100)
        )
    assert join in joined._jdf.queryExecution().executedPlan().toString()
