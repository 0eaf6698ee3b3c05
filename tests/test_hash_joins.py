"""Tests for adaptive join selection in SQL queries whose input sizes are only known at runtime."""

from tallyhouse.session import prefer_hash_joins
from tests.support import settings

QUERY = "SELECT count(*) FROM range(5000) JOIN (SELECT DISTINCT id % 1000 AS id FROM range(2000)) USING (id)"


def get_final_plan(spark) -> str:
    df = spark.sql(QUERY)
    assert df.collect()[0][0] == 1000
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def test_small_runtime_input_uses_hash_join_only_inside_context_manager(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        with prefer_hash_joins(spark):
            assert "SortMergeJoin" not in get_final_plan(spark)
        assert "SortMergeJoin" in get_final_plan(spark)


def test_does_not_broadcast_when_broadcast_joins_are_disabled(spark):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), prefer_hash_joins(spark):
        assert "Broadcast" not in get_final_plan(spark)


def test_preserves_existing_adaptive_broadcast_threshold(spark):
    with settings(
        spark, {(conf_key := "spark.sql.adaptive.autoBroadcastJoinThreshold"): "7"}
    ):
        with prefer_hash_joins(spark):
            assert spark.conf.get(conf_key) == "7"
        assert spark.conf.get(conf_key) == "7"
