"""Tests that compare the generic operators with brute-force results on inputs with hot keys, ties and nulls."""

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cube import cube_with_distinct_counts
from tallyhouse.operators.dedup import deduplicate_by_precedence
from tallyhouse.operators.joins import Lookup, look_up
from tallyhouse.operators.medians import mark_median_rows
from tallyhouse.operators.ordering import (
    number_rows,
    rank_descending,
    add_preceding_aggregates,
)
from tallyhouse.operators.tallies import compare_rows
from tallyhouse.operators.upsert import upsert
from tallyhouse.operators.validity import close_versions, join_as_of
from tallyhouse.session import MAX_BROADCAST_BYTES
from tests.support import to_multiset, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Prevent small inputs from coalescing into one partition, which would leave cross-partition logic untested."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        },
    ):
        yield


@pytest.fixture
def chance():
    return random.Random(5)


def day(offset):
    return None if offset is None else date(2020, 1, 1) + timedelta(days=offset)


def test_deduplicate_ranks_nulls_lowest_and_breaks_ties_by_remaining_columns(spark):
    rows = [
        (1, "a", None),
        (1, "b", 1),
        (1, "c", 1),
        (1, None, 1),
        (None, "x", 2),
        (None, "y", 1),
    ]
    df = spark.createDataFrame(rows, "id int, name string, load int")
    deduplicated = deduplicate_by_precedence(df, ["id"], ["load"], sent=F.count("*"))
    assert to_multiset(deduplicated) == to_multiset([(1, "c", 1, 4), (None, "x", 2, 2)])


def test_upsert_overwrites_with_nulls_preserves_insert_only_columns_and_never_matches_null_keys(
    spark,
):
    schema = "id int, value string, since int"
    target = spark.createDataFrame(
        [(1, "old", None), (2, "stays", 2), (None, "junk", 3)], schema
    )
    source = spark.createDataFrame(
        [(1, None, 9), (3, "new", 9), (None, "junk", 3)], schema
    )
    expected = [
        (1, None, None),
        (2, "stays", 2),
        (3, "new", 9),
        (None, "junk", 3),
        (None, "junk", 3),
    ]
    assert to_multiset(
        upsert(target, source, ["id"], insert_only=["since"])
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [0, 3000])
@pytest.mark.parametrize(("limit", "is_salted"), [(2**20, False), (100, True)])
def test_look_up_matches_left_join_whether_broadcast_or_salted(
    spark, chance, rows, limit, is_salted
):
    fact_rows = [
        (chance.choice([None, 0, 0, 1, chance.randrange(80)]), chance.randrange(3))
        for _ in range(rows)
    ]
    facts = spark.createDataFrame(fact_rows, "wanted long, value int")
    dimension = spark.createDataFrame(
        [(key, f"name {key}") for key in (None, 0, *range(50))], "id long, name string"
    )
    with settings(spark, {MAX_BROADCAST_BYTES: limit}):
        joined = look_up(facts, "wanted", Lookup(dimension, "id", at_most=52))
    assert (
        "_salt" in joined._jdf.queryExecution().optimizedPlan().toString()
    ) == is_salted
    assert to_multiset(joined) == to_multiset(
        facts.join(dimension, facts.wanted == dimension.id, "left")
    )


@pytest.mark.parametrize("count", [0, 1, 3, 500])
def test_number_rows_has_no_gaps_and_preserves_sort_order(spark, chance, count):
    values = [chance.choice([0, chance.randrange(1000)]) for _ in range(count)]
    numbered = number_rows(
        spark.createDataFrame([(value,) for value in values], "value int"),
        [F.desc("value")],
        "n",
    )
    assert [tuple(row) for row in numbered.collect()] == list(
        enumerate(sorted(values, reverse=True), 1)
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_preceding_aggregates_accumulate_across_partitions(spark, chance, within):
    keys = [None, None, "hot", "hot", "hot", *"abcxyz"]
    rows = [
        (chance.choice(keys), index, chance.choice([None, *range(-9, 9)]))
        for index in range(600)
    ]
    expected, values_by_group = [], defaultdict(list)
    for key, index, value in rows:
        preceding = values_by_group[key if within else "all"]
        expected.append(
            (key, index, value, sum(preceding), max(preceding, default=None))
        )
        preceding.extend([] if value is None else [value])
    df = spark.createDataFrame(rows, "key string, index int, value int")
    assert to_multiset(
        add_preceding_aggregates(
            df, within, ["index"], {"before": "value"}, {"peak": "value"}
        )
    ) == to_multiset(expected)


def test_rank_descending_matches_window_function(spark, chance):
    rows = [
        (chance.choice([None, "a", "a", "b"]), chance.choice([None, None, *range(40)]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, value int")
    expected = df.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY value DESC NULLS LAST)"
    )
    assert to_multiset(rank_descending(df, ["key"], "value", "rank")) == to_multiset(
        expected
    )


def test_medians_are_exact(spark, chance):
    groups = {
        key: [chance.randrange(-3, 6) for _ in range(key)] for key in range(1, 30)
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    histogram = (
        spark.createDataFrame(rows, "key int, value int")
        .groupBy("key", "value")
        .count()
    )
    medians = (
        mark_median_rows(histogram, ["key"], "value", "count")
        .groupBy("key")
        .avg("middle")
    )
    assert dict(medians.collect()) == {0: None} | {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_close_versions_matches_lead_window_function(spark, chance):
    start_offsets = [None, 0, 0, 0, 1, 30]
    rows = [
        (
            chance.choice([None, "hot", "hot", "a"]),
            day(chance.choice(start_offsets)),
            chance.choice([None, index]),
        )
        for index in range(900)
    ]
    df = spark.createDataFrame(rows, "product string, start date, id int")
    end_date_expr = "lead(start) OVER (PARTITION BY product ORDER BY start NULLS LAST, id NULLS LAST) - 1"
    expected = df.selectExpr("*", end_date_expr)
    assert to_multiset(
        close_versions(df, ["product"], "start", ["id"], "end")
    ) == to_multiset(expected)


def test_join_as_of_selects_latest_version_effective_on_event_date(spark, chance):
    versions = [
        (chance.choice([None, "hot", "hot", "a"]), day(chance.randrange(300)), index)
        for index in range(400)
    ]
    events = [
        (key, day(offset))
        for key in (None, "hot", "a", "unknown")
        for offset in (None, *range(-2, 303))
    ]
    expected = []
    for key, event_date in events:
        candidates = [
            row[1:]
            for row in versions
            if key and event_date and row[0] == key and row[1] <= event_date
        ]
        expected.append((key, event_date, *max(candidates, default=[None] * 2)))
    versions_df = spark.createDataFrame(
        [*versions, ("a", None, -1)], "key string, start date, id int"
    )
    events_df = spark.createDataFrame(events, "key string, day date")
    assert to_multiset(
        join_as_of(
            events_df, Lookup(versions_df, "key", versions_df.count()), "day", "start"
        )
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark, chance):
    nodes = chance.sample(range(10_000), 500)
    chain = nodes[:300]
    star = nodes[300:490]
    cycle = nodes[490:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        (-1, -1),
    ]
    edges += zip(cycle, cycle[1:] + cycle[:1], strict=True)
    components = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), "a", "b"
    )
    assert to_multiset(components) == to_multiset(
        (node, min(group)) for group in (chain, star, cycle) for node in group
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_cube_matches_builtin_cube(spark, chance):
    choices = [[None, 1, 2], [None, "x"], [None, 3, 4], [None, 0, 0, 0, *range(30)]]
    rows = [tuple(map(chance.choice, choices)) for _ in range(300)]
    df = spark.createDataFrame(rows, "a int, b string, v int, who int")
    expected = df.cube("a", "b").agg(
        F.grouping_id().alias("rolled_up"), F.sum("v"), F.count_distinct("who")
    )
    cube = cube_with_distinct_counts(df, ["a", "b"], {"total": "v"}, {"people": "who"})
    assert to_multiset(
        cube.select("a", "b", "rolled_up", "total", "people")
    ) == to_multiset(expected)


def test_compare_rows_counts_duplicates(spark):
    before, after = (
        spark.createDataFrame([(v,) for v in values], "v int")
        for values in ([1, 1, 1, None], [1, None, 2])
    )
    assert compare_rows(before, after).first() == (4, 3, 2, 1)
