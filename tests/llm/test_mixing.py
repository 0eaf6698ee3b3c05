import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import mixing, queries
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, settings

SCHEMA = "doc_id long, text string, source string"


def brute_force_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        total_weight = sum(
            weights[source] for source in sources if source not in capped
        )
        shares = {
            source: remaining_budget * weights[source] / total_weight
            for source in sources
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2 * source_sizes[source]
                for source, share in shares.items()
                if share > 2 * source_sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def check_plan(rows, plan_rows):
    source_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    sampled_words = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = brute_force_targets(source_sizes)
    rows_by_id = {row[0]: row for row in rows}
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        _, text, source = rows_by_id[row.doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.size * row.copies <= 2 * row.size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "￿", "😀", "", None], [30, 1, 2, 3, 9, 1, 5, 4], k=3000
    )
    texts = [(" w" * rng.randrange(60), source) for source in sources]
    edge_cases = [(text, "odd") for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        ("long " * 100_000, "lone"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts + edge_cases)]


def test_sources_are_within_half_a_document_of_target_after_many_refinements(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 4)
    docs = with_conflicting_columns(table(spark, rows, SCHEMA))
    check_plan(
        rows, plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2).collect()
    )


def test_mix_matches_plan_regardless_of_partitioning_and_join_strategy(spark, rows):
    rows = [*rows, *rows[:50], (None, "no id", "a"), (None, None, None)]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA, partitions=7))
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    plan_rows = plan_mix(table(spark, rows, SCHEMA), weights, 1.5, 2).collect()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        mixed_df = mix_sources(docs, weights, 1.5, 2)
        assert mixed_df.columns == docs.columns
        assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
            (row.doc_id,) for row in plan_rows for _ in range(row.copies)
        )


def test_larger_budget_yields_superset_and_unweighted_sources_are_excluded(spark, rows):
    docs = table(spark, rows, SCHEMA)
    weights = table(
        spark,
        [("hot", 1.0), (None, 2.0), ("a", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )
    small_budget_ids, large_budget_ids = (
        {row.doc_id for row in mix_sources(docs, weights, budget).collect()}
        for budget in (0.03, 0.1)
    )
    assert small_budget_ids < large_budget_ids
    assert {rows[doc_id][2] for doc_id in large_budget_ids} == {"hot", None}


@pytest.mark.parametrize("few", [[], [(1, None, None), (2, "", "a")]])
def test_handles_input_without_words(spark, few):
    docs = table(spark, few, SCHEMA)
    assert to_multiset(
        plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2)
    ) == to_multiset((row[0], 0, 0, 0.0, 0, 0) for row in few)


def test_sample_corpus_is_mixed_without_python_udfs(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    plan_df = queries.source_mix(spark, corpus_dir)
    docs = queries.read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", "source"
    )
    check_plan(docs.collect(), plan_df.collect())
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()
