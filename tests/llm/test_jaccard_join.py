import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from tallyhouse.llm import jaccard_join as joining
from tallyhouse.llm import queries, shingles
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tallyhouse.sql_definitions import sql_for
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, settings


def brute_force(rows, threshold=Fraction(4, 5), shingle_size=5):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update([left, right])
            if components[left] is not components[right]:
                for member in (merged := components[left] | components[right]):
                    components[member] = merged
    doc_ids = [doc_id for doc_id, _ in rows]
    component_ids = [
        min(
            (doc_ids[member] for member in members if doc_ids[member] is not None),
            default=None,
        )
        for members in components
    ]
    return [
        (doc_ids[index], len(shingle_sets[index]), component_ids[index], degrees[index])
        for index in range(len(rows))
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["same", f"own{rng.random()}", ""]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded_texts():
    """Generate a near-duplicate cluster, a long chain, exact duplicates, a shared passage, templated texts and edge cases."""
    rng = random.Random(1)
    base_text = generate_prose(rng, 120)
    passage = generate_prose(rng, 70)
    chain_words = generate_prose(rng, 500).split()
    texts = [
        apply_random_edits(rng, base_text, rng.choice([0, 1, 1, 2, 2, 3, 5]))
        for _ in range(200)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [f"{passage} {generate_prose(rng, rng.randrange(40))}" for _ in range(80)]
    for template, num_extra_words in (
        (passage, 1),
        (passage, 12),
        (generate_prose(rng, 70), 12),
    ):
        texts += [
            f"{template} {f'filled{rng.random()} ' * 4}{generate_prose(rng, num_extra_words - 1)}"
            for _ in range(20)
        ]
    texts += [
        base_text.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_prose(rng, 60) for _ in range(40)],
    ]
    texts += [
        long_text := generate_prose(rng, 60_000),
        apply_random_edits(rng, long_text, 500),
        apply_random_edits(rng, long_text, 5000),
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(joining, "TILE_SETS", 16)
    monkeypatch.setattr(shingles, "CENSUS_BLOCK", 10_000)


def test_components_and_link_counts_match_brute_force_across_tiles(
    spark, crowded_texts, small_tiles
):
    actual_df = jaccard_join(with_conflicting_columns(documents(spark, crowded_texts)))
    assert to_multiset(actual_df) == to_multiset(
        brute_force(list(enumerate(crowded_texts)))
    )


def test_skipping_connected_tiles_preserves_components_with_broadcast_disabled(
    spark, crowded_texts, small_tiles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = to_multiset(
            jaccard_join(documents(spark, crowded_texts), count_links=False)
        )
    assert actual == to_multiset(
        row[:3] for row in brute_force(list(enumerate(crowded_texts)))
    )


@pytest.mark.parametrize(("threshold", "width"), [("2/3", 2), ("4/5", 1), ("1", 3)])
def test_small_vocabulary_matches_brute_force_across_thresholds_and_shingle_sizes(
    spark, threshold, width
):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdefghijkl"[: 12 // width], k=rng.randrange(14)))
        for _ in range(200)
    ]
    expected = brute_force(list(enumerate(texts)), Fraction(threshold), width)
    assert to_multiset(
        jaccard_join(documents(spark, texts), float(Fraction(threshold)), width)
    ) == to_multiset(expected)


def test_similarity_threshold_is_inclusive(spark):
    text_specs = [("a", 104), ("a", 84), ("b", 104), ("b", 83)]
    texts = [
        " ".join(f"{prefix}{number}" for number in range(num_words))
        for prefix, num_words in text_specs
    ]
    expected = [(0, 100, 0, 1), (1, 80, 0, 1), (2, 100, 2, 0), (3, 79, 3, 0)]
    assert to_multiset(jaccard_join(documents(spark, texts))) == to_multiset(expected)


def test_links_are_not_double_counted_with_empty_tiles(spark, monkeypatch):
    monkeypatch.setattr(joining, "TILE_SHINGLES", 1)
    rng = random.Random(4)
    base_text = generate_prose(rng, 400)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(12)]
    assert to_multiset(jaccard_join(documents(spark, texts))) == to_multiset(
        brute_force(list(enumerate(texts)))
    )


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    rng = random.Random(3)
    text_a, text_b, text_c, text_d = (generate_prose(rng, 80) for _ in range(4))
    expected = [
        (1, text_a),
        (5, text_b),
        (None, text_c),
        (7, text_d),
        (8, ""),
        (8, ""),
        (None, None),
    ]
    rows = [
        *expected,
        (1, text_a),
        (5, f"{text_a} more"),
        (None, text_b),
        (None, text_c),
        (9, text_d),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    assert to_multiset(jaccard_join(docs_df)) == to_multiset(brute_force(rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force_and_reference_sql(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    rows = (
        queries.read_table(spark, dataset_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{dataset_dir}/documents.parquet'"
    )
    sql_result = connection.sql(sql_for("near_duplicate_components")).to_arrow_table()
    assert (
        to_multiset(queries.near_duplicate_components(spark, dataset_dir))
        == to_multiset(brute_force(rows))
        == to_multiset(sql_result)
    )
