import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.isolation_forest import fit_isolation_forest
from tallyhouse.llm.quality_rules import (
    drop_low_quality,
    fit_quality_rules,
    apply_quality_rules,
    measure_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    make_labels_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aAé# \n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    half_repeated = " ".join([*map(str, range(25))] * 2 + [*map(str, range(100, 150))])
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        half_repeated,
        half_repeated[:-4],
        generate_prose(rng, 120_000),
    ]
    actual_df = measure_documents(
        with_conflicting_columns(documents(spark, texts))
    ).select(BASE_COLUMNS)
    assert to_multiset(actual_df) == to_multiset(
        brute_force(*row) for row in enumerate(texts)
    )


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(500, 2)), [[9, 9]]])
    anomaly_scores = fit_isolation_forest(
        points, trees=100, points_per_tree=256
    ).anomaly(points)
    assert anomaly_scores.argmax() == 500
    assert anomaly_scores[500] > 0.7 > 0.5 > np.median(anomaly_scores)


def test_labels_determine_which_anomalies_are_rejected(spark):
    rng = random.Random(2)
    clean_texts = [generate_prose(rng, rng.randrange(60, 400)) for _ in range(600)]
    repeated_line_texts = [
        f"{text}\n{'la le li lo lu\n' * 3}" for text in clean_texts[:40]
    ]
    # Add symbol noise to simulate low-quality documents.
    noisy_texts = [text.replace(" ", "## ") for text in clean_texts[:40]]
    texts = [
        *noisy_texts,
        *repeated_line_texts,
        *clean_texts,
        generate_prose(rng, 20_000),
        "short",
        None,
    ]
    labels = [None if index % 2 else int(index >= 40) for index in range(680)]
    docs = with_conflicting_columns(documents(spark, texts))
    stats_df = measure_documents(docs)
    rules = fit_quality_rules(stats_df, make_labels_df(spark, labels))

    assert (
        collect_ordered_by_id(apply_quality_rules(stats_df, rules), "rejected_for")
        == ["symbols"] * 40 + [None] * 641 + ["base"] * 2
    )
    filtered_df = drop_low_quality(docs.union(docs), rules)
    assert filtered_df.columns == docs.columns
    assert collect_ordered_by_id(filtered_df.select("doc_id"), "doc_id") == sorted(
        [*range(40, 681)] * 2
    )


@pytest.mark.parametrize("labels", [[], [1], [1, 1, 1], [None, None, 0]])
def test_only_base_rules_apply_without_informative_labels(spark, labels):
    text = generate_prose(random.Random(3), 80)
    stats_df = measure_documents(documents(spark, [text, text, None]))
    rules = fit_quality_rules(stats_df, make_labels_df(spark, labels))
    assert collect_ordered_by_id(apply_quality_rules(stats_df, rules), "kept") == [
        True,
        True,
        False,
    ]


def test_handles_empty_input(spark):
    stats_df = measure_documents(documents(spark, []))
    assert (
        apply_quality_rules(
            stats_df, fit_quality_rules(stats_df, make_labels_df(spark, [0, 1]))
        ).count()
        == 0
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    stats_df = measure_documents(queries.read_table(spark, corpus_dir, "documents"))
    labels = queries.read_labels(spark, corpus_dir, "quality")
    predictions_df = apply_quality_rules(
        stats_df, fit_quality_rules(stats_df, labels.filter("doc_id % 2 = 0"))
    )
    held_out_df = predictions_df.filter("n_words >= 50 AND doc_id % 2 = 1").join(
        labels, "doc_id"
    )
    pass_rate_by_label = dict(
        held_out_df.selectExpr("label", "int(kept) AS kept")
        .groupBy("label")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.995
    assert pass_rate_by_label[0] < 0.05
