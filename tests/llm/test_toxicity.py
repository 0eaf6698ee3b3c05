import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.factorization_machine import FactorizationMachine
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    make_labels_df,
    generate_prose,
    table,
    with_conflicting_columns,
)

# Synthetic placeholders for insults and group names.
INSULTS = ["zork", "blarg", "snit"]
GROUPS = ["wugs", "daxes", "feps"]


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.2) for _ in range(600)]
    texts = [
        f"{generate_prose(rng, 30)} {rng.choice(INSULTS) * label} {generate_prose(rng, rng.randrange(200))}"
        for label in labels
    ]
    return train_toxicity(
        with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS])),
        make_labels_df(spark, [*labels, 0, 0, None]),
    )


def test_logits_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    model = FactorizationMachine(0.3, weights, factors)
    expected = [
        0.3
        + weights[active_features].sum()
        + sum(factors[a] @ factors[b] for a, b in combinations(active_features, 2))
        for active_features in ([0, 2, 5], [], [4], [1, 2, 3, 4])
    ]
    assert model.logits(
        np.array([0, 2, 5, 4, 1, 2, 3, 4]), np.array([0, 3, 3, 4, 8])
    ) == pytest.approx(expected)


def test_learns_pairwise_interactions_that_linear_model_cannot(spark):
    """Each insult is toxic only when paired with one group, so no single word predicts the label."""
    rng = random.Random(2)
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(3000)]
    texts = [
        f"{INSULTS[insult]} {generate_prose(rng, 40)} {GROUPS[group]}"
        for insult, group in pairs
    ]
    labels = [int(insult == group) for insult, group in pairs]
    docs = documents(spark, texts)
    scores = collect_ordered_by_id(
        score_toxicity(
            docs, train_toxicity(docs, make_labels_df(spark, labels[:2000]))
        ),
        "score",
    )
    assert np.mean((np.array(scores) >= 0.7)[2000:] == labels[2000:]) > 0.97


def test_every_insult_in_large_vocabulary_increases_score(spark):
    # Synthetic placeholders for insults in many languages. Each appears in four toxic texts.
    rng = random.Random(4)
    insults = [f"z{i:04}" for i in range(6000)]
    occurrences = [
        insult for _ in range(4) for insult in rng.sample(insults, len(insults))
    ]
    toxic_texts = [
        f"{generate_prose(rng, 5)} {' '.join(occurrences[start : start + 4])}"
        for start in range(0, len(occurrences), 4)
    ]
    clean_texts = [generate_prose(rng, 5) for _ in toxic_texts]
    model = train_toxicity(
        documents(spark, toxic_texts + clean_texts),
        make_labels_df(spark, [1] * len(toxic_texts) + [0] * len(clean_texts)),
    )
    unseen_texts = [
        " ".join(insults[start : start + 4]) for start in range(0, len(insults), 4)
    ]
    baseline_score, *scores = collect_ordered_by_id(
        score_toxicity(documents(spark, ["", *insults, *unseen_texts]), model), "score"
    )
    assert baseline_score < 0.3
    assert sum(score > baseline_score for score in scores[: len(insults)]) == len(
        insults
    )
    assert np.mean(np.array(scores[len(insults) :]) >= 0.7) > 0.97


def test_training_keeps_one_copy_of_sample_features_in_memory(spark):
    # Each synthetic word maps to one four-byte feature.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(600)]
    num_rows = 12_000
    words_per_row = 400
    texts = [
        " ".join(rng.sample(words, words_per_row) + INSULTS[: i % 2])
        for i in range(num_rows)
    ]
    docs = documents(spark, texts)
    labels = make_labels_df(spark, [i % 2 for i in range(num_rows)])
    tracemalloc.start()
    try:
        model = train_toxicity(docs, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5 * 4 * num_rows * words_per_row
    clean_score, toxic_score = collect_ordered_by_id(
        score_toxicity(documents(spark, texts[:2]), model), "score"
    )
    assert clean_score < 0.3 < 0.7 < toxic_score


def test_detects_insult_at_end_of_long_text_without_flagging_edge_cases(
    spark, insult_model
):
    long_text = generate_prose(random.Random(3), 100_000)
    scores = collect_ordered_by_id(
        score_toxicity(
            documents(spark, [f"{long_text} ZORK!", long_text, *EDGE_CASE_TEXTS]),
            insult_model,
        ),
        "score",
    )
    assert scores[0] > 0.7
    assert all(0 <= score < 0.7 for score in scores[1:])
    assert scores[2] == scores[3]


def test_filter_preserves_clean_rows(spark, insult_model):
    rows = [
        (1, "an be"),
        (1, "an be"),
        (None, None),
        (2, "an snit be"),
        (None, "blarg"),
    ]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    filtered_df = drop_toxic(docs, insult_model, 0.7)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [0, 1, 1]
    assert drop_toxic(docs.limit(0), insult_model, 0.7).count() == 0


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [([], [1, 0], 0.5), (["a"], [], 0.5), (["a", "b"], [0], 0.25)],
)
def test_score_is_constant_when_a_class_is_missing(spark, texts, labels, score):
    model = train_toxicity(documents(spark, texts), make_labels_df(spark, labels))
    assert collect_ordered_by_id(
        score_toxicity(documents(spark, ["zork", None]), model), "score"
    ) == pytest.approx([score] * 2)


def test_handles_two_labelled_texts_with_no_shared_terms(spark):
    docs = documents(spark, [None, "zork"])
    model = train_toxicity(docs, make_labels_df(spark, [0, 1]))
    assert collect_ordered_by_id(score_toxicity(docs, model), "score") == pytest.approx(
        [0.5] * 2
    )


def test_empty_text_is_not_toxic_despite_label_noise(spark):
    docs = documents(spark, ["", "an"] * 20 + ["an be"] * 20)
    model = train_toxicity(docs, make_labels_df(spark, [1] * 40 + [0] * 20))
    assert collect_ordered_by_id(score_toxicity(docs, model), "score")[0] <= 0.5


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels = queries.read_table(spark, corpus_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / predicted_positives > 0.93
    assert true_positives / actual_positives > 0.85
