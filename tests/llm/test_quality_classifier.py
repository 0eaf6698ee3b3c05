import random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality_classifier import score_quality, train_quality_classifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    make_labels_df,
    generate_prose,
    with_conflicting_columns,
)


def corrupt_text(text):
    """Uppercase the text and add punctuation noise to simulate a low-quality document."""
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    labels = [int(rng.random() < 0.8) for _ in range(400)]
    texts = [generate_prose(rng, rng.randrange(5, 300)) for _ in labels]
    return [
        text if label else corrupt_text(text)
        for text, label in zip(texts, labels, strict=True)
    ], labels


@pytest.fixture(scope="module")
def classifier(spark, examples):
    texts, labels = examples
    docs = with_conflicting_columns(documents(spark, texts))
    return train_quality_classifier(
        docs.union(docs), make_labels_df(spark, labels[:300])
    )


def test_classifies_held_out_texts(spark, examples, classifier):
    texts, labels = examples
    scores = collect_ordered_by_id(
        score_quality(documents(spark, texts[300:]), classifier), "score"
    )
    assert [int(score >= 0.3) for score in scores] == labels[300:]


def test_scores_long_texts_in_full_and_handles_edge_cases(spark, classifier):
    rng = random.Random(2)
    long_text = generate_prose(rng, 100_000)
    texts = [
        long_text,
        f"{generate_prose(rng, 5000)} {corrupt_text(long_text)}",
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_ordered_by_id(
        score_quality(with_conflicting_columns(documents(spark, texts)), classifier),
        "score",
    )
    assert scores[0] > 0.9 > 0.1 > scores[1]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[2] == scores[3]
    assert score_quality(documents(spark, []), classifier).count() == 0


def test_dictionaries_exclude_boilerplate_shared_by_both_classes(spark, examples):
    texts, labels = examples
    boilerplate = (
        "Anyone may copy this work if this notice is kept with every copy of it."
    )
    docs = documents(spark, [f"{boilerplate} {text}" for text in texts])
    dictionaries = train_quality_classifier(
        docs, make_labels_df(spark, labels)
    ).dictionaries
    assert all(dictionaries) and not any(
        b"this notice" in dictionary for dictionary in dictionaries
    )


@pytest.mark.parametrize(
    "budget", [{}, {"bytes_per_label": 100_000}], ids=["whole", "drawn"]
)
def test_low_quality_dictionary_includes_noise_after_clean_prefix(spark, budget):
    rng = random.Random(3)
    labels = [0, 1] * 100
    texts = [
        f"{generate_prose(rng, 600)} {generate_prose(rng, 300) if label else corrupt_text(generate_prose(rng, 300))}"
        for label in labels
    ]
    (low_quality_dict, high_quality_dict), retrained_dicts = (
        train_quality_classifier(
            documents(spark, texts, partitions), make_labels_df(spark, labels), **budget
        ).dictionaries
        for partitions in (3, 7)
    )
    assert low_quality_dict.count(b"!! ") > 100 and b"!! " not in high_quality_dict
    assert retrained_dicts == (low_quality_dict, high_quality_dict)


def test_model_is_independent_of_partitioning_and_duplicate_rows(
    spark, examples, classifier
):
    texts, labels = examples
    retrained = train_quality_classifier(
        documents(spark, texts, partitions=7), make_labels_df(spark, labels[:300])
    )
    assert retrained.dictionaries == classifier.dictionaries
    assert np.array_equal(retrained.calibration, classifier.calibration)


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [([], [], 0.5), (["a", "b"], [1, None], 0.75), (["a", None], [0, 1], 0.5)],
)
def test_score_is_constant_with_too_few_labels(spark, texts, labels, score):
    classifier = train_quality_classifier(
        documents(spark, texts), make_labels_df(spark, labels)
    )
    assert collect_ordered_by_id(
        score_quality(documents(spark, ["a b c", None]), classifier), "score"
    ) == pytest.approx([score] * 2)


def test_handles_texts_too_short_for_dictionary_training(spark):
    docs = documents(spark, [None, *"abcdefghijklmnopqrs"])
    scores = collect_ordered_by_id(
        score_quality(
            docs, train_quality_classifier(docs, make_labels_df(spark, [0, 1] * 10))
        ),
        "score",
    )
    assert all(0 <= score <= 1 for score in scores)


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels = queries.read_table(spark, corpus_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    accuracy, bias = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(score - quality)"
    ).first()
    assert accuracy > 0.98
    assert abs(bias) < 0.02
