import random
from collections import Counter
from unittest.mock import Mock

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_and_count_sequences
from tests.support import to_multiset

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"


def write_corpus(spark, corpus_dir, documents, labels):
    with_conflicting_columns(table(spark, documents, DOCUMENTS)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, labels, LABELS).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write 300 clean documents, then 50 with a synthetic insult, 50 with symbol noise and 50 exact or near duplicates."""
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randrange(80, 300)) for _ in range(400)]
    texts[300:350] = [f"{text} zork" for text in texts[300:350]]
    texts[350:] = [text.replace(" ", " %% ") for text in texts[350:]]
    texts += [text + " again" * (index % 2) for index, text in enumerate(texts[:50])]
    rows = [
        (doc_id, text, rng.choice(["a", "b", None]))
        for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    labels = [
        (doc_id, int(doc_id < 350), int(300 <= doc_id < 350))
        for doc_id in range(400)
        if doc_id % 4
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*rows, *rows[:10]],
        [*labels, (None, None, None)],
    )


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in STAGES:
        assert docs.columns == input_columns
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.collect() if name != "packing" or row.piece == 0
        )

    assert set(range(450 + len(EDGE_CASE_TEXTS))) - set(
        ids_by_stage["toxicity"]
    ) == set(range(300, 350))
    assert set(ids_by_stage["quality_rules"]) == {*range(300), *range(400, 450)}
    assert ids_by_stage["near_duplicates"] == Counter(range(300))
    assert max(ids_by_stage["mixing"].values()) == 2
    assert ids_by_stage["mixing"].total() == pytest.approx(450, abs=20)
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]
    assert validate_and_count_sequences(docs.collect(), 1024) > 0
    assert to_multiset(run(spark, corpus)) == to_multiset(docs)


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    first_stage = Mock(
        side_effect=lambda _, docs, __: docs.filter("doc_id IN (20, 21)")
    )
    second_stage = Mock(side_effect=[OSError("made to fail"), spark.range(1)])
    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(OSError):
        run(spark, corpus, str(tmp_path))
    assert run(spark, corpus, str(tmp_path)).count() == 1
    assert (first_stage.call_count, second_stage.call_args.args[1].count()) == (1, 2)


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
