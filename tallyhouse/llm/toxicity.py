"""Toxicity scoring with a factorization machine over hashed terms.

Each text is represented as the set of its lowercased words and their stems. Unlike term frequencies,
binary features do not dilute an insult in a long text. The model learns per-term weights and pairwise
interactions, such as a slur that is only abusive when it co-occurs with the name of a group.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.factorization_machine import (
    FactorizationMachine,
    fit_factorization_machine,
    sigmoid,
)
from tallyhouse.llm.hash_table import MISSING, HashTable
from tallyhouse.llm.labelled import sample_labelled
from tallyhouse.llm.text import (
    TextBatch,
    between,
    segmented_unique,
    hash_spans,
    list_array,
    mix64,
    make_text_udf,
)
from tallyhouse.session import materialize

_STEM_BYTES = 5
#: Hash buckets occupy the first feature indices. Terms without dedicated latent factors share their bucket's.
_BUCKETS = 1024


class ToxicityModel(NamedTuple):
    """Toxicity classifier. ``terms`` holds term hashes in feature order; the first ``paired`` have dedicated factors."""

    terms: np.ndarray
    machine: FactorizationMachine
    paired: int = 0

    def score(self, text: Column | str) -> Column:
        """Score the full text's toxicity from 0 to 1, assuming equal class priors. Null is treated as empty."""
        term_index = _build_term_index(self.terms)
        machine = self.machine
        num_paired = self.paired

        def score_batch(texts: TextBatch) -> pa.Array:
            return pa.array(
                sigmoid(
                    machine.logits(*_extract_features(texts, term_index, num_paired))
                )
            )

        return make_text_udf(score_batch, "double")(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 10_000,
    max_terms: int = 4096,
    rank: int = 8,
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``label``; 1 is toxic), using at most ``rows_per_label`` documents per class.

    Every term in two or more toxic texts gets its own weight, with no cap on vocabulary size. Up to
    ``max_terms`` also get dedicated latent factors: half selected by association with the toxic class,
    and half by document frequency within it. The remaining terms interact through shared hash buckets.

    Null labels and labels with no matching document are ignored. If either class is missing, the model
    returns a constant score: the smoothed fraction of toxic labels, or 0.5 if there are no labels.
    """
    sample = sample_labelled(docs, labels, rows_per_label)
    num_clean, num_toxic = (min(total, rows_per_label) for total in sample.totals)
    if not (num_clean and num_toxic):
        constant_model = FactorizationMachine(
            math.log((num_toxic + 0.5) / (num_clean + 0.5)),
            np.empty(0),
            np.empty((0, rank)),
        )
        return ToxicityModel(np.empty(0, np.uint64), constant_model)

    terms, num_paired = _select_terms(
        sample.rows, num_toxic / (num_clean + num_toxic), max_terms
    )
    term_index = _build_term_index(terms)
    features_udf = make_text_udf(
        lambda texts: list_array(*_extract_features(texts, term_index, num_paired)),
        "array<int>",
    )
    examples = sample.rows.select(
        "draw", "label", features_udf("text").alias("features")
    ).toArrow()
    machine = fit_factorization_machine(
        *_extract_sorted_examples(examples), rank, _BUCKETS, _BUCKETS + num_paired
    )
    return _prune_unused_terms(terms, machine, num_paired)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` of ``text`` for each row, including duplicates."""
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Filter to the rows that score below ``threshold``. Preserves all columns and does not shuffle."""
    return docs.filter(model.score("text") < threshold)


def _extract_sorted_examples(examples: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return feature sets and labels ordered by ``draw``. The sets are views, since sorting the table would copy it."""
    order = np.argsort(examples["draw"].to_numpy(), kind="stable")
    feature_sets = [features.values.to_numpy() for features in examples["features"]]
    return [feature_sets[row] for row in order], examples["label"].to_numpy()[order]


def _prune_unused_terms(
    terms: np.ndarray, machine: FactorizationMachine, num_paired: int
) -> ToxicityModel:
    """Return a model with only the terms that can affect a score, directly or through their hash bucket."""
    is_used = (machine.weights != 0) | machine.factors.any(axis=1)
    keep_mask = is_used[_BUCKETS:] | (
        is_used[terms % _BUCKETS] & (np.arange(len(terms)) >= num_paired)
    )
    unused_features = _BUCKETS + np.flatnonzero(~keep_mask)
    weights, factors = (
        np.delete(values, unused_features, axis=0)
        for values in (machine.weights, machine.factors)
    )
    return ToxicityModel(
        terms[keep_mask],
        FactorizationMachine(machine.bias, weights, factors),
        int(keep_mask[:num_paired].sum()),
    )


def _build_term_index(terms: np.ndarray) -> HashTable:
    return HashTable.of(terms, np.arange(len(terms)))


def _hash_terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a stem hash and a full hash per word, with per-text bounds. Short words repeat the full hash."""
    data = texts.lower_ascii()
    starts, ends, bounds = texts.spans(
        between(data, "a", "z") | between(data, "0", "9") | (data > 127)
    )
    hashes = np.repeat(hash_spans(data, starts, ends), 2)
    long_words = np.flatnonzero(ends - starts > _STEM_BYTES)
    hashes[2 * long_words] = mix64(
        hash_spans(data, starts[long_words], starts[long_words] + _STEM_BYTES)
    )
    return hashes, 2 * bounds


def _extract_features(
    texts: TextBatch, term_index: HashTable, num_paired: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = _hash_terms(texts)
    term_ids = term_index.get(hashes)
    in_vocab = np.flatnonzero(term_ids != MISSING)
    term_features = term_ids[in_vocab] + _BUCKETS
    factor_features = np.where(
        term_ids[in_vocab] < num_paired,
        term_features,
        (hashes[in_vocab] % _BUCKETS).astype(term_features.dtype),
    )
    return segmented_unique(
        np.column_stack([term_features, factor_features]).ravel(),
        2 * np.searchsorted(in_vocab, bounds),
    )


def _build_term_sets(texts: TextBatch) -> pa.Array:
    hashes, bounds = segmented_unique(*_hash_terms(texts))
    return list_array(hashes.view(np.int64), bounds)


def _select_terms(
    sample_df: DataFrame, toxic_fraction: float, max_terms: int
) -> tuple[np.ndarray, int]:
    """Return the terms in two or more toxic texts, and the number of leading terms that get dedicated factors."""
    occurrences_df = sample_df.select(
        "label",
        F.explode(make_text_udf(_build_term_sets, "array<long>")("text")).alias("term"),
    )
    counts_df = occurrences_df.groupBy("term").agg(
        F.expr("sum(label) AS toxic"), F.expr("count(*) AS texts")
    )
    counts_df = materialize(counts_df.filter("toxic > 1"))
    association = (F.col("toxic") - F.col("texts") * toxic_fraction) / F.sqrt(
        F.col("texts") + 1
    )
    associated_df, frequent_df = (
        counts_df.orderBy(F.desc(metric), "term").limit(max_terms // 2)
        for metric in (association, "toxic")
    )
    paired_terms, all_terms = (
        np.unique(df.select("term").toArrow()["term"].to_numpy().view(np.uint64))
        for df in (associated_df.union(frequent_df), counts_df)
    )
    return np.concatenate([paired_terms, np.setdiff1d(all_terms, paired_terms)]), len(
        paired_terms
    )
