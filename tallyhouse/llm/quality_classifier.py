"""Compression-based document quality classifier.

One Zstandard dictionary is trained on good documents and one on bad. A text compresses better with
the dictionary of its own class, and logistic regression converts the difference per byte into the
probability that it is good.
"""

from __future__ import annotations

import math
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.factorization_machine import sigmoid
from tallyhouse.llm.labelled import sample_labelled
from tallyhouse.llm.text import TextBatch, hash_spans, hash_windows, make_text_udf

#: Approximate compression block size. Without blocks, a long text would act as its own dictionary.
_BLOCK_BYTES = 1024
#: Smoothing term added to a text's size, so that a byte or two has little effect on very short texts.
_PRIOR_BYTES = 64
#: Number of consecutive words in a passage.
_PASSAGE_WORDS = 6
_COMPRESSION_LEVEL = 3


class CompressionClassifier(NamedTuple):
    """The ``dictionaries`` for bad and good text, and the ``calibration`` weights for :func:`_compute_features`."""

    dictionaries: tuple[bytes, bytes]
    calibration: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null is treated as empty."""
        dictionaries, calibration = self

        def score_batch(texts: TextBatch) -> pa.Array:
            return pa.array(
                sigmoid(_compute_features(texts, dictionaries) @ calibration)
            )

        return make_text_udf(score_batch, "double")(text)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    dictionary_bytes: int = 2**18,
    bytes_per_label: int = 2**24,
) -> CompressionClassifier:
    """Train on ``labels`` (``doc_id``, ``label``; 1 is good), using at most ``rows_per_label`` documents per class.

    Half of the texts train the dictionaries and the rest are held out for calibration, since a text
    compresses too well with a dictionary that contains it. Null labels and labels with no matching
    document are ignored. If either split lacks a class, every text is scored with the smoothed
    fraction of good labels.

    Dictionaries are trained on full texts. If a class exceeds ``bytes_per_label``, about that many
    bytes are sampled in blocks by hash, so that every part of a text is equally likely to be included.
    """
    sample, (num_bad, num_good) = sample_labelled(docs, labels, rows_per_label)
    is_train = F.expr("xxhash64(text) % 2 = 0")
    if sample.select("label", is_train).distinct().count() < 4:
        return CompressionClassifier(
            (b"", b""),
            np.array([math.log((num_good + 0.5) / (num_bad + 0.5)), 0, 0, 0, 0]),
        )

    texts_by_label = [
        _select_sample_texts(
            sample.filter(is_train).filter(f"label = {label}"), bytes_per_label
        )
        for label in (0, 1)
    ]
    texts_by_label = _remove_shared_passages(*texts_by_label)
    size = min(dictionary_bytes, *(sum(map(len, texts)) for texts in texts_by_label))
    dictionaries = _train_dictionary(texts_by_label[0], size), _train_dictionary(
        texts_by_label[1], size
    )

    features_udf = make_text_udf(
        lambda texts: pa.array(_compute_features(texts, dictionaries).tolist()),
        "array<double>",
    )
    examples = sorted(
        sample.filter(~is_train)
        .select("draw", "label", features_udf("text").alias("signals"))
        .collect()
    )
    targets, features = (
        np.array([example[name] for example in examples])
        for name in ("label", "signals")
    )
    weights = (
        np.array([num_bad, num_good])
        / (num_bad + num_good)
        * len(targets)
        / np.bincount(targets)
    )[targets]
    return CompressionClassifier(
        dictionaries, _fit_logistic(features, targets, weights)
    )


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Return ``doc_id`` and the ``score`` of ``text`` for every row, including duplicates, without a shuffle."""
    return docs.select("doc_id", classifier.score("text").alias("score"))


def _select_sample_texts(sample: DataFrame, byte_budget: int) -> list[bytes]:
    """Collect distinct texts in ``draw`` order, downsampling by block to about ``byte_budget`` if they exceed it."""
    total_bytes = sample.selectExpr("sum(octet_length(text))").first()[0]
    if total_bytes <= byte_budget:
        blocks = sample.selectExpr("draw", "0 AS place", "binary(text) AS block")
    else:
        split_udf = make_text_udf(
            lambda batch: pa.array(
                map(_split_into_blocks, batch.values), pa.list_(pa.binary())
            ),
            "array<binary>",
        )
        blocks = sample.select(
            "draw", F.posexplode(split_udf("text")).alias("place", "block")
        )
        blocks = blocks.filter(
            F.xxhash64("draw", "place") / 2.0**64 + 0.5 <= byte_budget / total_bytes
        )
    by_text = groupby(sorted(blocks.collect()), lambda row: row.draw)
    return list(
        dict.fromkeys(b"".join(row.block for row in rows) for _, rows in by_text)
    )


def _split_into_blocks(text: bytes) -> list[bytes]:
    step = len(text) // (len(text) // _BLOCK_BYTES + 1) + 1
    return [text[start : start + step] for start in range(0, len(text), step)]


def _remove_shared_passages(
    bad_texts: list[bytes], good_texts: list[bytes]
) -> list[list[bytes]]:
    """Return the bad and good texts with passages that occur in both classes removed.

    A licence or quotation that ended up in only one dictionary would dominate the score of any text containing it.
    """
    batches = [TextBatch(bad_texts), TextBatch(good_texts)]
    words = [texts.words() for texts in batches]
    passages = [
        hash_windows(hash_spans(batches[label].data, *words[label][:2]), _PASSAGE_WORDS)
        for label in (0, 1)
    ]

    def strip_shared(label: int) -> list[bytes]:
        texts = batches[label]
        shared = np.flatnonzero(np.isin(passages[label], passages[1 - label]))
        depth = np.zeros(len(texts.data), np.int8)
        depth[words[label].starts[shared]] += 1
        depth[words[label].ends[shared + _PASSAGE_WORDS - 1]] -= 1
        keep_mask = np.cumsum(depth, dtype=np.int8) == 0
        return [
            texts.data[start:end][keep_mask[start:end]].tobytes()
            for start, end in pairwise(texts.offsets)
        ]

    return [strip_shared(0), strip_shared(1)]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated texts if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, texts, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:size]


def _compute_features(
    texts: TextBatch, dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return each text's features: an intercept, the savings per byte, and three correction terms.

    Savings are those of the good dictionary over the bad one. They are less informative for short
    texts, whose sizes are coarse, and for repetitive texts, which compress well with either dictionary.
    """
    bad_sizes, good_sizes = (
        _compressed_sizes(texts, dictionary) for dictionary in dictionaries
    )
    smoothed_sizes = texts.sizes + _PRIOR_BYTES
    savings = (bad_sizes - good_sizes) / smoothed_sizes
    prior_weight = _PRIOR_BYTES / smoothed_sizes
    compression_ratio = (
        np.minimum(bad_sizes, good_sizes) + _PRIOR_BYTES / 2
    ) / smoothed_sizes
    return np.column_stack(
        [
            np.ones(len(texts)),
            savings,
            prior_weight,
            savings * prior_weight,
            compression_ratio,
        ]
    )


def _compressed_sizes(texts: TextBatch, dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    ).compress
    return np.fromiter(
        (
            sum(len(compress(block)) for block in _split_into_blocks(text))
            for text in texts.values
        ),
        np.int64,
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. A small L2 penalty keeps coefficients finite on separable data."""
    penalty = np.diag(0.1 * features.var(axis=0) + 1e-9)
    coefs = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + penalty @ coefs
        coefs -= 0.5 * np.linalg.solve(
            features.T * (weights * probs * (1 - probs)) @ features + penalty, gradient
        )
    return coefs
