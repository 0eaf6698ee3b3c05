"""Document fingerprinting using locally consistent parsing.

A text's bytes are split into phrases and each phrase is hashed. The hashes are then split and
hashed again until one remains. Boundaries come from deterministic coin tossing (Cole and
Vishkin, 1986; Sahinalp and Vishkin, 1996), so each depends only on a few neighbouring symbols.
The interior of a passage therefore gets the same hashes at any offset, and an edit changes
only a few hashes per level. A fingerprint is a bottom-k sketch: the text's smallest hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text import (
    TextBatch,
    counts_to_bounds,
    hash_spans,
    is_new,
    mix64,
    concat_ranges,
    make_text_udf,
)

#: Maximum number of hashes in a fingerprint, each encoded as eight hexadecimal digits.
FINGERPRINT_SIZE = 128
#: Four rounds reduce 32-bit symbols to labels below 6, so a phrase has 2 to 10 runs of equal symbols.
_COIN_TOSS_ROUNDS = 4


class PhraseLevel(NamedTuple):
    """One parse level: phrase hashes (``names``), their per-text ``bounds`` and the indices of its ``texts``."""

    names: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray


def fingerprint_documents(
    docs: DataFrame, num_hashes: int = FINGERPRINT_SIZE
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of ``text`` for each row. Null and duplicate ids are preserved."""
    return docs.select("doc_id", fingerprint("text", num_hashes).alias("fingerprint"))


def fingerprint(text: Column | str, num_hashes: int = FINGERPRINT_SIZE) -> Column:
    """Fingerprint the full text, regardless of length. Null or empty text gives an empty fingerprint."""
    return make_text_udf(
        lambda texts: pa.array(_compute_fingerprints(texts, num_hashes), pa.string()),
        "string",
    )(text)


def estimate_similarity(
    left: Column | str, right: Column | str, num_hashes: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints.

    Identical texts score 1, including empty ones. Null is treated as the empty fingerprint.
    """

    def estimate_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist(), strict=True)
        return pa.array(
            [_estimate_jaccard(a or "", b or "", num_hashes) for a, b in pairs],
            pa.float64(),
        )

    return F.arrow_udf(estimate_batch, "double")(left, right)


def parse_phrase_levels(texts: TextBatch) -> Iterator[PhraseLevel]:
    """Yield parse levels, from phrases of a few bytes up to whole texts. Non-empty texts have at least two levels."""
    non_empty = np.flatnonzero(texts.sizes)
    level = PhraseLevel(
        np.frombuffer(b"".join(texts.values), np.uint8),
        counts_to_bounds(texts.sizes[non_empty]),
        non_empty,
    )
    yield (level := _build_next_level(level))
    while len(level.texts):
        yield (level := _build_next_level(level))
        counts = np.diff(level.bounds)
        active = counts > 1
        level = PhraseLevel(
            level.names[np.repeat(active, counts)],
            counts_to_bounds(counts[active]),
            level.texts[active],
        )


def _build_next_level(level: PhraseLevel) -> PhraseLevel:
    """Split a level into hashed phrases, starting one at each run of equal symbols whose label is a local maximum."""
    symbols, bounds, text_indices = level
    is_run_start = is_new(symbols)
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_bounds = np.searchsorted(run_starts, bounds)
    first_runs = run_bounds[:-1]
    last_runs = run_bounds[1:] - 1

    labels = symbols[run_starts]
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _relabel_by_coin_tossing(labels, first_runs)
    is_phrase_start = np.zeros(len(run_starts), bool)
    is_phrase_start[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_phrase_start[last_runs] = False
    is_phrase_start[first_runs] = True

    phrase_starts = run_starts[np.flatnonzero(is_phrase_start)]
    byte_offsets = np.append(phrase_starts, len(symbols)) * symbols.itemsize
    hashes = hash_spans(
        symbols.view(np.uint8), byte_offsets[:-1], byte_offsets[1:]
    ).astype(np.uint32)
    return PhraseLevel(hashes, np.searchsorted(phrase_starts, bounds), text_indices)


def _relabel_by_coin_tossing(labels: np.ndarray, first_runs: np.ndarray) -> np.ndarray:
    """Relabel using the index and value of the lowest bit that differs from the left neighbour's label."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[first_runs] = 1
    lowest_bit = diff_bits & -diff_bits
    return np.bitwise_count(lowest_bit - 1) * 2 + (labels & lowest_bit != 0)


def _compute_fingerprints(texts: TextBatch, num_hashes: int) -> list[str]:
    """Return a hex-encoded fingerprint per text, hashing each occurrence of a repeated phrase separately.

    The lowest level is skipped because its syllable-sized phrases are common to all texts in a language.
    """
    level_keys = [
        np.repeat(level.texts.astype(np.uint64) << 32, np.diff(level.bounds))
        | level.names
        for level in islice(parse_phrase_levels(texts), 1, None)
    ]
    sorted_keys = np.sort(np.concatenate([np.empty(0, np.uint64), *level_keys]))
    occurrence_indices = concat_ranges(
        0, np.diff(np.flatnonzero(is_new(sorted_keys)), append=len(sorted_keys))
    )
    hashes = mix64(sorted_keys << 32 | occurrence_indices.view(np.uint64)).astype(
        np.uint32
    )
    bounds = np.searchsorted(
        sorted_keys, np.arange(len(texts) + 1, dtype=np.uint64) << 32
    )
    return [
        np.sort(hashes[start:end])[:num_hashes].astype(">u4").tobytes().hex()
        for start, end in pairwise(bounds.tolist())
    ]


def _estimate_jaccard(left: str, right: str, num_hashes: int) -> float:
    if left == right:
        return 1.0
    sketches = [
        np.frombuffer(bytes.fromhex(hex_digits), ">u4") for hex_digits in (left, right)
    ]
    threshold = min(
        (hashes[-1] for hashes in sketches if len(hashes) == num_hashes),
        default=2**32 - 1,
    )
    left_hashes, right_hashes = (
        set(hashes[hashes <= threshold].tolist()) for hashes in sketches
    )
    return len(left_hashes & right_hashes) / len(left_hashes | right_hashes)
