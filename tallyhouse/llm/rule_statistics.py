"""Document-level text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.text import (
    Spans,
    TextBatch,
    between,
    hash_spans,
    hash_windows,
    is_new,
    is_space,
    mix64,
    bounds_to_parent_indices,
    segmented_sum,
)

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)


def compute_rule_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    """Return the following counts for each text, keyed by the names in :data:`STATISTICS`:

    - words, code points within words, and characters in :data:`SYMBOLS`;
    - non-blank lines that duplicate an earlier line;
    - words covered by a repeated word trigram, including its first occurrence;
    - non-blank lines, uppercase ASCII letters, and ASCII punctuation marks.
    """
    data = texts.data
    in_word = ~is_space(data)
    words = texts.spans(in_word)
    n_lines, n_dup_lines = _count_lines(texts, words)
    is_upper = between(data, "A", "Z")
    is_punctuation = between(data, "!", "~") & ~(
        is_upper | between(data, "a", "z") | between(data, "0", "9")
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": texts.count(in_word & (data & 0xC0 != 0x80)),
        "n_symbols": texts.count(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(texts, words),
        "n_lines": n_lines,
        "n_capitals": texts.count(is_upper),
        "n_marks": texts.count(is_punctuation),
    }


def _count_lines(texts: TextBatch, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = texts.spans(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    text_indices = bounds_to_parent_indices(bounds)[has_words]
    _, first_indices = np.unique(
        _scope_hashes_to_text(
            hash_spans(texts.data, starts[has_words], ends[has_words]), text_indices
        ),
        return_index=True,
    )
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        text_indices[first_indices], minlength=len(texts)
    )


def _count_repeated_words(texts: TextBatch, words: Spans) -> np.ndarray:
    text_indices = bounds_to_parent_indices(words.bounds)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigrams = _scope_hashes_to_text(
        hash_windows(hash_spans(texts.data, words.starts, words.ends), 3)[starts],
        text_indices[starts],
    )
    order = np.argsort(trigrams)
    duplicate_indices = np.flatnonzero(~is_new(trigrams[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[np.add.outer(repeated_starts, np.arange(3))] = True
    return segmented_sum(is_repeated, words.bounds)


def _scope_hashes_to_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so they only match within the same text."""
    return hashes + mix64(text_indices.view(np.uint64))
