"""Vectorized word splitting and hashing over batches of UTF-8 encoded text.

Words, lines and shingles are compared by 64-bit hashes, so the collision probability for any
given pair is 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Target batch size in bytes. Task memory scales with the larger of this and the longest text.
TEXT_BATCH_BYTES = 2**18

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """A batch of texts in one contiguous buffer, with a newline before and after each."""

    def __init__(self, values: list[bytes]):
        self.values = values
        self.raw = b"\n".join([b"", *values, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.sizes = np.fromiter(map(len, values), np.int64, len(values))
        self.offsets = counts_to_bounds(self.sizes + 1) + 1

    def __len__(self) -> int:
        return len(self.values)

    def spans(self, mask: np.ndarray) -> Spans:
        """Return the maximal spans where ``mask`` is true. It must be false for the newlines delimiting texts."""
        edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        return self.spans(~is_space(self.data))

    def cut_before(self, split_mask: np.ndarray) -> Spans:
        """Split each text into contiguous spans before every byte set in ``split_mask``. Empty texts have no spans."""
        split_mask = split_mask.copy()
        split_mask[self.offsets[:-1]] = True
        split_mask[self.offsets - 1] = False
        starts = np.flatnonzero(split_mask)
        bounds = np.searchsorted(starts, self.offsets)
        ends = np.roll(starts, -1)
        ends[bounds[1:][self.sizes > 0] - 1] = self.offsets[1:][self.sizes > 0] - 1
        return Spans(starts, ends, bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes set in ``mask`` for each text, including its trailing newline delimiter."""
        return np.array(
            [
                np.count_nonzero(mask[start:end])
                for start, end in pairwise(self.offsets.tolist())
            ],
            np.int64,
        )

    def lower_ascii(self) -> np.ndarray:
        return np.frombuffer(self.raw.lower(), np.uint8)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            self.raw[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
    """Yield size-bounded batches of a text column with their row slices. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    byte_offsets = counts_to_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )[:-1]
    batch_starts = np.flatnonzero(
        np.diff(byte_offsets // TEXT_BATCH_BYTES, prepend=-1)
    ).tolist()
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield slice(start, end), TextBatch(texts[start:end].fill_null(b"").to_pylist())


def make_text_udf(
    batch_fn: Callable[[TextBatch], pa.Array], return_type: DataType | str
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn`` in an Arrow UDF that computes one value per text, batch by batch, without a shuffle."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(batch) for _, batch in iter_text_batches(texts)]
        )

    return F.arrow_udf(apply_in_batches, return_type)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from ``low`` to ``high``."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to bounds: each segment's start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i`` into one array."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def segmented_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(counts_to_bounds(values)[bounds])


def segmented_unique(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their updated bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = is_new(values)
    is_first[bounds[bounds < len(values)]] = True
    first_indices = np.flatnonzero(is_first)
    return values[first_indices], np.searchsorted(first_indices, bounds)


def is_new(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array holding the raw bytes of each segment."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    sizes = ends - starts
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(chunks[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, tail_counts)
    offsets = concat_ranges(1, tail_counts) * 8
    tail_chunks = (
        chunks[starts[span_indices] + offsets]
        & _BYTE_MASKS[np.minimum(sizes[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_chunks) + offsets.view(np.uint64)),
        counts_to_bounds(tail_counts)[:-1],
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes = mix64(window_hashes + hashes[offset : offset + num_windows])
    return window_hashes
