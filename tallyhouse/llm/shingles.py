"""Build word shingle sets and count the shingles unique to each set."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.text import (
    TextBatch,
    binary_array,
    counts_to_bounds,
    segmented_unique,
    hash_spans,
    hash_windows,
    is_new,
    list_array,
    mix64,
    concat_ranges,
    iter_text_batches,
    make_text_udf,
)

#: Approximate number of shingles a task buffers when counting private shingles.
CENSUS_BLOCK = 2**20
_MULTIPLE_OWNERS = np.uint64(0)


def build_shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their segment bounds, ignoring ASCII case.

    A text with fewer than ``width`` words yields one shingle, and a text without words yields none.
    """
    words = texts.words()
    word_counts = np.diff(words.bounds)
    padded_bounds = counts_to_bounds(word_counts + width)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = hash_spans(
        texts.lower_ascii(), words.starts, words.ends
    )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return segmented_unique(
        hash_windows(padded, width)[concat_ranges(padded_bounds[:-1], shingle_counts)],
        counts_to_bounds(shingle_counts),
    )


def shingles(text: Column | str, width: int) -> Column:
    """Return a column with each text's shingle set as an array of hashes."""

    def shingle_batch(texts: TextBatch) -> pa.Array:
        hashes, bounds = build_shingle_sets(texts, width)
        return list_array(hashes.view(np.int64), bounds)

    return make_text_udf(shingle_batch, "array<long>")(text)


def shingle_set_signature(text: Column | str, width: int) -> Column:
    """Return a struct of the shingle set's ``size`` and 128-bit digest, split into ``digest`` and ``digest_rest``."""

    def compute_signatures(texts: TextBatch) -> pa.Array:
        hashes, bounds = build_shingle_sets(texts, width)
        digest_halves = [
            _compute_digests(values, bounds).view(np.int64)
            for values in (hashes, mix64(hashes))
        ]
        return pa.StructArray.from_arrays(
            [np.diff(bounds), *digest_halves], ["size", "digest", "digest_rest"]
        )

    return make_text_udf(
        compute_signatures, "size long, digest long, digest_rest long"
    )(text)


def count_private_shingles(
    docs: DataFrame, width: int, total_shingles: int, sample_fraction: float
) -> DataFrame:
    """Return, per set ``digest``, a lower bound on the number of ``private`` shingles (those in no other set).

    The count is exact for shingles in the lowest ``sample_fraction`` of the hash range. Shingles are
    shuffled in packed blocks rather than as rows, and deduplicated within each block, so a passage
    repeated in every document does not cause skew. The result does not depend on how rows are
    split into blocks, so any task can safely be retried.
    """
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        shuffle_partitions, round(total_shingles * sample_fraction / CENSUS_BLOCK)
    )
    max_hash = np.uint64(int(sample_fraction * 2**64) - 1)

    def bucket_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_shingle_blocks(batches, width, max_hash):
            hashes, owners = _resolve_key_owners(*block)
            # 32 bits suffice within a bucket, since a collision can only make a private shingle look shared.
            yield _pack_buckets(
                (hashes >> 32) % num_buckets, owners, hashes.astype(np.uint32)
            )

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        owners, keys = _unpack_buckets(batches)
        _, owners = _resolve_key_owners(keys, owners)
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        yield _pack_buckets(owners % num_buckets, owners, counts.astype(np.uint32))

    def merge_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        owners, counts = _unpack_buckets(batches)
        digests, inverse = np.unique(owners, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        yield pa.record_batch({"digest": digests.view(np.int64), "private": totals})

    packed_schema = "bucket int, owners binary, values binary"
    return (
        docs.select("text")
        .mapInArrow(bucket_shingles, packed_schema)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(compute_partial_counts, packed_schema)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(merge_partial_counts, "digest long, private long")
    )


def _compute_digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.cumulative_sum(hashes, include_initial=True)[bounds])


def _iter_shingle_blocks(
    batches: Iterable[pa.RecordBatch], width: int, max_hash: np.uint64
) -> Iterator[np.ndarray]:
    """Yield two-row arrays of shingle hashes and their set digests, about :data:`CENSUS_BLOCK` shingles each."""
    buffer, buffered_count = [], 0
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"]):
            hashes, bounds = build_shingle_sets(texts, width)
            owners = np.repeat(_compute_digests(hashes, bounds), np.diff(bounds))
            in_sample = hashes <= max_hash
            buffer.append(np.stack([hashes[in_sample], owners[in_sample]]))
            buffered_count += buffer[-1].shape[1]
            if buffered_count >= CENSUS_BLOCK:
                yield np.hstack(buffer)
                buffer, buffered_count = [], 0
    if buffer:
        yield np.hstack(buffer)


def _resolve_key_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their owners, using :data:`_MULTIPLE_OWNERS` for shared keys."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    is_first = is_new(keys)
    first_indices = np.flatnonzero(is_first)
    key_owners = owners[first_indices]
    key_owners[
        np.searchsorted(first_indices, np.flatnonzero(is_new(owners) & ~is_first)) - 1
    ] = _MULTIPLE_OWNERS
    return keys[first_indices], key_owners


def _pack_buckets(
    buckets: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack owners and values into one row per bucket, clustered by owner to improve shuffle compression."""
    order = np.argsort(buckets << 32 | owners >> 32)
    buckets = buckets[order]
    bounds = np.append(np.flatnonzero(is_new(buckets)), len(buckets))
    return pa.record_batch(
        {
            "bucket": buckets[bounds[:-1]].astype(np.int32),
            "owners": binary_array(owners[order], bounds),
            "values": binary_array(values[order], bounds),
        }
    )


def _unpack_buckets(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    owners, values = bytearray(), bytearray()
    for batch in batches:
        owners += b"".join(batch["owners"].to_pylist())
        values += b"".join(batch["values"].to_pylist())
    return np.frombuffer(owners, np.uint64), np.frombuffer(values, np.uint32)
