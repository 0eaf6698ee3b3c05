"""Exact map-side token counting with a two-tier cache of pre-token lengths.

The first tier is a compact broadcast table of frequent pre-tokens. The second is a per-worker
cache of the other pre-tokens seen so far. Only pre-tokens that miss both tiers are encoded, and
neither texts nor pre-tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hash_table import MISSING, HashTable
from tallyhouse.llm.text import (
    TextBatch,
    hash_spans,
    iter_text_batches,
    segmented_sum,
    make_text_udf,
)
from tallyhouse.llm.vocabularies import WorkerEncoders
from tallyhouse.session import materialize

_FREQUENCY_DTYPE = np.dtype([("hash", "<u8"), ("count", "<f4"), ("length", "<i4")])
#: Approximate number of materialized frequency tables each task merges during tree aggregation.
_FAN_IN = 32


def count_tokens(
    docs: DataFrame, tokenizer_path: Path | str, length_cache: HashTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full ``text``, without adding special tokens.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file; executors need no copy.
    ``length_cache`` comes from :func:`build_token_length_cache` for the same tokenizer and is built from
    ``docs`` by default. It only affects performance, so reusing one from a similar corpus saves a scan.

    Null text is treated as empty, and invalid UTF-8 bytes as replacement characters. Null or
    duplicate ids are passed through unchanged. Other columns are ignored.
    """
    encoders = WorkerEncoders(docs.sparkSession, tokenizer_path)
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        tuple(length_cache or build_token_length_cache(docs, tokenizer_path))
    )

    def count_batch_tokens(texts: TextBatch) -> pa.Array:
        encoder = encoders.get()
        starts, ends, bounds = encoder.vocabulary.pre_tokens(texts)
        hashes = hash_spans(texts.data, starts, ends)
        lengths = HashTable(*broadcast_cache.value).get(hashes)
        cache_misses = np.flatnonzero(lengths == MISSING)
        lengths[cache_misses] = encoder.lengths(
            texts, starts[cache_misses], ends[cache_misses], hashes[cache_misses]
        )
        return pa.array(segmented_sum(lengths, bounds))

    n_tokens = make_text_udf(count_batch_tokens, "long")(F.make_valid_utf8("text"))
    return docs.select(
        "doc_id",
        F.expr("bigint(nvl(octet_length(text), 0)) AS n_bytes"),
        n_tokens.alias("n_tokens"),
    )


def build_token_length_cache(
    docs: DataFrame, tokenizer_path: Path | str, entries: int = 2**15
) -> HashTable:
    """Build a table mapping up to ``entries`` of the most frequent pre-tokens to their length in tokens.

    Each task emits one frequency table capped at that size, regardless of how much input it reads.
    """
    encoders = WorkerEncoders(docs.sparkSession, tokenizer_path)

    def merge_to_row(partials: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"tally": [_merge_top_frequencies(partials, entries).tobytes()]}
        )

    texts_df = docs.select(F.make_valid_utf8("text").alias("text"))
    partials_df = materialize(
        texts_df.mapInArrow(
            lambda batches: merge_to_row(_count_repeated_pretokens(batches, encoders)),
            "tally binary",
        )
    )
    while (num_partials := partials_df.count()) > 1:
        coalesced_df = partials_df.coalesce(-(-num_partials // _FAN_IN))
        partials_df = materialize(
            coalesced_df.mapInArrow(
                lambda batches: merge_to_row(_read_frequencies(batches)), "tally binary"
            )
        )
    top_pretokens = _merge_top_frequencies(
        _read_frequencies(partials_df.toArrow().to_batches()), entries
    )
    return HashTable.of(top_pretokens["hash"], top_pretokens["length"])


def _count_repeated_pretokens(
    batches: Iterable[pa.RecordBatch], encoders: WorkerEncoders
) -> Iterator[np.ndarray]:
    """Yield, for each text batch, a frequency table of the pre-tokens that occur in it more than once."""
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"]):
            starts, ends, _ = encoders.get().vocabulary.pre_tokens(texts)
            hashes = hash_spans(texts.data, starts, ends)
            _, first_indices, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            first_indices = first_indices[counts > 1]
            counts = counts[counts > 1]
            lengths = encoders.get().lengths(
                texts, starts[first_indices], ends[first_indices], hashes[first_indices]
            )
            yield np.rec.fromarrays(
                [hashes[first_indices], counts, lengths], dtype=_FREQUENCY_DTYPE
            )


def _read_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(payload, _FREQUENCY_DTYPE)
        for batch in batches
        for payload in batch["tally"].to_pylist()
    )


def _merge_top_frequencies(partials: Iterable[np.ndarray], entries: int) -> np.ndarray:
    """Merge partial frequency tables, periodically pruning to the top ``entries`` by count to bound memory."""

    def merge_and_prune(tables: list[np.ndarray]) -> np.ndarray:
        combined = np.concatenate(tables)
        _, first_indices, inverse = np.unique(
            combined["hash"], return_index=True, return_inverse=True
        )
        merged = combined[first_indices]
        merged["count"] = np.bincount(inverse, combined["count"])
        return merged[np.argsort(-merged["count"], kind="stable")[:entries]]

    buffer = [np.empty(0, _FREQUENCY_DTYPE)]
    for partial in partials:
        buffer.append(partial)
        if sum(map(len, buffer)) > 8 * entries:
            buffer = [merge_and_prune(buffer)]
    return merge_and_prune(buffer)
