"""Pretrained tokenizers with pre-tokenization, so each pre-token is encoded once and then cached.

A pre-token is a text span whose boundaries no token crosses, so a text's token ids are exactly the
concatenated ids of its pre-tokens. Tokenizers with no known safe split points encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.hash_table import MISSING, HashTable
from tallyhouse.llm.text import (
    Spans,
    TextBatch,
    counts_to_bounds,
    is_space,
    concat_ranges,
)

#: Maximum numbers of pre-tokens and token ids that a worker caches before resetting its cache.
CACHE_ENTRIES, CACHE_IDS = 2**21, 2**23
_SPACE_MARK = "▁"
#: The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class SentencePieceVocabulary:
    """A vocabulary backed by a SentencePiece model."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        probe = " a  ﬁ\n "
        self._cuts_at_spaces = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        ) and not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)

    def pre_tokens(self, texts: TextBatch) -> Spans:
        """Split at the first space of each run, dropping that space because the model prepends one to every input."""
        data = texts.data
        split_mask = np.zeros(len(data), bool)
        if self._cuts_at_spaces:
            split_mask[2:] = (
                (data[1:-1] == ord(" "))
                & (data[:-2] != ord(" "))
                & (data[:-2] != _SPACE_MARK.encode()[-1])
            )
            split_mask[texts.offsets[:-1][texts.sizes > 0] + 1] = False
        starts, ends, bounds = texts.cut_before(split_mask)
        split_mask[texts.offsets - 1] = False
        return Spans(starts, ends - split_mask[ends], bounds)

    def encode(self, pre_tokens: list[bytes]) -> list[list[int]]:
        return self._processor.encode(pre_tokens, num_threads=1)


class JsonVocabulary:
    """A vocabulary backed by a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._opens_word = np.zeros(256, bool)
        config = json.loads(model)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex")
            and not pre_tokenizer["add_prefix_space"]
        )
        has_whitespace_tokens = any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
        if (
            is_plain_byte_level
            and not has_whitespace_tokens
            and config["normalizer"] is None
        ):
            self._opens_word[ord("!") :] = True
            self._opens_word[
                [
                    *_UNICODE_SPACE_LEAD_BYTES,
                    *(token["content"].encode()[0] for token in added_tokens),
                ]
            ] = False

    def pre_tokens(self, texts: TextBatch) -> Spans:
        """Split before the whitespace character preceding a word, where byte-level models always split."""
        split_mask = is_space(texts.data)
        split_mask[:-1] &= self._opens_word[texts.data[1:]]
        return texts.cut_before(split_mask)

    def encode(self, pre_tokens: list[bytes]) -> list[list[int]]:
        texts = [pre_token.decode() for pre_token in pre_tokens]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class CachingEncoder:
    """An encoder with a bounded cache of token ids, keyed by pre-token hash."""

    def __init__(self, suffix: str, model: bytes):
        self.vocabulary = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}[
            suffix
        ](model)
        self._forget(CACHE_ENTRIES)

    def lengths(
        self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        cache_indices = self._entries(texts, starts, ends, hashes)
        return self._bounds[cache_indices + 1] - self._bounds[cache_indices]

    def ids(
        self, texts: TextBatch, spans: Spans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into that array."""
        cache_indices = self._entries(texts, spans.starts, spans.ends, hashes)
        start_offsets = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - start_offsets
        return (
            self._ids[concat_ranges(start_offsets, lengths)],
            counts_to_bounds(lengths)[spans.bounds],
        )

    def _forget(self, capacity: int) -> None:
        self._table = HashTable.with_room(capacity)
        self._bounds = np.zeros(capacity + 1, np.int32)
        self._ids = np.zeros(CACHE_IDS, np.uint32)
        self._count = 0

    def _entries(
        self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the cache index of each pre-token, encoding and caching any misses."""
        if (
            self._count + len(hashes) >= len(self._bounds)
            or self._bounds[self._count] > CACHE_IDS
        ):
            self._forget(max(CACHE_ENTRIES, len(hashes)))
        cache_indices = self._table.get(hashes)
        misses = np.flatnonzero(cache_indices == MISSING)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            cache_indices[misses] = self._count + inverse
            self._table.add(new_hashes, self._count + np.arange(len(new_hashes)))
            self._remember(
                self.vocabulary.encode(
                    texts.slices(
                        starts[misses[first_indices]], ends[misses[first_indices]]
                    )
                )
            )
        return cache_indices

    def _remember(self, token_ids: list[list[int]]) -> None:
        bounds = self._bounds[self._count] + counts_to_bounds(
            np.fromiter(map(len, token_ids), np.int64)
        )
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids, bounds[-1])
        self._ids[bounds[0] : bounds[-1]] = np.fromiter(
            chain.from_iterable(token_ids), np.uint32
        )
        self._bounds[self._count : self._count + len(bounds)] = bounds
        self._count += len(token_ids)


class WorkerEncoders:
    """Broadcasts a tokenizer file so that each Python worker builds one encoder and reuses it across tasks."""

    def __init__(self, spark: SparkSession, tokenizer: Path | str):
        self._suffix = Path(tokenizer).suffix
        self._shared = spark.sparkContext.broadcast(
            {"model": Path(tokenizer).read_bytes()}
        )

    def get(self) -> CachingEncoder:
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(
                self._suffix, worker_state["model"]
            )
        return worker_state["encoder"]
