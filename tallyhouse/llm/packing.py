"""Pack tokenized documents into as few fixed-capacity sequences as possible.

Only documents longer than a sequence are split. A packing plan is fitted to the histogram of piece
lengths, and each piece is then assigned a position by rank alone, so the pieces are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.packing_plan import plan_patterns
from tallyhouse.llm.text import (
    binary_array,
    hash_spans,
    concat_ranges,
    iter_text_batches,
)
from tallyhouse.llm.vocabularies import WorkerEncoders
from tallyhouse.operators.ordering import number_rows
from tallyhouse.session import create_local_dataframe, materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "times",
    "first_offset",
)
_SLOT_SCHEMA = StructType([StructField(name, LongType()) for name in _SLOT_COLUMNS])


def tokenize_and_split(
    docs: DataFrame, tokenizer: Path | str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, its ``start`` in the document, ``length`` and ``ids``.

    Each ``text`` is tokenized in full and terminated with ``end_id``. Documents longer than
    ``capacity`` are split into pieces of that length; the first piece may be shorter. ``ids`` holds
    the token ids as little-endian unsigned 32-bit integers.

    Null text is treated as empty and yields only ``end_id``. Every row is processed, even if its id
    is null or duplicated. Other columns are ignored.
    """
    encoders = WorkerEncoders(docs.sparkSession, tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = encoders.get()
            for rows, texts in iter_text_batches(batch["text"]):
                spans = encoder.vocabulary.pre_tokens(texts)
                ids, bounds = encoder.ids(
                    texts, spans, hash_spans(texts.data, spans.starts, spans.ends)
                )
                terminated_ids = np.insert(ids, bounds[1:], end_id).astype(
                    "<u4", copy=False
                )
                yield _pieces(
                    batch["doc_id"][rows],
                    terminated_ids,
                    bounds + np.arange(len(bounds)),
                    capacity,
                )

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Every ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns
    are replaced and all others are preserved. Duplicate rows each get their own position.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        "length",
        F.xxhash64("doc_id", "piece").alias("lot"),
    )
    rows = materialize(rows.withColumn("serial", F.monotonically_increasing_id()))
    histogram = dict(
        rows.groupBy(F.expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)"))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    # Safe to broadcast: the plan has only a few slots per length, regardless of the number of pieces.
    slots = F.broadcast(
        create_local_dataframe(
            pieces.sparkSession, _generate_slots(histogram, capacity), _SLOT_SCHEMA
        )
    )
    ranked = number_rows(rows, ["length", "lot", "serial"], "rank")
    with_slots = ranked.join(slots, "length").withColumn(
        "place", F.expr("rank - first_rank")
    )
    return with_slots.filter("place >= 0 AND place < pieces").selectExpr(
        "piece.*",
        "first_sequence + place div times AS sequence_id",
        "first_offset + place % times * length AS `offset`",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``offsets`` and ``doc_ids`` for attention masks."""
    pieces = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(`offset`, doc_id, ids))) pieces")
    )
    ids_expr = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    return pieces.selectExpr(
        "sequence_id", ids_expr, "pieces.offset AS offsets", "pieces.doc_id AS doc_ids"
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(bounds)
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": binary_array(
                token_ids, np.append(bounds[doc_index] + starts, len(token_ids))
            ),
        }
    )


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one slot per run of each pattern, mapping a range of piece ranks to sequences and offsets."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=1), strict=False)
    )
    sequence_id = 0
    for pattern in plan_patterns(histogram, capacity):
        offset = 0
        for length, count in pattern.runs:
            yield length, next_rank[
                length
            ], count * pattern.sequences, sequence_id, count, offset
            next_rank[length] += count * pattern.sequences
            offset += count * length
        sequence_id += pattern.sequences
