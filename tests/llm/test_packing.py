import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tallyhouse.llm.packing_plan import fit_pattern_counts, pack_residual, plan_patterns
from tallyhouse.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import reference_token_ids
from tests.support import to_multiset

TOKENIZER = "byte_bpe_50k.json"


def expected_pieces(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(TOKENIZER, [text for _, text in rows]), strict=True
    ):
        ends = range(len(token_ids) + 1, 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            yield doc_id, piece, start, end - start, np.array(
                [*token_ids[start:end], 2][: end - start], "<u4"
            ).tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


def total(patterns):
    return sum(pattern.sequences for pattern in patterns)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 48), st.integers(1, 20) | st.integers(1, 10**12)))
def test_plan_covers_histogram_exactly(histogram):
    planned_counts = Counter()
    for remaining_capacity, runs, num_sequences in plan_patterns(histogram, 48):
        assert (
            0
            <= remaining_capacity
            == 48 - sum(length * count for length, count in runs)
            < 48
        )
        for length, count in runs:
            planned_counts[length] += count * num_sequences
    assert planned_counts == histogram


def test_fit_satisfies_least_squares_optimality_conditions():
    rng = np.random.default_rng(0)
    triples = rng.integers(0, 30, (60, 3))
    target_counts = np.append(0, rng.uniform(0, 100, 29))
    selected, pattern_counts = fit_pattern_counts(triples, target_counts)
    matrix = np.array([np.bincount(triple, minlength=30) for triple in triples])[:, 1:]
    negative_gradient = matrix @ (target_counts[1:] - pattern_counts @ matrix[selected])
    assert pattern_counts.min() >= 0
    assert negative_gradient.max() < 0.1
    assert np.abs(negative_gradient[selected]).max() < 1e-6


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = Counter(
        np.random.default_rng(1)
        .normal(90, 20, 20_000)
        .clip(1, 256)
        .astype(int)
        .tolist()
    )
    assert total(plan_patterns(histogram, 256)) < 0.98 * total(
        pack_residual([], histogram, 256)
    )


def test_packs_lengths_not_covered_by_patterns():
    histogram = dict.fromkeys(range(1, 8193, 5), 3)
    assert total(plan_patterns(histogram, 8192)) < 1.01 * 3 * sum(histogram) / 8192


def test_tokens_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, " the" * 63, " the" * 64, generate_prose(rng, 5000)]
    texts += [generate_prose(rng, rng.randrange(60)) for _ in range(200)]
    rows = [*enumerate(texts), (None, "a b"), *[(4, "a")] * 100]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    packed_df = pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path(TOKENIZER), 64, 2), 64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    unpacked_pieces = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in pieces
    ]
    assert to_multiset(unpacked_pieces) == to_multiset(expected_pieces(rows, 64))
    assert (
        validate_and_count_sequences(pieces, 64)
        <= sum(row.length for row in pieces) / 64 + 3
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long, rank string, `offset` string"
    packed_df = pack_pieces(table(spark, [(1, 0, 8, "kept", "replaced")], schema), 8)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "rank",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == [(1, 0, 8, "kept", 0, 0)]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(spark, [(1, 0, length, "", "") for length in (9, 0, None)], schema), 8
        )


def test_handles_empty_input(spark):
    assert queries.sequence_layout(documents(spark, [])).count() == 0


def test_sample_corpus_packing_is_near_lower_bound(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    rows = (
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert to_multiset(row[:5] for row in pieces) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in expected_pieces(rows, 1024)
    )
    assert (
        validate_and_count_sequences(pieces, 1024)
        < 1.005 * sum(row.length for row in pieces) / 1024
    )
