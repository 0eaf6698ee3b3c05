import random
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import queries, token_counts, vocabularies
from tallyhouse.llm.hash_table import MISSING, HashTable
from tallyhouse.llm.text import TextBatch, hash_spans
from tallyhouse.llm.token_counts import count_tokens, build_token_length_cache
from tallyhouse.llm.vocabularies import CachingEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

TOKENIZERS = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


@cache
def library(name):
    path = str(get_tokenizer_path(name))
    return (
        SentencePieceProcessor(model_file=path)
        if name.endswith(".model")
        else Tokenizer.from_file(path)
    )


def reference_token_ids(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return library(name).encode(texts)
    return [
        encoded.ids
        for encoded in library(name).encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_encoding_matches_reference_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHE_ENTRIES", 512)
    monkeypatch.setattr(vocabularies, "CACHE_IDS", 2048)
    rng = random.Random(1)
    fragments = [
        *"    \n\n\r\t\x0b\x1c\x85\xa0 　▁āé漢.;'s1<",
        "the",
        "'ll",
        "<s>",
        "<|endoftext|>",
    ]
    encoder = CachingEncoder(
        get_tokenizer_path(name).suffix, get_tokenizer_path(name).read_bytes()
    )
    for _ in range(200):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(50)
        ]
        batch = TextBatch([text.encode() for text in texts])
        spans = encoder.vocabulary.pre_tokens(batch)
        token_ids, offsets = encoder.ids(
            batch, spans, hash_spans(batch.data, spans.starts, spans.ends)
        )
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(name, texts)


@pytest.mark.parametrize(
    ("name", "table_entries"),
    [(TOKENIZERS[0], 1000), (TOKENIZERS[0], 0), (TOKENIZERS[1], 1000)],
)
def test_counts_match_reference_regardless_of_cache_contents(
    spark, name, table_entries
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 100_000),
        *[generate_prose(rng, 200) for _ in range(50)],
    ]
    rows = [*enumerate(texts), (None, "a b"), (4, "a")]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(
            rows, reference_token_ids(name, [text for _, text in rows]), strict=True
        )
    ]
    length_cache = build_token_length_cache(
        docs, get_tokenizer_path(name), table_entries
    )
    assert to_multiset(
        count_tokens(docs, get_tokenizer_path(name), length_cache)
    ) == to_multiset(expected)


def test_cache_contains_most_frequent_pre_tokens_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_FAN_IN", 2)
    docs = documents(
        spark, [f"{f'own{index} ' * 3}xyzzy xyzzy" for index in range(6)], partitions=6
    )
    length_cache = build_token_length_cache(
        docs, get_tokenizer_path(TOKENIZERS[0]), entries=4
    )
    batch = TextBatch([b"xyzzy unseen"])
    cached_lengths = length_cache.get(hash_spans(batch.data, *batch.words()[:2]))
    assert cached_lengths.tolist() == [
        len(reference_token_ids(TOKENIZERS[0], ["xyzzy"])[0]),
        MISSING,
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF20C362') AS text")
    expected_count = len(reference_token_ids(TOKENIZERS[1], ["a� �b"])[0])
    assert to_multiset(
        count_tokens(docs, get_tokenizer_path(TOKENIZERS[1]))
    ) == to_multiset([(1, 5, expected_count)])


def test_handles_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), get_tokenizer_path(TOKENIZERS[0])).count()
        == 0
    )


def test_sample_corpus_tokens_are_counted_without_shuffle(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    doc_ids, texts = zip(
        *queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect(),
        strict=True,
    )
    expected_counts = [
        len(token_ids) for token_ids in reference_token_ids(TOKENIZERS[0], texts)
    ]
    actual_df = queries.document_token_counts(spark, corpus_dir)
    assert to_multiset(actual_df.drop("n_bytes")) == to_multiset(
        zip(
            doc_ids,
            expected_counts,
            [count > 4096 for count in expected_counts],
            strict=True,
        )
    )
    assert "Exchange" not in actual_df._jdf.queryExecution().executedPlan().toString()


def test_hash_table_handles_collisions():
    keys = np.arange(100, dtype=np.uint64) << 32 | 255
    values = HashTable.of(keys[:60], np.arange(60)).get(keys)
    assert values.tolist() == [*range(60), *[MISSING] * 40]
