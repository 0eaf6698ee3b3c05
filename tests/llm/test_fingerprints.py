import random

import numpy as np
import pytest

from tallyhouse.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    parse_phrase_levels,
)
from tallyhouse.llm.text import TextBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)


def names_by_level(text):
    return [
        level.names.tolist()
        for level in parse_phrase_levels(TextBatch([text.encode()]))
    ]


def test_interior_phrase_hashes_are_independent_of_offset():
    rng = random.Random(1)
    passage = generate_prose(rng, 4000)
    standalone_hashes = names_by_level(passage)
    for offset in (1, 2, 3, 7, 1000):
        embedded_hashes = names_by_level(
            generate_prose(rng, 300)[:offset] + passage + generate_prose(rng, 20)
        )
        for level in range(5):
            interior_hashes = standalone_hashes[level][10:-10]
            assert len(interior_hashes) > 20
            assert (
                np.array(interior_hashes).tobytes()
                in np.array(embedded_hashes[level]).tobytes()
            )


def test_phrase_count_shrinks_2x_to_12x_per_level_down_to_one():
    counts = [
        len(hashes) for hashes in names_by_level(generate_prose(random.Random(2), 5000))
    ]
    assert counts[-1] == 1
    assert all(
        child_count / 12 <= parent_count <= child_count / 2 + 1
        for child_count, parent_count in zip(counts, counts[1:], strict=False)
    )


def test_fingerprint_depends_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 5001, generate_prose(random.Random(3), 100_000)]
    single_partition = collect_ordered_by_id(
        fingerprint_documents(
            with_conflicting_columns(documents(spark, texts * 2, partitions=1))
        ),
        "fingerprint",
    )
    multi_partition = collect_ordered_by_id(
        fingerprint_documents(documents(spark, texts, partitions=16)), "fingerprint"
    )
    assert single_partition == multi_partition * 2
    assert multi_partition[:2] == ["", ""]
    assert len(set(multi_partition)) == len(texts) - 1
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_similarity_approximates_fraction_of_shared_text(spark):
    rng = random.Random(4)
    a, b, c, d = (generate_prose(rng, 20_000) for _ in range(4))
    cases = [
        (a, a, 1),
        (a + b, b + a, 1),
        (a + b, a + c, 1 / 3),
        (a + b + c + d, d, 1 / 4),
        (a, b, 0),
    ]
    cases += [(None, "", 1), ("", a, 0)]
    pairs_df = table(
        spark,
        [(index, *case[:2]) for index, case in enumerate(cases)],
        "id long, one string, other string",
    )
    actual = collect_ordered_by_id(
        pairs_df.select(
            "id",
            estimate_similarity(fingerprint("one"), fingerprint("other")).alias("near"),
        ),
        "near",
    )
    assert actual == pytest.approx([case[2] for case in cases], abs=0.15)
