"""Prefilters on key digests that avoid shuffling rows that cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import get_broadcast_limit, materialize

#: Keys per 64-bit Bloom filter word, giving a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
#: Size of one word when stored as a row of a broadcast table.
_WORD_BYTES = 48
#: Mask of the four bits that a digest sets in its word.
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_probe, {shift}) & 63))" for shift in (0, 6, 12, 18)
)


def flag_bloom_matches(
    df: DataFrame,
    digest: Column,
    target_digests: DataFrame,
    expected_items: int,
    flag_column: str,
) -> DataFrame:
    """Add ``flag_column``, true for all rows whose ``digest`` is in ``target_digests`` and a few false positives.

    ``target_digests`` is a single column of about ``expected_items`` 64-bit hashes. They are broadcast as a
    Bloom filter capped at the session's broadcast limit; beyond that, the false positive rate rises.
    """
    num_words = min(
        expected_items // _KEYS_PER_WORD + 1,
        get_broadcast_limit(df.sparkSession) // _WORD_BYTES,
    )
    if num_words < 1:
        return df.withColumn(flag_column, F.lit(True))
    word_index = F.expr(f"pmod(shiftright(_probe, 24), {num_words})")
    bloom = (
        target_digests.toDF("_probe")
        .groupBy(word_index.alias("_word"))
        .agg(F.expr(f"bit_or({_BIT_MASK_EXPR}) AS _set"))
    )
    probed = df.withColumn("_probe", digest).join(
        F.broadcast(bloom), word_index == F.col("_word"), "left"
    )
    return probed.withColumn(
        flag_column, F.expr(f"(({_BIT_MASK_EXPR}) & ~coalesce(_set, 0L)) = 0")
    ).drop("_probe", "_word", "_set")


def find_duplicate_digests(df: DataFrame, digest: Column) -> DataFrame:
    """Return the ``digest`` values that occur more than once. Only the digests are shuffled."""
    return (
        df.groupBy(digest.alias("_digest"))
        .count()
        .filter("count > 1")
        .select("_digest")
    )


def split_duplicate_candidates(
    df: DataFrame, digest: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows known to have a unique ``digest`` and duplicate candidates, with a few false positives.

    Only digests are shuffled. ``df`` is read once for that and once per output, so it should be a plain scan.
    """
    duplicate_digests = materialize(find_duplicate_digests(df, digest))
    flagged = flag_bloom_matches(
        df, digest, duplicate_digests, duplicate_digests.count(), "_may_repeat"
    )
    return flagged.filter("NOT _may_repeat").select(df.columns), flagged.filter(
        "_may_repeat"
    ).select(df.columns)
