"""Small synthetic corpora and DataFrame helpers for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "a ",
    " a",
    "a  b   c \n\n d\r\ne\tf ",
    "ÄPFEL Äpfel äpfel APPLES apples",
    "no\xa0break  em 　wide \x85next \x1cfile  line",
    "漢字だけの文章です。😀😀 é ﬁ ①",
    "nul\x00byte \x00",
    "<s> x</s> <unk>  <|endoftext|> y<|endoftext|>\n<|endoftext|>",
    "▁ a▁ ▁b ▁▁ c ā b",
    "it's  we'll 'd 12 345 ...  !",
    "x" * 5000,
    " " * 300 + "y",
    "ab" * 700,
    "one line\none line\n \n \none line \n#*$%&|<>",
]
#: Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size row set first count key hash weight target taken copies epochs threshold document score label draw counts "
    "steps kept piece length start ids rank offset host cohort cohorts stretch state position fingerprint n_tokens col"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = "an be co du el fi go ha in jo ka lu me no or pa qui re so tu".split()

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        return word + rng.choices(["", ",", ".", ".\n"], [40, 2, 2, 1])[0]

    return " ".join(generate_word() for _ in range(num_words))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema)).repartition(
        partitions
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string", partitions)


def make_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    return table(spark, enumerate(labels), "doc_id long, label int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name here"]}
    )


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, sorted by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]
