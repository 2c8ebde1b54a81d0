"""Small test corpora. All texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from shortbook.llm.queries import read_table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "key size block part data record cell node draw range task weight term score toxic copy a.b".split()


def random_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate a text of random two- or three-syllable words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgkmnprst" for vowel in "aeiouä"]
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    return " ".join(
        syllables[n % 66] + syllables[n // 66 % 66] + syllables[n % 7] * (n % 2)
        for n in word_ids
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO\nthree ",
    "\x00nul\x00 bytes\x00",
    "﻿ÄÖÜ 😀 漢字 no break é",
    "x" * 30_000,
    random_text(0, 25_000),
]


@pytest.fixture
def documents(spark):
    """Return a factory for three-partition (`doc_id`, `text`) DataFrames, with extra columns to test name collisions."""

    def create_documents_df(rows, schema="doc_id long, text string"):
        df = spark.createDataFrame(list(rows), schema).repartition(3)
        return df.select(
            "*",
            *(
                lit("extra").alias(name)
                for name in CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            ),
        )

    return create_documents_df


@pytest.fixture
def odd_rows():
    """Return rows covering edge-case texts, a duplicate row, two null ids, and very small and large ids."""
    duplicate_row = 50, random_text(1, 40)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (None, random_text(2, 40)),
        (None, None),
        (-(2**63), "a"),
        (2**62, duplicate_row[1]),
    ]


@pytest.fixture(scope="session")
def sample_texts(spark, small_dir):
    return [
        tuple(row)
        for row in read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
