"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.sources.small import create_small_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = [
    "key",
    "row",
    "salt",
    "count",
    "fingerprint",
    "score",
    "ids",
    "text_hash",
    "repeats",
    "copy",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "  two\x0bWords ",
    "It's  O'Neil'S   café\u00a0au\u2003lait,\n\n 12345 !? \x1c\x85",
    "cafe\u0301 İSTANBUL ΟΔΟΣ ǅ ß 漢字かな 😀👩\u200d💻 \u0301x \x00",
    "a  <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|>",
]


def generate_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words. Long texts with different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bdfhkmnprv")
    return " ".join(
        f"{rng.randrange(vocabulary)}u".translate(digits_to_letters)
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to test for column name collisions."""
    df = create_small_df(spark, "doc_id long, text string", rows).coalesce(
        num_partitions
    )
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})


def make_rows_with_edge_cases(texts: list[str]) -> list[tuple]:
    """Enumerate ``texts`` and the edge cases, then add a duplicate row, a duplicate id with new text, and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (0, generate_random_text(-1, 50)),
        (None, generate_random_text(-2, 50)),
        (None, None),
    ]
