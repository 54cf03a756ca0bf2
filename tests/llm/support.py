"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "no\u00a0break É İ ß\u2003x",
    "\x00 \U0001f426 中文",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "owner",
    "bits",
    "words",
    "count",
    "shard",
    "token",
    "member",
    "identity",
    "text_hash",
    "odd.name",
)


def create_partitioned_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def vocabulary(
    rng: random.Random, size: int, letters: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate `size` random words."""
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(size)]


def generate_text(rng: random.Random, words: list[str], length: int) -> str:
    """Generate a text of `length` randomly sampled words."""
    return " ".join(rng.choices(words, k=length))


def tokenize(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()
