"""Helpers for building small synthetic test corpora."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SYLLABLES = ("ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "ße", "ña", "do", "pe")


def random_words(rng: Random, n_words: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental 5-gram collisions."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    ]


def prose(rng: Random, n_words: int) -> str:
    """Return `n_words` random words joined by single spaces."""
    return " ".join(random_words(rng, n_words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return table(spark, "doc_id long, text string", list(rows)).repartition(3)


def with_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal string columns, each with its own name as the value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))
