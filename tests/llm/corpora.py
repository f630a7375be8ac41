"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zö".split()

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score label words lines windows carried failures n_words row identity place stream size set_id shingles wanted
    matches licenses count length piece ids slot _draw _size _slice _carry _route is_training digest payload rank
""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "one",
    "É é nbsp   \U0001f600\x00 nul \x1c\x85",
    "same line\nsame line\n\n \nsame line\r\nother",
    "x" * 20_000,
    "la " * 3000,
    generate_text(99, 30_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering edge-case texts, an exact duplicate, a reused ID with different text and a null ID."""
    duplicate = (first_id - 1, generate_text(98, 40))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate,
        duplicate,
        (first_id - 1, generate_text(97, 40)),
        (None, generate_text(96, 40)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns | {"odd.name": create_map(lit(1), lit(2))})
