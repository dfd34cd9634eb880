"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

Rows = list[tuple[int | None, str | None]]

# The operators' internal column names, plus one that Spark would parse as a nested field path.
COLLIDING_COLUMN_NAMES = (
    "row row_key spans kept count data owner tag start end length size rank root keeper measures "
    "language lane lot value cut stretches perplexity n_words piece offset a.b"
).split()

_SYLLABLES = "ba ke di lo mu ran sel tho vi zu é ñor ßa".split()


def make_random_text(seed: int, n_words: int) -> str:
    """Generate seeded random text in which word bigrams rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(long_text_words: int = 30_000) -> Rows:
    """Return null, empty and very long texts, duplicate rows, and null, duplicate or extreme IDs."""
    duplicate_row = (9007, make_random_text(9007, 60))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "one"),
        (9004, "No-break space \x1c\x85 İSTANBUL ΟΔΟΣ 備蓄 🛢️ é \0 ▁ ﬁ  it's   so"),
        (9005, make_random_text(9005, long_text_words)),
        (9006, "x" * 3000),
        duplicate_row,
        duplicate_row,
        (9008, make_random_text(1008, 50)),
        (9008, make_random_text(2008, 50)),
        (None, make_random_text(9009, 50)),
        (None, None),
        (2**63 - 1, make_random_text(9010, 50)),
        (-(2**63), make_random_text(9011, 50)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (ID, text) rows, with null ``lang`` and colliding column names."""
    return create_dataframe(spark, "doc_id bigint, text string", rows).select(
        "*",
        F.lit(None).cast("string").alias("lang"),
        F.length("text").cast("bigint").alias("n_chars"),
        *[F.lit(f"own {name}").alias(name) for name in COLLIDING_COLUMN_NAMES],
    )


def to_document_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the full rows that ``documents`` produces for the given (ID, text) rows."""
    extra_values = [f"own {name}" for name in COLLIDING_COLUMN_NAMES]
    return [
        (doc_id, text, None, None if text is None else len(text), *extra_values)
        for doc_id, text in rows
    ]
