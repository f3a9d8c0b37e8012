"""Small test corpora. All text is synthetic, including the toxic and corrupted samples."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ne su ta ri po de fu gé ñu ße zo".split()
FAKE_TOXIC_WORDS = ["vrax", "vraxen", "vraxish", "quolb", "quolbing", "jxerk"]


def words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(2, 4))) for _ in range(count)
    ]


def prose(chance: random.Random, sentences: int) -> str:
    return " ".join(
        " ".join(words(chance, chance.randint(5, 12))) + "." for _ in range(sentences)
    )


def abusive(chance: random.Random, sentences: int) -> str:
    tokens = prose(chance, sentences).split()
    for toxic_word in chance.sample(FAKE_TOXIC_WORDS, 2):
        tokens.insert(chance.randrange(len(tokens)), toxic_word)
    return " ".join(tokens)


def junk(chance: random.Random, sentences: int, share: float = 1.0) -> str:
    return " ".join(
        word + "###" * (chance.random() < share)
        for word in prose(chance, sentences).split()
    )


def documents(texts: Iterable[str | None]) -> DataFrame:
    return make_df(DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' temporary columns, plus any given in `names`."""
    conflicting_names = dict.fromkeys(
        ["row", "number", "range", "digest", "node", "result", "a.b", *names]
    )
    return df.select("*", *[F.lit("extra").alias(name) for name in conflicting_names])


# Exceeds the size of a processing chunk, so it gets a chunk of its own.
VERY_LONG_TEXT = "\n".join(prose(random.Random(seed), 3) for seed in range(12_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "One Two"),
    (4, "One Two"),
    (4, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (-5, VERY_LONG_TEXT),
]
