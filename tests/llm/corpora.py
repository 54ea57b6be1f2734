"""Helpers for generating small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesounder.scaling.frames import create_local_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "zé",
    "bü",
    "an",
    "or",
    "el",
    "ish",
    "pra",
    "gen",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "copies",
    "score",
    "rate",
    "start",
    "label",
    "rank",
    "host",
    "tail",
    "n_copies",
    "a.b",
)

Document = tuple[int | None, str | None]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random text with 12 words per sentence and three sentences per line."""
    separators = {12: ". ", 24: ". ", 0: ".\n"}
    return "".join(
        word + separators.get(position % 36, " ")
        for position, word in enumerate(words(rng, num_words), 1)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        (tokens[index],) = words(rng, 1)
    return " ".join(tokens)


def edge_case_documents() -> list[Document]:
    """Return null and duplicate IDs, duplicate rows, and null, blank, non-ASCII and very long texts. No ID is positive."""
    rng = random.Random(5)
    duplicate_text = generate_prose(rng, 80)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "one"),
        (-5, "😀 Ünï cödé 語\x00 \x1c"),
        (-6, generate_prose(rng, 25_000)),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-8, generate_prose(rng, 60)),
        (-8, generate_prose(rng, 70)),
        (None, generate_prose(rng, 90)),
        (None, duplicate_text),
        (None, None),
    ]


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, adding columns that collide with the operators' internal column names."""
    column_names = [field.split()[0] for field in schema.split(",")]
    df = create_local_df(spark, (dict(zip(column_names, row)) for row in rows), schema)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in column_names
        ),
    )
