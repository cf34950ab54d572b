"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ren", "sa", "vo", "ni", "pa", "el"),
    "bb": ("sch", "ung", "keit", "zu", "ber", "ich", "pf", "au", "gen", "ü"),
    "cc": ("ка", "ло", "ми", "ту", "рен", "са", "во", "ни", "па", "ел"),
}

# Column names that the operators use internally, for testing name collisions.
INNER_NAMES = (
    "result",
    "found",
    "key",
    "row",
    "words",
    "label",
    "item",
    "hash",
    "term",
    "mentions",
    "count",
    "surplus",
    "fingerprint",
    "start",
    "with.dot",
)


def generate_text(seed: int, num_words: int = 80, language: str = "aa") -> str:
    """Generate deterministic synthetic text, one sentence of up to 20 words per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    lines = (" ".join(words[i : i + 20]) for i in range(0, num_words, 20))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_dataframe(spark, list(enumerate(texts)))


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column for each of ``INNER_NAMES`` and ``names``, with its name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in (*INNER_NAMES, *names)))


def has_clutter(row: dict) -> bool:
    return all(row[name] == name for name in INNER_NAMES)


def records(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries sorted by ``sort_key``, nulls last."""
    return df.toArrow().sort_by(sort_key).to_pylist()
