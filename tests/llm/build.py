"""Builders for small corpus tables. All texts are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for output or temporary columns.
CONFLICTING_COLUMNS = (
    "score spans size weight rate copies target label words start set_id shingles family digest whole count "
    "_row _result _id _content _source _tag _dropped _hot _salt"
).split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text, lang, source)``, padding missing trailing values with nulls."""
    return spark.createDataFrame(
        [(*row, *[None] * (4 - len(row))) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents from ``texts`` with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column, plus one whose name needs quoting, with the literal value ``extra``."""
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "odd.name")}
    )


def collect_by_id(df: DataFrame, key_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``key_col``, which must be unique."""
    rows = df.collect()
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row for row in rows}


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba de ki lo mu ra se ti vo zu"
) -> str:
    """Generate ``num_words`` random words of one to three syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
