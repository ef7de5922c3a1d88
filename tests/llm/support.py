"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import sort_rows
from tests.support.data import create_arrow_table, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "ka": ["ka", "ki", "ta", "mo", "ru", "shi", "no", "yu", "wa", "ne"],
    "or": ["th", "or", "ing", "ble", "ed", "st", "er", "wh", "ou", "nd"],
    "zé": ["zé", "què", "eux", "ç", "oi", "lle", "vi", "ê", "au", "pa"],
}


def generate_text(num_words: int, seed: object, language: str = "or") -> str:
    """Generate seeded random text with ten words per sentence and three sentences per line."""
    rng = random.Random(f"{seed} {language}")
    separators = [" "] * 9 + [". "] + [" "] * 9 + [". "] + [" "] * 9 + [".\n"]
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return (
        "".join(
            word + separators[i % len(separators)] for i, word in enumerate(words)
        ).rstrip(". \n")
        + "."
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "or",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering nulls in each column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        make_document(900, None),
        make_document(901, ""),
        make_document(902, " \t\r\n\n"),
        make_document(None, generate_text(70, "no id")),
        make_document(None, generate_text(70, "no id either")),
        make_document(903, generate_text(70, "no labels"), None, None),
        *[make_document(904, generate_text(70, "repeated row"))] * 2,
        make_document(905, generate_text(70, "repeated id")),
        make_document(905, generate_text(80, "repeated id, other text")),
        make_document(906, generate_text(60_000, "very long")),
        make_document(907, "x" * 300_000),
        make_document(-908, "Ünïcode 中文 😀 text\x00with odd\x0bspaces."),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns with the given names, plus some that collide with operators' internal columns."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*column_names, "key", "row", "count", "_salt", "a.b")
        }
    )


def write_corpus(folder: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(
        create_arrow_table(rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def run_sql(sql: str, data_dir: str, table: str = "documents") -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return sort_rows(connection.sql(sql).fetchall())
