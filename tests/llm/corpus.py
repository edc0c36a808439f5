"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, frame_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "İstanbul ΟΔΟΣ Straße ÉCOLE e\N{COMBINING ACUTE ACCENT} \N{NO-BREAK SPACE}\x1c\x85 \0 😀👩‍👩‍👧 中文字",
    "x" * 70_000,
    "\n\nline\r\nline\r\n\n",
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII if lower else {})
    )


def random_text(
    seed: object, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate seeded random words that are unlikely to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame with ids from 0. ``columns`` can override ``doc_id``, ``lang`` or ``source``."""
    texts = list(texts)
    defaults = {
        "doc_id": range(len(texts)),
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
    }
    ids, langs, sources = (defaults | columns).values()
    rows = zip(
        ids,
        texts,
        langs,
        sources,
        [text and len(text) or None for text in texts],
        strict=True,
    )
    return frame_of(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add extra columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit(f"own {name}") for name in (*names, "dotted.name")}
    )


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))


def assert_matches_corpus_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result's column names and rows match a DuckDB query on the documents in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
