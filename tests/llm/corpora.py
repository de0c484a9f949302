"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from coppice.sources.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th the ing er an re on at en nd ti es or wh ly".split(),
    "de": "sch ein ung keit ich ä ü ß ge ver zu pf ach ie".split(),
    "fr": "eau oi é è ç ou ment que aux elle ier tre ai".split(),
}


def words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, n_words, lang))


def perturb_text(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str, n_partitions: int = 3
) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).coalesce(n_partitions)


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [(doc_id, text, "en", "src0", len(text or "")) for doc_id, text in pairs]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
