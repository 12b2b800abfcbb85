"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.sources.inputs import create_metadata_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu ra se ti vo zu é ñ".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b   c\x1fd \x00",
    "É é İ ß 😀😀 é ́x",
    "y" * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score features label size count rank block offset digest row address probability position".split()


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return create_metadata_df(spark, rows, StructType.fromDDL(schema_ddl))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, n_words: int) -> str:
    """Generate lines of synthetic words, about a third of which are the stop words "the", "of" or "and"."""

    def generate_word() -> str:
        is_stop_word = rng.random() < 1 / 3
        return (
            rng.choice(["the", "of", "and"])
            if is_stop_word
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return "".join(
        generate_word() + (".\n" if rng.random() < 0.05 else " ")
        for _ in range(n_words)
    )


def run_duckdb(sql: str, **tables: DataFrame) -> list[dict]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
