"""Small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedworks.sources.scratch import literal_table

SYLLABLES = "ba do fi gu ka le mo nu pa re si tu".split()
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "key row score rank slot shard size draw copies budget fingerprint features label pieces cut "
    "site template page range part example windows place verdict items matches a.b c`d"
).split()


def prose(seed: int, n_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul straße 😀 \x00 a b\u0085c",
    "12 345 !!! ###",
    "la " * 40,
]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_docs_with_ids(spark, enumerate(texts))


def make_docs_with_ids(spark: SparkSession, id_text_pairs) -> DataFrame:
    return literal_table(spark, id_text_pairs, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the query on its selected columns, with one row per document."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = connection.sql(sql).df().sort_values("doc_id", ignore_index=True)
    actual = (
        df.select(*expected.columns).toPandas().sort_values("doc_id", ignore_index=True)
    )
    pd.testing.assert_frame_equal(actual, expected)
