"""Corpus table access and Spark helpers shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_DDL = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def document_key() -> Column:
    """Build a composite key from a document's id and text hash.

    The hash distinguishes rows with null or duplicate ids, and the struct makes joins null-safe.
    """
    # Match the type read back from a table; otherwise a join would cast the key and shuffle again.
    return struct("doc_id", xxhash64(sanitize_text("text"))).cast(KEY_DDL)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into ``key`` and ``row`` structs to avoid column name collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def draw(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def sampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a fraction that oversamples slightly to reach ``sample_size`` with high probability."""
    return min(1.0, (sample_size + 5 * math.sqrt(sample_size)) / max(total_rows, 1))


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically by hashing ``hash_cols``."""
    sampled = df.filter(draw(*hash_cols) < sampling_fraction(max_rows, df.count()))
    return sampled.orderBy(draw(*hash_cols)).limit(max_rows)
