"""Detect and remove training documents that overlap with a benchmark.

Each partition is split into shards of whole documents, so the search never shuffles the corpus.
A task builds a suffix array per shard and binary-searches it for every benchmark suffix, which
gives the longest exact match starting at each word. The benchmark is sent to tasks in
size-bounded blocks, with one pass over the corpus per block.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)

from deedworks.llm.batches import slice_batches_by_text_size
from deedworks.llm.corpus import document_key, pack_rows, sanitize_text, unpack_rows
from deedworks.llm.suffix_arrays import SEPARATOR, SuffixArray, insert_separators
from deedworks.llm.words import ALPHANUMERIC, Words, spans_to_indexes, split_words
from deedworks.operators.skew import lookup_join
from deedworks.sources.scratch import materialize

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
MATCHES_DDL = "array<struct<start: bigint, length: bigint>>"


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


@dataclass(frozen=True)
class BenchmarkBlock:
    """Dictionary-encoded benchmark items, with the ``starts`` of suffixes at least a window long."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    item_at_start: np.ndarray
    window_at_start: np.ndarray

    @classmethod
    def of(cls, items: list[Row], window: int) -> BenchmarkBlock:
        words = _words(pa.array([item.text for item in items], pa.string()))
        encoded = words.values.dictionary_encode()
        codes, offsets = insert_separators(encoded.indices.to_numpy(), words.offsets)
        windows = np.minimum(words.counts(), window)
        n_starts = words.counts() - windows + (windows > 0)
        item_idx = np.repeat(np.arange(len(items)), n_starts)
        ids = pa.array([item.item_id for item in items], pa.string())
        starts = spans_to_indexes(offsets[:-1], n_starts)
        return cls(ids, encoded.dictionary, codes, starts, item_idx, windows[item_idx])


def _build_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    """Yield at least one block. A block exceeds ``block_bytes`` only if a single item does."""
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text("text").alias("text")
    )
    block, size = [], 0
    for item in items.withColumn("size", octet_length("text") + 1).toLocalIterator():
        if block and size + item.size > block_bytes:
            yield BenchmarkBlock.of(block, window)
            block, size = [], 0
        block.append(item)
        size += item.size
    yield BenchmarkBlock.of(block, window)


def _group_into_lists(
    group_ids: np.ndarray, n_groups: int, values: pa.Array
) -> pa.Array:
    """Collect values into one list per group. The input must be sorted by group id."""
    offsets = np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _search_shard(texts: pa.Array, block: BenchmarkBlock) -> list:
    """Return the word count, match spans and matched item ids for each text in a shard."""
    words = _words(texts)
    word_ids = (
        pc.index_in(words.values, block.vocabulary).fill_null(SEPARATOR).to_numpy()
    )
    codes, offsets = insert_separators(word_ids, words.offsets)
    suffix_array = SuffixArray(codes)
    text_by_pos = np.repeat(np.arange(len(texts)), np.diff(offsets))

    match_lengths = np.zeros(len(codes), np.int64)
    text_item_pairs: set[tuple[int, int]] = set()
    for hits in suffix_array.search(
        block.codes, block.starts, block.window_at_start.max(initial=0)
    ):
        windows = block.window_at_start[hits.found]
        is_match = windows <= hits.length
        equals_window = windows == hits.length
        low, unique_idx = np.unique(hits.low[is_match], return_index=True)
        match_lengths[
            suffix_array.order[
                spans_to_indexes(low, hits.high[is_match][unique_idx] - low)
            ]
        ] = hits.length
        ranges = np.column_stack([block.item_at_start[hits.found], hits.low, hits.high])
        for item, start, end in set(map(tuple, ranges[equals_window].tolist())):
            text_item_pairs.update(
                (text, item)
                for text in set(text_by_pos[suffix_array.order[start:end]].tolist())
            )

    starts = np.flatnonzero(match_lengths)
    max_ends = np.maximum.accumulate(starts + match_lengths[starts])
    starts = starts[np.diff(max_ends, prepend=0) > 0]
    span_text_idx = text_by_pos[starts]
    spans = [starts - offsets[span_text_idx], match_lengths[starts]]
    matches = _group_into_lists(
        span_text_idx,
        len(texts),
        pa.StructArray.from_arrays(spans, ["start", "length"]),
    )
    text_idx, item_idx = np.array(sorted(text_item_pairs), np.int64).reshape(-1, 2).T
    return [
        words.counts(),
        matches,
        _group_into_lists(text_idx, len(texts), block.item_ids.take(item_idx)),
    ]


def _search_corpus(texts: DataFrame, block: BenchmarkBlock) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in slice_batches_by_text_size(batches, SHARD_BYTES):
            columns = [shard["key"], *_search_shard(shard["text"], block)]
            yield pa.record_batch(columns, ["key", "n_words", "matches", "items"])

    key_type = texts.schema["key"].dataType.simpleString()
    ddl = f"key {key_type}, n_words bigint, matches {MATCHES_DDL}, items array<string>"
    return materialize(texts.mapInArrow(search_shards, ddl))


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start."""

    def merge_span(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start"] + match["length"])
        n_new_words = max_end - greatest(acc["reach"], match["start"])
        return struct(max_end.alias("reach"), (acc["n"] + n_new_words).alias("n"))

    zero = lit(0).cast("bigint")
    return aggregate(matches, struct(zero.alias("reach"), zero.alias("n")), merge_span)[
        "n"
    ]


def _merge_block_matches(
    first_pass: DataFrame, later_passes: list[DataFrame]
) -> DataFrame:
    """Merge the matches and item ids from later benchmark blocks into the first pass's rows."""
    if not later_passes:
        return first_pass
    array_cols = ("items", "matches")
    matched_docs = reduce(DataFrame.union, later_passes).filter(F.size("matches") > 0)
    agg_exprs = (flatten(collect_set(name)).alias(name) for name in array_cols)
    extra_matches = materialize(
        matched_docs.groupBy("key").agg(struct(*agg_exprs).alias("more"))
    )
    merged_cols = {
        name: array_union(name, coalesce(f"more.{name}", name)) for name in array_cols
    }
    return (
        lookup_join(first_pass, extra_matches, ["key"])
        .withColumns(merged_cols)
        .drop("more")
    )


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: float,
    block_bytes: int,
) -> DataFrame:
    texts = docs.select(
        document_key().alias("key"), sanitize_text("text").alias("text")
    )
    blocks = _build_benchmark_blocks(benchmark, window, block_bytes)
    first_pass, *later_passes = (_search_corpus(texts, block) for block in blocks)
    n_hit = col("n_hit")
    return (
        _merge_block_matches(first_pass, later_passes)
        .withColumn("items", sort_array(array_distinct("items")))
        .withColumn("matches", sort_array("matches"))
        .withColumn("n_hit", _count_covered_words(col("matches")))
        .withColumn("longest_match", coalesce(array_max("matches.length"), lit(0)))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each document's verbatim overlap with ``benchmark`` (item_id, text).

    A match is at least ``window`` consecutive words of an item, or the whole of a shorter item.
    ``matches`` holds the spans as word offsets and ``longest_match`` is the maximum length.
    ``items`` lists the matched item ids as sorted strings, and ``n_hit`` counts the words covered
    by matches. A document is ``contaminated`` if ``n_hit`` is positive and at least
    ``min_percent`` per cent of ``n_words``.

    A null text in either table has no words and matches nothing. A null item id is treated as an
    empty string. Duplicate rows and rows with a null id each produce an output row. Other columns
    are dropped. An empty corpus produces no rows, and an empty benchmark flags no documents.
    """
    overlaps = _compute_overlaps(docs, benchmark, window, min_percent, block_bytes)
    return overlaps.select("key.doc_id", "*").drop("key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``benchmark_overlap``, keeping all columns and clean duplicates."""
    overlaps = _compute_overlaps(docs, benchmark, window, min_percent, block_bytes)
    contaminated = materialize(overlaps.filter("contaminated").select("key").distinct())
    return unpack_rows(pack_rows(docs).join(contaminated, "key", "left_anti"))
