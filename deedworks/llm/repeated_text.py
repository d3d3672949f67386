"""Deduplicate lines and paragraphs across a corpus, keeping the first occurrence.

A unit is a line or a paragraph. Units are normalised (NFKC, lower case, whitespace ignored),
hashed and grouped by digest across all documents. All but the first occurrence are removed.

A passage pasted into the middle of a line changes that line's digest. Long units are therefore
split into content-defined chunks after the minimum-hash word in each sliding window of
``piece_words`` words (winnowing; Schleimer et al., 2003). Boundaries depend only on nearby words,
so copies of a passage share all chunks except those at either end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    dense_rank,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from deedworks.llm.batches import slice_batches_by_text_size
from deedworks.llm.corpus import WORD_PATTERN, sanitize_text
from deedworks.llm.words import Words, split_words
from deedworks.sources.scratch import materialize

UNIT_SEPARATORS = {"line": r"\n", "paragraph": r"\n[ \t\r]*\n"}
MAX_RANK = 2**63 - 1
# Each task deduplicates within batches of this many bytes before the shuffle.
LOCAL_BYTES = 4 << 20
# Distinguishes the digest of a whole unit from that of a chunk with the same words.
WHOLE_UNIT_SEED = 1
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
CUT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", SPANS), ("removed_words", pa.int64())]
)
CUT_RESULT_DDL = (
    "text string, removed array<struct<start: int, end: int>>, removed_words bigint"
)


@dataclass(frozen=True)
class _DedupConfig:
    """Text splitting settings and deduplication thresholds; see ``remove_repeated_text``."""

    separator: str
    min_words: int
    piece_words: int | None
    short_words: int
    rare_copies: int

    def cuts_unit(self, n_words: np.ndarray | Column, copies: np.ndarray | Column):
        """Return whether a unit is too long or too frequent to repeat by chance."""
        return (n_words > self.short_words) | (copies > self.rare_copies)


def _chunk_bounds(
    units: Words, hashes: np.ndarray, piece_words: int | None
) -> np.ndarray:
    """Return the starting word index of each chunk, followed by the total word count."""
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[units.offsets] = True
    if piece_words and (n_windows := len(hashes) - piece_words + 1) > 0:
        index_mask = np.uint64(2**32 - 1)
        indexed_hashes = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        minima = indexed_hashes[:n_windows].copy()
        for shift in range(1, piece_words):
            np.minimum(minima, indexed_hashes[shift : shift + n_windows], out=minima)
        unit_idx = units.owners()
        is_boundary[
            (minima[unit_idx[:n_windows] == unit_idx[-n_windows:]] & index_mask) + 1
        ] = True
    return np.flatnonzero(is_boundary)


def _deduplicate_and_sort(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per document, sorted by rank and key."""
    sort_keys = np.column_stack([batch["rank"].to_numpy(), batch["key"].to_numpy()])
    return batch.take(np.unique(sort_keys, axis=0, return_index=True)[1])


def _digest_spans(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> pa.Array:
    """Compute a digest for each span of words."""
    packed = hashes.tobytes()
    spans = zip((8 * starts).tolist(), (8 * ends).tolist(), strict=True)
    return pa.array([xxh3_128_digest(packed[a:b], seed) for a, b in spans], "binary")


def _count_occurrences(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each digest appeared earlier, and its total occurrence count."""
    # Dictionary codes are assigned in order of first appearance.
    codes = digests.dictionary_encode().indices.to_numpy()
    return (
        np.diff(np.maximum.accumulate(codes), prepend=-1) == 0,
        np.bincount(codes)[codes],
    )


def _pieces(batch: pa.RecordBatch, config: _DedupConfig) -> Iterator[pa.RecordBatch]:
    """Yield a batch's chunks, then its whole units with their in-batch counts as ``copies``.

    Duplicates that can be resolved within the batch get a null digest.
    """
    batch = _deduplicate_and_sort(batch)
    units_by_doc = pc.split_pattern_regex(batch["text"], config.separator)
    units = split_words(units_by_doc.flatten())
    hashes = units.hashes(normalise=True)
    doc_starts = units.offsets[units_by_doc.offsets.to_numpy()]

    def build_batch(starts, n_words, digests, copies) -> pa.RecordBatch:
        doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
        return pa.record_batch(
            {
                "rank": batch["rank"].take(doc_idx),
                "key": batch["key"].take(doc_idx),
                "first": (starts - doc_starts[doc_idx]).astype(np.int32),
                "n_words": n_words.astype(np.int32),
                "digest": digests,
                "copies": copies.astype(np.int32),
            }
        )

    bounds = _chunk_bounds(units, hashes, config.piece_words)
    digests = _digest_spans(hashes, bounds[:-1], bounds[1:])
    is_duplicate, _ = _count_occurrences(digests)
    doc_idx = np.searchsorted(doc_starts, bounds[:-1], "right") - 1
    is_run_start = np.ones(len(digests), bool)
    is_run_start[1:] = ~(is_duplicate[1:] & is_duplicate[:-1]) | (
        doc_idx[1:] != doc_idx[:-1]
    )
    starts = bounds[:-1][is_run_start]
    digests = digests.take(
        pa.array(np.flatnonzero(is_run_start), mask=is_duplicate[is_run_start])
    )
    yield build_batch(
        starts, np.diff(starts, append=len(hashes)), digests, np.zeros(len(starts))
    )

    # Longer units need no digest of their own: if one repeats, its chunks add up to min_words.
    sizes = units.counts()
    needs_digest = (sizes > 0) & (sizes < config.min_words)
    starts, sizes = units.offsets[:-1][needs_digest], sizes[needs_digest]
    digests = _digest_spans(hashes, starts, starts + sizes, WHOLE_UNIT_SEED)
    is_duplicate, copies = _count_occurrences(digests)
    is_resolved = is_duplicate & config.cuts_unit(sizes, copies)
    digests = digests.take(pa.array(np.arange(len(digests)), mask=is_resolved))
    yield build_batch(starts, sizes, digests, copies)


def _find_duplicate_chunks(ranked: DataFrame, config: _DedupConfig) -> DataFrame:
    """Collect each affected document's duplicate chunks as ``pieces``, excluding first occurrences.

    Entries marked ``whole`` are units to remove regardless of the surrounding text.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches, LOCAL_BYTES):
            yield from _pieces(batch, config)

    chunks = ranked.select(
        "rank", "key", sanitize_text("text").alias("text")
    ).mapInArrow(
        hash_chunks,
        "rank bigint, key bigint, first int, n_words int, digest binary, copies int",
    )
    # A frequent digest is shuffled once per batch; resolved duplicates get their own group keys.
    is_resolved = col("digest").isNull()
    group_key = coalesce("digest", concat_ws(":", "key", "first").cast("binary"))
    group_window = Window.partitionBy("group")
    occurrence_rank = dense_rank().over(group_window.orderBy("rank", "key", "first"))
    keyed = chunks.withColumns({"group": group_key, "settled": is_resolved}).drop(
        "digest"
    )
    is_duplicate = col("settled") | (col("place") > 1)
    is_unit = col("copies") > 0
    candidates = keyed.withColumn("place", occurrence_rank).filter(
        is_duplicate | is_unit
    )
    # Either one batch already found a short unit frequent, or all its occurrences are in the group.
    copies = F.max(greatest("copies", "place")).over(group_window)
    flagged = candidates.withColumn(
        "whole", is_unit & config.cuts_unit(col("n_words"), copies)
    )
    duplicates = flagged.filter(is_duplicate & (col("whole") | ~is_unit))
    spans = sort_array(collect_set(struct("first", "n_words", "whole")))
    return duplicates.groupBy("rank", "key").agg(spans.alias("pieces"))


def _merge_adjacent_spans(spans: list[list[int]]) -> list[list[int]]:
    """Merge adjacent or overlapping [start, end) word spans."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _select_spans_to_remove(chunks: list[dict], min_words: int) -> list[list[int]]:
    """Return the spans of whole units and of chunk runs with at least ``min_words`` words."""
    spans = [[chunk["first"], chunk["first"] + chunk["n_words"]] for chunk in chunks]
    units = [span for span, chunk in zip(spans, chunks, strict=True) if chunk["whole"]]
    return _merge_adjacent_spans(
        units
        + [run for run in _merge_adjacent_spans(spans) if run[1] - run[0] >= min_words]
    )


def _remove_spans(text: str, word_spans: list[list[int]]) -> dict:
    """Remove word spans, keeping the whitespace on whichever side has more line breaks."""
    words = (
        [match.span() for match in re.finditer(WORD_PATTERN, text)]
        if word_spans
        else []
    )
    char_spans = []
    for first, end in word_spans:
        start, stop = words[first][0], words[end - 1][1]
        prev_end = words[first - 1][1] if first else 0
        next_start = words[end][0] if end < len(words) else len(text)
        prefer_leading_gap = text.count("\n", prev_end, start) >= text.count(
            "\n", stop, next_start
        )
        keep_leading_gap = not first or (end < len(words) and prefer_leading_gap)
        char_spans.append((start, next_start) if keep_leading_gap else (prev_end, stop))
    bounds = [0, *(offset for span in char_spans for offset in span), len(text)]
    return {
        "text": "".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        ),
        "removed": char_spans,
        "removed_words": sum(end - first for first, end in word_spans),
    }


def remove_repeated_text(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 20,
    piece_words: int | None = 16,
    rank: Column | str = "doc_id",
    short_words: int = 3,
    rare_copies: int = 3,
) -> DataFrame:
    """Remove content from each row's ``text`` that already occurs earlier in the corpus.

    ``removed`` lists the removed spans as code-point offsets [start, end) in the original text;
    ``removed_words`` and ``removed_chars`` give their totals.

    Duplicates of a whole unit are removed unless the unit could repeat by chance: it has at
    most ``short_words`` words and also occurs at most ``rare_copies`` times in the whole corpus.
    ``short_words=0`` disables this exemption. Runs of at least ``min_words`` repeated words are
    also removed, within or across units. Every repeated passage of
    ``min_words + 2 * piece_words - 1`` words is detected, and at most ``piece_words`` words remain
    at each end. ``piece_words=None`` compares whole units only.

    Occurrences are ordered by the integer ``rank`` (nulls last), a hash of id and text, and
    position. Rows with the same rank, id and text count as one document and get the same result.
    Null text stays null, and text without words is unchanged. Other columns are dropped, and
    empty input returns no rows.
    """
    config = _DedupConfig(
        UNIT_SEPARATORS[unit], min_words, piece_words, short_words, rare_copies
    )

    def deduplicate(texts: pa.Array, chunk_lists: pa.Array) -> pa.Array:
        doc_spans = (
            _select_spans_to_remove(chunks.as_py() or [], min_words)
            for chunks in chunk_lists
        )
        results = (
            _remove_spans(text.as_py(), spans)
            for text, spans in zip(texts, doc_spans, strict=True)
        )
        return pa.array(results, CUT_RESULT_TYPE, size=len(texts))

    ranked = docs.select(
        coalesce(rank, lit(MAX_RANK)).cast("bigint").alias("rank"),
        xxhash64("doc_id", sanitize_text("text")).alias("key"),
        "doc_id",
        "text",
    )
    n_repeated = aggregate(
        "pieces.n_words", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    has_unit = array_contains("pieces.whole", True)
    duplicates = _find_duplicate_chunks(ranked, config).filter(
        has_unit | (n_repeated >= min_words)
    )
    # Materialize first: Spark splits skewed keys only when both join inputs are plain shuffles.
    duplicates = materialize(duplicates).hint("merge")
    # Only texts with removal candidates are sent to Python again.
    has_dups = col("pieces").isNotNull()
    sanitized = sanitize_text("text")
    result = arrow_udf(deduplicate, CUT_RESULT_DDL)(
        when(has_dups, sanitized).otherwise(""), "pieces"
    )
    deduped_text = when(has_dups, col("cut.text")).when(
        col("text").isNotNull(), sanitized
    )
    removed_chars = when(has_dups, length(sanitized) - length("cut.text")).otherwise(0)
    return (
        ranked.join(duplicates, ["rank", "key"], "left")
        .withColumn("cut", result)
        .select(
            "doc_id",
            deduped_text.alias("text"),
            "cut.removed",
            "cut.removed_words",
            removed_chars.cast("bigint").alias("removed_chars"),
        )
    )
