"""Word vectors by random indexing (Sahlgren, 2005), with document-level pooling.

Each word has a sparse index vector with a few random +1 and -1 entries. Its word vector is the
sum of its neighbours' index vectors over the whole corpus, so words in similar contexts get
similar vectors. Words are hashed to a fixed number of slots, which bounds the table size
regardless of vocabulary. Case is preserved, and a run of punctuation is a separate token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from deedworks.llm.batches import (
    lists_to_matrix,
    matrix_to_lists,
    slice_batches_by_text_size,
)
from deedworks.llm.corpus import sanitize_text
from deedworks.llm.words import WORDS_AND_MARKS, Words, split_words

INDEX_SIGNS = (1, -1, 1, -1)
POOLING_WORDS = 2048


def _hash_words_to_slots(texts: pa.Array, n_slots: int) -> tuple[np.ndarray, Words]:
    words = split_words(texts, WORDS_AND_MARKS)
    return (words.hashes() % np.uint64(n_slots)).astype(np.int64), words


def index_vector_positions(n_slots: int, dimensions: int) -> np.ndarray:
    """Return the position of each ``INDEX_SIGNS`` entry in every slot's index vector."""
    return np.random.default_rng(0).integers(
        dimensions, size=(len(INDEX_SIGNS), n_slots)
    )


def context_sums(
    docs: DataFrame, n_slots: int, dimensions: int, window_size: int
) -> DataFrame:
    """Sum the index vectors within ``window_size`` words of each ``slot`` into ``sums``.

    Each task pre-aggregates its texts into one table, so it shuffles at most ``n_slots`` rows.
    """
    index_positions = index_vector_positions(n_slots, dimensions).astype(np.int16)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_slots, dimensions), np.int64)
        flat_sums = sums.reshape(-1)
        for batch in slice_batches_by_text_size(batches):
            slots, words = _hash_words_to_slots(batch["text"], n_slots)
            text_indexes = words.owners()
            for distance in range(1, window_size + 1):
                same_text = text_indexes[distance:] == text_indexes[:-distance]
                left = slots[:-distance][same_text]
                right = slots[distance:][same_text]
                for target_slots, context_slots in ((left, right), (right, left)):
                    row_offsets = target_slots * dimensions
                    for sign, positions in zip(
                        INDEX_SIGNS, index_positions, strict=True
                    ):
                        np.add.at(
                            flat_sums, row_offsets + positions[context_slots], sign
                        )
        active_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [active_slots, matrix_to_lists(sums[active_slots])], ["slot", "sums"]
        )

    texts = docs.select(sanitize_text("text").alias("text"))
    partial_sums = texts.mapInArrow(
        aggregate_partition, "slot bigint, sums array<bigint>"
    )
    totals = [F.sum(col("sums")[dimension]) for dimension in range(dimensions)]
    return partial_sums.groupBy("slot").agg(array(*totals).alias("sums"))


def learn_word_vectors(
    docs: DataFrame, n_slots: int = 1 << 15, dimensions: int = 64, window_size: int = 2
) -> np.ndarray:
    """Learn one unit vector per slot from the full corpus. Unseen slots get a zero vector."""
    slot_sums = context_sums(docs, n_slots, dimensions, window_size).toArrow()
    vectors = np.zeros((n_slots, dimensions), np.float32)
    vectors[slot_sums["slot"].to_numpy()] = lists_to_matrix(
        slot_sums["sums"], dimensions
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)


def pooled_width(vectors: np.ndarray) -> int:
    """Return the number of feature columns produced by ``pool_vectors``."""
    return 2 * vectors.shape[1] + 1


def pool_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text, without truncation.

    The features are the mean vector, the mean absolute difference between consecutive vectors
    and the log word count. The differences capture patterns the mean misses, such as a single
    word repeated many times.
    """
    slots, words = _hash_words_to_slots(texts, len(vectors))
    sums, diff_sums = np.zeros((2, len(texts), vectors.shape[1]))
    ones = np.ones(POOLING_WORDS, np.float32)
    for i, (text_start, end) in enumerate(
        zip(words.offsets[:-1], words.offsets[1:], strict=True)
    ):
        for start in range(text_start, end, POOLING_WORDS):
            n_words = min(POOLING_WORDS, end - start)
            chunk = vectors.take(slots[start : min(start + n_words + 1, end)], axis=0)
            sums[i] += ones[:n_words] @ chunk[:n_words]
            diff_sums[i] += ones[: len(chunk) - 1] @ np.abs(chunk[1:] - chunk[:-1])
    counts = words.counts()[:, None]
    pooled = [
        sums / np.maximum(counts, 1),
        diff_sums / np.maximum(counts - 1, 1),
        np.log1p(counts),
    ]
    return np.hstack(pooled).astype(np.float32)
