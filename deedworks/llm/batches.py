"""Helpers for running vectorised text operations on size-bounded Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from deedworks.llm.corpus import sanitize_text

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20


def _slice_extents(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield (start, length) slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = np.concatenate([[0], pc.binary_length(texts).to_numpy().cumsum()])
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield start, stop - start
        start = stop


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the byte size of ``text``, which must not be null."""
    for batch in batches:
        for extent in _slice_extents(batch["text"], max_bytes):
            yield batch.slice(*extent)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to batches of whole texts in an Arrow UDF that returns ``return_type``."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = [texts.slice(*extent) for extent in _slice_extents(texts, SLICE_BYTES)]
        return pa.concat_arrays([func(chunk) for chunk in slices or [texts]])

    return arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)
