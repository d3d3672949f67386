"""Nearest-neighbour search for earlier points in a few map tiles, run with NumPy inside a task.

Each point is a column of an array whose rows are tile, x, y and age in days, all non-negative.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Above this many candidates per requested neighbour, half the radius is likely to contain enough.
DENSITY_THRESHOLD = 24
PAIRS_PER_BATCH = 100_000


def _encode_sort_keys(points: Iterable[np.ndarray], shape: np.ndarray) -> np.ndarray:
    """Encode points as order-preserving integer keys, using Python ints if int64 would overflow."""
    keys, sizes = 0, shape.tolist()
    dtype = np.int64 if math.prod(sizes) < 2**63 else object
    for axis, size in zip(points, sizes, strict=True):
        keys = keys * size + axis.astype(dtype, copy=False)
    return keys


def _candidate_ranges(
    queries: np.ndarray, candidates: np.ndarray, radius: int, days: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidates' sort order by cell and age, and each query's range starts and sizes.

    Grid cells are as wide as the search diameter, so a query scans at most four cells.
    """
    width = 2 * radius + 1
    scale = np.array([[1], [width], [width], [1]])
    shape = (
        np.maximum(queries.max(axis=1), candidates.max(axis=1, initial=0))
        // scale[:, 0]
        + 2
    )
    keys = _encode_sort_keys(candidates // scale, shape)
    order = np.argsort(keys, stable=radius == 0)
    keys = keys[order]

    tile, x, y, age = queries
    west, south = (np.maximum(axis - radius, 0) // width for axis in (x, y))
    span = np.minimum(days, shape[-1] - 1 - age)
    starts, sizes = [], []
    for column, row in (
        (west, south),
        (west, south + 1),
        (west + 1, south),
        (west + 1, south + 1),
    ):
        key = _encode_sort_keys((tile, column, row, age), shape)
        start, end = (
            np.searchsorted(keys, bound, "right") for bound in (key, key + span)
        )
        in_range = (column * width <= x + radius) & (row * width <= y + radius)
        starts.append(start)
        sizes.append((end - start) * in_range)
    return order, np.column_stack(starts), np.column_stack(sizes)


def _search(
    queries: np.ndarray, candidates: np.ndarray, radius: int, days: int, k: int
) -> np.ndarray:
    """Find each query's ``k`` nearest candidates, trying half the radius first in dense areas."""
    order, starts, sizes = _candidate_ranges(queries, candidates, radius, days)
    if radius == 0:
        sizes = np.minimum(sizes, k)
    totals = sizes.sum(axis=1)
    neighbours = np.full((len(totals), k), -1, np.int32)
    if (is_dense := totals > DENSITY_THRESHOLD * k).any():
        neighbours[is_dense] = _search(
            queries[:, is_dense], candidates, radius // 2, days, k
        )

    pending = np.flatnonzero(neighbours[:, -1] < 0)
    batch_bounds = (
        np.flatnonzero(np.diff(np.cumsum(totals[pending]) // PAIRS_PER_BATCH)) + 1
    )
    for batch in np.split(pending, batch_bounds):
        query_idx, lengths = np.repeat(batch, totals[batch]), sizes[batch].ravel()
        offsets = np.repeat(
            starts[batch].ravel() + lengths - np.cumsum(lengths), lengths
        )
        candidate_idx = order[np.arange(len(query_idx)) + offsets]
        dist_sq = sum(
            (queries[axis][query_idx] - candidates[axis][candidate_idx]) ** 2
            for axis in (1, 2)
        )
        pairs = pa.record_batch(
            {"asker": query_idx, "squared": dist_sq, "offer": candidate_idx}
        )
        sort_keys = [(name, "ascending") for name in pairs.column_names]
        pairs = pairs.filter(dist_sq <= radius * radius).sort_by(sort_keys)
        query_idx, candidate_idx = pairs["asker"].to_numpy(), pairs["offer"].to_numpy()
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        in_top_k = rank < k
        neighbours[query_idx[in_top_k], rank[in_top_k]] = candidate_idx[in_top_k]
    return neighbours


def find_nearest_earlier(
    queries: np.ndarray, candidates: np.ndarray, radius: int, days: int, k: int
) -> np.ndarray:
    """Return one row per query with the indexes of its ``k`` nearest candidates, padded with -1.

    Neighbours must be in the same tile, within ``radius``, and 1 to ``days`` days older.
    Candidates must be sorted by ascending age, and ties go to the lowest index. Duplicate
    queries are computed only once.
    """
    keys = _encode_sort_keys(queries, queries.max(axis=1) + 1)
    _, unique_idx, inverse_idx = np.unique(keys, return_index=True, return_inverse=True)
    return _search(queries[:, unique_idx], candidates, radius, days, k)[inverse_idx]
