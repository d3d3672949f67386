"""Word-level suffix array for a single shard, with vectorised search for many suffixes at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Sentinel that separates texts and replaces words that are never queried. It never matches.
SEPARATOR = -1


def insert_separators(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator after each text; return the updated codes and text offsets."""
    return np.insert(codes, offsets[1:], SEPARATOR), offsets + np.arange(len(offsets))


def sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Return all word positions, sorted by their suffix up to the next separator.

    Uses prefix doubling (Larsson and Sadakane, 2007): each round sorts the remaining tied suffixes
    by twice as many words. Each separator has a unique rank, which breaks ties. ``codes`` must
    end with a separator.
    """
    is_separator = codes == SEPARATOR
    n_separators = int(is_separator.sum())
    ranks = np.cumsum(is_separator) - 1
    order = np.flatnonzero(~is_separator)
    tied_idx = np.arange(len(order))
    keys = codes[order].astype(np.int64)
    depth = 1
    while len(tied_idx):
        sort_idx = np.argsort(keys)
        order[tied_idx] = positions = order[tied_idx][sort_idx]
        is_group_start = np.diff(keys[sort_idx], prepend=-1) != 0
        ranks[positions] = n_separators + np.maximum.accumulate(
            tied_idx * is_group_start
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_idx = tied_idx[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] * len(codes) + ranks[positions + depth]
        depth *= 2
    return order


@dataclass(frozen=True)
class Occurrences:
    """The first ``length`` words of query ``found[i]`` match at ``order[low[i]:high[i]]``."""

    length: int
    found: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Separator-terminated word codes and the sorted ``order`` of their suffixes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = sort_suffixes(codes)

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for each target's lower bound among suffixes sharing ``depth`` words."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.codes[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low

    def search(
        self, codes: np.ndarray, starts: np.ndarray, min_len: int
    ) -> Iterator[Occurrences]:
        """Yield matches for the query suffixes, extending one word at a time until none match.

        After ``min_len`` words, a suffix is pruned if it occurs only within the previous suffix's
        matches. This scans a long match once instead of once from each of its words.
        """
        query_idx = np.arange(len(starts))
        low = np.zeros_like(query_idx)
        high = np.full_like(query_idx, len(self.order))
        depth = 0
        while len(query_idx):
            targets = codes[starts[query_idx] + depth]
            prev_counts = high - low
            low = self._first_not_below(targets, depth, low, high)
            high = self._first_not_below(targets + 1, depth, low, high)
            counts = (high - low) * (targets != SEPARATOR)
            depth = depth + 1
            active = counts > 0
            yield Occurrences(depth, query_idx[active], low[active], high[active])
            if depth >= min_len:
                active[1:] &= (np.diff(starts[query_idx]) != 1) | (
                    counts[:-1] != prev_counts[1:]
                )
            query_idx = query_idx[active]
            low = low[active]
            high = high[active]
