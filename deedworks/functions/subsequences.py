"""A lossless candidate filter and exact edit distances, run on one bounded tile inside a task."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64
_N_CHAR_CLASSES = 128
_ROWS_PER_BATCH = 16
_PAIRS_PER_BATCH = 8_192


def _character_classes(texts: Sequence[str], width: int) -> np.ndarray:
    """Return a matrix of character classes with one row per position and one column per text."""
    return (
        np.array(texts, f"U{width}").view(np.uint32).reshape(-1, width).T
        % _N_CHAR_CLASSES
    )


def _position_bitmasks(texts: Sequence[str]) -> np.ndarray:
    """Return bitmasks of the positions at which each character class occurs in each text."""
    bitmasks = np.zeros((_N_CHAR_CLASSES, len(texts)), np.uint64)
    for position, classes in enumerate(_character_classes(texts, _WORD_BITS)):
        bitmasks[classes, np.arange(len(texts))] |= np.uint64(1 << position)
    return bitmasks


def find_candidate_pairs(
    left: Sequence[str], right: Sequence[str], min_pct: int
) -> np.ndarray:
    """Return the left and right indexes of all pairs that may be ``min_pct`` per cent similar.

    The longest common subsequence (LCS) of similar texts covers at least that percentage of the
    longer text. Bit-parallel LCS takes a few word operations per character (Hyyrö, 2004).
    Characters that do not fit in the machine word count as matches, so the filter can produce
    false positives but no false negatives.
    """
    left_lengths = np.array([len(text) for text in left], dtype=int)
    right_lengths = np.array([len(text) for text in right], dtype=int)
    bitmasks = _position_bitmasks(left)
    pair_batches = [np.empty((2, 0), dtype=int)]
    for length in np.unique(right_lengths):
        min_lcs = np.maximum(left_lengths, length) * min_pct / 100
        eligible = np.flatnonzero(np.minimum(left_lengths, length) >= min_lcs)
        max_unmatched = (np.maximum(left_lengths, _WORD_BITS) - min_lcs)[eligible]
        eligible_masks = np.ascontiguousarray(bitmasks[:, eligible])
        same_length = np.flatnonzero(right_lengths == length)
        for rows in np.split(
            same_length, range(_ROWS_PER_BATCH, len(same_length), _ROWS_PER_BATCH)
        ):
            unmatched = ~np.zeros((len(rows), len(eligible)), np.uint64)
            for classes in _character_classes([right[row] for row in rows], length):
                matched = unmatched & eligible_masks[classes]
                unmatched = (unmatched + matched) | (unmatched - matched)
            row, column = np.nonzero(np.bitwise_count(unmatched) <= max_unmatched)
            pair_batches.append(np.stack([eligible[column], rows[row]]))
    return np.hstack(pair_batches)


def edit_distances(
    left: Sequence[str], right: Sequence[str], pairs: np.ndarray
) -> np.ndarray:
    """Compute each pair's Levenshtein distance with a bit-parallel algorithm (Myers, 1999).

    The distance is -1 (unknown) unless both texts are non-empty ASCII and fit in a machine word.
    """
    left_lengths, right_lengths = (
        np.array(
            [
                len(text) if len(text) <= _WORD_BITS and text.isascii() else 0
                for text in texts
            ],
            int,
        )
        for texts in (left, right)
    )
    bitmasks = _position_bitmasks(left)
    right_classes = _character_classes(right, _WORD_BITS)
    one = np.uint64(1)
    distances = np.full(pairs.shape[1], -1)
    lengths = right_lengths[pairs[1]] * (left_lengths[pairs[0]] > 0)
    for length in np.unique(lengths[lengths > 0]):
        same_length = np.flatnonzero(lengths == length)
        for batch in np.split(
            same_length, range(_PAIRS_PER_BATCH, len(same_length), _PAIRS_PER_BATCH)
        ):
            i, j = pairs[:, batch]
            # Positive and negative vertical deltas in the last column of the distance matrix.
            v_pos = ~np.zeros(len(batch), np.uint64)
            v_neg = np.zeros(len(batch), np.uint64)
            for classes in right_classes[:length]:
                match_mask = bitmasks[classes[j], i]
                diag_zero = (
                    (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
                )
                h_pos = (v_neg | ~(diag_zero | v_pos)) << one | one
                v_pos = (v_pos & diag_zero) << one | ~(diag_zero | h_pos)
                v_neg = h_pos & diag_zero
            unused_bits = (_WORD_BITS - left_lengths[i]).astype(np.uint64)
            n_pos, n_neg = np.bitwise_count(
                [v_pos << unused_bits, v_neg << unused_bits]
            ).astype(int)
            distances[batch] = length + n_pos - n_neg
    return distances
