"""Lazily computed text metrics used by the quality rules."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedworks.llm.words import (
    Words,
    byte_classes,
    segment_sums,
    split_words,
    text_bytes,
)

REPEAT_WINDOW = 8


class TextMetrics:
    """Cached metrics for a batch of texts. Index by a ``METRICS`` key to get one value per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self._words: Words | None = None
        self._known: dict[str, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = METRICS[name](self).astype(np.int64)
        return self._known[name]

    def words(self) -> Words:
        if self._words is None:
            self._words = split_words(self.texts)
        return self._words

    def only(self, mask: np.ndarray) -> TextMetrics:
        """Filter the batch by a boolean mask, preserving cached metrics and tokenization."""
        filtered = TextMetrics(self.texts.filter(mask))
        filtered._known = {name: values[mask] for name, values in self._known.items()}
        if self._words is not None:
            counts = self._words.counts()
            offsets = np.concatenate([[0], counts[mask].cumsum()])
            filtered._words = Words(
                self._words.values.filter(np.repeat(mask, counts)), offsets
            )
        return filtered


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _factorize(first << 32 | second)


def _factorize_words(words: Words) -> np.ndarray:
    """Encode words as integer codes, one code per distinct (text index, word) pair."""
    return _factorize_pairs(words.owners(), _factorize(words.values))


def _make_byte_counter(pattern: bytes) -> Callable[[TextMetrics], np.ndarray]:
    classes = byte_classes(pattern)

    def count_matches(measures: TextMetrics) -> np.ndarray:
        data, offsets = text_bytes(measures.texts)
        match_positions = np.flatnonzero(np.frombuffer(data.translate(classes), bool))
        return np.diff(np.searchsorted(match_positions, offsets))

    return count_matches


def _count_word_chars(measures: TextMetrics) -> np.ndarray:
    words = measures.words()
    return words.totals(pc.utf8_length(words.values).to_numpy())


def _count_words_with_letters(measures: TextMetrics) -> np.ndarray:
    words = measures.words()
    encoded = words.values.dictionary_encode()
    has_letter = pc.match_substring_regex(encoded.dictionary, r"\pL").take(
        encoded.indices
    )
    return words.totals(has_letter.to_numpy(zero_copy_only=False))


def _count_duplicate_lines(measures: TextMetrics) -> np.ndarray:
    lines_by_text = pc.split_pattern(measures.texts, "\n")
    lines = Words(lines_by_text.flatten(), lines_by_text.offsets.to_numpy())
    # Codes are assigned in order of first appearance, so duplicates never raise the running max.
    is_duplicate = (
        np.diff(np.maximum.accumulate(_factorize_words(lines)), prepend=-1) == 0
    )
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    return lines.totals(is_duplicate & is_non_blank)


def _count_repeated_ngram_words(measures: TextMetrics) -> np.ndarray:
    """Count the words in each text covered by a repeated n-gram of length ``REPEAT_WINDOW``.

    Collision-free n-gram codes are built by pairing the codes of shorter n-grams. N-grams that
    occur only once are pruned at each step.
    """
    words = measures.words()
    codes = _factorize_words(words)
    remaining = np.repeat(words.offsets[1:], words.counts()) - np.arange(len(codes))
    repeated, width = np.bincount(codes)[codes] > 1, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        width += step
        starts = np.flatnonzero(
            repeated[:-step] & repeated[step:] & (remaining[:-step] >= width)
        )
        codes[starts] = pair_codes = _factorize_pairs(
            codes[starts], codes[starts + step]
        )
        repeated = np.zeros_like(repeated)
        repeated[starts] = np.bincount(pair_codes)[pair_codes] > 1
    in_repeated_ngram = repeated.copy()
    for shift in range(1, REPEAT_WINDOW):
        in_repeated_ngram[shift:] |= repeated[:-shift]
    return words.totals(in_repeated_ngram)


def _count_consecutive_duplicate_words(measures: TextMetrics) -> np.ndarray:
    words = measures.words()
    return segment_sums(
        np.diff(_factorize_words(words), prepend=-1) == 0, words.offsets
    )


METRICS: dict[str, Callable[[TextMetrics], np.ndarray]] = {
    # Words are delimited by ASCII whitespace; their length is measured in code points.
    "n_words": lambda measures: measures.words().counts(),
    "word_chars": _count_word_chars,
    "n_symbols": _make_byte_counter(rb"[#*$%&|<>]"),
    "n_capitals": _make_byte_counter(rb"[A-Z]"),
    "n_lettered_words": _count_words_with_letters,
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    # Words in n-grams that occur more than once in the text, including the first occurrence.
    "n_repeat_words": _count_repeated_ngram_words,
    # Words identical to the preceding word.
    "n_echoed_words": _count_consecutive_duplicate_words,
}
