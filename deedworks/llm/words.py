"""Vectorised word tokenization for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of its first matching pattern, or 0 for a separator."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_BLANK = byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")
WORDS_AND_MARKS = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts; text i spans ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return segment_sums(word_values, self.offsets)

    def hashes(self, normalise: bool = False) -> np.ndarray:
        """Return a 64-bit hash per word, optionally after NFKC normalisation and lowercasing."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary
        if normalise:
            vocabulary = pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKC"))
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes[encoded.indices.to_numpy()]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def spans_to_indexes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return bytes((data or b"")[offsets[0] : offsets[-1]]), offsets - offsets[0]


def split_words(texts: pa.Array, classes: bytes = NON_BLANK) -> Words:
    """Tokenize non-null texts into maximal runs of one byte class, dropping separators."""
    data, offsets = text_bytes(texts)
    class_ids = np.frombuffer(data.translate(classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    runs = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(bounds), pa.py_buffer(data)
    )
    is_word = class_ids[starts] != 0
    return Words(runs.filter(is_word), np.searchsorted(starts[is_word], offsets))
