"""Brute-force reference implementations of the operators, written for clarity over speed."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def simhash(text: str | None, width: int = 3) -> int:
    """Return the unsigned 64-bit SimHash of the text's word shingles."""
    tokens = words(lower(text))
    shingles = [tokens[i : i + width] for i in range(max(len(tokens) - width + 1, 1))]
    hashes = [
        xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles if s
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))


def connected_components(nodes, edges) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def near_pairs(fingerprints: list[int], max_distance: int) -> set[tuple[int, int]]:
    unsigned_values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return {
        (value, fingerprints[i])
        for value, unsigned in zip(fingerprints, unsigned_values)
        for i in np.flatnonzero(
            np.bitwise_count(unsigned_values ^ unsigned) <= max_distance
        )
    }


def simhash_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Map each document to its fingerprint and the smallest ID in its near-duplicate cluster."""
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    min_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    for component in connected_components(min_ids, near_pairs(list(min_ids), 2)):
        min_ids.update(
            dict.fromkeys(component, min(min_ids[value] for value in component))
        )
    return {doc_id: (value, min_ids[value]) for doc_id, value in fingerprints.items()}


def text_metrics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
        "n_lettered_words": sum(any(map(str.isalpha, token)) for token in tokens),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_echoed_words": sum(a == b for a, b in zip(tokens, tokens[1:])),
    }


def normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def overlaps(texts: dict, items: list[tuple], ngram_size: int = 13) -> dict:
    """Return each document's word count, count of words in item n-grams, and matched item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := normalized_words(text):
            for i in range(max(len(tokens) - ngram_size + 1, 1)):
                item_ids_by_ngram[tokens[i : i + ngram_size]].add(
                    "" if item_id is None else str(item_id)
                )
    widths = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        tokens = normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for i in range(len(tokens) - width + 1):
                if ids := item_ids_by_ngram.get(tokens[i : i + width]):
                    matched_positions.update(range(i, i + width))
                    matched_ids |= ids
        result[doc_id] = len(tokens), len(matched_positions), sorted(matched_ids)
    return result


def longest_match(text: str | None, items: list[tuple], ngram_size: int) -> int:
    padded_text = f" {' '.join(normalized_words(text))} "
    max_length = 0
    for _, item_text in items:
        tokens = normalized_words(item_text)
        for start in range(len(tokens)):
            for end in range(start + min(ngram_size, len(tokens)), len(tokens) + 1):
                if f" {' '.join(tokens[start:end])} " in padded_text:
                    max_length = max(max_length, end - start)
    return max_length


def mix_targets(sizes: dict, weights: dict, budget: float, max_epochs: float) -> dict:
    """Allocate the budget by weight, capping sources at ``max_epochs`` and redistributing excess."""
    total = Fraction(budget) * sum(sizes.values())
    capped = {}
    while True:
        uncapped_weights = {
            source: Fraction(weights[source])
            for source in sizes
            if source not in capped
        }
        per_weight = (total - sum(capped.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        allocations = {
            source: weight * per_weight for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source in uncapped_weights
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return {
                source: float(target)
                for source, target in (capped | allocations).items()
            }
        capped.update(
            {source: Fraction(max_epochs) * sizes[source] for source in over_cap}
        )
