"""Near-duplicate detection using SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before comparison,
so exact duplicates add no comparison cost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from deedworks.llm.batches import map_texts
from deedworks.llm.corpus import document_key, pack_rows, unpack_rows
from deedworks.llm.hamming import find_hamming_links
from deedworks.llm.words import spans_to_indexes, split_words, text_bytes
from deedworks.operators.components import connected_components
from deedworks.operators.skew import lookup_join
from deedworks.sources.scratch import materialize

SEED = 42
SHINGLES_PER_BATCH = 1 << 16


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the number of shingles per text."""
    words = split_words(pc.ascii_lower(texts))
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    buffer, offsets = text_bytes(
        pc.binary_join_element_wise(words.values, empty, space)
    )
    widths = np.minimum(words.counts(), shingle_words)
    counts = words.counts() - widths + (widths > 0)
    first_word_idx = spans_to_indexes(words.offsets[:-1], counts)
    starts = offsets[first_word_idx]
    ends = offsets[first_word_idx + np.repeat(widths, counts)] - 1
    hashes = np.empty(len(first_word_idx), np.uint64)
    for batch_start in range(0, len(first_word_idx), SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
        hashes[batch] = [xxh64_intdigest(buffer[a:b], SEED) for a, b in spans]
    return hashes, counts


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _shingle_hashes(texts, shingle_words)
    has_words = counts > 0
    offsets = (np.cumsum(counts) - counts)[has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in map(np.uint64, range(64)):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), offsets)
        fingerprints[has_words] |= (2 * votes > counts[has_words]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a bigint fingerprint of the bits set in more than half of a text's shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lower-cased. Repeated shingles count each
    time. Text shorter than a shingle forms a single shingle; null or text without words gives 0.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), text, "bigint"
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(docs.select(document_key().alias("key"), fingerprint))


def _find_group_representatives(
    fingerprinted: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to its group's representative document key (``leader``)."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    components = connected_components(find_hamming_links(distinct, max_distance))
    nodes = materialize(
        components.toDF("fingerprint", "component").join(distinct, "fingerprint")
    )
    min_keys = nodes.groupBy("component").agg(F.min("own").alias("first"))
    assignments = lookup_join(nodes, min_keys, ["component"]).select(
        "fingerprint", "first"
    )
    representative = coalesce("first", "own")["key"].alias("leader")
    return distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint", representative
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``.
    Texts without words have fingerprint 0 and are grouped like any other. Rows with null ids are
    also grouped, and a group with only null ids has a null ``component_id``. Duplicate rows are
    preserved, other columns are dropped, and empty input returns no rows.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    joined = lookup_join(
        fingerprinted,
        _find_group_representatives(fingerprinted, max_distance),
        ["fingerprint"],
    )
    return joined.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept (nulls last). Ties are broken by a hash of the text, and
    rows that match on both are deduplicated.
    """
    representatives = _find_group_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    keys_to_keep = representatives.select(col("leader").alias("key")).distinct()
    return unpack_rows(
        pack_rows(docs).dropDuplicates(["key"]).join(keys_to_keep, "key", "left_semi")
    )
