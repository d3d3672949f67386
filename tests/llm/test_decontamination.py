"""Tests for suffix arrays and benchmark overlap against brute-force reference implementations."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworks.llm import reports
from deedworks.llm.decontamination import benchmark_overlap, drop_contaminated
from deedworks.llm.suffix_arrays import SEPARATOR, sort_suffixes
from deedworks.sources.scratch import literal_table
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_docs_with_ids,
    prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 7, SEPARATOR]), max_size=60))
def test_sorts_suffixes_up_to_next_separator(codes):
    codes = [*codes, SEPARATOR]
    suffix_array = sort_suffixes(np.array(codes)).tolist()
    assert sorted(suffix_array) == [
        pos for pos, code in enumerate(codes) if code != SEPARATOR
    ]
    suffixes = [codes[pos : codes.index(SEPARATOR, pos)] for pos in suffix_array]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("block_bytes", [120, 10_000])
def test_overlap_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(0)

    def make_random_text(word_limit: int) -> str:
        return "".join(
            rng.choices(["a ", "A,", "b\n", "b-", "é "], k=rng.randrange(word_limit))
        )

    items = [(n % 11, make_random_text(24)) for n in range(14)] + [
        (None, "é é"),
        (20, None),
        (21, "..."),
    ]
    texts = [*(make_random_text(40) for _ in range(80)), *EDGE_CASE_TEXTS, "a " * 300]
    docs = documents(spark, texts)
    benchmark = literal_table(spark, items, ITEMS_SCHEMA)
    actual = collect_by_id(
        benchmark_overlap(docs, benchmark, 5, block_bytes=block_bytes)
    )
    for doc_id, expected in brute_force.overlaps(
        dict(enumerate(texts)), items, 5
    ).items():
        assert (
            actual[doc_id].n_words,
            actual[doc_id].n_hit,
            actual[doc_id].items,
        ) == expected
        assert actual[doc_id].longest_match == brute_force.longest_match(
            texts[doc_id], items, 5
        )


def test_contamination_threshold_is_five_percent_overlap(spark):
    item = " ".join(f"q{n}" for n in range(20))
    excerpt = " ".join(item.split()[2:17])
    too_short = " ".join(item.split()[:12])
    texts = [
        f"{prose(0, 100)} {excerpt.upper()}! {prose(1, 185)}",
        f"{prose(0, 100)} {excerpt} {prose(1, 186)}",
        too_short,
        "q12 q13 q14",
        f"{prose(2, 300_000)} {item}",
    ]
    docs = documents(spark, texts).coalesce(1)
    actual = benchmark_overlap(docs, literal_table(spark, [(1, item)], ITEMS_SCHEMA))
    assert rows(actual, "doc_id", "matches", "contaminated") == [
        (0, [(100, 15)], True),
        (1, [(100, 15)], False),
        (2, [], False),
        (3, [], False),
        (4, [(300_000, 20)], False),
    ]


def test_long_benchmark_item_yields_single_match(spark):
    item = prose(0, 30_000)
    benchmark = literal_table(spark, [(1, item)], ITEMS_SCHEMA)
    actual = benchmark_overlap(documents(spark, [f"before {item} after"]), benchmark)
    assert rows(actual, "n_words", "n_hit", "matches") == [
        (30_002, 30_000, [(1, 30_000)])
    ]


def test_drops_only_contaminated_rows_despite_null_or_duplicate_ids(spark):
    item, clean = prose(0, 15), prose(1, 30)
    clean_rows = [(None, clean), (1, clean), (1, clean), (2, None)]
    docs = with_conflicting_columns(
        make_docs_with_ids(spark, [*clean_rows, (None, item), (1, item), (3, item)])
    )
    benchmark = with_conflicting_columns(
        literal_table(spark, [(1, item), (1, item)], ITEMS_SCHEMA)
    )
    actual = drop_contaminated(docs, benchmark)
    assert (
        actual.schema.names == docs.schema.names
        and rows(actual, "doc_id", "text") == clean_rows
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 7
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []


@pytest.mark.parametrize("block_bytes", [1, 10_000])
def test_reports_overlap_for_each_duplicate_row(spark, either_size, block_bytes):
    first, second = (" ".join(f"{letter}{n}" for n in range(15)) for letter in "pq")
    docs = make_docs_with_ids(
        spark, [(1, f"{first} {second}")] * 3 + [(None, second), (2, None)] * 2
    )
    benchmark = literal_table(
        spark, [(8, first), (9, second), (8, first)], ITEMS_SCHEMA
    )
    actual = benchmark_overlap(docs, benchmark, block_bytes=block_bytes)
    assert rows(actual, "doc_id", "items", "matches") == [
        *[(None, ["9"], [(0, 15)])] * 2,
        *[(1, ["8", "9"], [(0, 15), (15, 15)])] * 3,
        *[(2, [], [])] * 2,
    ]


def test_contamination_report_matches_brute_force(spark, small_dir):
    docs = table(small_dir, "documents")
    items = table(small_dir, "benchmark").to_numpy()
    texts = dict(zip(docs.doc_id, docs.text))
    expected = []
    for doc_id, (n_words, n_hit, item_ids) in brute_force.overlaps(
        texts, items
    ).items():
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    actual = reports.benchmark_contamination(spark, small_dir).drop(
        "longest_match", "matches"
    )
    assert rows(actual) == sorted(expected) and any(row[-1] for row in expected)
