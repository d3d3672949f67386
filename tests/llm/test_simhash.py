"""Tests for SimHash fingerprints, threshold allocation and grouping against brute-force results."""

import random
import re
from itertools import product

import numpy as np
import pytest

from deedworks.llm import hamming, reports
from deedworks.llm.corpus import read_table
from deedworks.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.builders import single_column_df, rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_ids,
    prose,
    table,
    with_conflicting_columns,
)


def make_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster, long chains, values with identical low bits, and isolated values."""
    rng = random.Random(0)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    values = [flip_random_bits(centre, rng.randrange(6)) for _ in range(250)]
    values += [rng.getrandbits(9) << 55 for _ in range(60)]
    for _ in range(30):
        values.append(rng.getrandbits(64))
        for _ in range(rng.randrange(9)):
            values.append(flip_random_bits(values[-1], rng.randint(1, 4)))
    return sorted({value - 2**63 for value in values})


def test_simhash_matches_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(1, 70_000), prose(2, 30).upper()]
    fingerprints_df = documents(spark, texts).select("doc_id", simhash("text"))
    assert [value % 2**64 for _, value in rows(fingerprints_df)] == list(
        map(brute_force.simhash, texts)
    )


def test_allocated_thresholds_minimise_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 4, 200)).cumsum(axis=1) ** 3
    thresholds = hamming.allocate_thresholds(costs)
    valid_allocations = [ts for ts in product(range(-1, 3), repeat=3) if sum(ts) == 0]
    for query_costs, actual in zip(costs.transpose(2, 0, 1), thresholds.T):
        expected = min(
            valid_allocations,
            key=lambda ts: sum(query_costs[p, t + 1] for p, t in enumerate(ts)),
        )
        assert tuple(actual) == expected
    assert thresholds.min() == -1 and thresholds.max() > 0


def test_correlated_bits_share_a_partition():
    correlations = np.equal.outer(np.arange(64) % 2, np.arange(64) % 2) * -0.8
    masks = {mask % 2**64 for mask in hamming.group_bits(correlations, 2)}
    assert masks == {0x5555555555555555, 0xAAAAAAAAAAAAAAAA}


def test_bit_partition_count_decreases_with_corpus_size():
    assert [hamming.choose_partition_count(n, 2) for n in (0, 10**6, 10**10)] == [
        3,
        3,
        2,
    ]


@pytest.mark.parametrize(
    ("distance", "n_partitions", "most_candidates", "known_buckets"),
    [
        (2, None, 512, 99),
        (2, 2, 512, 99),
        (2, 3, 12, 99),
        (2, 3, 3, 0),
        (3, 3, 40, 2),
        (1, 4, 0, 9),
    ],
)
def test_hamming_links_are_within_distance_and_preserve_components(
    spark, monkeypatch, distance, n_partitions, most_candidates, known_buckets
):
    monkeypatch.setattr(hamming, "KNOWN_BUCKETS", known_buckets)
    values = make_clustered_fingerprints()
    fingerprints_df = single_column_df(spark, values, "fingerprint bigint")
    links = set(
        rows(
            hamming.find_hamming_links(
                fingerprints_df, distance, n_partitions, most_candidates
            )
        )
    )
    near_pairs = brute_force.near_pairs(values, distance)
    assert links <= near_pairs
    assert brute_force.connected_components(
        values, links
    ) == brute_force.connected_components(values, near_pairs)


def test_simhash_groups_match_brute_force(spark, tiny_dir):
    docs = table(tiny_dir, "documents")
    expected = brute_force.simhash_groups(dict(zip(docs.doc_id, docs.text)))
    assert rows(reports.simhash_groups(spark, tiny_dir)) == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in sorted(expected.items())
    ]


def test_near_duplicates_are_grouped_transitively(spark, as_large):
    base_text = prose(0, 700)
    texts = (
        [f"{base_text} {prose(n, n % 7)}" for n in range(25)]
        + [base_text] * 20
        + EDGE_CASE_TEXTS
    )
    expected = brute_force.simhash_groups(dict(enumerate(texts)))
    assert (
        len(
            {
                fingerprint
                for fingerprint, component_id in expected.values()
                if component_id == 0
            }
        )
        > 3
    )
    docs_df = documents(spark, texts)
    actual = rows(near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert actual == [
        (doc_id, component_id) for doc_id, (_, component_id) in expected.items()
    ]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (prose(seed, 50) for seed in range(4))
    pairs = [(None, a), (5, a), (5, a), (7, a), (None, b), (None, b), (5, c), (None, d)]
    docs_df = with_conflicting_columns(
        make_docs_with_ids(spark, [*pairs, (8, None), (9, "")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.names == docs_df.schema.names
    assert set(rows(deduplicated_df, "doc_id", "text")) == {
        (5, a),
        (None, b),
        (5, c),
        (None, d),
        (8, None),
    }
    assert deduplicated_df.count() == 5


def test_drop_near_duplicates_shuffles_text_once(spark, tiny_dir, as_large, capsys):
    drop_near_duplicates(read_table(spark, tiny_dir, "documents")).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum(
            bool(re.search(r"\b(text|row|valueSet)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
