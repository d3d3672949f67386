"""Test the edit-distance join against a brute-force pairwise comparison of synthetic names."""

import random
from functools import cache
from itertools import product
from string import ascii_uppercase

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from deedworks.functions.subsequences import edit_distances, find_candidate_pairs
from deedworks.operators import similarity
from deedworks.operators.similarity import SimilarityJoin
from deedworks.sources.scratch import literal_table
from tests.builders import rows


@cache
def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
        previous_row = row
    return previous_row[-1]


def is_similar(a: str, b: str, pct: int) -> bool:
    max_length = max(len(a), len(b))
    return 100 * (max_length - edit_distance(a, b)) >= pct * max_length


def make_misspelt_names(seed: int) -> list[tuple[int, str]]:
    """Generate one large block of short, medium and very long names, plus a few small blocks."""
    letters = "ABCDEFGHIJ É"
    stem_rng = random.Random(0)
    edit_rng = random.Random(seed)
    names = set()
    for i in range(110):
        name = stem_rng.choices(
            letters, k=stem_rng.choice([1, 3, 5, 10, 10, 15, 20, 90])
        )
        name += stem_rng.choice(["", " ROAD", " MILL LANE"])
        for _ in range(edit_rng.randrange(2 + len(name) // 4)):
            pos = edit_rng.randrange(len(name) + 1)
            name[pos : pos + edit_rng.randrange(2)] = edit_rng.choices(
                letters, k=edit_rng.randrange(2)
            )
        names.add((max(0, i // 2 - 50), "".join(name) or "A"))
    return sorted(names)


@pytest.mark.parametrize(
    ("pct", "selective_share"),
    [(60, 1 / 32), (80, 1e9), (80, -1), (80, 0.3), (90, 1 / 32), (100, 1)],
)
def test_all_join_strategies_match_brute_force(
    spark, monkeypatch, pct, selective_share
):
    monkeypatch.setattr(similarity, "SELECTIVE_SHARE", selective_share)
    left = make_misspelt_names(1)
    right = make_misspelt_names(2)
    join = SimilarityJoin(
        ["block"], "a", "b", pct, direct_block_size=4, texts_per_part=24
    )
    actual = join.pairs(
        literal_table(spark, left, "block int, a string"),
        literal_table(spark, right, "block int, b string"),
    )
    expected = [
        (left_block, a, b, edit_distance(a, b))
        for (left_block, a), (right_block, b) in product(left, right)
        if left_block == right_block and is_similar(a, b, pct)
    ]
    assert expected
    assert rows(actual, "block", "a", "b", "distance") == sorted(expected)


@pytest.mark.parametrize("pct", [80, 90])
def test_index_matches_chunks_shifted_by_max_edit_distance(spark, monkeypatch, pct):
    monkeypatch.setattr(similarity, "SELECTIVE_SHARE", 1e9)
    pad_lengths = product(range(8), repeat=2)
    names = [
        f"{'x' * before}{ascii_uppercase[:24]}{'y' * after}"
        for before, after in pad_lengths
    ]
    input_dfs = (
        literal_table(spark, product([0], names), f"block int, {n} string")
        for n in "ab"
    )
    actual = SimilarityJoin(["block"], "a", "b", pct, direct_block_size=4).pairs(
        *input_dfs
    )
    expected = [pair for pair in product(names, repeat=2) if is_similar(*pair, pct)]
    assert rows(actual, "a", "b") == sorted(expected)


TEXTS_STRATEGY = st.lists(
    st.text("ab😀", min_size=1, max_size=8) | st.text("ab", min_size=60, max_size=80),
    max_size=5,
)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.integers(1, 100))
def test_candidate_filter_has_no_false_negatives(left, right, pct):
    candidates = set(map(tuple, find_candidate_pairs(left, right, pct).T))
    for (i, a), (j, b) in product(enumerate(left), enumerate(right)):
        assert (i, j) in candidates or not is_similar(a, b, pct)


def test_candidate_filter_prunes_most_dissimilar_pairs():
    left, right = ([name for _, name in make_misspelt_names(seed)] for seed in (1, 2))
    assert find_candidate_pairs(left, right, 80).shape[1] < len(left) * len(right) / 50


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY)
def test_edit_distances_are_exact_or_flagged_for_spark_fallback(left, right):
    pairs = np.indices((len(left), len(right))).reshape(2, -1)
    for (a, b), actual in zip(product(left, right), edit_distances(left, right, pairs)):
        is_supported = (a + b).isascii() and max(len(a), len(b)) <= 64
        assert actual == (edit_distance(a, b) if is_supported else -1)


@pytest.mark.parametrize("pct", [60, 80, 90])
def test_common_suffix_block_is_spread_across_partitions_and_pairs_scored_once(
    spark, capsys, pct
):
    rng = random.Random(0)
    stems = [
        "".join(rng.choices(ascii_uppercase[:9], k=rng.randint(4, 18)))
        for _ in range(1_000)
    ]
    names = [
        sorted({f"{stem} COTTAGE HIGH STREET" for stem in stems[side::2]})
        for side in (0, 1)
    ]
    left, right = (
        literal_table(spark, product([0], side_names), f"block int, {side} string")
        for side, side_names in zip("ab", names)
    )
    actual = SimilarityJoin(["block"], "a", "b", pct).pairs(left, right)
    with duckdb.connect() as connection:
        expected = connection.execute(
            "SELECT a, b, levenshtein(a, b) AS d FROM unnest($1) l(a), unnest($2) r(b)"
            " WHERE 100 * d <= (100 - $3) * greatest(length(a), length(b)) ORDER BY ALL",
            [*names, pct],
        ).fetchall()
    pairs = actual.select(
        "a", "b", "distance", spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(zip(pairs.a, pairs.b, pairs.distance)) == expected
    assert pairs.task.value_counts(normalize=True).max() < 0.4
    actual.explain()
    assert capsys.readouterr().out.count("levenshtein(") == 3
