"""Test the generic operators against brute-force results on skewed data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, permutations, product

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from deedworks.errors import InputError
from deedworks.operators import nearby, ranks, skew
from deedworks.operators.components import connected_components
from deedworks.operators.histograms import histogram
from deedworks.operators.sequences import asof_join, with_previous
from deedworks.operators.upserts import UpsertTable
from deedworks.sources import files
from deedworks.sources.scratch import literal_table
from deedworks.sources.tables import StoredTable
from tests.builders import single_column_df, rows

FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
WIDE_OR_NARROW_INT_STRATEGY = st.integers(-(10**12), 10**12) | st.integers(
    10**6, 10**6 + 9
)


def make_skewed_keys(rng: random.Random, count: int) -> list:
    return [
        rng.choice([0, 0, None, rng.randrange(1, 60), rng.randrange(1, 60)])
        for _ in range(count)
    ]


def make_indexed_keys_df(spark, keys, index_col: str):
    return literal_table(spark, enumerate(keys), f"{index_col} int, key int")


def test_hot_key_is_distributed_across_salts(spark, as_large):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(6_000).select("id", key)
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert list(hot_keys.ways.values()) == [6]
    group_sizes = hot_keys.scatter(df, "salt").groupBy("key", "salt").count()
    assert group_sizes.agg(F.max("count")).first()[0] < 420


def test_small_tables_are_not_sampled(spark):
    assert not skew.find_hot_keys(
        single_column_df(spark, [1] * 100, "key int"), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_join_matches_plain_join(spark, as_large, how, null_safe):
    facts = make_indexed_keys_df(spark, make_skewed_keys(random.Random(1), 300), "fact")
    lookup = make_indexed_keys_df(spark, [None, *range(0, 60, 2)], "entry")
    salted = skew.lookup_join(facts, lookup, ["key"], how, null_safe)
    assert rows(salted) == rows(skew.join_on(facts, lookup, ["key"], how, null_safe))


def test_salting_preserves_rows_when_join_key_types_differ(spark, as_large):
    facts = make_indexed_keys_df(spark, [1] * 50, "fact")
    lookup = single_column_df(spark, [1, 2**40], "key bigint")
    assert skew.lookup_join(facts, lookup, ["key"], "inner").count() == 50


@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_join_salted_on_both_sides_matches_plain_join(spark, as_large, keep_unmatched):
    rng = random.Random(2)
    left, right = (
        make_indexed_keys_df(spark, make_skewed_keys(rng, 120), name) for name in "ab"
    )
    expected = left.join(right, "key", "left" if keep_unmatched else "inner")
    assert rows(skew.pair_join(left, right, ["key"], keep_unmatched)) == rows(expected)
    hot_keys = skew.find_hot_keys(right, ["key"])
    assert rows(skew.pair_join(left, right, ["key"], keep_unmatched, hot_keys)) == rows(
        expected
    )


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(WIDE_OR_NARROW_INT_STRATEGY, min_size=1, max_size=60))
def test_percentiles_and_running_counts_are_exact(spark, either_size, values):
    counts = ranks.value_counts(single_column_df(spark, values, "x bigint"), "x")
    actual = rows(ranks.percentiles(counts, range(101)), "pct", "percentile", "lower")
    assert [row[1] for row in actual] == pytest.approx(
        np.percentile(values, range(101)), abs=0.01
    )
    assert [row[2] for row in actual] == [
        sorted(values)[p * (len(values) - 1) // 100] for p in range(101)
    ]
    assert rows(ranks.running_counts(counts)) == sorted(
        (value, n, sum(other < value for other in values), len(values))
        for value, n in Counter(values).items()
    )


@pytest.mark.parametrize(
    "values",
    [[], [7], [-(2**63), -5, 0, 0, 2**63 - 1], [*range(90_000, 99_000, 7)] * 2],
)
def test_materialized_ranks_count_smaller_values(spark, values):
    ranked, total = ranks.materialize_ranks(
        ranks.value_counts(single_column_df(spark, values, "x bigint"), "x")
    )
    assert total == len(values)
    assert rows(ranked) == sorted(
        (value, n, sum(other < value for other in values))
        for value, n in Counter(values).items()
    )


def test_close_floats_are_ranked_exactly_per_group(spark, either_size):
    rng = random.Random(8)
    groups = {key: [rng.uniform(3_000, 3_020) for _ in range(200)] for key in (None, 1)}
    pairs = [(key, value) for key, values in groups.items() for value in values]
    counts = ranks.value_counts(
        literal_table(spark, pairs, "key int, x double"), "x", ["key"]
    )
    assert rows(ranks.running_counts(counts, ["key"]), "key", "value", "below") == [
        (key, value, n)
        for key, values in groups.items()
        for n, value in enumerate(sorted(values))
    ]


def test_group_medians_are_exact_for_hot_regular_and_null_keys(spark, either_size):
    rng = random.Random(3)
    pairs = [(key, rng.randrange(1_000)) for key in make_skewed_keys(rng, 400)]
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    actual = ranks.with_group_median(
        literal_table(spark, pairs, "key int, x int"), ["key"], "x"
    )
    assert Counter(rows(actual)) == Counter(
        (key, value, statistics.median(groups[key]), len(groups[key]))
        for key, value in pairs
    )


@pytest.mark.parametrize(
    ("values", "closed", "expected"),
    [
        ([0, 10, 10, 40], "left", [1, 2, 0, 1]),
        ([0, 10, 10, 40], "right", [3, 0, 0, 1]),
        ([7, 7], "left", [2, 0, 0, 0]),
        ([7, 7], "right", [2, 0, 0, 0]),
        ([0, 10**18 - 1, 10**18, 4 * 10**18], "left", [2, 1, 0, 1]),
        ([0, 10**18, 10**18 + 1, 4 * 10**18], "right", [2, 1, 0, 1]),
        ([], "left", []),
    ],
)
def test_histogram_bin_edges_are_exact(spark, values, closed, expected):
    counts = ranks.value_counts(single_column_df(spark, values, "x bigint"), "x")
    assert rows(histogram(counts, 4, closed), "bin", "observed") == list(
        enumerate(expected, 1)
    )


def test_asof_join_matches_latest_record_on_or_before_date(spark, either_size):
    rng = random.Random(4)

    def make_dated_rows(count: int) -> list[tuple]:
        days = [None, *(date(2020, 1, 1) + timedelta(n) for n in range(20))]
        return [
            (i, key, rng.choice(days))
            for i, key in enumerate(make_skewed_keys(rng, count))
        ]

    facts = make_dated_rows(300)
    history = make_dated_rows(200) * 2

    def find_latest_id(key, day):
        if key is None or day is None:
            return None
        candidates = [
            (since, i) for i, k, since in history if k == key and since and since <= day
        ]
        return max(candidates)[1] if candidates else None

    joined = asof_join(
        literal_table(spark, facts, "fact int, key int, day date"),
        literal_table(spark, history, "record int, key int, since date"),
        ["key"],
        "day",
        "since",
        "record",
    )
    assert rows(joined, "fact", "record") == [
        (i, find_latest_id(key, day)) for i, key, day in facts
    ]


def test_with_previous_spans_partitions_of_hot_key(spark, either_size):
    rng = random.Random(5)
    entries = [
        (key, rng.randrange(3), i) for i, key in enumerate(make_skewed_keys(rng, 600))
    ]
    expected = dict.fromkeys(range(len(entries)))
    for key in {entry[0] for entry in entries}:
        ordered = sorted(entry[1:] for entry in entries if entry[0] == key)
        expected.update(
            {current[1]: previous[1] for previous, current in pairwise(ordered)}
        )
    df = literal_table(spark, entries, "key int, day int, id int")
    actual = with_previous(df, ["key"], ["day", "id"])
    assert rows(actual, "id", "previous.id") == list(expected.items())


def test_connected_components_handles_long_chains_stars_and_cycles(spark, either_size):
    shuffled = random.Random(6).sample(range(1_000, 1_200), 200)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled),
        *((2_000, n) for n in range(2_001, 2_300)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (5_000, 5_000), (None, 1)]
    components = defaultdict(set)
    edges_df = literal_table(spark, edges, "a bigint, b bigint")
    for node, label in connected_components(edges_df).collect():
        components[label].add(node)
    assert all(label in nodes for label, nodes in components.items())
    assert sorted(components.values(), key=min) == [
        {-1, -2, -3},
        set(range(300)),
        set(shuffled),
        set(range(2_000, 2_300)),
    ]


def test_neighbour_searches_are_exact_for_clustered_and_distant_points(
    spark, either_size
):
    rng = random.Random(7)

    def make_points(count: int) -> set[tuple[int, int]]:
        scales = (rng.choice([50, 600, 20_000]) for _ in range(count))
        return {
            (scale * rng.randint(-20, 20), scale * rng.randint(-20, 20))
            for scale in scales
        }

    points = make_points(250) | {(2 * 10**9, -2 * 10**9), (1_800, 2_400)}
    sites = list(make_points(150) | {(0, 0)})
    points_df = literal_table(spark, points, "easting int, northing int")
    sites_df = literal_table(
        spark,
        ((i, *site) for i, site in enumerate(sites)),
        "site int, easting int, northing int",
    )

    def squared_distance(point, i: int) -> int:
        return (point[0] - sites[i][0]) ** 2 + (point[1] - sites[i][1]) ** 2

    nearest = [
        (p, *min((squared_distance(p, i), i) for i in range(len(sites))))
        for p in sorted(points)
    ]
    assert rows(nearby.find_nearest_site(points_df, sites_df, "site")) == [
        (*point, site, pytest.approx(math.sqrt(distance_sq)))
        for point, distance_sq, site in nearest
    ]
    assert rows(nearby.join_sites_within_radius(points_df, sites_df, 3_000)) == sorted(
        (*p, i)
        for p, i in product(points, range(len(sites)))
        if squared_distance(p, i) <= 3_000**2
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_upserts_are_order_independent_and_idempotent(
    spark, tmp_path, either_size, order
):
    batches = [
        [("a", 1, "first"), ("b", 1, "first"), ("a", 1, "first")],
        [("a", 2, None), ("c", 2, "second")],
        [("c", 3, "third"), ("c", 1, "first"), ("d", 3, "third")],
    ]
    ddl = "key string, release int, text string"
    table = UpsertTable(spark, tmp_path, "key", "release")
    table.replace(
        literal_table(spark, [("a", None, "start"), ("z", None, "start")], ddl)
    )
    for i in (*order, order[0]):
        table.upsert(literal_table(spark, batches[i], ddl))
    assert rows(table.read()) == [
        ("a", 2, None),
        ("b", 1, "first"),
        ("c", 3, "third"),
        ("d", 3, "third"),
        ("z", None, "start"),
    ]
    matched_df = table.lookup(single_column_df(spark, "ayz", "key string"))
    assert rows(matched_df) == [("a", 2, None), ("z", None, "start")]
    is_partial = [
        version.label != "full" for version in StoredTable(spark, tmp_path).versions()
    ]
    assert is_partial[:2] == [False, True] and not all(is_partial[2:])


@pytest.mark.parametrize("split", [True, False])
def test_upsert_handles_ties_nulls_duplicate_keys_and_empty_batches(
    spark, tmp_path, as_large, split
):
    ddl = "key string, release int, text string"
    table = UpsertTable(spark, tmp_path, "key", "release")
    initial_rows = [(key, None, "start") for key in ("a", "a", "b", "b", None)]
    table.replace(literal_table(spark, initial_rows, ddl), split)
    for batch in (
        [],
        [("a", 2, "first"), ("c", 2, "first"), ("d", 3, "first"), (None, 3, "first")],
        [("a", 2, "tied"), ("d", 2, "late"), (None, 2, "keyless"), ("e", 9, "newest")],
        [("c", None, "undated")],
    ):
        table.upsert(literal_table(spark, batch, ddl))
    assert rows(table.read()) == [
        (None, 2, "keyless"),
        ("a", 2, "first"),
        ("b", None, "start"),
        ("b", None, "start"),
        ("c", None, "undated"),
        ("d", 3, "first"),
        ("e", 9, "newest"),
    ]


def test_reading_upserted_table_does_not_shuffle(spark, tmp_path, as_large, capsys):
    table = UpsertTable(spark, tmp_path / "it's a table", "id", "release")
    table.replace(spark.range(100).withColumn("release", lit(0)))
    table.upsert(spark.range(95, 105).withColumn("release", lit(1)))
    table.read().explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "Exchange" not in plan and "Join" not in plan
    assert rows(table.read()) == [(key, int(key >= 95)) for key in range(105)]


def test_lookup_and_upsert_read_only_matching_bucket(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "id", "release")
    table.replace(spark.range(10_000).withColumn("release", lit(1)))
    bucket_file = table.read().filter("id = 7").select("_metadata.file_name").first()[0]
    other_files = [
        path for path in tmp_path.glob("v*/*/*.parquet") if path.name != bucket_file
    ]
    for path in other_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(bytes(path.stat().st_size))
    batch = spark.range(7, 8).withColumn("release", lit(2))
    assert len(other_files) == 3 and rows(table.lookup(batch)) == [(7, 1)]
    table.upsert(batch)
    assert (
        rows(table.lookup(batch)) == [(7, 2)] and table.lookup(batch.limit(0)).isEmpty()
    )


def test_upsert_fully_rewrites_only_affected_bucket(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "id", "release")
    versioned = StoredTable(spark, tmp_path)
    table.replace(spark.range(100).withColumn("release", lit(0)))
    bucket_by_key = dict(rows(versioned.read(), "id", "_bucket"))
    for _ in range(2):
        table.upsert(spark.range(7, 8).withColumn("release", lit(1)))
    assert len(versioned.versions()) == 2
    bucket_keys = [key for key in range(100) if bucket_by_key[key] == bucket_by_key[7]]
    assert rows(versioned.read(), "id", "release") == [
        (key, int(key == 7)) for key in bucket_keys
    ]
    assert rows(table.read()) == [(key, int(key == 7)) for key in range(100)]


def test_upsert_rejects_unpartitioned_table_instead_of_treating_it_as_empty(
    spark, tmp_path
):
    df = spark.range(3).withColumn("release", lit(0))
    StoredTable(spark, tmp_path).write(df, "full.buckets-4")
    with pytest.raises(InputError, match="not partitioned by key"):
        UpsertTable(spark, tmp_path, "id", "release").upsert(df)


def test_filesystem_calls_and_retained_versions_stay_bounded(
    spark, tmp_path, monkeypatch
):
    UpsertTable(spark, tmp_path, "id", "release").replace(
        spark.range(100_000).withColumn("release", lit(0))
    )
    table = UpsertTable(spark, tmp_path, "id", "release", keep=2)
    calls = []
    locate = files._locate
    monkeypatch.setattr(
        files, "_locate", lambda *args: calls.append(release) or locate(*args)
    )
    for release in range(1, 9):
        table.upsert(
            spark.range(release, release + 1).withColumn("release", lit(release))
        )
    assert calls.count(8) == calls.count(3)
    # Retain the previous writer's version, the latest full version, and any with a current bucket.
    retained_versions = [
        version.number for version in StoredTable(spark, tmp_path).versions()
    ]
    assert retained_versions == [1, 5, 7, 8, 9]
    assert rows(table.read().filter("release > 0")) == [(n, n) for n in range(1, 9)]
