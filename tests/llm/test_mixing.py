"""Tests for source mixing: threshold sampling, and targets checked against iterative reallocation."""

import random

import pytest
from pyspark.sql import DataFrameWriter

from deedworks.llm import reports, reports_sql
from deedworks.llm.mixing import named_weights, plan_mix, round_robin_weights
from deedworks.sources.scratch import literal_table
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.samples import assert_matches_sql, prose, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def assert_meets_targets(
    decisions, weights: dict, budget: float, max_epochs: float
) -> None:
    """Assert that each source is within half its longest document of the brute-force target."""
    by_source = dict(list(decisions.fillna({"source": "~"}).groupby("source")))
    sizes = {source: int(group["size"].sum()) for source, group in by_source.items()}
    for source, target in brute_force.mix_targets(
        sizes, weights, budget, max_epochs
    ).items():
        group = by_source[source]
        assert list(group.target) == pytest.approx([target] * len(group))
        assert abs(group.taken.sum() - target) <= group["size"].max() / 2 + 1
        assert (
            group.copies.max() - group.copies.min() <= 1
            and group.copies.max() <= max_epochs
        )


def test_corpus_mix_meets_targets_using_only_native_spark_functions(
    spark, small_dir, monkeypatch, capsys
):
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writer._df.explain(), write(writer, path)),
    )
    mixed = reports.source_mix(spark, small_dir)
    mixed.explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    assert_matches_sql(mixed, small_dir, reports_sql.DOCUMENT_AND_SOURCE_SIZES)
    decisions = mixed.toPandas()
    weights = {
        name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted(set(decisions.source)))
    }
    assert_meets_targets(decisions, weights, 1.5, 2)


def test_samples_nest_across_budgets_and_skewed_source_meets_target(spark, as_large):
    rng = random.Random(0)
    records = [(n, "hot", "word") for n in range(20_000)]
    records += [
        (-n, rng.choice(["a", "b", "zero", None]), prose(n, n % 40))
        for n in range(1, 300)
    ]
    weights = {"hot": 9, "a": 4, "b": 0.1, "zero": 0, "~": 1}
    docs = literal_table(spark, records, DOCS_SCHEMA)
    budgets = [0.1, 0.7, 1.9, 50]
    decisions = (
        plan_mix(docs, named_weights(weights, 1), budgets, 3).decisions().toPandas()
    )
    for budget, group in decisions.groupby("budget"):
        assert_meets_targets(group, weights, budget, 3)
    copies = decisions.pivot(index="doc_id", columns="budget", values="copies")
    assert copies.shape == (len(records), 4) and copies.diff(axis=1).min().min() >= 0


def test_replicates_edge_case_rows_as_planned_after_repartitioning(spark):
    records = [
        (n, ("Z", "a", "é", None)[n % 4], prose(n, 1 + n % 9)) for n in range(80)
    ]
    records += [(None, "a", prose(n, 5)) for n in range(10)] + [(0, "Z", prose(0, 1))]
    records += [
        (100, "silent", None),
        (101, "silent", " "),
        (102, "a", ""),
        (103, "b", "x " * 9),
    ]
    docs = with_conflicting_columns(literal_table(spark, records, DOCS_SCHEMA))
    mix = plan_mix(docs, round_robin_weights(5, 2, 1), [1.5], 2)
    decisions = mix.decisions()
    weights = {"Z": 5, "a": 2, "b": 1, "silent": 5, "é": 2, "~": 1}
    assert_meets_targets(decisions.toPandas(), weights, 1.5, 2)
    mixed = mix.apply(docs.repartition(3), 1.5)
    assert mixed.schema.names == docs.schema.names and decisions.count() == len(records)
    expected = [
        (doc_id,)
        for doc_id, copies in rows(decisions, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert rows(mixed, "doc_id") == expected
    with pytest.raises(ValueError, match="not planned"):
        mix.apply(docs, 1.0)


def test_long_document_is_never_partially_sampled(spark):
    docs = literal_table(spark, [(1, "a", "word " * 300_000)], DOCS_SCHEMA)
    decisions = plan_mix(docs, round_robin_weights(1), [0.4, 0.6]).decisions()
    assert rows(decisions, "budget", "taken") == [(0.4, 0), (0.6, 300_000)]


def test_empty_input_yields_empty_mix(spark):
    docs = literal_table(spark, [], DOCS_SCHEMA)
    mix = plan_mix(docs, round_robin_weights(1))
    assert mix.decisions().collect() == mix.apply(docs, 1.0).collect() == []
