"""Tests for text metrics against brute force, and for rule cascade planning and short-circuiting."""

import time

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworks.llm import reports, reports_sql
from deedworks.llm.quality_rules import (
    DEFAULT_RULES,
    TOO_SHORT,
    Rule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from deedworks.llm.text_measures import METRICS, TextMetrics
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    make_docs_with_ids,
    prose,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    ["a ", "a a a a ", "a b ", "B\n", "é\t", "#", "\n", " \r\n", "1 "]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENT_STRATEGY, max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_metrics_match_brute_force_before_and_after_filtering(texts):
    expected = [brute_force.text_metrics(text) for text in texts]
    metrics = TextMetrics(pa.array(texts, pa.string()))
    metrics.words()
    filtered = metrics.only(np.arange(len(texts)) > 0)
    for name in METRICS:
        assert metrics[name].tolist() == [row[name] for row in expected], name
        assert filtered[name].tolist() == [row[name] for row in expected[1:]], name


def test_orders_rules_by_marginal_rejection_rate_per_cost():
    rules = [Rule(name, bool) for name in ("slow", "twin", "wide", "narrow")]
    failed = np.array([[1, 1, 1, 0], [1, 0, 0, 1], [1, 0, 0, 0], [0, 0, 0, 0]], bool)
    steps = order_rules(
        rules, np.array([100, 2, 1, 1.0]), failed, np.array([50, 10, 20, 20])
    )
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("wide", 0.5),
        ("narrow", 0.2),
        ("slow", 0.5),
        ("twin", 0.0),
    ]


def test_costs_and_selectivities_are_measured(spark):
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.1
        while time.thread_time() < deadline:
            pass
        return metrics["n_words"] < 30

    docs = documents(spark, [prose(n, n) for n in range(100)])
    steps = plan_cascade(
        docs, [Rule("slow", slow_predicate), TOO_SHORT], reported=["n_words"]
    )
    assert [(s.rule.name, s.rejection) for s in steps] == [
        ("too_short", 0.2),
        ("slow", 0.125),
    ]


def test_cascade_short_circuits_on_rejected_rows(spark):
    def is_too_long(metrics):
        if metrics["n_words"].min() < 20:
            raise AssertionError("a rejected text came through")
        return metrics["n_words"] > 30

    steps = [
        CascadeStep(rule, 0, 0) for rule in (TOO_SHORT, Rule("too_long", is_too_long))
    ]
    actual = apply_cascade(
        documents(spark, [prose(0, n) for n in (19, 20, 31)]).coalesce(1), steps
    )
    assert rows(actual) == [
        (0, "too_short", False),
        (1, None, True),
        (2, "too_long", False),
    ]


def test_each_default_rule_rejects_its_target_defect():
    clean = prose(0, 40)
    # Deliberately corrupted forms of the clean text.
    corrupted = {
        "too_short": prose(0, 19),
        "repetitive": f"{clean} {prose(0, 8)}",
        "symbols": clean.replace(" ", "# ", 5),
        "short_words": " ".join(clean),
        "long_words": clean.replace(" ", ""),
        "duplicate_lines": f"{clean}{6 * (chr(10) + 'more')}",
        "shouting": clean.upper(),
        "few_letters": f"{clean} {' '.join(map(str, range(30)))}",
        "stuttering": " ".join(f"{word} {word}" for word in clean.split()),
    }
    for rule in DEFAULT_RULES:
        assert rule.rejects(
            TextMetrics(pa.array([clean, corrupted[rule.name]]))
        ).tolist() == [False, True]


def test_edge_case_results_are_independent_of_rule_order(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(0, 300_000)),
        *[(20, prose(1, 20))] * 2,
    ]
    docs = with_conflicting_columns(make_docs_with_ids(spark, records))
    steps = plan_cascade(docs)
    expected = [
        (None, True),
        *((n, False) for n in range(len(EDGE_CASE_TEXTS))),
        (20, True),
        (20, True),
    ]
    for ordered_steps in (steps, steps[::-1]):
        assert rows(apply_cascade(docs, ordered_steps), "doc_id", "kept") == expected


def test_empty_input_preserves_default_rule_order(spark):
    steps = plan_cascade(documents(spark, []))
    assert tuple(step.rule for step in steps) == DEFAULT_RULES
    assert apply_cascade(documents(spark, []), steps).collect() == []


def test_rules_keep_clean_and_reject_low_quality_corpus_documents(spark, small_dir):
    verdicts = reports.rule_verdicts(spark, small_dir)
    assert_matches_sql(verdicts, small_dir, reports_sql.BASE_TEXT_MEASURES)
    labelled = verdicts.toPandas().merge(table(small_dir, "labels"))
    assert (labelled.kept == (~labelled.base_failed & (labelled.quality == 1))).all()
