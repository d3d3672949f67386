"""Quality rules, evaluated as a short-circuit cascade.

Each rule runs only on documents that passed the previous rules, so rule order affects cost but
never which documents are kept. The order is planned greedily on a sample: each step picks the
rule that rejects the most remaining documents per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from deedworks.llm.batches import map_texts, matrix_to_lists, slice_batches_by_text_size
from deedworks.llm.corpus import sanitize_text, sampling_fraction
from deedworks.llm.text_measures import TextMetrics


@dataclass(frozen=True)
class Rule:
    """A named rule whose ``rejects`` predicate maps a batch's text metrics to a failure mask.

    A purely arithmetic predicate also accepts a DataFrame of those metrics and returns a Column.
    """

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost in ``seconds`` per document and its rejection rate on its input."""

    rule: Rule
    seconds: float
    rejection: float


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 20)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"])
# These rules use no word lists, so they apply to any language with space-delimited words.
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 10 * m["n_dup_lines"] > m["n_words"]),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("few_letters", lambda m: 10 * m["n_lettered_words"] < 6 * m["n_words"]),
    Rule("stuttering", lambda m: 10 * m["n_echoed_words"] > 3 * m["n_words"]),
)


def _compute_measures(
    texts: pa.Array, reported: Sequence[str]
) -> tuple[TextMetrics, dict[str, np.ndarray]]:
    metrics = TextMetrics(texts)
    return metrics, {name: metrics[name] for name in reported}


def _profile_rules(
    sample: DataFrame, rules: Sequence[Rule], reported: Sequence[str]
) -> DataFrame:
    """Run every rule on a sample and aggregate counts and timings by set of ``failed`` rules."""

    def time_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches):
            shared_metrics, _ = _compute_measures(batch["text"], reported)
            failed = np.zeros((len(batch), len(rules)), bool)
            seconds = np.zeros(failed.shape)
            for i, rule in enumerate(rules):
                rule_metrics = shared_metrics.only(np.ones(len(batch), bool))
                start_time = time.thread_time()
                failed[:, i] = rule.rejects(rule_metrics)
                seconds[:, i] = (time.thread_time() - start_time) / len(batch)
            yield pa.record_batch(
                list(map(matrix_to_lists, (failed, seconds))), ["failed", "s"]
            )

    texts = sample.select(sanitize_text("text").alias("text"))
    timings = texts.mapInArrow(time_rules, "failed array<boolean>, s array<double>")
    seconds = array(*(F.sum(col("s")[i]) for i in range(len(rules))))
    return timings.groupBy("failed").agg(
        count("*").alias("n"), seconds.alias("seconds")
    )


def order_rules(
    rules: Sequence[Rule], seconds: np.ndarray, failed: np.ndarray, counts: np.ndarray
) -> list[CascadeStep]:
    """Order rules by rejection rate per cost on the remaining documents, breaking ties by cost.

    ``counts[i]`` is the number of documents that fail exactly the rules set in ``failed[i]``.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rates = counts @ failed / max(counts.sum(), 1)
        best = max(
            remaining, key=lambda i: (rates[i] / max(seconds[i], 1e-12), -seconds[i])
        )
        steps.append(CascadeStep(rules[best], float(seconds[best]), float(rates[best])))
        remaining.remove(best)
        counts = counts * ~failed[:, best]
    return steps


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    reported: Sequence[str] = (),
    sample_size: int = 2_000,
) -> list[CascadeStep]:
    """Profile the rules on the executors using about ``sample_size`` documents, then order them.

    The ``reported`` metrics are computed for every document anyway, so they are excluded from
    rule costs. Empty input preserves the original rule order.
    """
    sample = docs.sample(sampling_fraction(sample_size, docs.count()), seed=0)
    profile = _profile_rules(sample, rules, reported).collect()
    shape = len(profile), len(rules)
    counts = np.array([row.n for row in profile], np.int64)
    failed = np.array([row.failed for row in profile], bool).reshape(shape)
    seconds = np.array([row.seconds for row in profile]).reshape(shape).sum(axis=0)
    return order_rules(rules, seconds / max(counts.sum(), 1), failed, counts)


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], reported: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``reported`` metrics, first ``failed_rule`` and ``kept`` flag.

    Rows are evaluated independently on their full text, treating null as empty. Duplicate rows
    and null ids are preserved, other columns are dropped, and empty input returns no rows.
    """

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        metrics, columns = _compute_measures(texts, reported)
        remaining_idx = np.arange(len(texts))
        failed_rule = np.full(len(texts), None, object)
        for step in steps:
            if len(remaining_idx) and (rejected := step.rule.rejects(metrics)).any():
                failed_rule[remaining_idx[rejected]] = step.rule.name
                remaining_idx = remaining_idx[~rejected]
                metrics = metrics.only(~rejected)
        columns["failed_rule"] = pa.array(failed_rule, pa.string())
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    fields = [*(f"{name}: bigint" for name in reported), "failed_rule: string"]
    verdict = map_texts(evaluate_rules, "text", f"struct<{', '.join(fields)}>")
    evaluated = docs.select("doc_id", verdict.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    return evaluated.withColumn("kept", col("failed_rule").isNull())
