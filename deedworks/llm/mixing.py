"""Mix sources to target weights with hash-based sampling, using only built-in Spark functions.

Each document gets a sampling hash. A source is included for as many full epochs as its target
allows, plus a partial epoch of documents whose hash is below the threshold that meets the rest of
the target. The threshold comes from a histogram of word counts by source and hash bucket, refined
with finer histograms of only the boundary bucket. Documents are never sorted or partitioned by
source, so a source can be arbitrarily large.

A larger budget never lowers a threshold: its mix is a superset of every smaller budget's mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    try_mod,
    xxhash64,
)

from deedworks.llm.corpus import WORD_PATTERN, sanitize_text, unpack_rows
from deedworks.operators.skew import join_on, lookup_join
from deedworks.sources.scratch import materialize

# Three levels of 256 buckets meet a target to within one document or 1/16M of the source.
BUCKET_BITS, LEVELS = 8, 3


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight, using ``default`` for unlisted and null sources."""
    lookup = create_map(
        *(lit(x) for name, w in weights.items() for x in (name, float(w)))
    )
    return coalesce(try_element_at(lookup, col("source")), lit(default))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources in code-point order, with the null source last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _sampling_hash(seed: int) -> Column:
    doc_hash = xxhash64(lit(seed), "doc_id", sanitize_text("text"))
    return shiftrightunsigned(doc_hash, 64 - LEVELS * BUCKET_BITS)


def _allocate_budgets(
    doc_sizes: DataFrame, weight: Column, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Allocate each budget across sources, redistributing any excess over a cap by weight.

    Sources reach their caps in order of cap-to-weight ratio. For each source, compute the words
    per unit of weight that the rest would get if only the preceding sources were capped. The
    actual rate is the maximum of these, so no iteration is needed.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cap = col("source_size") * float(max_epochs)
    by_budget = Window.partitionBy("budget")
    asc_window = by_budget.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source")
    capped_words = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = by_budget.orderBy(
        try_divide(cap, "weight").desc_nulls_first(), desc("source")
    )
    uncapped_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget_words = col("budget") * F.sum("source_size").over(by_budget)
    share = coalesce(F.max("per_weight").over(by_budget) * col("weight"), lit(0.0))
    return (
        sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "budget", explode(lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn(
            "per_weight", try_divide(budget_words - capped_words, uncapped_weight)
        )
        .select("source", "budget", "source_size", least(cap, share).alias("target"))
    )


def _refine_boundaries(
    doc_sizes: DataFrame, boundaries: DataFrame, shift_bits: int
) -> DataFrame:
    """Split each boundary ``bucket`` and find where the cumulative words exceed ``missing``."""
    bucket = shiftright("draw", shift_bits + BUCKET_BITS).alias("bucket")
    sub_bucket = shiftright("draw", shift_bits).alias("part")
    bucketed = doc_sizes.select("source", "size", bucket, sub_bucket)
    matched = lookup_join(
        bucketed, boundaries, ["source", "bucket"], "inner", null_safe=True
    )
    histogram = matched.groupBy("source", "budget", "missing", "part").agg(
        F.sum("size").alias("n")
    )
    running_total = F.sum("n").over(
        Window.partitionBy("source", "budget").orderBy("part")
    )
    remaining_words = col("missing") - (running_total - col("n"))
    return materialize(
        histogram.withColumn("missing", remaining_words)
        .filter((col("missing") >= 0) & (col("missing") < col("n")))
        .select("source", "budget", col("part").alias("bucket"), "missing", "n")
    )


def _sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's number of full ``epochs`` and its partial epoch's hash ``threshold``."""
    target_words = F.round("target").cast("bigint")
    remainder = try_mod(target_words, col("source_size"))
    root_bucket = lit(0).cast("bigint").alias("bucket")
    boundaries = targets.select(
        "source", "budget", root_bucket, remainder.alias("missing")
    )
    boundaries = boundaries.filter(col("missing") > 0)
    for level in reversed(range(LEVELS)):
        boundaries = _refine_boundaries(doc_sizes, boundaries, level * BUCKET_BITS)
    round_up = (2 * col("missing") > col("n")).cast("bigint")
    thresholds = boundaries.select(
        "source", "budget", (col("bucket") + round_up).alias("found")
    )
    epochs = try_divide(target_words - remainder, col("source_size")).cast("int")
    return join_on(
        targets, thresholds, ["source", "budget"], "left", null_safe=True
    ).select(
        *targets.columns,
        coalesce(epochs, lit(0)).alias("epochs"),
        coalesce("found", lit(0)).alias("threshold"),
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: document word counts and one ``thresholds`` row per source and budget."""

    sized: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    @staticmethod
    def _with_copies(hashed: DataFrame, thresholds: DataFrame) -> DataFrame:
        copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
        joined = lookup_join(hashed, thresholds, ["source"], "inner", null_safe=True)
        return joined.withColumn("copies", copies)

    def decisions(self) -> DataFrame:
        """Return ``size``, source target, ``copies`` and words ``taken`` per row and budget."""
        sampled_words = (col("size") * col("copies")).alias("taken")
        return self._with_copies(self.sized, self.thresholds).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
            "budget",
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Sample and repeat documents as planned for ``budget``, preserving all columns."""
        if budget not in self.budgets:
            raise ValueError(f"A budget of {budget} was not planned")
        hashed = docs.select(
            struct("*").alias("row"), "source", _sampling_hash(self.seed).alias("draw")
        )
        with_copies = self._with_copies(
            hashed, self.thresholds.filter(col("budget") == budget)
        )
        repeats = explode(array_repeat(lit(0), "copies"))
        return unpack_rows(with_copies.select("row", repeats))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 1.0,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix per budget, where a budget is a multiple of the total word count of ``docs``.

    ``weight`` is an expression over ``source`` and ``source_size``, such as ``named_weights`` or
    ``F.pow("source_size", 0.3)``; null and negative weights count as 0. Targets are capped at
    ``max_epochs`` times the source size, so a budget above the combined caps is not met.

    A null source is treated like any other. Null text has no words, and a source without words
    is not sampled. Duplicate rows all count and are included or excluded together. Documents are
    never truncated, and empty input produces an empty mix.
    """
    size = (
        regexp_count(sanitize_text("text"), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(
        docs.select("doc_id", "source", size, _sampling_hash(seed).alias("draw"))
    )
    targets = materialize(_allocate_budgets(doc_sizes, weight, budgets, max_epochs))
    return MixPlan(
        doc_sizes,
        materialize(_sampling_thresholds(doc_sizes, targets)),
        tuple(budgets),
        seed,
    )
