"""Least squares from cross-products that Spark sums in a single pass.

Cross-products are additive, so one pass grouped by year or by fold is enough to fit any model
over any union of those parts and any subset of the terms.

Categorical columns with a fixed code list are one-hot encoded. A high-cardinality one, such as the
town, is *absorbed* instead: its effects are solved per level on the executors, which yields a
correction to the cross-products of the other terms. No matrix grows with its cardinality.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    struct,
    try_element_at,
)

from deedworks.sources.scratch import literal_table

INTERCEPT = "intercept"

# A column name and, for a categorical column, one of its levels.
Term = tuple[str, str | None]


@dataclass(frozen=True)
class DesignSpec:
    """Design matrix terms: an intercept, numeric columns, and an indicator per listed level."""

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @cached_property
    def terms(self) -> list[Term]:
        numeric = [(name, None) for name in (INTERCEPT, *self.numeric)]
        return numeric + [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]

    def positions(self, columns: Iterable[str]) -> list[int]:
        """Return the indices of the given columns' terms in the cross-product matrix."""
        requested = set(columns)
        return [i for i, (name, _) in enumerate(self.terms) if name in requested]


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients by term."""

    coefficients: Mapping[Term, float]

    def effects(self, column: str) -> dict[str, float]:
        """Return the coefficients of a categorical column by level."""
        return {
            level: c for (name, level), c in self.coefficients.items() if name == column
        }

    def predict(self, unseen: float | None = None) -> Column:
        """Build the prediction column, using ``unseen`` for levels without a coefficient."""
        prediction = lit(self.coefficients.get((INTERCEPT, None))).cast("double")
        for name in sorted({name for name, _ in self.coefficients} - {INTERCEPT}):
            if (name, None) in self.coefficients:
                prediction += col(name) * self.coefficients[name, None]
            else:
                effects = from_json(
                    lit(json.dumps(self.effects(name))), "map<string, double>"
                )
                prediction += coalesce(try_element_at(effects, name), lit(unseen))
        return prediction

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(*term, coefficient) for term, coefficient in self.coefficients.items()]
        return literal_table(
            spark, rows, "term string, level string, coefficient double"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> LinearModel:
        return cls({(row.term, row.level): row.coefficient for row in df.collect()})


def collect_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect distinct non-null values of low-cardinality string columns, in code-point order."""
    rows = sorted(
        df.unpivot([], list(columns), "name", "level").dropna().distinct().collect()
    )
    return {name: [row.level for row in rows if row.name == name] for name in columns}


def _make_encoder(
    design: DesignSpec, label: str
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a closure, shipped to executors, encoding a ``_input_columns`` batch as ``[X y]``."""
    numeric = list(design.numeric)
    levels = dict(design.levels)
    width = len(design.terms) + 1

    def encode(batch: pa.RecordBatch) -> np.ndarray:
        x = np.zeros((batch.num_rows, width))
        numeric_values = [
            np.ones(batch.num_rows),
            *(batch[name].to_numpy() for name in numeric),
        ]
        x[:, : len(numeric_values)], x[:, -1] = (
            np.transpose(numeric_values),
            batch[label].to_numpy(),
        )
        offset = len(numeric_values)
        for name, vocab in levels.items():
            codes = (
                pc.index_in(batch[name], pa.array(vocab, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            x[codes >= 0, offset + codes[codes >= 0]] = 1
            offset += len(vocab)
        return x

    return encode


def _input_columns(design: DesignSpec, label: str, part: Column) -> list[Column | str]:
    numeric_cols = (col(name).cast("double") for name in (*design.numeric, label))
    return [*numeric_cols, *design.levels, part.cast("int").alias("_part")]


def _sum_matrices(
    df: DataFrame,
    matrix_fn: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
    width: int,
) -> dict[int, np.ndarray]:
    """Sum, by ID, the symmetric matrices that ``matrix_fn`` yields for each batch."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for matrix_id, matrix in matrix_fn(batch):
                sums[matrix_id] += matrix
        for matrix_id, matrix in sums.items():
            cells = np.flatnonzero(np.triu(matrix))
            yield pa.record_batch(
                [np.full(len(cells), int(matrix_id)), cells, matrix.flat[cells]],
                ["n", "cell", "sum"],
            )

    partial_df = df.mapInArrow(sum_partition, "n bigint, cell bigint, sum double")
    totals = (
        partial_df.groupBy("n", "cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .to_pandas()
    )
    matrices = {}
    for matrix_id, cells in totals.groupby("n"):
        upper = np.zeros((width, width))
        upper.flat[cells["cell"].to_numpy()] = cells["sum"].to_numpy()
        matrices[int(matrix_id)] = upper + np.triu(upper, 1).T
    return matrices


def cross_products(
    df: DataFrame,
    design: DesignSpec,
    label: str,
    part: Column,
    weight: str | None = None,
) -> dict[int, np.ndarray]:
    """Compute ``[X y]' W [X y]`` for each integer value of ``part``; the label comes last."""
    encode = _make_encoder(design, label)

    def compute_products(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        x = encode(batch) * np.sqrt(batch["_weight"].to_numpy())[:, None]
        part_ids = batch["_part"].to_numpy()
        for part_id in np.unique(part_ids):
            x_part = x[part_ids == part_id]
            yield part_id, x_part.T @ x_part

    weights = (col(weight) if weight else lit(1)).cast("double").alias("_weight")
    input_df = df.select(*_input_columns(design, label, part), weights)
    return _sum_matrices(input_df, compute_products, len(design.terms) + 1)


@dataclass(frozen=True)
class Folds:
    """Cross-products for the full dataset and for each fold's train/test split."""

    whole: np.ndarray
    splits: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, products: Mapping[int, np.ndarray]) -> Folds:
        total = sum(products.values())
        return cls(total, [(total - test, test) for test in products.values()])


def _level_sums(
    df: DataFrame, design: DesignSpec, label: str, part: Column, group_col: str
) -> DataFrame:
    """Sum ``[X y]`` by level and part, returning one row of non-zero ``cells`` per level."""
    encode = _make_encoder(design, label)

    def sum_by_level(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            codes = [batch["_level"].dictionary_encode().indices, batch["_part"]]
            _, first_rows, groups = np.unique(
                codes, return_index=True, return_inverse=True, axis=1
            )
            sums = np.array(
                [np.bincount(groups.ravel(), term) for term in encode(batch).T]
            )
            term, group = np.nonzero(sums)
            keys = batch.select(["_level", "_part"]).take(first_rows[group]).columns
            yield pa.record_batch(
                [*keys, term, sums[term, group]], ["level", "part", "term", "x"]
            )

    input_df = df.select(
        *_input_columns(design, label, part), col(group_col).alias("_level")
    )
    partial_df = input_df.dropna(subset="_level").mapInArrow(
        sum_by_level, "level string, part int, term bigint, x double"
    )
    cells_df = partial_df.groupBy("level", "part", "term").agg(F.sum("x").alias("x"))
    return cells_df.groupBy("level").agg(
        collect_list(struct("part", "term", "x")).alias("cells")
    )


def absorb_group_effects(
    df: DataFrame,
    design: DesignSpec,
    label: str,
    part: Column,
    products: Mapping[int, np.ndarray],
    group_col: str,
    ridge: float,
) -> Folds:
    """Correct ``cross_products`` for a ridge-penalized effect of each level of ``group_col``.

    Fits and held-out errors on the result exactly match a model that one-hot encodes the column.
    A level's effect is the sum of its training residuals divided by their count plus ``ridge``.
    """
    part_ids = sorted(products)
    width = len(design.terms) + 1

    def compute_corrections(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        cell_part, term, value = (
            field.to_numpy() for field in batch["cells"].flatten().flatten()
        )
        level = np.repeat(np.arange(len(batch)), batch["cells"].value_lengths())
        sums = np.zeros((len(part_ids), len(batch), width))
        sums[np.searchsorted(part_ids, cell_part), level, term] = value
        for fold, test_sums in enumerate([np.zeros_like(sums[0]), *sums]):
            train_sums = sums.sum(axis=0) - test_sums
            means = train_sums / (train_sums[:, :1] + ridge)
            half = (test_sums[:, :1] * means / 2 - test_sums).T @ means
            yield from (
                (2 * fold, -train_sums.T @ means),
                (2 * fold + 1, half + half.T),
            )

    level_sums_df = _level_sums(df, design, label, part, group_col)
    corrections = defaultdict(
        float, _sum_matrices(level_sums_df, compute_corrections, width)
    )
    base_folds = Folds.of({part_id: products[part_id] for part_id in part_ids})
    splits = [
        (train + corrections[2 * fold], test + corrections[2 * fold + 1])
        for fold, (train, test) in enumerate(base_folds.splits, 1)
    ]
    return Folds(base_folds.whole + corrections[0], splits)


def with_ridge(products: np.ndarray, penalty: float) -> np.ndarray:
    """Add a ridge penalty to the cross-products for every term except the intercept."""
    return products + np.diag([0, *[penalty] * (len(products) - 2), 0])


def least_squares(products: np.ndarray, indices: Sequence[int]) -> np.ndarray:
    """Fit the terms at ``indices`` and return all coefficients, with zeros for the other terms.

    If terms are collinear, one of the equally good solutions is returned.
    """
    gram = products[np.ix_(indices, indices)]
    moment = products[indices, -1]
    norms = np.sqrt(np.maximum(np.diag(gram), 1.0))
    # Avoid solve and inv: OpenBLAS 0.3.30 can deadlock in them once PySpark has forked its JVM.
    scaled = np.linalg.lstsq(
        gram / np.outer(norms, norms), moment / norms, rcond=1e-13
    )[0]
    coefficients = np.zeros(len(products) - 1)
    coefficients[indices] = scaled / norms
    return coefficients


def residual_sum_of_squares(products: np.ndarray, coefficients: np.ndarray) -> float:
    """Compute the residual sum of squares on the rows summarized by the cross-products."""
    weights = np.append(coefficients, -1.0)
    return float(weights @ products @ weights)
