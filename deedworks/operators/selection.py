"""Feature selection over groups of regression terms, using per-fold cross-products.

Backward elimination starts with every candidate and removes the least useful one at a time.
Unlike forward selection, it keeps features that only help in combination with others.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from deedworks.operators.regression import Folds, residual_sum_of_squares, with_ridge

RIDGE = 1.0
# With billions of rows everything is significant, so also require a minimum gain in R squared.
MIN_GAIN = 1e-4


class FeatureSelectionResult(NamedTuple):
    """Cross-validated R squared gains over the controls and over the other selected features."""

    feature: str
    alone_gain: float
    combined_gain: float
    is_selected: bool
    needs_company: bool


@dataclass(frozen=True)
class _SweepModel:
    """Cross-products with the sweep operator applied to the model's terms (Goodnight, 1979).

    The last column holds the coefficients, and adding or removing terms takes one more sweep
    instead of a refit.
    """

    matrix: np.ndarray
    in_model: np.ndarray

    @classmethod
    def of(cls, products: np.ndarray, terms: Sequence[int]) -> _SweepModel:
        return cls(with_ridge(products, RIDGE), np.zeros(len(products), bool)).toggled(
            terms
        )

    @property
    def coefficients(self) -> np.ndarray:
        return (self.matrix[:, -1] * self.in_model)[:-1]

    def toggled(self, terms: Sequence[int]) -> _SweepModel:
        inverse = self._inverse(terms)
        rows = inverse @ self.matrix[terms]
        columns = self.matrix[:, terms]
        matrix = self.matrix - columns @ rows
        in_model = self.in_model.copy()
        matrix[terms], matrix[:, terms], matrix[np.ix_(terms, terms)] = (
            rows,
            -columns @ inverse,
            inverse,
        )
        in_model[terms] ^= True
        return _SweepModel(matrix, in_model)

    def loss_without(self, terms: Sequence[int]) -> float:
        return self.matrix[terms, -1] @ self._inverse(terms) @ self.matrix[terms, -1]

    def _inverse(self, terms: Sequence[int]) -> np.ndarray:
        block = self.matrix[np.ix_(terms, terms)]
        return 1 / block if len(terms) <= 1 else np.linalg.pinv(block, hermitian=True)


def _cross_validate(
    folds: Folds, model_terms: list[int], candidates: Mapping[str, list[int]]
) -> tuple[float, dict[str, float]]:
    """Return a model's held-out RSS and the reduction from adding or removing each candidate."""
    total_rss = 0.0
    gains = dict.fromkeys(candidates, 0.0)
    for train, test in folds.splits:
        model = _SweepModel.of(train, model_terms)
        total_rss += (rss := residual_sum_of_squares(test, model.coefficients))
        for name, terms in candidates.items():
            gains[name] += rss - residual_sum_of_squares(
                test, model.toggled(terms).coefficients
            )
    return total_rss, gains


def select_features(
    folds: Folds,
    controls: list[int],
    candidates: Mapping[str, list[int]],
    absorbed: tuple[str, Folds] | None = None,
) -> list[FeatureSelectionResult]:
    """Evaluate candidate features, given as term indices; ``controls`` are always in the model.

    ``absorbed`` names one more candidate, with its folds from ``regression.absorb_group_effects``.
    It is selected if the best model with it predicts held-out folds better than the best without.
    """
    if len(folds.splits) < 2:
        return []
    num_rows = folds.whole[0, 0]
    total_ss = float(_SweepModel.of(folds.whole, [0]).matrix[-1, -1])
    if total_ss <= 1e-12 * folds.whole[-1, -1]:
        return []

    def fit_best_model(
        model_folds: Folds,
    ) -> tuple[set[str], list[int], float, dict[str, float]]:
        features = _backward_eliminate(
            model_folds.whole, controls, candidates, num_rows, total_ss
        )
        model_terms = [*controls, *chain(*features.values())]
        return (
            set(features),
            model_terms,
            *_cross_validate(model_folds, model_terms, candidates),
        )

    baseline_rss, standalone_gains = _cross_validate(folds, controls, candidates)
    selected, model_terms, rss, toggle_gains = fit_best_model(folds)
    if absorbed:
        name, other_folds = absorbed
        standalone_gains[name] = (
            baseline_rss - _cross_validate(other_folds, controls, {})[0]
        )
        if (absorbed_fit := fit_best_model(other_folds))[2] < rss - MIN_GAIN * total_ss:
            (selected, model_terms, rss, toggle_gains), other_folds = (
                absorbed_fit,
                folds,
            )
            selected.add(name)
        toggle_gains[name] = rss - _cross_validate(other_folds, model_terms, {})[0]

    results = []
    for name in standalone_gains:
        standalone_gain = standalone_gains[name] / total_ss
        combined_gain = (
            -toggle_gains[name] if name in selected else toggle_gains[name]
        ) / total_ss
        is_joint_only = name in selected and standalone_gain < MIN_GAIN <= combined_gain
        results.append(
            FeatureSelectionResult(
                name, standalone_gain, combined_gain, name in selected, is_joint_only
            )
        )
    return sorted(
        results, key=lambda result: (not result.is_selected, -result.combined_gain)
    )


def _backward_eliminate(
    products: np.ndarray,
    controls: list[int],
    candidates: Mapping[str, list[int]],
    num_rows: float,
    total_ss: float,
) -> dict[str, list[int]]:
    """Drop candidates until each one's gain covers its Bayesian information criterion penalty."""
    selected = {name: terms for name, terms in candidates.items() if terms}
    model = _SweepModel.of(products, [*controls, *chain(*selected.values())])
    while selected:
        penalty_per_term = model.matrix[-1, -1] / num_rows * math.log(num_rows)
        gain_ratios = {
            name: model.loss_without(terms)
            / max(len(terms) * penalty_per_term, MIN_GAIN * total_ss)
            for name, terms in selected.items()
        }
        weakest = min(gain_ratios, key=gain_ratios.get)
        if gain_ratios[weakest] >= 1:
            break
        model = model.toggled(selected.pop(weakest))
    return selected
