"""Batched Newton optimization, where each Spark pass evaluates many parameter candidates.

A pass costs about the same for one candidate as for hundreds, so each pass evaluates several step
lengths for all optimizers at once, with the finite-difference points for the gradient and Hessian.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, combinations

import numpy as np

STEP_LENGTHS = (2.5, 1.0, 0.3)
MAX_STEP_LENGTH = 1.5
FINITE_DIFFERENCE_STEP = 1e-3
MIN_IMPROVEMENT = 2e-8


class NewtonOptimizer:
    """A box-constrained Newton maximizer that starts from the best of the initial points."""

    def __init__(
        self,
        name: str,
        start_points: Sequence[Sequence[float]],
        bounds: Sequence[Sequence[float]],
    ):
        self.name = name
        self.height = -np.inf
        self._box = np.array(bounds, dtype=float)
        self._trials = np.array(start_points, dtype=float)
        self.point = self._trials[0]
        axes = np.eye(len(bounds))
        self._pairs = list(combinations(range(len(bounds)), 2))
        offsets = np.array([*axes, *(axes[i] + axes[j] for i, j in self._pairs)])
        self._stencil = FINITE_DIFFERENCE_STEP * np.vstack(
            [np.zeros(len(bounds)), offsets, -offsets]
        )
        self._slope = self._step = np.zeros(len(bounds))

    @property
    def is_done(self) -> bool:
        return len(self._trials) == 0

    def axes_at_limits(self) -> list[tuple[int, int]]:
        """Return ``(axis, bound)`` for each non-fixed axis at its lower (0) or upper (1) bound."""
        is_free = self._box[:, :1] < self._box[:, 1:]
        return list(
            map(
                tuple,
                np.argwhere((self.point[:, None] == self._box) & is_free).tolist(),
            )
        )

    def resumed(self) -> NewtonOptimizer:
        """Return a new optimizer warm-started at the current point, for a changed objective."""
        return NewtonOptimizer(self.name, [self.point], self._box)

    def points_to_score(self) -> np.ndarray:
        return np.vstack([trial + self._stencil for trial in self._trials])

    def advance(self, scores: np.ndarray) -> None:
        """Move to the best trial point, or shrink the step if none improved; stop on convergence."""
        scores = scores.reshape(len(self._trials), -1)
        trial_scores = np.where(np.isfinite(scores).all(axis=1), scores[:, 0], -np.inf)
        best = int(trial_scores.argmax())
        converged = self.height < trial_scores[best] < self.height + MIN_IMPROVEMENT
        if trial_scores[best] > self.height:
            self.point, self.height = self._trials[best], trial_scores[best]
            self._aim(scores[best])
        else:
            self._step = self._step / 20
        lengths = (
            STEP_LENGTHS
            if self._slope @ self._step > MIN_IMPROVEMENT and not converged
            else ()
        )
        self._trials = np.clip(self.point + np.outer(lengths, self._step), *self._box.T)

    def _aim(self, scores: np.ndarray) -> None:
        num_params = len(self.point)
        forward, backward = np.split(scores[1:], 2)
        curvature = (2 * scores[0] - forward - backward) / FINITE_DIFFERENCE_STEP**2
        neg_hessian = np.diag(curvature[:num_params])
        for (i, j), curvature_ij in zip(
            self._pairs, curvature[num_params:], strict=True
        ):
            neg_hessian[i, j] = neg_hessian[j, i] = (
                curvature_ij - curvature[i] - curvature[j]
            ) / 2
        self._slope = (forward - backward)[:num_params] / (2 * FINITE_DIFFERENCE_STEP)

        lower, upper = self._box.T
        is_free = np.where(self._slope > 0, self.point < upper, self.point > lower)
        # Absolute eigenvalues give an ascent direction even where the objective is not concave.
        eigvals, eigvecs = np.linalg.eigh(neg_hessian[np.ix_(is_free, is_free)])
        eigen_step = (
            eigvecs.T @ self._slope[is_free] / np.maximum(np.abs(eigvals), 1e-8)
        )
        self._step = np.zeros(num_params)
        self._step[is_free] = eigvecs @ np.clip(
            eigen_step, -MAX_STEP_LENGTH, MAX_STEP_LENGTH
        )


def run_optimizers(
    optimizers: Sequence[NewtonOptimizer],
    score_fn: Callable[[list[tuple[str, np.ndarray]]], np.ndarray],
) -> None:
    """Run all optimizers to completion; ``score_fn`` gets one ``(name, point)`` batch per pass."""
    while active := [opt for opt in optimizers if not opt.is_done]:
        batches = [
            [(opt.name, point) for point in opt.points_to_score()] for opt in active
        ]
        scores = np.split(
            score_fn(list(chain(*batches))), np.cumsum(list(map(len, batches)))[:-1]
        )
        for opt, opt_scores in zip(active, scores, strict=True):
            opt.advance(opt_scores)
