"""Linear models solved from moments: least squares, ridge and lasso, with errors and significance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from sharecast.functions.distributions import f_upper_tail
from sharecast.operators.moments import Moments

# Directions in which the scaled slots vary less than this count as no direction of their own.
RANK_TOLERANCE = 1e-13
LASSO_SWEEPS, LASSO_TOLERANCE = 100_000, 1e-13


@dataclass(frozen=True)
class LinearFit:
    slots: tuple[str, ...]
    intercept: float
    coefficients: np.ndarray

    def squared_error(self, rows: Moments, target: str) -> float:
        """Sum of the squared errors over the rows behind ``rows``."""
        x, y = rows.at(self.slots), rows.at([target])[0]
        weights = np.append(-self.coefficients, 1.0)
        spread = rows.products[np.ix_([*x, y], [*x, y])]
        offset = rows.mean[y] - self.intercept - self.coefficients @ rows.mean[x]
        return max(float(weights @ spread @ weights), 0.0) + rows.n * float(offset) ** 2


def _scaled(train: Moments, slots: Sequence[str], target: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Correlations of the slots, those with the target, and the deviations of both. Constant slots have none."""
    x, y = train.at(slots), train.at([target])[0]
    spread = np.sqrt(np.diag(train.products)[x] / train.n)
    spread_y = math.sqrt(train.products[y, y] / train.n)
    scale = np.where(spread > 0, spread, 1.0)
    slots_alike = train.products[np.ix_(x, x)] / train.n / np.outer(scale, scale)
    with_target = train.products[x, y] / train.n / scale / (spread_y or 1.0)
    return slots_alike, with_target, spread, spread_y


def _fit(train: Moments, slots: Sequence[str], target: str, weights: np.ndarray, spread: np.ndarray, spread_y: float) -> LinearFit:
    coefficients = np.where(spread > 0, weights * spread_y / np.where(spread > 0, spread, 1.0), 0.0)
    x, y = train.at(slots), train.at([target])[0]
    return LinearFit(tuple(slots), float(train.mean[y] - coefficients @ train.mean[x]), coefficients)


def least_squares(train: Moments, slots: Sequence[str], target: str) -> LinearFit:
    """The least-squares fit with an intercept; the shortest one if the slots are collinear."""
    alike, with_target, spread, spread_y = _scaled(train, slots, target)
    return _fit(train, slots, target, np.linalg.pinv(alike, rcond=RANK_TOLERANCE, hermitian=True) @ with_target, spread, spread_y)


def penalized(train: Moments, slots: Sequence[str], target: str, penalty: float, l1_share: float) -> LinearFit:
    """Least squares plus ``penalty`` times the slots' weights, the share ``l1_share`` absolute, the rest squared halves.

    Weights belong to slots and target of deviation 1, and the penalty is divided by the target's own
    deviation, as in MLlib's LinearRegression. The intercept is free.
    """
    alike, with_target, spread, spread_y = _scaled(train, slots, target)
    if not spread_y:
        return _fit(train, slots, target, np.zeros(len(slots)), spread, spread_y)
    absolute, squared = (penalty / spread_y * share for share in (l1_share, 1.0 - l1_share))
    varying = np.flatnonzero(spread > 0)
    weights = np.zeros(len(slots))
    if absolute == 0.0:
        weights[varying] = np.linalg.pinv(
            alike[np.ix_(varying, varying)] + squared * np.eye(len(varying)), rcond=RANK_TOLERANCE, hermitian=True) @ with_target[varying]
        return _fit(train, slots, target, weights, spread, spread_y)
    left = with_target.copy()  # correlation of each slot with what is not yet explained
    for _ in range(LASSO_SWEEPS):
        largest = 0.0
        for j in varying:
            own = left[j] + weights[j] * alike[j, j]
            weight = math.copysign(max(abs(own) - absolute, 0.0), own) / (alike[j, j] + squared)
            if weight != weights[j]:
                left -= alike[j] * (weight - weights[j])
                largest = max(largest, abs(weight - weights[j]))
                weights[j] = weight
        if largest < LASSO_TOLERANCE:
            break
    return _fit(train, slots, target, weights, spread, spread_y)


def inverse_products(train: Moments, slots: Sequence[str]) -> np.ndarray:
    """Inverse of the slots' centred cross-products: the coefficients' covariance for errors of variance 1."""
    x = train.at(slots)
    spread = np.sqrt(np.diag(train.products)[x])
    scale = np.where(spread > 0, spread, 1.0)
    alike = train.products[np.ix_(x, x)] / np.outer(scale, scale)
    return np.linalg.pinv(alike, rcond=RANK_TOLERANCE, hermitian=True) / np.outer(scale, scale)


@dataclass(frozen=True)
class Term:
    term: str
    coefficient: float
    std_error: float | None
    t_value: float | None
    p_value: float | None


def significance(train: Moments, slots: Sequence[str], target: str, standardized: Sequence[str] = ()) -> list[Term]:
    """Least-squares terms, intercept first, each with standard error, t and two-sided p.

    Slots in ``standardized`` count as measured from their mean in sample deviations. With no more
    rows than terms there are no errors to judge by: only the coefficients are given.
    """
    fit, x = least_squares(train, slots, target), train.at(slots)
    inverse = inverse_products(train, slots)
    free = train.n - len(slots) - 1
    unit = np.array([math.sqrt(train.products[i, i] / max(train.n - 1, 1)) if s in standardized else 1.0 for i, s in zip(x, slots)])
    center = np.array([0.0 if s in standardized else train.mean[i] for i, s in zip(x, slots)])
    intercept = float(train.mean[train.at([target])[0]] - fit.coefficients @ center)
    values = np.append(intercept, fit.coefficients * unit)
    variances = np.append(1 / train.n + center @ inverse @ center, np.diag(inverse) * unit**2)
    noise = fit.squared_error(train, target) / free if free > 0 else math.nan
    terms = []
    for name, value, variance in zip(["intercept", *slots], values.tolist(), variances.tolist()):
        error = math.sqrt(variance * noise) if free > 0 else None
        t = value / error if error else None
        terms.append(Term(name, value, error, t, None if t is None else f_upper_tail(t * t, 1.0, float(free))))
    return terms
