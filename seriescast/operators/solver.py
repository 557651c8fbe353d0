"""Iterative MAP estimation, the only fitting step that column expressions cannot express.

Design matrices have one row per feature and one column per day.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Standard deviations of the zero-mean normal priors on the trend's intercept and initial slope,
# and on the noise.
LINE_PRIOR_SCALE = 5.0
NOISE_PRIOR_SCALE = 0.5
# Without a lower bound on the noise, the posterior of a perfectly fitted series has no mode.
NOISE_FLOOR = 1e-4

_MAX_STEPS = 1000
# Log-posterior improvement thresholds for convergence and for being near the mode, respectively.
_TOLERANCE = 1e-6
_NEAR_MODE_THRESHOLD = 10.0
_CURVATURE_WEIGHTS = (1.0, 0.8)
_STEP_SIZES = 0.5 ** np.arange(20)


class ConvergenceError(ArithmeticError):
    """Raised when a solver does not converge within the iteration limit."""


class Solution(NamedTuple):
    """Model coefficients, trend coefficients first, and the resulting fit."""

    cost: float
    coefficients: np.ndarray
    trend: np.ndarray
    effect: np.ndarray
    residuals: np.ndarray
    variance: float


def build_trend_matrix(t: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the piecewise linear trend basis: intercept, slope and one hinge function per knot."""
    return np.vstack([np.ones_like(t), t, np.maximum(t - knots[:, None], 0)])


def build_fourier_matrix(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """Build sine and cosine features for the first ``order`` harmonics of ``period``."""
    phasor = np.exp(2j * np.pi * (days % period) / period)
    harmonics = np.cumprod(np.broadcast_to(phasor, (order, len(days))), axis=0)
    return np.stack([harmonics.imag, harmonics.real], axis=1).reshape(
        2 * order, len(days)
    )


def solve_lasso(
    gram: np.ndarray, moment: np.ndarray, penalty: np.ndarray, x0: np.ndarray
) -> np.ndarray:
    """Minimize ``x'Gx/2 - m'x + penalty'|x|`` exactly using an active-set method.

    Adjacent hinge features are nearly collinear, so coordinate descent would converge slowly.
    """
    x = x0.copy()
    unpenalized = penalty == 0
    sign = np.where(unpenalized, 0.0, np.sign(x))
    for _ in range(_MAX_STEPS):
        (active,) = np.logical_or(unpenalized, sign).nonzero()
        candidate = np.zeros(len(x))
        active_gram = gram.take(active, 0).take(active, 1)
        candidate[active] = np.linalg.solve(
            active_gram, (moment - penalty * sign)[active]
        )
        (sign_flips,) = (candidate * sign < 0).nonzero()
        if sign_flips.size:
            step_sizes = x[sign_flips] / (x[sign_flips] - candidate[sign_flips])
            leaving = sign_flips[step_sizes.argmin()]
            if x[leaving] == 0:
                return x
            x += step_sizes.min() * (candidate - x)
            x[leaving] = sign[leaving] = 0
            continue
        x = candidate
        neg_gradient = moment - gram @ x
        kkt_violation = np.abs(neg_gradient) - penalty
        kkt_violation[active] = 0
        entering = kkt_violation.argmax()
        if kkt_violation[entering] <= _TOLERANCE * penalty[entering]:
            return x
        sign[entering] = np.sign(neg_gradient[entering])
    raise ConvergenceError(f"The lasso did not reach its minimum in {_MAX_STEPS} steps")


class Posterior:
    """The negative log posterior of ``y = trend * (1 + effect)`` or ``y = trend + effect``."""

    def __init__(
        self,
        y: np.ndarray,
        trend_matrix: np.ndarray,
        features: np.ndarray,
        changepoint_prior_scale: float,
        effect_prior_scale: float,
        multiplicative: bool,
    ):
        self.y = y
        self.hinges = trend_matrix
        self.features = features
        self.multiplicative = multiplicative
        self.split = len(trend_matrix)
        group_sizes = [2, self.split - 2, len(features)]
        self.ridge = np.repeat(
            [LINE_PRIOR_SCALE**-2, 0, effect_prior_scale**-2], group_sizes
        )
        self.lasso = np.repeat([0, 1 / changepoint_prior_scale, 0], group_sizes)
        self._jacobian = np.vstack([trend_matrix, features])

    def mode(self, warm_start: np.ndarray | None = None) -> tuple[Solution, bool]:
        """Run proximal Newton from a constant fit and return ``(solution, converged)``.

        ``warm_start`` initializes the first lasso subproblem and is overwritten in place with its
        solution. That solution is unique, so a warm start from a similar fit saves time without
        changing the optimization path.
        """
        current = self.at(np.r_[self.y.mean(), np.zeros(len(self.ridge) - 1)])
        if not current.residuals.any():
            return current, True
        improvement = np.inf
        for _ in range(_MAX_STEPS):
            try:
                proposal = self._newton_goal(
                    current, improvement < _NEAR_MODE_THRESHOLD, warm_start
                )
            except ConvergenceError:
                break
            if warm_start is not None:
                warm_start[:] = proposal
            updated = self._descend(current, proposal)
            warm_start = None
            has_new_changepoint = updated.coefficients[current.coefficients == 0].any()
            improvement = current.cost - updated.cost
            current = updated
            if improvement < _TOLERANCE and not has_new_changepoint:
                return current, True
        return current, False

    def at(self, coefficients: np.ndarray) -> Solution:
        """Evaluate the fit at ``coefficients``, using the optimal noise variance for them."""
        trend = coefficients[: self.split] @ self.hinges
        effect = coefficients[self.split :] @ self.features
        residuals = self.y - trend - (trend * effect if self.multiplicative else effect)
        n = len(residuals)
        rss = residuals @ residuals
        noise_ridge = NOISE_PRIOR_SCALE**-2
        variance = max(
            2 * rss / (n + np.sqrt(n * n + 4 * noise_ridge * rss)), NOISE_FLOOR**2
        )
        quadratic_terms = (
            rss / variance + noise_ridge * variance + self.ridge @ coefficients**2
        )
        cost = (n * np.log(variance) + quadratic_terms) / 2 + self.lasso @ np.abs(
            coefficients
        )
        return Solution(cost, coefficients, trend, effect, residuals, variance)

    def _newton_goal(
        self, current: Solution, near_mode: bool, warm_start: np.ndarray | None
    ) -> np.ndarray:
        jacobian = self._jacobian
        if self.multiplicative:
            np.multiply(self.hinges, 1 + current.effect, out=jacobian[: self.split])
            np.multiply(self.features, current.trend, out=jacobian[self.split :])
        ridge = current.variance * self.ridge
        hessian = jacobian @ jacobian.T + np.diag(ridge)
        if self.multiplicative and near_mode:
            hessian = self._with_curvature(hessian, current)
        moment = (
            hessian @ current.coefficients
            + jacobian @ current.residuals
            - ridge * current.coefficients
        )
        x0 = current.coefficients if warm_start is None else warm_start
        return solve_lasso(hessian, moment, current.variance * self.lasso, x0)

    def _with_curvature(self, hessian: np.ndarray, current: Solution) -> np.ndarray:
        """Add as much of the trend-effect cross term as keeps the Hessian positive definite.

        Inactive hinges are damped, so they cannot fail the check for a step they are not part of.
        """
        cross_term = np.zeros_like(hessian)
        cross_term[: self.split, self.split :] = (
            self.hinges * current.residuals
        ) @ self.features.T
        cross_term += cross_term.T
        damped = hessian + np.diag(hessian.diagonal() * (current.coefficients == 0))
        for weight in _CURVATURE_WEIGHTS:
            candidate = damped - weight * cross_term
            try:
                np.linalg.cholesky(candidate)
            except np.linalg.LinAlgError:
                continue
            return candidate
        return hessian

    def _descend(self, current: Solution, proposal: np.ndarray) -> Solution:
        for step_size in _STEP_SIZES:
            trial = self.at(
                current.coefficients + step_size * (proposal - current.coefficients)
            )
            if self.multiplicative and trial.cost > current.cost + _TOLERANCE:
                trial = self._refit_effect(trial, current.variance)
            if trial.cost <= current.cost + _TOLERANCE:
                return trial
        return current

    def _refit_effect(self, current: Solution, variance: float) -> Solution:
        """Refit the effect with the trend fixed, correcting the step for the cost's curvature."""
        scaled_features = self.features * current.trend
        gram = scaled_features @ scaled_features.T + np.diag(
            variance * self.ridge[self.split :]
        )
        betas = np.linalg.solve(gram, scaled_features @ (self.y - current.trend))
        return self.at(np.r_[current.coefficients[: self.split], betas])
