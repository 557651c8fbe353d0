import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriescast.operators.solver import (
    NOISE_FLOOR,
    Posterior,
    build_fourier_matrix,
    solve_lasso,
    build_trend_matrix,
)

HYPOTHESIS_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
SEEDS = st.integers(0, 10**6)
LENGTHS = st.sampled_from([2, 5, 30, 100, 400, 1100])


@HYPOTHESIS_SETTINGS
@given(SEEDS)
def test_lasso_matches_exhaustive_search_over_sign_patterns(seed):
    rng = np.random.default_rng(seed)
    design = build_trend_matrix(np.linspace(0, 1, 40), np.array([0.2, 0.4, 0.43, 0.7]))
    gram = design @ design.T
    moment = design @ rng.normal(size=40).cumsum()
    penalty = np.repeat([0, 10 ** rng.uniform(-3, 1)], [2, 4])

    def objective(x):
        return x @ gram @ x / 2 - moment @ x + penalty @ np.abs(x)

    def stationary_point(signs):
        active = np.flatnonzero([1, 1, *signs])
        x = np.zeros(6)
        x[active] = np.linalg.solve(
            gram[active][:, active], (moment - penalty * [0, 0, *signs])[active]
        )
        return x

    minimum = min(
        objective(stationary_point(signs))
        for signs in itertools.product([-1, 0, 1], repeat=4)
    )
    assert objective(
        solve_lasso(gram, moment, penalty, rng.normal(size=6))
    ) == pytest.approx(minimum)


@HYPOTHESIS_SETTINGS
@given(SEEDS, LENGTHS, st.booleans(), st.sampled_from([0.1, 50]))
def test_posterior_mode_is_a_local_optimum(seed, n, multiplicative, level):
    rng = np.random.default_rng(seed)
    days = np.arange(float(n))
    y = rng.poisson(
        level * (1.2 + np.sin(days / 70)) * (1 + 0.3 * np.sin(days * 2 * np.pi / 7))
    )
    y = y / max(y.max(), 1)
    trend_matrix = build_trend_matrix(
        days / days[-1], days[1 : int(0.8 * n) : n // 30 + 1] / days[-1]
    )
    features = np.vstack(
        [build_fourier_matrix(days, 7, 3), build_fourier_matrix(days, 365.25, 10)]
    )
    mode, converged = Posterior(
        y, trend_matrix, features, 0.5, 10, multiplicative
    ).mode()

    def neg_log_posterior(coefficients, sigma):
        linear, deltas, betas = np.split(coefficients, [2, len(trend_matrix)])
        trend = np.r_[linear, deltas] @ trend_matrix
        effect = betas @ features
        residuals = y - (trend * (1 + effect) if multiplicative else trend + effect)
        priors = (
            linear @ linear / 50
            + np.abs(deltas).sum() / 0.5
            + betas @ betas / 200
            + 2 * sigma**2
        )
        return n * np.log(sigma) + residuals @ residuals / (2 * sigma**2) + priors

    sigma = np.sqrt(mode.variance)
    lower_bound = neg_log_posterior(mode.coefficients, sigma) - 1e-5
    assert converged
    for step in (1e-3, -1e-3, 1e-5, -1e-5):
        assert (
            neg_log_posterior(mode.coefficients, max(sigma + step, NOISE_FLOOR))
            > lower_bound
        )
        for perturbation in step * np.eye(len(mode.coefficients)):
            assert (
                neg_log_posterior(mode.coefficients + perturbation, sigma) > lower_bound
            )


def test_fourier_matrix_alternates_sine_and_cosine():
    days = np.array([-3.0, 0, 18283, 19000])
    expected = [
        func(2 * np.pi * n * days / 365.25)
        for n in (1, 2, 3)
        for func in (np.sin, np.cos)
    ]
    np.testing.assert_allclose(
        build_fourier_matrix(days, 365.25, 3), expected, atol=1e-10
    )
