"""Maximum likelihood Poisson regression on a few dozen aggregated cells, run inside Spark tasks.

The expected case count is ``exposure * a[stratum] * exp(covariates @ slopes)``. Given the slopes, each stratum's
baseline ``a`` has a closed-form estimate, so Newton's method only needs to optimise the slopes.
"""

from typing import NamedTuple

import numpy as np

_MOST_STEPS = 200
_TOLERANCE = 1e-11
_LONGEST_STEP = 2.0


class PoissonFit(NamedTuple):
    """A converged fit. ``baselines`` follows the sorted order of the strata."""

    slopes: np.ndarray
    covariance: np.ndarray
    baselines: np.ndarray


def fit_poisson(
    cases: np.ndarray, exposure: np.ndarray, strata: np.ndarray, covariates: np.ndarray
) -> PoissonFit | None:
    """Fit the model to cells with positive exposure. Return None if it does not converge."""
    stratum_idx = np.unique(strata, return_inverse=True)[1]
    stratum_cases = np.bincount(stratum_idx, cases)

    def compute_risk_shares(slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        risk = exposure * np.exp(covariates @ slopes)
        stratum_risk = np.bincount(stratum_idx, risk)
        return risk / stratum_risk[stratum_idx], stratum_risk

    slopes = np.zeros(covariates.shape[1])
    for _ in range(_MOST_STEPS):
        shares, stratum_risk = compute_risk_shares(slopes)
        means = np.column_stack(
            [np.bincount(stratum_idx, shares * values) for values in covariates.T]
        )
        centred = covariates - means[stratum_idx]
        fitted = stratum_cases[stratum_idx] * shares
        fisher_information = centred.T @ (centred * fitted[:, None])
        try:
            covariance = np.linalg.inv(fisher_information)
        except np.linalg.LinAlgError:
            return None
        step = covariance @ (centred.T @ (cases - fitted))
        step_size = np.abs(step).max()
        if step_size < _TOLERANCE:
            return PoissonFit(slopes, covariance, stratum_cases / stratum_risk)
        step *= min(1.0, _LONGEST_STEP / step_size)
        # Backtrack if the step overshoots. Skip this near the optimum, where likelihood differences are rounding error.
        while (
            np.abs(step).max() > 1e-4
            and cases @ np.log(compute_risk_shares(slopes + step)[0] / shares) < 0
        ):
            step /= 2
        slopes = slopes + step
    return None


def are_rate_ratios_estimable(
    cases: np.ndarray, strata: np.ndarray, levels: np.ndarray, n_levels: int
) -> bool:
    """Return whether all rate ratios between levels have unique, finite and positive maximum likelihood estimates.

    A case at one level bounds its rate from below relative to every level with exposure in the same stratum. The ratios
    are estimable if and only if these bounds form a strongly connected graph over the levels (Ford, 1957).
    """
    adjacency = np.eye(n_levels, dtype=bool)
    for level in range(n_levels):
        strata_with_cases = strata[(levels == level) & (cases > 0)]
        adjacency[level, levels[np.isin(strata, strata_with_cases)]] = True
    return bool(np.linalg.matrix_power(adjacency, n_levels).all())
