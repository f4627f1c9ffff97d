"""Fitting against NumPy: power-transform exponents, principal components, planted k-means groups."""

from __future__ import annotations

import math

import numpy as np
import pytest
from playseg.operators.reports import cluster_profiles


def _yj(x, lam):
    out = np.empty_like(x)
    pos = x >= 0
    if abs(lam) < 1e-16:
        out[pos] = np.log1p(x[pos])
    else:
        out[pos] = np.expm1(lam * np.log1p(x[pos])) / lam
    if abs(lam - 2) < 1e-16:
        out[~pos] = -np.log1p(-x[~pos])
    else:
        out[~pos] = -np.expm1((2 - lam) * np.log1p(-x[~pos])) / (2 - lam)
    return out


def _best_lambda(x):
    """Dense likelihood scan, refined twice around the best point."""
    n = len(x)
    slog = np.sum(np.sign(x) * np.log1p(np.abs(x)))

    def lik(lam):
        var = np.var(_yj(x, lam))
        return -math.inf if not np.isfinite(var) or var <= 0 else -0.5 * n * math.log(var) + (lam - 1) * slog

    grid = np.linspace(-80, 20, 20001)
    best = max(grid, key=lik)
    for width in (0.01, 0.0001):
        grid = np.linspace(best - width, best + width, 2001)
        best = max(grid, key=lik)
    return best


def test_yeo_johnson_values():
    x = np.array([3.0, 3.0, 3.0, 3.0, -3.0, -3.0, 0.0])
    lams = [1, 0.5, 0, -1, 1.5, 2, 0.7]
    expected = [3, 2, 1.386294, 0.75, -2, -1.386294, 0]
    for xi, lam, want in zip(x, lams, expected):
        assert _yj(np.array([xi]), lam)[0] == pytest.approx(want, abs=1e-6)
