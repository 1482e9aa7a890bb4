"""Random smooth time paths: a not-a-knot cubic spline through jittered knots.

Knot positions are fixed and evenly spaced, so the spline's coefficients in the
truncated power basis are a constant linear map (knots x knots, the inverse of
the basis evaluated at the knots) of the knot values. Each window needs that small
product once, then one short sum of basis terms per output position. The same
spline evaluated on the whole grid is the matrix ``spline_matrix``.
"""

from __future__ import annotations

import numpy as np


def _basis(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
    m = len(knots)
    if m >= 4:
        cols = [np.ones_like(x), x, x**2, x**3]
        cols += [np.clip(x - k, 0.0, None) ** 3 for k in knots[2 : m - 2]]
    else:
        cols = [x**p for p in range(m)]
    return np.stack(cols, axis=1)


def knot_positions(n_knots: int) -> np.ndarray:
    """``n_knots`` interior knots plus both ends, evenly spaced on [0, 1]."""
    return np.linspace(0.0, 1.0, n_knots + 2)


def coefficient_map(n_knots: int) -> np.ndarray:
    """Matrix taking the values at the knots to the spline's basis coefficients."""
    knots = knot_positions(n_knots)
    return np.linalg.inv(_basis(knots, knots))


def basis_terms(x, n_knots: int) -> list:
    """The truncated power basis at ``x``, written with the operators of ``x``.

    ``x`` may be a number, a NumPy array or a Spark column.
    """
    knots = knot_positions(n_knots)
    m = len(knots)
    if m < 4:
        return [x**p if p else x * 0 + 1 for p in range(m)]
    terms = [x * 0 + 1, x, x * x, x * x * x]
    for k in knots[2 : m - 2]:
        d = x - float(k)
        terms.append(_cube_positive(d))
    return terms


def _cube_positive(d):
    if isinstance(d, (float, np.floating, np.ndarray)):
        return np.clip(d, 0.0, None) ** 3
    from pyspark.sql import functions as F

    p = F.greatest(d, F.lit(0.0))
    return p * p * p


def spline_matrix(n_points: int, n_knots: int) -> np.ndarray:
    """Matrix mapping the values at ``n_knots + 2`` even knots on [0, 1] to the
    not-a-knot cubic spline through them, evaluated at ``n_points`` even steps."""
    knots = knot_positions(n_knots)
    grid = np.linspace(0.0, 1.0, n_points)
    return _basis(grid, knots) @ coefficient_map(n_knots)
