"""Small numeric helpers for model summaries: normal and chi-square tail probabilities,
the rank check that marks aliased model terms, and the test for a likelihood without a finite
maximum. They work on a handful of scalars, on a p x p matrix or on the cells of one race,
never on data rows."""

from __future__ import annotations

import math

import numpy as np

# Two-sided 95% normal quantile.
Z_95 = 1.959963984540054


def normal_two_sided_p(z: float | None) -> float | None:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or not math.isfinite(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by series or continued fraction."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_upper_p(statistic: float | None, df: int) -> float | None:
    """P(X >= statistic) for X chi-square with ``df`` degrees of freedom."""
    if statistic is None or df <= 0 or not math.isfinite(statistic):
        return None
    return _gamma_q(df / 2.0, max(statistic, 0.0) / 2.0)


def aliased_terms(gram: np.ndarray, tolerance: float = 1e-9) -> list[bool]:
    """For the Gram matrix X'X of a design, flag each column that is zero or a linear
    combination of the earlier non-flagged columns (sequential pivoting, in order)."""
    p = gram.shape[0]
    diag = np.sqrt(np.clip(np.diag(gram), 0.0, None))
    scale = np.where(diag > 0, diag, 1.0)
    c = gram / np.outer(scale, scale)
    kept: list[int] = []
    flags = []
    for j in range(p):
        if diag[j] == 0:
            flags.append(True)
            continue
        if kept:
            s = c[np.ix_(kept, kept)]
            v = c[kept, j]
            resid = c[j, j] - v @ np.linalg.solve(s, v)
        else:
            resid = c[j, j]
        if resid <= tolerance:
            flags.append(True)
        else:
            flags.append(False)
            kept.append(j)
    return flags


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-10) -> np.ndarray:
    """The u >= 0 that brings a @ u closest to b, by active sets (Lawson and Hanson)."""
    u = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], dtype=bool)
    for _ in range(30 * (a.shape[1] + 1)):
        slope = np.where(free, -np.inf, a.T @ (b - a @ u))
        if free.all() or slope.max() <= tolerance:
            return u
        free[slope.argmax()] = True
        while True:
            s = np.zeros_like(u)
            s[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            blocked = free & (s <= 0)
            if not blocked.any():
                u = s
                break
            step = (u[blocked] / np.maximum(u[blocked] - s[blocked], 1e-300)).min()
            u = u + step * (s - u)
            free &= u > tolerance
            u[~free] = 0.0
    raise ArithmeticError("nonnegative least squares did not settle")


def is_separated(x: np.ndarray, successes: np.ndarray, trials: np.ndarray) -> bool:
    """Whether the likelihood of a binomial logit model grows without bound.

    It does when some direction of the estimates moves no cell away from its outcomes and at
    least one towards them. Cells with both outcomes allow only directions that leave them as
    they are, so the others are looked at within those. By Stiemke's lemma there is such a
    direction unless weights of at least one on the remaining cells cancel out.
    ``x`` holds a row per cell and linearly independent columns.
    """
    x = x / np.linalg.norm(x, axis=0)
    mixed = (successes > 0) & (successes < trials)
    _, sizes, directions = np.linalg.svd(x[mixed], full_matrices=True)
    unmoved = directions[int((sizes > 1e-9).sum()):].T
    towards = np.where(successes[~mixed] > 0, 1.0, -1.0)[:, None] * (x[~mixed] @ unmoved)
    lengths = np.linalg.norm(towards, axis=1)
    towards = towards[lengths > 1e-9] / lengths[lengths > 1e-9, None]
    if not towards.size:
        return False
    towards = np.unique(towards.round(12), axis=0)
    rest = -towards.sum(axis=0)
    return bool(np.linalg.norm(towards.T @ nonnegative_least_squares(towards.T, rest) - rest) > 1e-7)
