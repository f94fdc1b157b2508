"""Least squares per key from sums of cross-products.

Spark computes, per key, the sums ``X'X``, ``X'y``, ``y'y`` and ``n`` in
one aggregate pass (partial aggregation, so a key with a huge share of the
rows is summed in parallel). Only that one row per key reaches Python,
where NumPy solves the small system. Scoring joins the coefficients back
and stays in Spark expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The solve runs in Python workers, which may not have this package on their
# path; ship this module's functions by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pair(i: int, j: int) -> str:
    return f"_xx_{i}_{j}"


def cross_product_sums(df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str) -> DataFrame:
    """One row per key: ``n``, ``X'X`` (upper triangle), ``X'y`` and ``y'y``.

    Rows with a null feature or target are left out.
    """
    feats = list(features)
    complete = df.filter(F.greatest(*[F.col(c).isNull() for c in [*feats, target]]) == F.lit(False)) if len(feats) else df
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(feats):
        for j in range(i, len(feats)):
            aggs.append(F.sum(F.col(a) * F.col(feats[j])).alias(_pair(i, j)))
        aggs.append(F.sum(F.col(a) * F.col(target)).alias(f"_xy_{i}"))
    aggs.append(F.sum(F.col(target) * F.col(target)).alias("_yy"))
    return complete.groupBy(*keys).agg(*aggs)


def _matrices(row: pd.Series, d: int) -> tuple[np.ndarray, np.ndarray]:
    xtx = np.zeros((d, d))
    xty = np.zeros(d)
    for i in range(d):
        for j in range(i, d):
            xtx[i, j] = xtx[j, i] = row[_pair(i, j)]
        xty[i] = row[f"_xy_{i}"]
    return xtx, xty


def _is_singular(xtx: np.ndarray) -> bool:
    diag = np.diag(xtx)
    if np.any(~np.isfinite(xtx)) or np.any(diag <= 0):
        return True
    scale = np.sqrt(diag)
    normed = xtx / np.outer(scale, scale)
    return bool(np.linalg.matrix_rank(normed, tol=1e-10) < xtx.shape[0])


def _centered_solve(xtx: np.ndarray, xty: np.ndarray, min_norm: bool) -> tuple[np.ndarray | None, str]:
    """Solve with column 0 the intercept, on centred and scaled columns (better conditioned)."""
    n = xtx[0, 0]
    if n <= 0:
        return None, "singular"
    mean = xtx[0, 1:] / n
    cov = xtx[1:, 1:] / n - np.outer(mean, mean)
    cxy = xty[1:] / n - mean * (xty[0] / n)
    scale = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    live = scale > 1e-12 * max(1.0, float(np.abs(mean).max(initial=0.0)))
    slopes = np.zeros(len(mean))
    status = "ok"
    if live.any():
        s = scale[live]
        corr = cov[np.ix_(live, live)] / np.outer(s, s)
        rhs = cxy[live] / s
        if np.linalg.matrix_rank(corr, tol=1e-10) < corr.shape[0]:
            if not min_norm:
                return None, "singular"
            status = "rank_deficient"
            sol = np.linalg.pinv(corr, rcond=1e-10, hermitian=True) @ rhs
        else:
            sol = np.linalg.solve(corr, rhs)
        slopes[live] = sol / s
    if not live.all():
        if not min_norm:
            return None, "singular"
        status = "rank_deficient"
    beta = np.concatenate([[xty[0] / n - mean @ slopes], slopes])
    return beta, status


def solve_system(
    xtx: np.ndarray, xty: np.ndarray, bounded: dict[int, tuple[float, float]] | None = None, min_norm: bool = False,
    intercept: bool = False,
) -> tuple[np.ndarray | None, str]:
    """Solve the normal equations; optionally clamp one coefficient to a range.

    With ``intercept`` column 0 is the constant and the system is solved on
    centred, scaled columns. With ``bounded`` the objective is convex, so
    when the free solution leaves the range the bounded optimum lies on the
    nearest bound; the other coefficients are then re-solved with it fixed.
    A singular system returns ``None`` unless ``min_norm`` asks for the
    minimum-norm solution.
    """
    if intercept:
        return _centered_solve(xtx, xty, min_norm)
    d = xtx.shape[0]
    if _is_singular(xtx):
        if not min_norm:
            return None, "singular"
        return np.linalg.pinv(xtx, rcond=1e-10, hermitian=True) @ xty, "rank_deficient"
    beta = np.linalg.solve(xtx, xty)
    for k, (lo, hi) in (bounded or {}).items():
        if lo <= beta[k] <= hi:
            continue
        fixed = min(max(beta[k], lo), hi)
        rest = [i for i in range(d) if i != k]
        sub = xtx[np.ix_(rest, rest)]
        rhs = xty[rest] - xtx[rest, k] * fixed
        beta = np.empty(d)
        beta[rest] = np.linalg.solve(sub, rhs)
        beta[k] = fixed
    return beta, "ok"


def fit_from_sums(
    sums: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    bounded: dict[int, tuple[float, float]] | None = None,
    min_norm: bool = False,
    coef_names: Sequence[str] | None = None,
    intercept: bool = False,
) -> DataFrame:
    """Coefficients per key from ``cross_product_sums`` output.

    Returns keys, ``n``, one column per coefficient (named ``coef_names`` or
    the features) and ``status``. With ``intercept`` the first feature must
    be the constant 1. The solve runs per partition of the small sums table
    with ``mapInPandas``.
    """
    names = list(coef_names or features)
    d = len(features)
    key_fields = [f for f in sums.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields + [T.StructField("n", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in names] + [T.StructField("status", T.StringType())]
    )

    def solve(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                xtx, xty = _matrices(row, d)
                beta, status = solve_system(xtx, xty, bounded, min_norm, intercept)
                rec = {k: row[k] for k in keys}
                rec["n"] = int(row["_n"])
                for i, c in enumerate(names):
                    rec[c] = None if beta is None else float(beta[i])
                rec["status"] = status
                out.append(rec)
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return sums.mapInPandas(solve, schema)


def predict(coefs: DataFrame, features: Sequence[str], coef_names: Sequence[str] | None = None) -> Column:
    """Linear prediction expression over a frame holding features and joined coefficients."""
    names = list(coef_names or features)
    expr = F.lit(0.0)
    for f, c in zip(features, names):
        expr = expr + F.col(f) * F.col(c)
    return expr
