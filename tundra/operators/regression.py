"""Least squares from grouped moments.

A group's count, means and centred cross-products say all that least squares
needs to know of its rows. They are aggregated by Spark, combined map-side, so
only one row per group is left to solve. Centring within the groups keeps the
digits that plain sums of squares would lose.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A share of a variable's variation up to this size counts as none.
TOLERANCE = 1e-10


def moments(df: DataFrame, groups: list[str], columns: list[str]) -> DataFrame:
    """Per group ``n``, the ``means`` of the columns and ``products``, their centred cross-products row by row."""
    pairs = [F.covar_pop(a, b) * F.count(F.lit(1)) for a in columns for b in columns]
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in columns]).alias("means"), F.array(*pairs).alias("products")
    )


def combine(n: np.ndarray, means: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and centred cross-products of all groups together."""
    centre = n @ means / n.sum()
    away = means - centre
    return centre, products.sum(0) + (away * n[:, None]).T @ away


def solve(gram: np.ndarray, target: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Coefficients of the features with cross-products ``gram`` and ``target``; NaN where the rows don't determine one.

    ``size`` is each feature's sum of squares before anything was taken out of it.
    """
    coefficients = np.full(len(target), np.nan)
    varies = np.flatnonzero(np.diag(gram) > TOLERANCE * size)
    if len(varies):
        scale = np.sqrt(np.diag(gram)[varies])
        values, vectors = np.linalg.eigh(gram[np.ix_(varies, varies)] / np.outer(scale, scale))
        free = vectors[:, values < TOLERANCE]
        kept = values >= TOLERANCE
        found = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T @ (target[varies] / scale) / scale
        determined = (np.abs(free) < 1e-6).all(1)
        coefficients[varies[determined]] = found[determined]
    return coefficients


def two_way_effects(cells: pd.DataFrame, features: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Least squares with a level for every row and column of a table, from the moments of its cells.

    ``cells`` has ``row``, ``column``, n, means and products; the outcome is the last
    variable. Returns the number of observations, the coefficients and their standard errors.
    """
    n = cells["n"].to_numpy(float)
    means = np.array(cells["means"].tolist(), float)
    width = means.shape[1]
    products = np.array(cells["products"].tolist(), float).reshape(-1, width, width)
    row, column = pd.factorize(cells["row"])[0], pd.factorize(cells["column"])[0]
    rows = np.zeros((row.max() + 1, width))
    np.add.at(rows, row, means * n[:, None])
    # Taking out the row means first leaves small numbers for what follows.
    centred = means - (rows / np.bincount(row, n)[:, None])[row]
    levels = np.concatenate([np.eye(row.max() + 1)[row], np.eye(column.max() + 1)[column]], 1) * np.sqrt(n)[:, None]
    values = centred * np.sqrt(n)[:, None]
    basis, strength, _ = np.linalg.svd(levels, full_matrices=False)
    basis = basis[:, strength > TOLERANCE * strength[0]]
    left = values - basis @ (basis.T @ values)
    gram = left.T @ left + products.sum(0)
    size = (means**2 * n[:, None]).sum(0) * TOLERANCE + np.diag(products.sum(0)) + (values**2).sum(0)
    x = slice(0, features)
    coefficients = solve(gram[x, x], gram[x, -1], size[x])
    errors = np.full(features, np.nan)
    usable = np.flatnonzero(np.diag(gram)[x] > TOLERANCE * size[x])
    if not len(usable):
        return int(n.sum()), coefficients, errors
    scale = np.sqrt(np.diag(gram)[usable])
    inverse = np.linalg.pinv(gram[np.ix_(usable, usable)] / np.outer(scale, scale), rcond=TOLERANCE, hermitian=True)
    explained = (gram[usable, -1] / scale) @ inverse @ (gram[usable, -1] / scale)
    parameters = basis.shape[1] + round(float(np.trace(inverse @ (gram[np.ix_(usable, usable)] / np.outer(scale, scale)))))
    freedom = n.sum() - parameters
    if freedom > 0:
        errors[usable] = np.sqrt(max(gram[-1, -1] - explained, 0.0) / freedom * np.diag(inverse)) / scale
    errors[np.isnan(coefficients)] = np.nan
    return int(n.sum()), coefficients, errors
