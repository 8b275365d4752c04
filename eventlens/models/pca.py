"""Principal components from one covariance aggregate.

The ``d x d`` covariance is the only state that reaches the driver; the
projection is a dot product evaluated on the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def covariance(df: DataFrame, vec: str, dim: int):
    """(mean, population covariance) of an array column in one pass.

    Each Arrow batch contributes its row count, sum vector and ``X^T X`` from
    NumPy; the partial results are summed on the executors by matrix cell,
    so only ``dim * (dim + 1)`` numbers reach the driver."""
    width = dim * dim + dim

    def partial(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            X = np.stack(pdf[vec].to_numpy()).astype(np.float64)
            yield pd.DataFrame({"n": [len(X)], "m": [np.concatenate([X.sum(axis=0), (X.T @ X).ravel()]).tolist()]})

    parts = df.select(vec).mapInPandas(partial, "n long, m array<double>")
    n = float(parts.agg(F.sum("n")).first()[0] or 0)
    if n == 0:
        return np.zeros(dim), np.zeros((dim, dim))
    cells = parts.select(F.posexplode("m").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).collect()
    flat = np.zeros(width)
    for r in cells:
        flat[r["i"]] = r["v"]
    mean = flat[:dim] / n
    cov = flat[dim:].reshape(dim, dim) / n - np.outer(mean, mean)
    return mean, cov


def principal_axes(df: DataFrame, vec: str, dim: int, k: int = 2, centred: bool = True) -> np.ndarray:
    """Top-``k`` unit eigenvectors (rows), each signed so that its
    largest-magnitude loading is positive. For already-centred input the
    second moment about zero is used, as the rows are projected as they are."""
    mean, cov = covariance(df, vec, dim)
    if centred:
        cov = cov + np.outer(mean, mean)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order].T.copy()
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1
    return axes


def project(df: DataFrame, vec: str, axes, names=("pc1", "pc2")) -> DataFrame:
    """Add one column per axis: the row's dot product with it."""
    from eventlens.operators.neighbors import dot
    return df.withColumns({name: dot(vec, axis) for name, axis in zip(names, axes)})
