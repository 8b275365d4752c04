"""One-class novelty detection with an RBF kernel, fitted by aggregates.

The detector is a linear one-class SVM in a random Fourier feature space:
minimise ``0.5 ||w||^2 - rho + (1 / (nu n)) sum max(0, rho - w . phi(x))``.
Its dual minimises ``||sum a_i phi_i||^2`` over weights ``0 <= a_i <= 1/(nu
n)`` summing to 1, which Frank-Wolfe solves with aggregates: starting from
the mean feature vector, each iteration takes the mean ``phi`` of the share
``nu`` of rows with the lowest scores ``w . phi`` (the best vertex), and moves
``w`` towards it with an exact line search.

Each iteration is one distributed pass: every task sorts its rows' scores into
bins and adds up ``phi`` per bin, so the bins tell both where the share ends
and its mean. Only bin totals, ``w`` and ``rho`` reach the driver. ``rho`` is
the final ``nu``-quantile; rows scoring below it are outliers (-1), others
inliers (+1).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.models.kernels import HasFourierMap, fourier_features, fourier_map
from eventlens.session import cut_lineage

#: Bins over the whole range of possible scores; most rows share a few hundred of them.
BINS = 8192


class OneClassModel(Transformer, HasFourierMap, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted detector: adds ``novelty_score`` and, in the output column, -1 for outliers and 1 for inliers."""

    weights = Param(Params._dummy(), "weights", "normal vector w in feature space", TypeConverters.toListFloat)
    threshold = Param(Params._dummy(), "threshold", "score rho below which a row is an outlier", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, frequencies=None, phases=None, weights=None, threshold=None):
        super().__init__()
        self._setDefault(outputCol="prediction")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        features, w = self._features(), np.array(self.getOrDefault(self.weights))

        @F.pandas_udf("double")
        def novelty_score(x: pd.Series) -> pd.Series:
            return pd.Series(features(x) @ w)

        scored = df.withColumn("novelty_score", novelty_score(self._input(df)))
        outlier = F.col("novelty_score") < self.getOrDefault(self.threshold)
        return scored.withColumn(self.getOutputCol(), F.when(outlier, -1).otherwise(1).cast("int"))


def _lowest_mean(rows: DataFrame, vec: str, fmap: dict, w: np.ndarray, share: float) -> np.ndarray:
    """Mean feature vector of the share of rows with the lowest scores.

    Scores lie within ``sqrt(2) ||w||`` of zero. Of the bin in which the share
    ends, every row counts in part. Partial sums are put in order before they
    are added, so their order of arrival doesn't change the result."""
    features, reach = fourier_features(**fmap), max(float(np.sqrt(2.0) * np.linalg.norm(w)), 1e-12)
    bins = BINS

    def binned(batches):
        total = {}
        for pdf in batches:
            if not len(pdf):
                continue
            phi = features(pdf[vec])
            at = np.clip(((phi @ w + reach) * (bins / (2 * reach))).astype(np.int64), 0, bins - 1)
            order = np.argsort(at, kind="stable")
            found, start, count = np.unique(at[order], return_index=True, return_counts=True)
            for k, n, s in zip(found.tolist(), count.tolist(), np.add.reduceat(phi[order], start, axis=0)):
                known = total.get(k)
                total[k] = (n, s) if known is None else (n + known[0], s + known[1])
        yield pd.DataFrame({"bin": list(total), "n": [n for n, _ in total.values()], "s": [s.tobytes() for _, s in total.values()]})

    def added(pdf):
        sums = np.stack([np.frombuffer(s) for s in pdf["s"]])
        order = np.lexsort((sums[:, 0], pdf["bin"]))
        found, start = np.unique(pdf["bin"].to_numpy()[order], return_index=True)
        counts = np.add.reduceat(pdf["n"].to_numpy()[order], start)
        return pd.DataFrame({"bin": found, "n": counts, "s": [s.tobytes() for s in np.add.reduceat(sums[order], start, axis=0)]})

    kind = "bin long, n long, s binary"
    groups = rows.mapInPandas(binned, kind).groupBy(F.col("bin") % 16)  # neighbouring bins, often full together, in different tasks
    found = sorted(groups.applyInPandas(added, kind).collect())
    wanted = share * sum(r["n"] for r in found)
    left, total = wanted, np.zeros(len(w))
    for r in found:
        part = min(1.0, left / r["n"])
        total += part * np.frombuffer(r["s"])
        left -= part * r["n"]
        if left <= 0:
            break
    return total / wanted if wanted else total


def fit_one_class(df: DataFrame, vec: str, dim: int, nu: float = 0.01, gamma: float | None = None,
                  components: int = 256, iterations: int = 20, seed: int = 0, out: str = "prediction") -> OneClassModel:
    """Fit on the rows of ``df`` (the normal class), whose column ``vec`` holds arrays."""
    rows = cut_lineage(df.select(vec))
    if gamma is None:
        # gamma = 1 / (dim * variance of all training values), one pass.
        s = rows.select(F.explode(F.col(vec)).alias("v")).agg(F.var_pop("v")).first()[0] or 0.0
        gamma = 1.0 / (dim * s) if s > 0 else 1.0
    fmap = fourier_map(dim, gamma, components, seed)
    w = _lowest_mean(rows, vec, fmap, np.zeros(components), 1.0)
    for _ in range(iterations):
        direction = w - _lowest_mean(rows, vec, fmap, w, nu)
        denom = float(direction @ direction)
        if denom <= 0.0:
            break
        step = min(max(float(w @ direction) / denom, 0.0), 1.0)
        w = w - step * direction
    model = OneClassModel(inputCol=vec, outputCol=out, weights=w.tolist(), threshold=0.0, **fmap)
    rho = model.transform(rows).agg(F.percentile_approx("novelty_score", nu, 100000)).first()[0]
    return model._set(threshold=float(rho or 0.0))
