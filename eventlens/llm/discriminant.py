"""Quality of documents by a quadratic discriminant over statistics of their texts.

Each text is measured once. The two classes are taken as normal distributions of the
measures, each with its own covariance, drawn towards a round shape as far as the
number of labelled texts demands. Means and covariances come from sums that Spark adds
up over all labelled documents, so no sample is taken and only a few numbers reach the
driver. A score compares a text's density under both classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.graph import stored
from eventlens.llm.quality import statistics
from eventlens.llm.text import Texts, chunks

MEASURES = ("length", "word_length", "symbols", "repeated_lines", "repeated_words", "known_words", "line_length")


def measures(counts: np.ndarray) -> np.ndarray:
    """The numbers named in MEASURES, a column each, from `quality.statistics`.

    Shares become logarithms. Some imagined ordinary words are added to every text, so
    that a share means little in a very short one."""
    words, chars, symbols, dup_lines, repeated, distinct, lines = counts.T.astype(np.float64)
    return np.stack([
        np.log1p(words), (chars + 50) / (words + 10), np.log((symbols + 0.5) / (chars + 50)), np.log((dup_lines + 0.5) / (lines + 5)),
        np.log((repeated + 1) / (words + 20)), np.log((words - distinct + 1) / (words + 20)), np.log((words + 10) / (lines + 1)),
    ], 1)


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns `key` and MEASURES, one row per document, stored. A null text counts as empty."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch.column(1)):
                found = measures(statistics(Texts.of(batch.column(1)[start:end])))
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], *map(pa.array, found.T.copy())], ["id", *MEASURES])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = ", ".join([f"id {rows.schema['id'].dataType.simpleString()}", *(f"{m} double" for m in MEASURES)])
    return stored(rows.mapInArrow(measured, kind), "measures").withColumnRenamed("id", key)


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and the part of the log density that all texts share."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1: the difference of two log densities, each by its Mahalanobis distance."""
        distance = [(((x - m) @ w.T) ** 2).sum(1) for m, w in zip(self.means, self.whiten, strict=True)]
        logs = self.constants[:, None] - 0.5 * np.array(distance)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def shrunk(covariance: np.ndarray, n: int) -> np.ndarray:
    """The covariance of n rows drawn towards a multiple of the identity, as far as minimises the expected error.

    This is the oracle approximating shrinkage of Chen, Wiesel, Eldar and Hero (2010)."""
    p = len(covariance)
    trace, square = np.trace(covariance), (covariance**2).sum()
    spread = (n + 1 - 2 / p) * (square - trace**2 / p)
    share = min(1.0, ((1 - 2 / p) * square + trace**2) / spread) if spread > 0 else 1.0
    return (1 - share) * covariance + (share * trace / p + 1e-3) * np.eye(p)


def fit(measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> Discriminant:
    """Learn from all measured documents with a label 0 or 1; other labels and nulls don't count.

    Each row of `labels` counts once. A class without documents has the other's shape and
    half a document's weight; without any labels every score is one half."""
    pairs = [(i, j) for i in range(len(MEASURES)) for j in range(i, len(MEASURES))]
    known = measured.join(labels.select(key, F.col(label).cast("int").alias("_label")).where("_label in (0, 1)"), key)
    sums = [F.sum(m) for m in MEASURES] + [F.sum(F.col(MEASURES[i]) * F.col(MEASURES[j])) for i, j in pairs]
    size, total, squares = np.zeros(2), np.zeros((2, len(MEASURES))), np.zeros((2, len(MEASURES), len(MEASURES)))
    for row in known.groupBy("_label").agg(F.count("*"), *sums).collect():
        k, size[row[0]], values = row[0], row[1], row[2:]
        total[k] = values[: len(MEASURES)]
        for (i, j), value in zip(pairs, values[len(MEASURES) :], strict=True):
            squares[k, i, j] = squares[k, j, i] = value

    def moments(n: float, x: np.ndarray, xx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = x / max(n, 1)
        return mean, xx / max(n, 1) - np.outer(mean, mean)

    middle, spread = moments(size.sum(), total.sum(0), squares.sum(0))
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-6))
    means, whiten, constants = [], [], []
    for k in (0, 1):
        mean, covariance = moments(size[k], total[k], squares[k]) if size[k] else (middle, spread)
        factor = np.linalg.cholesky(shrunk(covariance / np.outer(scale, scale), int(size[k] or size.sum())))
        means.append(mean)
        whiten.append(np.linalg.inv(factor) / scale)
        constants.append(np.log(size[k] + 0.5) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiten), np.array(constants))


def quality(model: Discriminant) -> Column:
    """Probability, from the columns MEASURES, that a document has label 1."""

    @F.arrow_udf("double")
    def scored(*columns: pa.Array) -> pa.Array:
        return pa.array(model.score(np.stack([c.to_numpy(zero_copy_only=False) for c in columns], 1)))

    return scored(*map(F.col, MEASURES))
