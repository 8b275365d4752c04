"""The quadratic discriminant: held-out accuracy, densities of normal distributions, and odd labels."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import discriminant, jobs
from helpers import sf_dir


def test_quality_of_held_out_documents(spark):
    folder = sf_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality").dropna()
    found = jobs.document_quality_score(spark, folder).where("held_out").join(labels, "doc_id").groupBy("quality", "predicted").count()
    n = {(r.quality, r.predicted): r["count"] for r in found.collect()}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.98
    assert n[0, 0] / (n[0, 0] + n.get((0, 1), 0)) > 0.98


def test_scores_are_density_ratios(spark):
    """With many rows of two known normal distributions, scores approach the exact ratio of their densities."""
    rng = np.random.default_rng(2)
    size = len(discriminant.MEASURES)
    mixes = [np.eye(size) + rng.normal(0, 0.3, (size, size)) for _ in range(2)]
    x = np.concatenate([rng.normal(0, 1, (4000, size)) @ mixes[0].T, 0.7 + rng.normal(0, 1, (8000, size)) @ mixes[1].T])
    rows = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], ["doc_id", *discriminant.MEASURES])
    labels = spark.createDataFrame([(i, int(i >= 4000), "x") for i in range(len(x))] + [(0, None, "x"), (1, 7, "x")], "doc_id long, quality int, length string")
    found = discriminant.fit(rows, labels).score(x)

    def log_density(x, mean, mix):
        solved = np.linalg.solve(mix, (x - mean).T)
        return -0.5 * (solved**2).sum(0) - np.log(abs(np.linalg.det(mix)))

    want = 1 / (1 + np.exp(log_density(x, 0, mixes[0]) - log_density(x, 0.7, mixes[1]) - np.log(2)))
    assert abs(found - want).mean() < 0.02


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (4, 0)], [(1, 1), (4, 0), (4, 0)], [(None, 1), (7, None)]])
def test_odd_texts_after_learning_from_too_little(spark, documents, odd_rows, labels):
    measured = discriminant.measure(documents(odd_rows + [(None, "no key"), (1, "same key")]))
    model = discriminant.fit(measured, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = measured.select("doc_id", discriminant.quality(model).alias("score")).collect()
    assert len(found) == len(odd_rows) + 2 and all(0 <= r.score <= 1 for r in found)
    values = {y for _, y in labels if y is not None and _ is not None}
    if len(values) < 2:
        assert all((r.score > 0.5) == (values == {1}) or not values and r.score == 0.5 for r in found)
    assert measured.limit(0).select(discriminant.quality(model)).collect() == []
