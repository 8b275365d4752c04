"""Classifier quality laws and the saved scoring model."""

import pytest
from pyspark.ml import PipelineModel

from eventlens.plans import activity, training
from helpers import sf_dir


@pytest.fixture(scope="module")
def prepared(spark):
    return training.Prepared(spark, sf_dir("sf0.01"))


def test_oversampled_classes_balance(prepared):
    counts = {r.is_malicious: r["count"] for r in prepared.train.groupBy("is_malicious").count().collect()}
    assert counts[0] == counts[1]


def test_saved_model_predicts_the_same(spark, tmp_path):
    data = sf_dir("sf0.001")
    pipeline, _ = training.fit_scoring_model(spark, data)
    path = str(tmp_path / "model")
    pipeline.save(path)
    rows = training._count_rows(spark, data)
    a = pipeline.transform(rows).select("time", "host", "is_malicious", "prediction").orderBy("time", "host", "is_malicious").collect()
    b = PipelineModel.load(path).transform(rows).select("time", "host", "is_malicious", "prediction").orderBy("time", "host", "is_malicious").collect()
    assert a == b


def test_the_logs_are_turned_into_features_once(spark, monkeypatch):
    read, calls = activity.canonical_events, []
    monkeypatch.setattr(activity, "canonical_events", lambda *given: calls.append(given) or read(*given))
    rows = training.model_save_load(spark, sf_dir("sf0.001")).collect()
    assert len(calls) == 1
    assert rows and all(r.before == r.after for r in rows)
