"""Kernel models: saved with their pipelines, and judged as attack detectors."""

import numpy as np
import pandas as pd
import pytest
from eventlens.models import novelty
from eventlens.plans import activity, drift, modeling, training
from helpers import duck, sf_dir


def test_every_held_out_row_is_judged_once(spark):
    folder = sf_dir("sf0.001")
    found, again = (training.one_class_holdout(spark, folder).first() for _ in range(2))
    assert found == again
    tested = duck(folder).sql(f"SELECT is_malicious, count(*) FROM ({modeling.STRATIFIED_SPLIT_SQL}) WHERE split = 'test' GROUP BY 1 ORDER BY 1").fetchall()
    assert tested == [(0, found.false_positives + found.true_negatives), (1, found.true_positives + found.false_negatives)]
    assert found.precision == pytest.approx(found.true_positives / (found.true_positives + found.false_positives))


def test_more_attacks_than_benign_rows_are_novel(spark):
    found = training.one_class_holdout(spark, sf_dir("sf0.1")).first()
    share = found.false_positives / (found.false_positives + found.true_negatives)
    assert share <= 0.05 and share < found.recall


def test_drift_by_capture_and_day(spark):
    folder = sf_dir("sf0.001")
    rows, again = (sorted(drift.novelty_drift(spark, folder).collect()) for _ in range(2))
    assert rows == again and {r.capture for r in rows} == set(drift.CAPTURES)
    own = [r for r in rows if r.capture == "evtx_export"]
    assert 0 < sum(r.outliers for r in own) / sum(r.feature_rows for r in own) <= 0.03
    assert all(r.outlier_share == r.outliers / r.feature_rows for r in rows)
    ids = ", ".join(map(str, activity.HOST_EVENT_IDS))
    seconds = duck(folder).sql(f"""SELECT left(trim(SystemTime), 10) AS day, count(DISTINCT (Computer, substr(trim(SystemTime), 12, 8)))
        FROM evtx_export WHERE Computer IS NOT NULL AND EventID IN ({ids}) AND regexp_matches(trim(SystemTime), '^\\d{{4}}-\\d\\d-\\d\\d[ T]\\d\\d:\\d\\d:\\d\\d') GROUP BY 1""").fetchall()
    assert dict(seconds) == {r.day: r.feature_rows for r in own}
    assert drift.drift_rejects(spark, folder).count() > 0


def test_model_jobs_on_few_rows(spark, monkeypatch):
    """Laws of the jobs that fit a model; the training rows are prepared once for all of them."""
    folder = sf_dir("sf0.001")
    prepared = training.Prepared(spark, folder)
    monkeypatch.setattr(training, "Prepared", lambda *_, **__: prepared)
    test = prepared.test.count()
    for job, runs in ((training.random_forest_classifier, 2), (training.boosted_tree_classifier, 1)):
        found = [sorted(job(spark, folder).collect()) for _ in range(runs)]
        assert found[0] == found[-1] and len(found[0]) == test
        attacks = sum(r.is_malicious for r in found[0])
        assert sum(r.prediction == r.is_malicious for r in found[0]) > max(attacks, test - attacks)
    report = {r["class"]: r for r in training.train_attack_classifier(spark, folder).collect()}
    assert [report[c].support for c in ("0", "1", "macro avg")] == [test - attacks, attacks, test]
    both = training.model_save_load(spark, folder).collect()
    assert len(both) == activity.model_table(spark, folder).count() and all(r.before == r.after for r in both)


def test_one_class_marks_attacks_more_often(spark):
    judged = training.one_class_novelty(spark, sf_dir("sf0.01")).toPandas()
    share = (judged["prediction"] == -1).groupby(judged["is_malicious"]).mean()
    assert 0.005 <= share[0] <= 0.03 and share[1] > share[0]


def test_component_outliers_and_capture_novelty(spark):
    folder = sf_dir("sf0.001")
    found = modeling.novelty_metrics(spark, folder).first()
    rows = modeling.feature_pca(spark, folder).toPandas()
    assert found.accuracy == pytest.approx(((rows["pc1"] > 2.4) == (rows["is_malicious"] == 1)).mean())
    flagged = training.evtx_novelty(spark, folder).collect()
    assert flagged and all(r.component_outlier == (r.pc1 > 2.4) and (r.component_outlier or r.novelty == -1) for r in flagged)
    assert training.evtx_capture_novelty(spark, folder).count() == activity.playbook_features(spark, folder).count()
