"""Principal components against a NumPy eigendecomposition."""

import numpy as np

from eventlens.plans import modeling
from helpers import duck
from helpers import sf_dir


def test_feature_pca_matches_numpy(spark):
    folder = sf_dir("sf0.001")
    z = duck(folder).sql(modeling.STANDARDIZE_FEATURES_SQL).df()
    X = z[modeling.FEATURES].to_numpy()
    vals, vecs = np.linalg.eigh(X.T @ X / len(X))
    order = np.argsort(vals)[::-1][:2]
    axes = vecs[:, order].T
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1
    want = {(t, h, m): tuple(x @ axes.T) for t, h, m, x in zip(z.time, z.host, z.is_malicious, X)}
    got = {(r.time, r.host, r.is_malicious): (r.pc1, r.pc2) for r in modeling.feature_pca(spark, folder).collect()}
    assert set(got) == set(want)
    assert vals[order[0]] - vals[order[1]] > 1e-9
    for key, (p1, p2) in got.items():
        assert abs(p1 - want[key][0]) < 1e-6 and abs(p2 - want[key][1]) < 1e-6


def test_outlier_rows_are_the_high_component_rows(spark):
    folder = sf_dir("sf0.001")
    pcs = modeling.feature_pca(spark, folder).where("pc1 > 2.4").select("time", "host", "is_malicious")
    rows = modeling.pca_outlier_rows(spark, folder)
    assert sorted(map(tuple, pcs.collect())) == sorted(map(tuple, rows.select("time", "host", "is_malicious").collect()))
    assert rows.columns[:5] == ["time", "host", "is_malicious", "pc1", "total_events"]


def test_approximate_neighbours_agree_with_exact(spark):
    folder = sf_dir("sf0.01")
    exact = {tuple(r[:3]): r.prediction for r in modeling.knn_predict(spark, folder).collect()}
    approx = {tuple(r[:3]): r.prediction for r in modeling.approx_knn_predict(spark, folder).collect()}
    assert set(exact) == set(approx)
    agree = sum(exact[k] == approx[k] for k in exact) / len(exact)
    assert agree >= 0.95
