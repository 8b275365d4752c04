"""Preparation, metrics, neighbours, oversampling and novelty detection."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from eventlens.models.novelty import fit_one_class
from eventlens.models.prepare import min_max_scale, split, standardize, stratified_split
from eventlens.operators.neighbors import knn, majority_vote, tie_key


def test_min_max_and_standardize(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = min_max_scale(df, ["a", "b"]).orderBy("a").collect()
    assert [(r.a_scaled, r.b_scaled) for r in rows] == [(0.0, 0.5), (0.5, 0.5), (1.0, 0.5)]
    z = standardize(df, ["a", "b"]).orderBy("a").collect()
    assert [round(r.a, 4) for r in z] == [-1.2247, 0.0, 1.2247]
    assert [r.b for r in z] == [0.0, 0.0, 0.0]


def test_split_is_keyed_and_stable(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("time"), (F.col("id") % 4).cast("string").alias("host"))
    a = split(df, ["host", "time"]).groupBy("host", "time").agg(F.countDistinct("split").alias("n"))
    assert a.where("n > 1").count() == 0
    one = {(r.host, r.time): r.split for r in split(df, ["host", "time"]).collect()}
    two = {(r.host, r.time): r.split for r in split(df.repartition(9), ["host", "time"]).collect()}
    assert one == two
    share = sum(v == "test" for v in one.values()) / len(one)
    assert abs(share - 0.2) < 0.02


def test_stratified_split_keeps_shares(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("time"), F.lit("h").alias("host"),
                                     (F.col("id") % 10 == 0).cast("int").alias("is_malicious"))
    out = stratified_split(df, ["time", "host", "is_malicious"], "is_malicious", buckets=64)
    counts = {(r.is_malicious, r.split): r["count"] for r in out.groupBy("is_malicious", "split").count().collect()}
    assert counts[(1, "test")] == 90 and counts[(0, "test")] == 810
    assert out.count() == 3000


def _brute(q, r, k):
    d2 = ((q[:, None, :] - r[None, :, :]) ** 2).sum(-1)
    return [list(np.lexsort((np.arange(len(r)), tie_key(row)))[:k]) for row in d2]


def test_exact_knn_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    ref = np.round(rng.normal(size=(700, 4)), 1)
    ref[100:180] = ref[100]  # many identical vectors
    qry = np.round(rng.normal(size=(150, 4)) * 2, 1)
    rdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(ref)], "rid long, vec array<double>")
    qdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(qry)], "qid long, vec array<double>")
    got = knn(qdf, rdf, 3, "vec", ["qid"], ["rid"], block_rows=64)
    nearest = {}
    for r in got.collect():
        nearest.setdefault(r.qid, {})[r["rank"]] = (r.ref_rid, r.distance)
    want = _brute(qry, ref, 3)
    for i, idx in enumerate(want):
        wd = [float(np.linalg.norm(qry[i] - ref[j])) for j in idx]
        gd = [nearest[i][k][1] for k in (1, 2, 3)]
        assert np.allclose(gd, wd), (i, gd, wd)
        # Equal distances resolve to the smaller reference key.
        assert [nearest[i][k][0] for k in (1, 2, 3)] == [int(j) for j in idx]


def test_knn_vote_fixture(spark):
    train = spark.createDataFrame([(0, [0.0], 0), (1, [1.0], 0), (2, [2.0], 0), (3, [10.0], 1), (4, [11.0], 1)],
                                  "rid long, vec array<double>, label int")
    test = spark.createDataFrame([(0, [1.5]), (1, [9.0])], "qid long, vec array<double>")
    near = knn(test, train, 3, "vec", ["qid"], ["rid", "label"])
    got = {r.qid: r.prediction for r in majority_vote(near, ["qid"], "ref_label").collect()}
    assert got == {0: 0, 1: 1}


def test_one_class_flags_about_nu(spark):
    rng = np.random.default_rng(11)
    normal = rng.normal(size=(3000, 3))
    df = spark.createDataFrame([([float(x) for x in v],) for v in normal], "v array<double>")
    model = fit_one_class(df, "v", 3, nu=0.05, iterations=10)
    far = spark.createDataFrame([([8.0, 8.0, 8.0],), ([0.0, 0.0, 0.0],)], "v array<double>")
    share = model.transform(df).where("prediction = -1").count() / 3000
    assert 0.02 <= share <= 0.1
    flags = [r.prediction for r in model.transform(far).collect()]
    assert flags == [-1, 1]
