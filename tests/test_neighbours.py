"""Neighbour search over many cells, and oversampling of few minority rows."""

import numpy as np
from eventlens.operators.neighbors import knn, tie_key


def _table(spark, points, name="id"):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(points)]
    return spark.createDataFrame(rows, f"{name} long, vec array<double>")


def _near(found, key):
    near = {}
    for r in found.collect():
        near.setdefault(r[key], {})[r["rank"]] = r.ref_id
    return {k: [v[i] for i in sorted(v)] for k, v in near.items()}


def test_rows_find_others_but_not_themselves(spark):
    rng = np.random.default_rng(1)
    points = np.round(rng.normal(size=(300, 3)), 1)
    points[50:90] = points[7]  # more copies than neighbours asked for
    rows = _table(spark, points)
    got = _near(knn(rows, rows, 4, "vec", ["id"], ["id"], exclude_self=True, block_rows=32), "id")
    square = ((points[:, None] - points[None]) ** 2).sum(-1)
    for i, line in enumerate(square):
        order = [int(j) for j in np.lexsort((np.arange(300), tie_key(line))) if j != i]
        assert got[i] == order[:4]


def test_fewer_references_than_neighbours(spark):
    refs, queries = _table(spark, [[0.0], [5.0]]), _table(spark, [[4.0], [4.0]], "qid")
    assert _near(knn(queries, refs, 3, "vec", ["qid"], ["id"]), "qid") == {0: [1, 0], 1: [1, 0]}


def test_approximate_search_agrees_over_many_cells(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 6)) * 4
    refs = _table(spark, centres[rng.integers(40, size=6000)] + rng.normal(size=(6000, 6)))
    queries = _table(spark, centres[rng.integers(40, size=500)] + rng.normal(size=(500, 6)), "qid")
    exact, near = (_near(knn(queries, refs, 3, "vec", ["qid"], ["id"], exact=e, block_rows=100), "qid") for e in (True, False))
    assert len(exact) == len(near) == 500
    assert np.mean([len(set(exact[q]) & set(near[q])) / 3 for q in exact]) >= 0.95
