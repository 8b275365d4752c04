"""Exact and approximate k-nearest-neighbour search as Spark jobs.

Rows carry a dense vector column (``array<double>``). The search never forms
all pairs. The references are cut into cells, each with a bounding box in all
principal directions (:mod:`eventlens.operators.cells`):

1. **Pass 1.** Each query is compared with the references of the few cells
   whose boxes are nearest. The approximate search stops here.
2. **Pass 2.** The k-th distance found so far bounds what can still matter:
   only cells whose boxes come that near are compared.

Equal vectors are searched for once, and of equal references only the first k
by key can be neighbours, so copies cost nothing beyond their own result rows.
Busy cells are compared in several tasks, each with at most ``block_rows``
references and queries on average. A task emits only each query's local top k.

Distances equal up to floating-point rounding count as ties, which go to the
smaller reference key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.cells import bounding_boxes, cell_of, cells_within, fit_tree, nearest_cells, vectors
from eventlens.operators.remap import global_positions
from eventlens.session import cut_lineage

DEFAULT_BLOCK_ROWS = 4096
#: Cells that pass 1 compares: to bound the exact search, and as the whole approximate search.
FIRST_CELLS, APPROXIMATE_CELLS = 1, 8


def dot(vec: str, weights) -> F.Column:
    """Dot product of an array column with a constant vector, as plain
    arithmetic on the elements (compiled by whole-stage codegen)."""
    terms = [F.col(vec)[i] * F.lit(float(x)) for i, x in enumerate(weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def tie_key(d2: np.ndarray) -> np.ndarray:
    """Squared distances with the mantissa rounded to 40 bits: values that
    differ only by floating-point rounding compare equal, real differences
    (above about 1e-12 relative) keep their order."""
    m, e = np.frexp(d2)
    return np.ldexp(np.round(m * 2.0 ** 40) / 2.0 ** 40, e)


def _local_topk(k: int):
    def run(queries: pa.Table, refs: pa.Table) -> pa.Table:
        names = ["_qid", "_rid", "_square", "_tie"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        if not len(queries) or not len(refs):
            return pa.table([pa.array([], t) for t in kinds], names)
        refs = refs.sort_by("_rid")
        Q, R = (vectors(t["_vec"].combine_chunks()) for t in (queries, refs))
        qids, rids = queries["_qid"].to_numpy(), refs["_rid"].to_numpy()
        rn = np.einsum("ij,ij->i", R, R)
        take = min(k, len(R))
        out = []
        for s in range(0, len(Q), 512):
            q = Q[s:s + 512]
            qn = np.einsum("ij,ij->i", q, q)
            # Squared distances by one matrix product; rounding error is at
            # most a few ulps of |q|^2 + |r|^2, so every reference whose
            # exact distance can reach the k-th lies within ``tol`` of it.
            approx = qn[:, None] + rn[None, :] - 2.0 * (q @ R.T)
            kth = np.partition(approx, take - 1, axis=1)[:, take - 1]
            tol = 1e-9 * (qn + rn.max()) + 1e-12
            rows, cols = np.nonzero(approx <= (kth + tol)[:, None])
            diff = q[rows] - R[cols]
            exact = np.einsum("ij,ij->i", diff, diff)
            tie = tie_key(exact)
            order = np.lexsort((cols, tie, rows))
            rows, cols, exact, tie = rows[order], cols[order], exact[order], tie[order]
            keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < take
            out.append((qids[s:s + 512][rows[keep]], rids[cols[keep]], exact[keep], tie[keep]))
        return pa.table([np.concatenate(c) for c in zip(*out, strict=True)], names)
    return run


def _compare(queries: DataFrame, cells: str, points: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Local top k of every query against each part of the cells that it names."""
    # Named anew, as both sides may stem from the same rows.
    asked = queries.select("_qid", F.col("_vec").alias("_vec"), F.explode(cells).alias("cell"))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))

    # One row per cell, whose number is bounded.
    plan = F.broadcast(parts(asked, "packs").join(parts(points, "chunks"), "cell"))

    def spread(rows: DataFrame, key: str, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        return rows.join(plan, "cell").select(
            "cell", key, "_vec", F.pmod(F.hash(key), own_parts).alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1)).alias(other))

    groups = ["cell", "pack", "chunk"]
    left = spread(asked, "_qid", "pack", "packs", "chunk", "chunks").groupBy(*groups)
    right = spread(points, "_rid", "chunk", "chunks", "pack", "packs").groupBy(*groups)
    return left.cogroup(right).applyInArrow(_local_topk(k), "_qid long, _rid long, _square double, _tie double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("_qid").orderBy("_tie", "_rid")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def knn(queries: DataFrame, refs: DataFrame, k: int, vec: str, query_keys, ref_keys,
        exclude_self: bool = False, exact: bool = True, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest references of every query by Euclidean distance.

    ``query_keys`` / ``ref_keys`` identify rows (and order ties for
    references). With ``exclude_self`` queries and references are the same
    rows and a row is not its own neighbour. Returns one row per (query,
    neighbour): the query keys, ``ref_<key>`` for each reference key,
    ``distance`` and ``rank`` (1 = nearest). Rows without a vector are left
    out; all vectors have one length and finite elements.
    """
    query_keys, ref_keys = list(query_keys), list(ref_keys)
    names = [f"ref_{c}" for c in ref_keys]

    def rows(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.where(F.col(vec).isNotNull()).select(*keys, F.col(vec).alias("_vec"))

    refs = rows(refs, ref_keys).withColumn("_key", F.struct(*ref_keys))
    refs = global_positions(refs, "_key", "_rid").drop("_key")
    sought = refs if exclude_self else cut_lineage(rows(queries, query_keys))
    # A row may find itself, so it asks for one neighbour more.
    wanted = k + exclude_self
    copies = F.row_number().over(Window.partitionBy("_vec").orderBy("_rid"))
    points = cut_lineage(refs.select("_rid", "_vec").withColumn("_copy", copies).where(F.col("_copy") <= wanted).drop("_copy"))
    count = points.count()
    if not count:  # nothing to find: no neighbours, in the usual columns
        missing = [F.lit(None).cast(refs.schema[c].dataType).alias(n) for c, n in zip(ref_keys, names, strict=True)]
        return sought.select(*query_keys, *missing, F.lit(None).cast("double").alias("distance"),
                             F.lit(None).cast("int").alias("rank")).where(F.lit(False))
    tree = fit_tree(points, "_vec", count, block_rows)
    boxes = bounding_boxes(points, "_vec", tree)
    points = points.withColumn("cell", cell_of("_vec", tree))
    first = nearest_cells("_vec", boxes, FIRST_CELLS if exact else APPROXIMATE_CELLS)
    asked = cut_lineage(sought.select("_vec").distinct().select(F.monotonically_increasing_id().alias("_qid"), "_vec", first.alias("_first")))
    best = _best(_compare(asked, "_first", points, wanted, block_rows), wanted)
    if exact:
        best = cut_lineage(best)
        reach = best.where(F.col("rank") == wanted).select("_qid", F.col("_tie").alias("_reach"))
        near = cells_within("_vec", "_reach", boxes, wanted)
        further = asked.join(reach, "_qid", "left").select("_qid", "_vec", F.array_except(near, "_first").alias("_further"))
        further = cut_lineage(further.where(F.size("_further") > 0))
        best = _best(best.drop("rank").unionByName(_compare(further, "_further", points, wanted, block_rows)), wanted)
    keys = refs.select("_rid", *[F.col(c).alias(n) for c, n in zip(ref_keys, names, strict=True)])
    found = F.struct("rank", "_rid", F.sqrt("_square").alias("distance"), *names)
    near = best.join(keys, "_rid").groupBy("_qid").agg(F.array_sort(F.collect_list(found)).alias("_near"))
    near = asked.select("_qid", F.col("_vec").alias("_vec")).join(near, "_qid").drop("_qid")
    others = F.filter("_near", lambda x: x["_rid"] != F.col("_rid")) if exclude_self else F.col("_near")
    placed = sought.join(near, "_vec").select(*query_keys, F.posexplode(F.slice(others, 1, k)).alias("_place", "_one"))
    return placed.select(*query_keys, *[F.col("_one")[n].alias(n) for n in names],
                         F.col("_one")["distance"].alias("distance"), (F.col("_place") + 1).alias("rank"))


def majority_vote(neighbours: DataFrame, keys, label: str = "ref_label") -> DataFrame:
    """Label held by more than half of the neighbours; ties go to 0."""
    votes = neighbours.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_ones"))
    return votes.select(*keys, F.when(F.col("_ones") * 2 > F.col("_n"), F.lit(1)).otherwise(F.lit(0))
                        .cast("int").alias("prediction"))
