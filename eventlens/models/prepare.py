"""Feature preparation: assembling, scaling, standardizing and splitting.

Statistics are one aggregate pass over the table; only the per-column
numbers (model-sized state) reach the driver, and the transforms are plain
column arithmetic saved as ``SQLTransformer`` stages where a model needs
them.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assemble(df: DataFrame, features, out: str = "features", keep=None) -> DataFrame:
    """Feature vector column beside the key columns."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")
    result = assembler.transform(df)
    return result if keep is None else result.select(*keep, out)


def column_bounds(df: DataFrame, cols) -> dict:
    """{column: (min, max)} in one aggregate pass."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def min_max_scale(df: DataFrame, cols, digits: int = 3, suffix: str = "_scaled", bounds=None) -> DataFrame:
    """Adds ``<c><suffix>`` = (c - min) / (max - min), rounded half away from
    zero to ``digits`` places; 0.5 for a constant column."""
    bounds = bounds or column_bounds(df, cols)
    out = {}
    for c in cols:
        lo, hi = bounds[c]
        if lo is None or hi is None or lo == hi:
            out[f"{c}{suffix}"] = F.when(F.col(c).isNotNull(), F.lit(0.5)).cast("double")
        else:
            out[f"{c}{suffix}"] = F.round((F.col(c).cast("double") - float(lo)) / float(hi - lo), digits)
    return df.withColumns(out)


def column_moments(df: DataFrame, cols) -> dict:
    """{column: (mean, population standard deviation)} in one pass."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def standardize_exprs(moments: dict, prefix: str = "") -> dict:
    """Z-score expressions; a column with zero deviation maps to 0."""
    out = {}
    for c, (mean, std) in moments.items():
        if mean is None or not std:
            out[f"{prefix}{c}"] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[f"{prefix}{c}"] = (F.col(c).cast("double") - float(mean)) / float(std)
    return out


def standardize(df: DataFrame, cols, moments=None, prefix: str = "") -> DataFrame:
    """Z-score each column with the population standard deviation."""
    moments = moments or column_moments(df, cols)
    return df.withColumns(standardize_exprs(moments, prefix))


def standardizer_stage(moments: dict, prefix: str = "z_") -> SQLTransformer:
    """The fitted z-score as a saveable pipeline stage."""
    cols = []
    for c, (mean, std) in moments.items():
        if mean is None or not std:
            cols.append(f"CASE WHEN {c} IS NULL THEN NULL ELSE 0.0D END AS {prefix}{c}")
        else:
            cols.append(f"(CAST({c} AS DOUBLE) - ({mean!r})) / ({std!r}) AS {prefix}{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(cols)} FROM __THIS__")


def unit_hash(seed: int, *cols) -> F.Column:
    """A uniform number in [0, 1) from the seed and key values only (column
    names or Columns), so the outcome ignores partitioning, order and every
    other row."""
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    key = F.concat_ws("\u0001", F.lit(str(seed)), *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols])
    h = F.conv(F.substring(F.sha2(key, 256), 1, 13), 16, 10).cast("double")
    return h / float(16 ** 13)


def split(df: DataFrame, keys, test: float = 0.2, seed: int = 2, out: str = "split") -> DataFrame:
    """Seeded train/test split: rows with equal ``keys`` share a side."""
    u = unit_hash(seed, *keys)
    return df.withColumn(out, F.when(u < test, F.lit("test")).otherwise(F.lit("train")))


def stratified_split(df: DataFrame, keys, label: str, test: float = 0.3, seed: int = 2,
                     out: str = "split", buckets: int = 4096) -> DataFrame:
    """Seeded split that keeps each label's share.

    Rows are ordered within their label by a hash of (seed, keys). Instead
    of ranking a whole class in one task, the hash's leading bits pick one of
    ``buckets`` buckets: bucket sizes per label (a small table) give each
    bucket's starting offset, and rows are ranked only inside their bucket.
    The first ``round(test * n)`` rows of each label go to test.
    """
    u = unit_hash(seed, *keys)
    staged = df.withColumn("_u", u).withColumn("_bk", F.floor(F.col("_u") * buckets).cast("int"))
    sizes = staged.groupBy(label, "_bk").agg(F.count(F.lit(1)).alias("_sz"))
    per_label = Window.partitionBy(label)
    offsets = (sizes.withColumn("_start", F.sum("_sz").over(per_label.orderBy("_bk").rowsBetween(
                   Window.unboundedPreceding, -1)))
               .withColumn("_n", F.sum("_sz").over(per_label))
               .select(label, "_bk", F.coalesce("_start", F.lit(0)).alias("_start"), "_n"))
    # At most ``buckets`` rows per label: a bounded table, safe to broadcast.
    joined = staged.join(F.broadcast(offsets), [label, "_bk"], "left")
    keys = list(keys)
    rank = F.row_number().over(Window.partitionBy(label, "_bk").orderBy("_u", *keys)) - 1
    pos = F.col("_start") + rank
    cut = F.round(F.col("_n") * F.lit(test))
    return (joined.withColumn(out, F.when(pos < cut, F.lit("test")).otherwise(F.lit("train")))
            .drop("_u", "_bk", "_start", "_n"))
