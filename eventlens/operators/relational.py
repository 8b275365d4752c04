"""Projections, filters, unions and ordering over event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, mapping: dict, types: dict | None = None) -> DataFrame:
    """Select, rename and cast in one projection.

    ``mapping`` is {source column: output name}; columns not named are
    dropped. ``types`` maps output names to types; casts are ``try_cast`` so
    unreadable values become null rather than failing the job.
    """
    types = types or {}
    cols = []
    for src, dst in mapping.items():
        c = F.col(src)
        if dst in types:
            c = c.try_cast(types[dst])
        cols.append(c.alias(dst))
    return df.select(*cols)


def keep_events(df: DataFrame, ids, col: str = "event_id") -> DataFrame:
    """Event-id allow-list; null ids drop out."""
    return df.where(F.col(col).isin(list(ids)))


def keep_entities(df: DataFrame, col: str, values) -> DataFrame:
    """Host or user allow-list, compared exactly. ``values`` may be a list
    (an ``IN`` predicate pushed to the scan) or a one-column DataFrame
    (a left-semi join, for lists too long to inline)."""
    if isinstance(values, DataFrame):
        key = values.columns[0]
        return df.join(values.select(F.col(key).alias(col)).distinct(), on=col, how="left_semi")
    return df.where(F.col(col).isin(list(values)))


def drill_down(df: DataFrame, **equals) -> DataFrame:
    """Rows matching every ``column == value``; nulls never match."""
    cond = F.lit(True)
    for k, v in equals.items():
        cond = cond & (F.col(k) == F.lit(v))
    return df.where(cond)


def with_label(df: DataFrame, value: int, name: str = "is_malicious") -> DataFrame:
    """Constant label for a whole source."""
    return df.withColumn(name, F.lit(value).cast("int"))


def drop_incomplete(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (all columns by default)."""
    return df.na.drop(how="any", subset=cols)


def fill_zero(df: DataFrame, cols=None) -> DataFrame:
    """Null to 0 in numeric columns (or in a subset)."""
    return df.na.fill(0, subset=cols)


def align_features(df: DataFrame, features, keep=()) -> DataFrame:
    """Put feature columns in training order, adding absent ones as 0."""
    present = set(df.columns)
    cols = [F.col(k) for k in keep]
    cols += [F.col(f) if f in present else F.lit(0).cast("bigint").alias(f) for f in features]
    return df.select(*cols)


def merge_sources(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay, missing columns are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def split_rejects(df: DataFrame, bad, reason: str):
    """Split rows into (good, rejects); rejects carry a ``reject_reason``."""
    bad = F.coalesce(bad, F.lit(False))
    return df.where(~bad), df.where(bad).withColumn("reject_reason", F.lit(reason))


def timeline(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending sort (range-partitioned, parallel); use at the sink.

    A hash of the whole row breaks ties, so the range partitioner can split
    a second that holds a large share of all rows over several tasks; rows
    with equal keys come out in no particular order.
    """
    tie = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie")
    ordered = df.select("*", tie).orderBy(*[F.col(k).asc_nulls_first() for k in keys], "_tie")
    return ordered.drop("_tie")


def top_entities(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` with their rank.

    Counting is a partial + final hash aggregate; the top-k is a
    ``TakeOrderedAndProject`` that keeps only ``k`` rows per task.
    Ties go to the value that sorts first by UTF-8 bytes.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    top = counts.orderBy(F.col("row_count").desc(), F.col(key).asc()).limit(k)
    # The ranking window runs over at most k rows.
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, F.col("row_count").cast("bigint"))


def earliest(df: DataFrame, n: int = 10, time: str = "Time") -> DataFrame:
    """First ``n`` rows by time, ties broken by every other column in table
    order (ascending, nulls first), so the answer is deterministic."""
    order = [F.col(time).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in df.columns if c != time]
    return df.orderBy(*order).limit(n)
