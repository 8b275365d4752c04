"""Table profiles: frequencies, shapes, null counts and distinct values.

Every profile is one scan with aggregates that combine map-side; wide
per-column results are produced by ``unpivot`` of a single aggregate row, so
no profile needs a join or a driver-side loop over data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def frequencies(df: DataFrame, *keys: str, name: str = "row_count") -> DataFrame:
    """Row count per key (or key pair); null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def event_coverage(df: DataFrame, ids, source: str, event_col: str = "EventID") -> DataFrame:
    """How often each watched id occurs in one capture, zeros included: one
    aggregate row of conditional counts, unpivoted to one row per id."""
    ids = list(ids)
    row = df.agg(*[F.count_if(F.col(event_col) == i).cast("bigint").alias(f"c{k}") for k, i in enumerate(ids)])
    stacked = F.stack(F.lit(len(ids)), *[x for k, i in enumerate(ids) for x in (F.lit(i), F.col(f"c{k}"))])
    return row.select(stacked.alias("event_id", "events")).select(
        F.lit(source).alias("capture"), F.col("event_id").cast("int"), F.col("events").cast("bigint"))


def table_shape(df: DataFrame, name: str, where=None) -> DataFrame:
    """Row count, column count and (optionally) rows matching a predicate."""
    matched = F.count_if(where).cast("bigint") if where is not None else F.lit(None).cast("bigint")
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), matched.alias("watched_rows")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"), "watched_rows")


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """Per column: null count, non-null count and an all-null flag.

    Empty strings and placeholders count as present; NaN counts as null in
    floating-point columns.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        isnull = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            isnull = isnull | F.isnan(F.col(f.name))
        aggs.append(F.count_if(isnull).alias(f"n{i}"))
    row = df.agg(*aggs)
    pairs = [x for i, f in enumerate(df.schema.fields) for x in (F.lit(f.name), F.col(f"n{i}"))]
    stacked = row.select("_rows", F.stack(F.lit(len(df.columns)), *pairs).alias("column_name", "null_count"))
    return stacked.select(
        F.lit(name).alias("table_name"), "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("_rows") - F.col("null_count")).cast("bigint").alias("non_null_count"),
        ((F.col("_rows") - F.col("null_count")) == 0).alias("all_null"))


def distinct_values(df: DataFrame, cols) -> DataFrame:
    """Distinct values of each column as text, null included as one row.

    Columns are stacked into (column_name, value) pairs and de-duplicated in
    one aggregate, which combines map-side even for very common values.
    """
    cols = list(cols)
    pairs = [x for c in cols for x in (F.lit(c), F.col(c).cast("string"))]
    return df.select(F.stack(F.lit(len(cols)), *pairs).alias("column_name", "value")).distinct()


def dedupe(df: DataFrame) -> DataFrame:
    """Whole-row distinct. Apply after counting, never before: identical
    events are separate events until their counts are taken."""
    return df.distinct()


def pivot_counts(df: DataFrame, keys, ids, value: str = "total_per_event", event: str = "event_id") -> DataFrame:
    """One column per event id holding ``sum(value)``, null if absent.

    The id list is given, so Spark plans a conditional aggregate without a
    job to discover the values; apply :func:`dedupe` first, or tied rows
    multiply the sums."""
    ids = list(ids)
    wide = df.groupBy(*keys).pivot(event, ids).agg(F.sum(value))
    return wide.select(*keys, *[F.col(str(i)).alias(f"event_{i}") for i in ids])
