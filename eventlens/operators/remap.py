"""Entity remapping and row lookups expressed as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import cut_lineage


def global_positions(df: DataFrame, order_col: str, out: str = "position") -> DataFrame:
    """0-based position of every row in ascending ``order_col`` order.

    A window without a partition would pull every row into one task. Instead
    the rows are range-partitioned by a global sort; within a partition the
    sorted rows are numbered by ``monotonically_increasing_id`` (partition id
    in the upper bits, row index in the lower 33), and each partition is
    shifted by the row counts of the partitions before it. Only one count per
    partition is ever combined.

    The numbered rows are used twice (for the sizes and for the shift), and
    a recomputation could cut partitions differently, so they are written
    once as a reliable checkpoint in the shared folder; that also keeps the
    numbering stable when an executor is lost.
    """
    ordered = cut_lineage(df.repartitionByRange(F.col(order_col)).sortWithinPartitions(order_col)
                          .withColumn("_mid", F.monotonically_increasing_id()))
    local = (ordered.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
             .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: safe to broadcast.
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_offset", "_mid"))


def host_assignment(df: DataFrame, col: str, targets) -> DataFrame:
    """Each distinct non-null value of ``col``, sorted by UTF-8 bytes, gets
    ``targets[i mod len(targets)]`` (round-robin). Columns: ``computer``,
    ``target``."""
    targets = list(targets)
    keys = df.select(F.col(col).alias("computer")).where(F.col("computer").isNotNull()).distinct()
    ranked = global_positions(keys, "computer", "_i")
    choice = F.element_at(F.array(*[F.lit(t) for t in targets]),
                          (F.pmod(F.col("_i"), F.lit(len(targets))) + 1).cast("int"))
    return ranked.select("computer", choice.alias("target"))


# Largest assignment table (one row per distinct entity) that is broadcast.
BROADCAST_KEYS = 1_000_000


def remap_entities(df: DataFrame, col: str, targets, out: str | None = None) -> DataFrame:
    """Overlay entities on targets: replace ``col`` by its round-robin target.

    The assignment table has one row per distinct entity and derives from
    checkpointed positions, so counting it is cheap; up to ``BROADCAST_KEYS``
    rows it is broadcast, so a busy entity never meets a skewed shuffle.
    Beyond that it stays a shuffle join, which AQE splits when one entity
    dominates. Null stays null.
    """
    mapping = host_assignment(df, col, targets).withColumnRenamed("computer", "_key")
    if mapping.count() <= BROADCAST_KEYS:
        mapping = F.broadcast(mapping)
    joined = df.join(mapping, df[col] == F.col("_key"), "left")
    return joined.withColumn(out or col, F.col("target")).drop("_key", "target")


def flagged_rows(df: DataFrame, flags: DataFrame, keys) -> DataFrame:
    """Source rows of flagged keys (left-semi join; rows stay whole)."""
    return df.join(flags.select(*keys).distinct(), on=list(keys), how="left_semi")
