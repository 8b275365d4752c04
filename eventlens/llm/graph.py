"""Connected components of a link table, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once as Parquet below the shared checkpoint folder and read back.

    Later steps then neither recompute them nor depend on the executors that did."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _linked_to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    With `both_ways`, all neighbours count and the larger ones are relinked;
    otherwise only the smaller neighbours count, and the node itself moves too."""
    around = edges.select("u", "v")
    if both_ways:
        around = around.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("least"))
    least = least.withColumn("least", F.least("least", "u"))
    moved = around.join(least, "u")
    if both_ways:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        out = moved.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            least.select("u", F.col("least").alias("v"))
        )
    return out.where("u <> v").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns `node` and `component`: the smallest node reachable, for every node with a link.

    Stars are formed alternately around larger and smaller neighbours until
    every node points at its component's smallest node. Each round is a grouped
    minimum and a join, so no component ever has to fit one task."""
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    seen = None
    while True:
        edges = stored(_linked_to_smallest(_linked_to_smallest(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
