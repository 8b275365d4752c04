"""What can be reached, and since when, over links that are open only at certain times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import cut_lineage


def latest_before(probes: DataFrame, events: DataFrame, keys: list[str], time: str = "time", bucket: int = 21600) -> DataFrame:
    """``probes`` with ``latest``: the time of the last event of the same keys at or before the probe's time.

    Probes without such an event are left out. The history of a key is cut into
    time buckets, and each bucket is handed the last event before it, so a key
    that holds much of the data spreads over many tasks."""
    part = F.floor(F.col(time) / bucket)
    events = events.select(*keys, F.col(time).alias("_at")).distinct().withColumn("_part", F.floor(F.col("_at") / bucket))
    probes = probes.withColumn("_part", part)
    # Per key and bucket: the last event of earlier buckets.
    lasts = events.groupBy(*keys, "_part").agg(F.max("_at").alias("_last"))
    wanted = probes.select(*keys, "_part").distinct()
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    opening = wanted.join(lasts, [*keys, "_part"], "full").withColumn("_at", F.max("_last").over(before))
    known = events.unionByName(opening.where("_at is not null").select(*keys, "_at", "_part"))

    inside = Window.partitionBy(*keys, "_part").orderBy("_when").rangeBetween(Window.unboundedPreceding, 0)
    both = known.withColumn("_when", F.col("_at")).unionByName(probes.withColumn("_when", F.col(time)), allowMissingColumns=True)
    found = both.withColumn("latest", F.max("_at").over(inside)).where(F.col(time).isNotNull() & F.col("latest").isNotNull())
    return found.select(*[c for c in probes.columns if c != "_part"], "latest")


def earliest_arrival(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``since``: the earliest time at which each node is reached.

    ``starts`` has ``node`` and ``since``; ``links`` has ``source``, ``target``,
    ``until`` and ``arrives``: whoever is at the source by ``until`` is at the
    target from ``arrives`` on. Nulls match nothing. Links may form cycles.

    Each round follows the links of those nodes only that were reached earlier
    than known before, and ends when there are none. Rounds are joins and
    grouped minima, so neither nodes nor links have to fit one task."""
    links = cut_lineage(links.where("source <> target").groupBy("source", "target", "until").agg(F.min("arrives").alias("arrives")))
    reached = cut_lineage(starts.where("node is not null and since is not null").groupBy("node").agg(F.min("since").alias("since")))
    news = reached
    while not news.isEmpty():
        hops = news.join(links, (F.col("node") == F.col("source")) & (F.col("since") <= F.col("until")))
        hops = hops.groupBy(F.col("target").alias("node")).agg(F.min("arrives").cast(reached.schema["since"].dataType).alias("found"))
        merged = cut_lineage(reached.join(hops, "node", "full").select(
            "node", F.least("since", "found").alias("since"), (F.col("since").isNull() | (F.col("found") < F.col("since"))).alias("earlier")))
        reached, news = merged.drop("earlier"), merged.where("earlier").drop("earlier")
    return reached
