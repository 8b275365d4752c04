"""How long a novelty detector fits the captures that come after its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.constants import HOST_EVENT_IDS, HOST_WINDOW_SECONDS, event_columns
from eventlens.functions.timefmt import seconds_of_day
from eventlens.operators.relational import split_rejects
from eventlens.operators.rolling import entity_features
from eventlens.plans.training import CaptureDetector
from eventlens.session import cut_lineage
from eventlens.sources.tables import read_table

#: Per capture: its columns of record time and host.
CAPTURES = {"evtx_export": ("SystemTime", "Computer"), "playbook_capture": ("EventTime", "host"), "apt_capture": ("TimeCreated", "Hostname")}


def _events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Events of all captures with their day, and those whose time can't be read."""
    tables = []
    for name, (time, host) in CAPTURES.items():
        tables.append(read_table(spark, data_dir, name).select(
            F.lit(name).alias("capture"), F.left(F.trim(time), F.lit(10)).alias("day"), seconds_of_day(time).cast("bigint").alias("time"),
            F.col(host).alias("host"), F.col("EventID").cast("int").alias("event_id")))
    return split_rejects(reduce(DataFrame.unionAll, tables), F.col("time").isNull(), "unreadable time")


def novelty_drift(spark: SparkSession, data_dir: str, nu: float = 0.01) -> DataFrame:
    """Per capture and day, the share of feature rows that a detector fitted on the EVTX export finds novel.

    Each day's features are counted for themselves, so no window reaches over midnight."""
    events, _ = _events(spark, data_dir)
    # A host's day in a capture is an entity of its own, which keeps the windows apart.
    entity = F.concat_ws("\u0001", "capture", "day", "host")
    events = events.where("host is not null and event_id is not null").select("time", "event_id", entity.alias("entity"))
    rows = entity_features(events, "entity", HOST_EVENT_IDS, HOST_WINDOW_SECONDS, label=None, mode="carried")
    parts = F.split("entity", "\u0001", 3)
    rows = cut_lineage(rows.select(parts[0].alias("capture"), parts[1].alias("day"), "total_events", *event_columns()))
    detector = CaptureDetector(rows.where(F.col("capture") == "evtx_export"), nu=nu)
    judged = detector.transform(rows).groupBy("capture", "day").agg(
        F.count("*").alias("feature_rows"), F.count_if(F.col("novelty") == -1).alias("outliers"))
    return judged.withColumn("outlier_share", F.col("outliers") / F.col("feature_rows"))


def drift_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the captures that belong to no day."""
    return _events(spark, data_dir)[1]
