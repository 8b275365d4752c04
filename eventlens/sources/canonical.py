"""Map each raw log layout to the canonical event table.

Canonical events are ``time bigint, host string, event_id int,
is_malicious int``; identical rows are separate events. Process events are
``event_id int, process_name string, time bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.constants import APT_SHIFT, TARGET_HOSTS
from eventlens.functions.timefmt import epoch_seconds, parse_utc, seconds_of_day, shift_back
from eventlens.operators.remap import remap_entities


def host_log_events(raw: DataFrame, hosts=TARGET_HOSTS) -> DataFrame:
    """Benign host log to canonical events, labelled 0.

    ``hosts`` is an exact allow-list on ``LogHost`` (case and blanks count),
    pushed down to the scan; ``None`` keeps every host.
    """
    df = raw
    if hosts is not None:
        df = df.where(F.col("LogHost").isin(list(hosts)))
    return df.select(F.col("Time").cast("bigint").alias("time"),
                     F.col("LogHost").alias("host"),
                     F.col("EventID").cast("int").alias("event_id"),
                     F.lit(0).alias("is_malicious"))


def evtx_events(raw: DataFrame, targets=TARGET_HOSTS) -> DataFrame:
    """Attack EVTX records to canonical events, labelled 1.

    Time is seconds of day of ``SystemTime`` (null when unreadable), so
    records of different days overlap on purpose. Lab computers are overlaid
    on the benign ``targets`` round-robin over their sorted names; a null
    computer stays null.
    """
    df = raw.select("SystemTime", "Computer", "EventID")
    df = remap_entities(df, "Computer", targets, out="host")
    return df.select(seconds_of_day("SystemTime").cast("bigint").alias("time"),
                     F.col("host"),
                     F.col("EventID").cast("int").alias("event_id"),
                     F.lit(1).alias("is_malicious"))


def evtx_unlabelled_events(raw: DataFrame) -> DataFrame:
    """EVTX records keyed by their own lab computer, no label.

    Rows missing SystemTime, Computer, EventID or EVTX_FileName are dropped;
    ``time`` may still be null for unreadable text (routed to rejects by
    the caller)."""
    df = raw.na.drop(subset=["SystemTime", "Computer", "EventID", "EVTX_FileName"])
    return df.select(seconds_of_day("SystemTime").cast("bigint").alias("time"),
                     F.col("Computer").alias("host"),
                     F.col("EventID").cast("int").alias("event_id"))


def playbook_events(raw: DataFrame, label: int | None = None) -> DataFrame:
    """Playbook capture to canonical events; unlabelled unless ``label``."""
    cols = [seconds_of_day("EventTime").cast("bigint").alias("time"),
            F.col("host"), F.col("EventID").cast("int").alias("event_id")]
    if label is not None:
        cols.append(F.lit(label).cast("int").alias("is_malicious"))
    return raw.select(*cols)


def process_events(raw: DataFrame, shift=APT_SHIFT, time_col: str = "TimeCreated") -> DataFrame:
    """Capture rows to process events with epoch seconds after shifting the
    UTC record time back by a calendar offset ``(years, months, days)``.
    ``time`` is null where the record time is unreadable."""
    years, months, days = shift
    shifted = shift_back(parse_utc(time_col), years, months, days)
    return raw.select(F.col("EventID").cast("int").alias("event_id"),
                      F.col("ProcessName").alias("process_name"),
                      epoch_seconds(shifted).cast("bigint").alias("time"))


def host_log_process_events(raw: DataFrame) -> DataFrame:
    """Benign host-log rows as process events, every row kept."""
    return raw.select(F.col("EventID").cast("int").alias("event_id"),
                      F.col("ProcessName").alias("process_name"),
                      F.col("Time").cast("bigint").alias("time"))
