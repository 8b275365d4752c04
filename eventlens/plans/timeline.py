"""Time conversion jobs and the merged process-event timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.constants import APT_SHIFT, PLAYBOOK_SHIFT
from eventlens.functions.timefmt import epoch_seconds, parse_utc, seconds_of_day, shift_back
from eventlens.operators.relational import merge_sources, split_rejects, timeline, with_label
from eventlens.plans import common
from eventlens.sources.canonical import host_log_process_events, process_events
from eventlens.sources.tables import read_table


def _as_instant(ntz):
    """A UTC wall-clock TIMESTAMP_NTZ as a TIMESTAMP instant, independent of
    the session time zone."""
    return F.make_timestamp_ltz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz),
                                F.minute(ntz), F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"))


def record_seconds_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since midnight of every EVTX record time; null if unreadable."""
    raw = read_table(spark, data_dir, "evtx_export")
    return raw.select("EVTX_FileName", "EventRecordID", "SystemTime",
                      seconds_of_day("SystemTime").alias("seconds"))


SECONDS_OF_DAY_SQL = f"""
SELECT EVTX_FileName, EventRecordID, SystemTime,
       CAST({common.seconds_of_day_sql('SystemTime')} AS INTEGER) AS seconds
FROM evtx_export
"""


def shift_capture_time(spark: SparkSession, data_dir: str, shift=PLAYBOOK_SHIFT) -> DataFrame:
    """Playbook event times shifted back by a calendar offset, as timestamps
    and epoch seconds."""
    years, months, days = shift
    raw = read_table(spark, data_dir, "playbook_capture")
    shifted = shift_back(parse_utc("EventTime"), years, months, days)
    return raw.select(F.col("EventTime").alias("event_time"),
                      _as_instant(shifted).alias("shifted"),
                      epoch_seconds(shifted).cast("bigint").alias("epoch_seconds"))


SHIFT_CAPTURE_TIME_SQL = f"""
WITH p AS (
  SELECT EventTime,
         try_strptime(EventTime, '%Y-%m-%d %H:%M:%S') - INTERVAL {PLAYBOOK_SHIFT[0]} YEAR
           - INTERVAL {PLAYBOOK_SHIFT[1]} MONTH - INTERVAL {PLAYBOOK_SHIFT[2]} DAY AS shifted
  FROM playbook_capture)
SELECT EventTime AS event_time, shifted, CAST(epoch(shifted) AS BIGINT) AS epoch_seconds FROM p
"""


def _apt_process(spark: SparkSession, data_dir: str, shift):
    events = process_events(read_table(spark, data_dir, "apt_capture"), shift)
    return split_rejects(events, F.col("time").isNull(), "unreadable TimeCreated")


def apt_process_events(spark: SparkSession, data_dir: str, shift=APT_SHIFT) -> DataFrame:
    """Adversary-simulation capture as process events with shifted epoch
    seconds; rows with an unreadable record time are rejected."""
    good, _ = _apt_process(spark, data_dir, shift)
    return good


def apt_process_rejects(spark: SparkSession, data_dir: str, shift=APT_SHIFT) -> DataFrame:
    _, bad = _apt_process(spark, data_dir, shift)
    return bad


# The fraction is cut to the microsecond and the zone suffix honoured.
APT_PROCESS_EVENTS_SQL = f"""
WITH a AS (
  SELECT EventID, ProcessName,
    try_strptime(regexp_extract(TimeCreated, '^(\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}})', 1), '%Y-%m-%d %H:%M:%S')
      + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(TimeCreated, '\\.(\\d+)', 1), ''), '0'), 6, '0')[1:6] AS BIGINT))
      - to_minutes(CAST(CASE WHEN regexp_extract(TimeCreated, '([+-])\\d{{2}}:?\\d{{2}}$', 1) = '-' THEN -1 ELSE 1 END
          * (coalesce(TRY_CAST(regexp_extract(TimeCreated, '[+-](\\d{{2}}):?\\d{{2}}$', 1) AS BIGINT), 0) * 60
             + coalesce(TRY_CAST(regexp_extract(TimeCreated, '[+-]\\d{{2}}:?(\\d{{2}})$', 1) AS BIGINT), 0)) AS BIGINT))
      AS utc
  FROM apt_capture)
SELECT CAST(EventID AS INTEGER) AS event_id, ProcessName AS process_name,
  CAST(floor(epoch_us(utc - INTERVAL {APT_SHIFT[0]} YEAR - INTERVAL {APT_SHIFT[1]} MONTH
                      - INTERVAL {APT_SHIFT[2]} DAY) / 1000000) AS BIGINT) AS time
FROM a WHERE utc IS NOT NULL
"""


def process_event_merge(spark: SparkSession, data_dir: str, shift=APT_SHIFT) -> DataFrame:
    """Benign host-log process events (label 0) and simulator process events
    (label 1) in one table, sorted by time with a parallel range sort."""
    benign = with_label(host_log_process_events(read_table(spark, data_dir, "host_log")), 0, "anomalous")
    attack = with_label(apt_process_events(spark, data_dir, shift), 1, "anomalous")
    return timeline(merge_sources(benign, attack), "time")


PROCESS_EVENT_MERGE_SQL = f"""
SELECT CAST(EventID AS INTEGER) AS event_id, ProcessName AS process_name, CAST(Time AS BIGINT) AS time, 0 AS anomalous
FROM host_log
UNION ALL
SELECT event_id, process_name, time, 1 AS anomalous FROM ({APT_PROCESS_EVENTS_SQL}) x
"""
