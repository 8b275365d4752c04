"""Exploration jobs: drill-downs, frequencies, coverage, shapes and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.constants import HOST_EVENT_IDS
from eventlens.operators.profile import (distinct_values, event_coverage, frequencies,
                                         null_profile, table_shape)
from eventlens.operators.relational import drill_down, earliest, merge_sources, top_entities
from eventlens.plans.common import WATCHED_SQL
from eventlens.sources.schemas import APT_CAPTURE, HOST_LOG, PLAYBOOK_CAPTURE
from eventlens.sources.tables import read_table

CAPTURES = ("evtx_export", "playbook_capture", "apt_capture")
SHAPE_TABLES = ("host_log", "evtx_export", "playbook_capture", "apt_capture", "feature_feed")


def account_event_drilldown(spark: SparkSession, data_dir: str, user: str = "svc_sched",
                            event_id: int = 4624) -> DataFrame:
    """Every host-log row of one account and one event type, unchanged."""
    return drill_down(read_table(spark, data_dir, "host_log"), UserName=user, EventID=event_id)


ACCOUNT_EVENT_DRILLDOWN_SQL = "SELECT * FROM host_log WHERE UserName = 'svc_sched' AND EventID = 4624"


def event_id_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-log rows per event id, null included."""
    return frequencies(read_table(spark, data_dir, "host_log"), "EventID")


EVENT_ID_FREQUENCIES_SQL = "SELECT EventID, CAST(count(*) AS BIGINT) AS row_count FROM host_log GROUP BY EventID"


def source_event_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulator capture rows per (provider, event id); nulls are groups."""
    return frequencies(read_table(spark, data_dir, "apt_capture"), "SourceName", "EventID")


SOURCE_EVENT_FREQUENCIES_SQL = """
SELECT SourceName, EventID, CAST(count(*) AS BIGINT) AS row_count FROM apt_capture GROUP BY SourceName, EventID
"""


def watched_event_coverage(spark: SparkSession, data_dir: str, ids=HOST_EVENT_IDS) -> DataFrame:
    """Occurrences of each watched id in each attack capture, zeros included."""
    parts = [event_coverage(read_table(spark, data_dir, t), ids, t) for t in CAPTURES]
    return merge_sources(*parts)


WATCHED_EVENT_COVERAGE_SQL = f"""
WITH ids AS (SELECT unnest([{WATCHED_SQL}]) AS event_id),
caps AS (SELECT unnest(['evtx_export', 'playbook_capture', 'apt_capture']) AS capture),
seen AS (
  SELECT 'evtx_export' AS capture, EventID AS event_id FROM evtx_export
  UNION ALL SELECT 'playbook_capture', EventID FROM playbook_capture
  UNION ALL SELECT 'apt_capture', EventID FROM apt_capture)
SELECT c.capture, CAST(i.event_id AS INTEGER) AS event_id,
  CAST((SELECT count(*) FROM seen s WHERE s.capture = c.capture AND s.event_id = i.event_id) AS BIGINT) AS events
FROM caps c CROSS JOIN ids i
"""


def capture_shape(spark: SparkSession, data_dir: str, ids=HOST_EVENT_IDS) -> DataFrame:
    """Rows, columns and watched-id rows of each landed table."""
    parts = []
    for t in SHAPE_TABLES:
        df = read_table(spark, data_dir, t)
        where = F.col("EventID").isin(list(ids)) if "EventID" in df.columns else None
        parts.append(table_shape(df, t, where))
    return merge_sources(*parts)


CAPTURE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS column_count, "
    + (f"CAST(count(*) FILTER (WHERE EventID IN ({WATCHED_SQL})) AS BIGINT)" if t != "feature_feed"
       else "CAST(NULL AS BIGINT)")
    + f" AS watched_rows FROM {t}"
    for t in SHAPE_TABLES)


def capture_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and present counts of every column of the two JSON captures."""
    return merge_sources(null_profile(read_table(spark, data_dir, "playbook_capture"), "playbook_capture"),
                         null_profile(read_table(spark, data_dir, "apt_capture"), "apt_capture"))


def _null_profile_sql(table: str, schema) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
        f"CAST(count(*) - count(\"{f.name}\") AS BIGINT) AS null_count, "
        f"CAST(count(\"{f.name}\") AS BIGINT) AS non_null_count, count(\"{f.name}\") = 0 AS all_null FROM {table}"
        for f in schema.fields)


CAPTURE_NULL_PROFILE_SQL = (_null_profile_sql("playbook_capture", PLAYBOOK_CAPTURE) + " UNION ALL "
                            + _null_profile_sql("apt_capture", APT_CAPTURE))

PLAYBOOK_SPARSE_FIELDS = tuple(f.name for f in PLAYBOOK_CAPTURE.fields
                               if f.name not in ("IngestTime", "EventTime"))


def distinct_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct text values of each playbook field except the two times."""
    return distinct_values(read_table(spark, data_dir, "playbook_capture"), PLAYBOOK_SPARSE_FIELDS)


DISTINCT_FIELD_VALUES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value FROM playbook_capture"
    for c in PLAYBOOK_SPARSE_FIELDS)


def top_hosts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest hosts of the host log by row count."""
    return top_entities(read_table(spark, data_dir, "host_log"), "LogHost", k)


TOP_HOSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, LogHost) AS INTEGER) AS rank, LogHost, row_count
FROM (SELECT LogHost, CAST(count(*) AS BIGINT) AS row_count FROM host_log WHERE LogHost IS NOT NULL GROUP BY LogHost)
ORDER BY rank LIMIT 20
"""


def earliest_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` host-log rows in time order, deterministic on ties."""
    return earliest(read_table(spark, data_dir, "host_log"), n, "Time")


EARLIEST_EVENTS_SQL = ("SELECT * FROM host_log ORDER BY "
                       + ", ".join(f"\"{f.name}\" ASC NULLS FIRST" for f in HOST_LOG.fields) + " LIMIT 10")
