"""Per-account activity: trailing-hour counts, their CSV export, and the
per-user feature table built back from that export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.constants import USER_EVENT_IDS, USER_WINDOW_SECONDS, event_columns
from eventlens.models.prepare import min_max_scale
from eventlens.operators.profile import dedupe, pivot_counts
from eventlens.operators.relational import fill_zero, keep_events
from eventlens.operators.rolling import rolling_counts_by_event
from eventlens.session import scratch_path
from eventlens.sources.files import read_csv_logs, write_table
from eventlens.sources.schemas import USER_ACTIVITY_CSV
from eventlens.sources.tables import read_table

USER_ACTIVITY_COLUMNS = ["time", "username", "event_id", "total_events", "total_per_event"]


def user_activity(spark: SparkSession, data_dir: str, width: int = USER_WINDOW_SECONDS) -> DataFrame:
    """For every host-log row: the account's rows and the account's rows of
    the same event id in the trailing hour. No event filter; one output row
    per input row; null account and null event id are groups of their own."""
    raw = read_table(spark, data_dir, "host_log").select(
        F.col("Time").cast("bigint").alias("time"), F.col("UserName").alias("username"),
        F.col("EventID").cast("int").alias("event_id"))
    return rolling_counts_by_event(raw, "username", width).select(*USER_ACTIVITY_COLUMNS)


USER_ACTIVITY_SQL = """
SELECT CAST(Time AS BIGINT) AS time, UserName AS username, CAST(EventID AS INTEGER) AS event_id,
  CAST(count(*) OVER (PARTITION BY UserName ORDER BY Time RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS BIGINT) AS total_events,
  CAST(count(*) OVER (PARTITION BY UserName, EventID ORDER BY Time RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS BIGINT) AS total_per_event
FROM host_log WHERE Time IS NOT NULL
"""


def write_user_activity(df: DataFrame, path: str) -> str:
    """Export as headerless CSV in the fixed column order, in parallel."""
    return write_table(df.select(*USER_ACTIVITY_COLUMNS), path, fmt="csv", header=False)


def read_user_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless export back by position with declared types."""
    return read_csv_logs(spark, path, USER_ACTIVITY_CSV, header=False)


def user_features_from(activity: DataFrame, ids=USER_EVENT_IDS) -> DataFrame:
    """Pivot per-user activity to one column per watched id (filter after
    counting, identical rows collapsed, absent ids 0, never carried), then
    add min-max scaled copies."""
    ids = list(ids)
    kept = dedupe(keep_events(activity, ids))
    wide = fill_zero(pivot_counts(kept, ["time", "username", "total_events"], ids), event_columns(ids))
    wide = wide.select(F.col("time").cast("bigint"), "username", F.col("total_events").cast("bigint"),
                       *[F.col(c).cast("bigint") for c in event_columns(ids)])
    return min_max_scale(wide, event_columns(ids))


def user_features(spark: SparkSession, data_dir: str, ids=USER_EVENT_IDS) -> DataFrame:
    """Run the activity export to the shared scratch folder, read it back by
    position, and build the per-user feature table from it."""
    path = scratch_path(spark, "user-activity")
    write_user_activity(user_activity(spark, data_dir), path)
    return user_features_from(read_user_activity(spark, path), ids)


def _user_features_sql() -> str:
    ids = USER_EVENT_IDS
    piv = ", ".join(f"CAST(coalesce(sum(total_per_event) FILTER (WHERE event_id = {i}), 0) AS BIGINT) AS event_{i}"
                    for i in ids)
    scaled = ", ".join(
        f"CASE WHEN max(event_{i}) OVER () = min(event_{i}) OVER () THEN 0.5 ELSE "
        f"round((event_{i} - min(event_{i}) OVER ()) / (max(event_{i}) OVER () - min(event_{i}) OVER ()), 3) END "
        f"AS event_{i}_scaled" for i in ids)
    return f"""
WITH a AS ({USER_ACTIVITY_SQL}),
k AS (SELECT DISTINCT * FROM a WHERE event_id IN ({', '.join(map(str, ids))})),
w AS (SELECT time, username, total_events, {piv} FROM k GROUP BY time, username, total_events)
SELECT time, username, total_events, {', '.join(f'event_{i}' for i in ids)}, {scaled} FROM w
"""


USER_FEATURES_SQL = _user_features_sql()
