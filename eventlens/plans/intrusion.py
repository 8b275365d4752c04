"""Traces of intruders in the host log and the log of intrusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.constants import HOST_WINDOW_SECONDS, USER_EVENT_IDS, USER_WINDOW_SECONDS
from eventlens.operators.reach import earliest_arrival, latest_before
from eventlens.operators.rolling import DEFAULT_BUCKET_SECONDS, rolling_profile
from eventlens.plans.feed import BATCH_ALERTS_SQL, batch_alerts
from eventlens.sources.tables import read_table

LOGON, PRIVILEGES = 4624, 4672
# Events that show credential access on the host an intruder comes from.
CREDENTIAL_ACCESS = (4648, 4624, 4672, 10)


def labelled_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign and intruders' log rows together, with `is_malicious`."""
    columns = ["Time", "EventID", "LogHost", "UserName", "Source"]
    benign = read_table(spark, data_dir, "host_log").select(*columns, F.lit(0).alias("is_malicious"))
    attacks = read_table(spark, data_dir, "intrusion_log").select(*columns, F.lit(1).alias("is_malicious"))
    return benign.unionByName(attacks)


def _host_states(logs: DataFrame, width: int) -> DataFrame:
    """Per host and second with such an event or an arriving or leaving logon: whether every event of
    credential access (`accessed`), and special privileges (`privileged`), occurred in the trailing window.

    Each host's history is cut into time buckets that also receive the window before
    them, so a busy host spreads over many tasks."""
    seen = [F.max(F.col("EventID") == i).alias(f"e{i}") for i in CREDENTIAL_ACCESS]
    events = logs.where(F.col("EventID").isin(*CREDENTIAL_ACCESS)).select("Time", "EventID", F.col("LogHost").alias("host"))
    leaving = logs.where(F.col("EventID") == LOGON).select("Time", F.lit(None).cast("int").alias("EventID"), F.col("Source").alias("host"))
    seconds = events.unionByName(leaving).where("host is not null").groupBy("host", "Time").agg(*seen)
    size = max(DEFAULT_BUCKET_SECONDS, width)
    bucket = F.floor(F.col("Time") / size)
    reached = F.when(F.col("Time") >= (bucket + 1) * size - width, F.array(bucket, bucket + 1)).otherwise(F.array(bucket))
    seconds = seconds.select("*", F.posexplode(reached).alias("copy", "bucket"))
    upto = Window.partitionBy("host", "bucket").orderBy("Time").rangeBetween(Window.unboundedPreceding, 0)
    recent = {i: F.coalesce(F.max(F.when(F.col(f"e{i}"), F.col("Time"))).over(upto) >= F.col("Time") - width, F.lit(False))
              for i in CREDENTIAL_ACCESS}
    states = seconds.withColumns({f"r{i}": c for i, c in recent.items()}).where("copy = 0")
    accessed = F.array_min(F.array(*[F.col(f"r{i}") for i in CREDENTIAL_ACCESS]))
    return states.select("host", F.col("Time").alias("time"), accessed.alias("accessed"), F.col(f"r{PRIVILEGES}").alias("privileged"))


def pass_the_hash_chains(spark: SparkSession, data_dir: str, width: int = HOST_WINDOW_SECONDS) -> DataFrame:
    """Remote logons that look like a stolen password hash in use: credentials were accessed on the source
    host, and special privileges assigned on the target host, within the trailing window."""
    logs = labelled_logs(spark, data_dir)
    states = _host_states(logs, width)
    logons = logs.where((F.col("EventID") == LOGON) & (F.col("Source") != F.col("LogHost"))).groupBy(
        F.col("Time").alias("time"), F.col("Source").alias("source"), F.col("LogHost").alias("target"),
        F.col("UserName").alias("username"), "is_malicious").agg(F.count("*").alias("logons"))
    sources = states.where("accessed").select("time", F.col("host").alias("source"))
    targets = states.where("privileged").select("time", F.col("host").alias("target"))
    found = logons.join(sources, ["time", "source"], "left_semi").join(targets, ["time", "target"], "left_semi")
    return found.select("time", "source", "target", "username", "is_malicious", "logons")


_LOGS_SQL = """
SELECT Time, EventID, LogHost, UserName, Source, 0 AS is_malicious FROM host_log
UNION ALL SELECT Time, EventID, LogHost, UserName, Source, 1 FROM intrusion_log"""
_RECENT = f"l.Time - {HOST_WINDOW_SECONDS} AND l.Time"
_ACCESSED = " AND ".join(
    f"EXISTS (SELECT 1 FROM logs e WHERE e.LogHost = l.Source AND e.EventID = {i} AND e.Time BETWEEN {_RECENT})"
    for i in CREDENTIAL_ACCESS)
PASS_THE_HASH_CHAINS_SQL = f"""
WITH logs AS ({_LOGS_SQL})
SELECT Time AS time, Source AS source, LogHost AS target, UserName AS username, is_malicious, count(*) AS logons
FROM logs l
WHERE EventID = {LOGON} AND Source <> LogHost AND {_ACCESSED}
  AND EXISTS (SELECT 1 FROM logs e WHERE e.LogHost = l.LogHost AND e.EventID = {PRIVILEGES} AND e.Time BETWEEN {_RECENT})
GROUP BY ALL
"""


def user_features_carried(spark: SparkSession, data_dir: str, width: int = USER_WINDOW_SECONDS) -> DataFrame:
    """Per account, second and label: all events of the trailing window, and each watched event's count,
    carried from the latest second of the window when it occurred.

    Rows without an account form an account of their own. Events outside the watched list count in the total only."""
    other = -1
    watched = F.col("EventID").isin(*USER_EVENT_IDS)
    account = F.coalesce(F.concat(F.lit("="), "UserName"), F.lit(""))  # a null is no key, an empty name is one
    events = labelled_logs(spark, data_dir).select(
        F.col("Time").alias("time"), account.alias("account"), "is_malicious",
        F.when(watched, F.col("EventID")).otherwise(F.lit(other)).alias("event_id"))
    profile = rolling_profile(events, "account", (*USER_EVENT_IDS, other), width)
    pairs = F.filter("_keys", lambda k: k["i"] <= len(USER_EVENT_IDS))
    return profile.select(
        F.col("time").cast("bigint"), F.when(F.col("account") != "", F.substring("account", 2, 1 << 30)).alias("username"),
        F.col("_x").cast("bigint").alias("total_events"),
        F.explode(F.array_distinct(F.transform(pairs, lambda k: k["label"]))).alias("is_malicious"),
        *[F.col(f"_c{k}").cast("bigint").alias(f"event_{i}") for k, i in enumerate(USER_EVENT_IDS)])


_COUNTS = ", ".join(f"count(*) FILTER (WHERE EventID = {i}) OVER w AS n{i}" for i in USER_EVENT_IDS)
_CARRIED = ", ".join(
    f"CAST(coalesce(max_by(n{i}, Time) FILTER (WHERE EventID = {i}) OVER w, 0) AS BIGINT) AS event_{i}" for i in USER_EVENT_IDS)
_WINDOW = f"WINDOW w AS (PARTITION BY UserName ORDER BY Time RANGE BETWEEN {USER_WINDOW_SECONDS} PRECEDING AND CURRENT ROW)"
USER_FEATURES_CARRIED_SQL = f"""
WITH counted AS (SELECT *, count(*) OVER w AS total_events, {_COUNTS} FROM ({_LOGS_SQL}) {_WINDOW}),
carried AS (SELECT Time AS time, UserName AS username, total_events, is_malicious, EventID, {_CARRIED} FROM counted {_WINDOW})
SELECT DISTINCT * EXCLUDE (EventID) FROM carried WHERE EventID IN ({", ".join(map(str, USER_EVENT_IDS))})
"""


def incident_scope(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Every host that intruders could have reached from the alerted ones, since when, and the accounts at risk there.

    An alerted host is exposed from its first alert on. Whoever shows up in an
    exposed host's log is at risk from then on, and a remote logon of such an
    account from there exposes the host that it leads to. Whether a logon
    counts depends on the source host's exposure alone: it must not be later
    than the account's last appearance there before the logon."""
    logs = labelled_logs(spark, data_dir).select("Time", "EventID", "UserName", "LogHost", "Source")
    seen = logs.where("UserName is not null and LogHost is not null")
    logons = logs.where((F.col("EventID") == LOGON) & (F.col("Source") != F.col("LogHost")) & F.col("UserName").isNotNull())
    logons = logons.select(F.col("Source").alias("host"), F.col("UserName").alias("username"), F.col("LogHost").alias("target"), F.col("Time").alias("time")).distinct()
    present = seen.select(F.col("LogHost").alias("host"), F.col("UserName").alias("username"), F.col("Time").alias("time"))
    links = latest_before(logons, present, ["host", "username"]).select(
        F.col("host").alias("source"), "target", F.col("latest").alias("until"), F.col("time").alias("arrives"))

    alerted = batch_alerts(spark, data_dir, model).groupBy("host").agg(F.min("time").alias("since"))
    exposed = earliest_arrival(alerted.select(F.col("host").alias("node"), "since"), links)
    exposed = exposed.select(F.col("node").alias("host"), F.col("since").alias("exposed_at"))
    last_seen = present.groupBy("host", "username").agg(F.max("time").alias("last"))
    accounts = last_seen.join(exposed, "host").where("last >= exposed_at").groupBy("host").agg(F.count("*").alias("accounts"))
    named = alerted.select("host", F.lit(True).alias("alerted"))
    found = exposed.join(named, "host", "left").join(accounts, "host", "left")
    return found.select("host", "exposed_at", F.coalesce("alerted", F.lit(False)).alias("alerted"), F.coalesce("accounts", F.lit(0)).alias("accounts"))


INCIDENT_SCOPE_SQL = f"""
WITH RECURSIVE logs AS (
  SELECT Time, EventID, LogHost, UserName, Source FROM host_log UNION SELECT Time, EventID, LogHost, UserName, Source FROM intrusion_log),
alerted AS MATERIALIZED (SELECT host, min(time) AS since FROM ({BATCH_ALERTS_SQL}) a GROUP BY host),
logons AS MATERIALIZED (
  SELECT DISTINCT l.Source, l.LogHost, l.Time, p.Time AS present
  FROM logs l ASOF JOIN (SELECT DISTINCT LogHost, UserName, Time FROM logs) p
  ON p.LogHost = l.Source AND p.UserName = l.UserName AND p.Time <= l.Time
  WHERE l.EventID = 4624 AND l.Source <> l.LogHost),
exposed(host, since) AS (
  SELECT host, since FROM alerted
  UNION SELECT l.LogHost, CAST(l.Time AS DOUBLE) FROM exposed e JOIN logons l ON l.Source = e.host AND l.present >= e.since),
first AS (SELECT host, min(since) AS exposed_at FROM exposed GROUP BY host)
SELECT f.host, f.exposed_at, f.host IN (SELECT host FROM alerted) AS alerted, count(DISTINCT l.UserName) AS accounts
FROM first f LEFT JOIN logs l ON l.LogHost = f.host AND l.Time >= f.exposed_at
GROUP BY f.host, f.exposed_at
"""
