"""Jobs over the feature topic: decode, batch-score, triage and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.constants import HOST_EVENT_IDS, HOST_WINDOW_SECONDS, TARGET_HOSTS, event_columns
from eventlens.models.scoring import score, threshold_model
from eventlens.session import cut_lineage
from eventlens.plans.activity import HOST_FEATURES_SQL, host_features
from eventlens.sources.tables import read_table
from eventlens.streaming.messages import alerts_from, decode_messages, encode_messages


def decode_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed message decoded into typed fields, with a reject reason
    for each bad one."""
    return decode_messages(read_table(spark, data_dir, "feature_feed"))


def _decode_sql() -> str:
    counts = ["total_events", "label"] + event_columns() + ["total_authN_events", "hash_attack", "phishing"]
    n = 2 + len(counts)
    fld = lambda i: f"trim(parts[{i + 1}])"
    whole = " AND ".join(f"regexp_matches({fld(2 + k)}, '^[+-]?[0-9]+$') AND TRY_CAST({fld(2 + k)} AS BIGINT) IS NOT NULL"
                         for k in range(len(counts)))
    reason = f"""CASE WHEN value IS NULL THEN 'null'
      WHEN len(parts) <> {n} THEN 'fields'
      WHEN NOT (regexp_matches({fld(0)}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') AND {whole}) THEN 'number'
      WHEN {fld(1)} = '' THEN 'host'
      WHEN TRY_CAST({fld(2)} AS BIGINT) = 0 THEN 'zero_total' END"""
    cols = [f"CASE WHEN r IS NULL THEN CAST({fld(0)} AS DOUBLE) END AS time",
            f"CASE WHEN r IS NULL THEN {fld(1)} END AS host"]
    for k, c in enumerate(counts):
        typ = "INTEGER" if c == "label" else "BIGINT"
        cols.append(f"CASE WHEN r IS NULL THEN CAST({fld(2 + k)} AS {typ}) END AS {c}")
    return f"""
WITH m AS (SELECT partition, "offset", value, string_split(decode(value), ',') AS parts FROM feature_feed),
j AS (SELECT *, {reason} AS r FROM m)
SELECT partition, "offset", {', '.join(cols)}, r AS reject_reason FROM j
"""


DECODE_FEATURE_MESSAGES_SQL = _decode_sql()


def batch_alerts(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Score the whole landed topic in one batch and list the alerts.

    ``model`` is a fitted scoring model or its path; the default is the
    fixed threshold rule. Rejected messages are left out (see
    :func:`feed_rejects`)."""
    decoded = decode_feature_messages(spark, data_dir)
    good = decoded.where(F.col("reject_reason").isNull())
    return alerts_from(score(good, model or threshold_model()))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_feature_messages(spark, data_dir).where(F.col("reject_reason").isNotNull())


BATCH_ALERTS_SQL = f"""
SELECT time, host, 'Anomaly detected at time ' ||
  CASE WHEN time = floor(time) AND abs(time) < 1e15 THEN CAST(CAST(time AS BIGINT) AS VARCHAR) || '.0'
       ELSE CAST(time AS VARCHAR) END || ' on host ' || host AS message
FROM ({DECODE_FEATURE_MESSAGES_SQL}) d
WHERE reject_reason IS NULL AND CAST(event_1 AS DOUBLE) / total_events > 0.4
"""


# Largest keyed-alert table (two rows per alert) that is broadcast.
BROADCAST_ALERTS = 2_000_000


def alert_source_events(spark: SparkSession, data_dir: str, width: int = HOST_WINDOW_SECONDS,
                        model=None) -> DataFrame:
    """Benign host-log events of each alert's host inside its trailing window.

    A range join expressed as an equi-join: both sides are keyed by (host,
    window-sized time bucket); an alert's window spans at most two buckets,
    so each alert is copied to those two and matched rows are filtered to the
    exact range. Rows stay whole and no pair outside a bucket is formed.
    The keyed alerts are materialized and counted: up to
    ``BROADCAST_ALERTS`` they are broadcast, so the host log is filtered
    where it lies and never shuffled; beyond that both sides shuffle on
    (host, bucket).
    """
    alerts = batch_alerts(spark, data_dir, model).select(
        F.col("time").alias("alert_time"), F.col("host")).distinct()
    first = F.floor((F.col("alert_time") - width) / width)
    last = F.floor(F.col("alert_time") / width)
    keyed = cut_lineage(alerts.select("alert_time", "host", F.explode(F.sequence(first, last)).alias("_b")))
    if keyed.count() <= BROADCAST_ALERTS:
        keyed = F.broadcast(keyed)
    log = read_table(spark, data_dir, "host_log").select(
        F.col("LogHost").alias("host"), F.col("Time").alias("time"), F.col("EventID").alias("event_id"),
        F.col("UserName").alias("username")).where(F.col("host").isNotNull())
    log = log.withColumn("_b", F.floor(F.col("time") / width))
    joined = keyed.join(log, ["host", "_b"])
    hit = (F.col("time") >= F.col("alert_time") - width) & (F.col("time") <= F.col("alert_time"))
    return joined.where(hit).select("alert_time", "host", F.col("time").cast("bigint"),
                                    F.col("event_id").cast("int"), "username")


ALERT_SOURCE_EVENTS_SQL = f"""
WITH a AS (SELECT DISTINCT time, host FROM ({BATCH_ALERTS_SQL}) x)
SELECT a.time AS alert_time, a.host, CAST(h.Time AS BIGINT) AS time, CAST(h.EventID AS INTEGER) AS event_id,
       h.UserName AS username
FROM a JOIN host_log h ON h.LogHost = a.host AND h.Time >= a.time - 1800 AND h.Time <= a.time
"""


def publish_feature_messages(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS,
                             ids=HOST_EVENT_IDS) -> DataFrame:
    """One comma-joined message (counts, not ratios) per feature-table row."""
    return encode_messages(host_features(spark, data_dir, hosts, ids), ids)


PUBLISH_FEATURE_MESSAGES_SQL = f"""
SELECT concat_ws(',', CAST(time AS VARCHAR), host, CAST(total_events AS VARCHAR), CAST(is_malicious AS VARCHAR),
  {', '.join(f'CAST(event_{i} AS VARCHAR)' for i in HOST_EVENT_IDS)},
  CAST(event_4624 + event_4625 AS VARCHAR), CAST(event_4648 + event_4624 + event_4672 + event_10 AS VARCHAR),
  CAST(event_1 + event_11 AS VARCHAR)) AS value
FROM ({HOST_FEATURES_SQL}) f
"""


def write_messages(messages: DataFrame, sink: str, path_or_topic: str, servers: str | None = None):
    """Publish messages with no key: to a Kafka topic (``sink='kafka'``) or to
    text files in a folder (``sink='text'``), in parallel."""
    if sink == "kafka":
        (messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", path_or_topic).save())
    else:
        messages.select("value").write.mode("errorifexists").text(path_or_topic)
