"""Rolling-count and feature-table jobs over the host log and attack captures.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame;
:mod:`eventlens.plans.run` writes results. Rejected rows (null time or host)
are available from the matching ``*_rejects`` function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.constants import (HOST_EVENT_IDS, HOST_WINDOW_SECONDS, TARGET_HOSTS,
                                 event_columns, indicator_columns)
from eventlens.functions.indicators import event_ratios, with_indicators
from eventlens.operators.relational import merge_sources, split_rejects
from eventlens.operators.remap import host_assignment
from eventlens.operators.rolling import activity_counts, entity_features, labels_present, rolling_profile
from eventlens.plans import common
from eventlens.sources.canonical import (evtx_events, evtx_unlabelled_events, host_log_events,
                                         playbook_events)
from eventlens.sources.tables import read_table


# ---------------------------------------------------------------- canonical

def canonical_events(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Benign rows of ``hosts`` (label 0) and remapped attack rows (label 1)."""
    benign = host_log_events(read_table(spark, data_dir, "host_log"), hosts)
    attack = evtx_events(read_table(spark, data_dir, "evtx_export"), hosts)
    return merge_sources(benign, attack)


def _kept(events: DataFrame):
    return split_rejects(events, F.col("time").isNull() | F.col("host").isNull(), "null time or host")


def benign_canonical_events(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Host-log rows of the listed hosts as canonical events, labelled 0."""
    return host_log_events(read_table(spark, data_dir, "host_log"), hosts)


BENIGN_CANONICAL_EVENTS_SQL = f"""
SELECT CAST(Time AS BIGINT) AS time, LogHost AS host, CAST(EventID AS INTEGER) AS event_id, 0 AS is_malicious
FROM host_log WHERE LogHost IN ({common.TARGETS_SQL})
"""


def evtx_canonical_events(spark: SparkSession, data_dir: str, targets=TARGET_HOSTS) -> DataFrame:
    """Attack EVTX rows as canonical events overlaid on benign hosts, labelled 1."""
    return evtx_events(read_table(spark, data_dir, "evtx_export"), targets)


EVTX_CANONICAL_EVENTS_SQL = f"""
SELECT {common.seconds_of_day_sql('e.SystemTime')} AS time, m.target AS host,
       CAST(e.EventID AS INTEGER) AS event_id, 1 AS is_malicious
FROM evtx_export e LEFT JOIN ({common.LAB_HOST_REMAP_SQL}) m ON e.Computer = m.computer
"""


def lab_host_remap(spark: SparkSession, data_dir: str, targets=TARGET_HOSTS) -> DataFrame:
    """Round-robin assignment of sorted lab computers to benign hosts."""
    return host_assignment(read_table(spark, data_dir, "evtx_export"), "Computer", targets)


LAB_HOST_REMAP_SQL = common.LAB_HOST_REMAP_SQL


# ---------------------------------------------------------------- activity

def host_activity(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS, ids=HOST_EVENT_IDS,
                  width: int = HOST_WINDOW_SECONDS) -> DataFrame:
    """Trailing counts per host and per host and event, benign and attack
    rows together. One row per distinct (time, host, event_id, is_malicious)."""
    good, _ = _kept(canonical_events(spark, data_dir, hosts))
    return activity_counts(good, "host", ids, width, label="is_malicious")


def host_activity_rejects(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Canonical rows not counted because their time or host is null."""
    _, bad = _kept(canonical_events(spark, data_dir, hosts))
    return bad


HOST_ACTIVITY_SQL = common.activity_sql(common.CANONICAL_EVENTS_SQL)


def host_features(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS, ids=HOST_EVENT_IDS,
                  width: int = HOST_WINDOW_SECONDS) -> DataFrame:
    """Wide per-host feature table with carried-forward event counts."""
    good, _ = _kept(canonical_events(spark, data_dir, hosts))
    return entity_features(good, "host", ids, width, label="is_malicious", mode="carried")


HOST_FEATURES_SQL = common.carried_features_sql(HOST_ACTIVITY_SQL)


def host_features_exact(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS, ids=HOST_EVENT_IDS,
                        width: int = HOST_WINDOW_SECONDS) -> DataFrame:
    """Per-host feature table with exact trailing counts per event."""
    good, _ = _kept(canonical_events(spark, data_dir, hosts))
    return entity_features(good, "host", ids, width, label="is_malicious", mode="exact")


HOST_FEATURES_EXACT_SQL = common.exact_features_sql(common.CANONICAL_EVENTS_SQL)


def all_host_activity(spark: SparkSession, data_dir: str, ids=HOST_EVENT_IDS,
                      width: int = HOST_WINDOW_SECONDS) -> DataFrame:
    """Trailing counts for every host of the benign log, busy hosts included."""
    good, _ = _kept(host_log_events(read_table(spark, data_dir, "host_log"), hosts=None))
    return activity_counts(good, "host", ids, width, label="is_malicious")


def all_host_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign host-log rows that cannot be counted, with the reason."""
    _, bad = _kept(host_log_events(read_table(spark, data_dir, "host_log"), hosts=None))
    return bad


ALL_HOST_SOURCE_SQL = """
SELECT CAST(Time AS BIGINT) AS time, LogHost AS host, CAST(EventID AS INTEGER) AS event_id, 0 AS is_malicious
FROM host_log
"""
ALL_HOST_ACTIVITY_SQL = common.activity_sql(ALL_HOST_SOURCE_SQL)


def all_host_features(spark: SparkSession, data_dir: str, ids=HOST_EVENT_IDS,
                      width: int = HOST_WINDOW_SECONDS) -> DataFrame:
    """Carried feature table for every host of the benign log."""
    good, _ = _kept(host_log_events(read_table(spark, data_dir, "host_log"), hosts=None))
    return entity_features(good, "host", ids, width, label="is_malicious", mode="carried")


ALL_HOST_FEATURES_SQL = common.carried_features_sql(ALL_HOST_ACTIVITY_SQL)


def evtx_features(spark: SparkSession, data_dir: str, ids=HOST_EVENT_IDS,
                  width: int = HOST_WINDOW_SECONDS) -> DataFrame:
    """Unlabelled carried feature table of the EVTX export alone, keyed by
    the original lab computer."""
    events = evtx_unlabelled_events(read_table(spark, data_dir, "evtx_export"))
    good, _ = split_rejects(events, F.col("time").isNull(), "unreadable time")
    return entity_features(good, "host", ids, width, label=None, mode="carried")


def evtx_feature_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    events = evtx_unlabelled_events(read_table(spark, data_dir, "evtx_export"))
    _, bad = split_rejects(events, F.col("time").isNull(), "unreadable time")
    return bad


EVTX_SOURCE_SQL = f"""
SELECT {common.seconds_of_day_sql('SystemTime')} AS time, Computer AS host, CAST(EventID AS INTEGER) AS event_id
FROM evtx_export
WHERE SystemTime IS NOT NULL AND Computer IS NOT NULL AND EventID IS NOT NULL AND EVTX_FileName IS NOT NULL
"""
EVTX_FEATURES_SQL = common.carried_features_sql(common.activity_sql(EVTX_SOURCE_SQL, label=False), label=False)


def playbook_activity(spark: SparkSession, data_dir: str, ids=HOST_EVENT_IDS,
                      width: int = HOST_WINDOW_SECONDS) -> DataFrame:
    """Trailing counts per host and per host and event of the playbook
    capture, with no label."""
    events = playbook_events(read_table(spark, data_dir, "playbook_capture"))
    good, _ = _kept(events)
    return activity_counts(good, "host", ids, width, label=None)


def playbook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playbook events that cannot be counted, with the reason."""
    _, bad = _kept(playbook_events(read_table(spark, data_dir, "playbook_capture")))
    return bad


def playbook_features(spark: SparkSession, data_dir: str, ids=HOST_EVENT_IDS,
                      width: int = HOST_WINDOW_SECONDS) -> DataFrame:
    """Unlabelled carried feature table of the playbook capture."""
    events = playbook_events(read_table(spark, data_dir, "playbook_capture"))
    good, _ = _kept(events)
    return entity_features(good, "host", ids, width, label=None, mode="carried")


PLAYBOOK_ACTIVITY_SQL = common.activity_sql(f"""
SELECT {common.seconds_of_day_sql('EventTime')} AS time, host, CAST(EventID AS INTEGER) AS event_id
FROM playbook_capture
""", label=False)


# ---------------------------------------------------------------- model table

def model_table_from(features: DataFrame, ids=HOST_EVENT_IDS) -> DataFrame:
    """Indicator sums, then every event and indicator column divided by the
    trailing total. Ratios can exceed 1 when counts are carried."""
    feats = event_columns(ids) + indicator_columns()
    table = event_ratios(with_indicators(features), feats)
    return table.select("time", "host", "is_malicious", "total_events", *feats)


def model_table(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """The table models train on: carried features as per-total ratios."""
    return model_table_from(host_features(spark, data_dir, hosts))


MODEL_TABLE_SQL = common.model_table_sql(HOST_FEATURES_SQL)


def stale_feature_rows(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Per host: feature rows, rows where carried and exact counts differ,
    and the largest carried event-ratio sum (above 1 means stale counts).

    Carried and exact columns come from one window pass over the same
    per-second profile, so no join between the two tables is needed."""
    good, _ = _kept(canonical_events(spark, data_dir, hosts))
    prof = rolling_profile(good, "host", HOST_EVENT_IDS, HOST_WINDOW_SECONDS,
                           label="is_malicious", carried=True)
    n = len(HOST_EVENT_IDS)
    differs = F.lit(False)
    for k in range(n):
        differs = differs | (F.col(f"_c{k}") != F.col(f"_x{k}"))
    carried_sum = sum(F.col(f"_c{k}") for k in range(n))
    rows = prof.select("host", F.explode(labels_present(prof)).alias("is_malicious"), differs.alias("_stale"),
                       F.try_divide(carried_sum.cast("double"), F.col("_x").cast("double")).alias("_ratio"))
    return (rows.groupBy("host")
            .agg(F.count(F.lit(1)).cast("bigint").alias("feature_rows"),
                 F.count_if("_stale").cast("bigint").alias("stale_rows"),
                 F.max("_ratio").alias("max_ratio_sum")))


STALE_FEATURE_ROWS_SQL = f"""
WITH c AS ({HOST_FEATURES_SQL}), x AS ({HOST_FEATURES_EXACT_SQL})
SELECT c.host, CAST(count(*) AS BIGINT) AS feature_rows,
  CAST(count(*) FILTER (WHERE {' OR '.join(f'c.event_{i} <> x.event_{i}' for i in HOST_EVENT_IDS)}) AS BIGINT) AS stale_rows,
  max(CAST(({' + '.join(f'c.event_{i}' for i in HOST_EVENT_IDS)}) AS DOUBLE) / c.total_events) AS max_ratio_sum
FROM c JOIN x ON c.time = x.time AND c.host = x.host AND c.is_malicious = x.is_malicious
GROUP BY c.host
"""
