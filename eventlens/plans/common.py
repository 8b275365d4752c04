"""Shared SQL fragments for reference queries over the landed tables.

Reference SQL is written for DuckDB with each table registered as a view
under its own name. It states what a job returns in the plainest terms
(window functions, as-of joins, range joins), independently of how the Spark
job computes it.
"""

from eventlens.constants import HOST_EVENT_IDS, INDICATORS, TARGET_HOSTS

WATCHED_SQL = ", ".join(str(i) for i in HOST_EVENT_IDS)
TARGETS_SQL = ", ".join(f"'{h}'" for h in TARGET_HOSTS)


def seconds_of_day_sql(expr: str) -> str:
    """Seconds of day of a record-time text, null when unreadable."""
    t = f"trim({expr})"
    return (f"CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN CAST(substr({t}, 12, 2) AS BIGINT) * 3600 + CAST(substr({t}, 15, 2) AS BIGINT) * 60 "
            f"+ CAST(substr({t}, 18, 2) AS BIGINT) END")


# Round-robin assignment of sorted lab computers to the benign targets.
LAB_HOST_REMAP_SQL = f"""
SELECT computer,
       [{TARGETS_SQL}][((row_number() OVER (ORDER BY computer) - 1) % {len(TARGET_HOSTS)}) + 1] AS target
FROM (SELECT DISTINCT Computer AS computer FROM evtx_export WHERE Computer IS NOT NULL)
"""

# Benign rows of the target hosts and remapped attack rows, repeats kept.
CANONICAL_EVENTS_SQL = f"""
SELECT CAST(Time AS BIGINT) AS time, LogHost AS host, CAST(EventID AS INTEGER) AS event_id, 0 AS is_malicious
FROM host_log WHERE LogHost IN ({TARGETS_SQL})
UNION ALL
SELECT {seconds_of_day_sql('e.SystemTime')} AS time, m.target AS host,
       CAST(e.EventID AS INTEGER) AS event_id, 1 AS is_malicious
FROM evtx_export e LEFT JOIN ({LAB_HOST_REMAP_SQL}) m ON e.Computer = m.computer
"""


def activity_sql(source: str, label: bool = True) -> str:
    """Trailing 1800 s counts per host and per host and event over the kept
    canonical rows of ``source`` (a subquery with time, host, event_id and,
    if ``label``, is_malicious), one row per distinct output row."""
    lab = ", is_malicious" if label else ""
    return f"""
SELECT DISTINCT CAST(time AS BIGINT) AS time, host, CAST(event_id AS INTEGER) AS event_id{lab},
  CAST(count(*) OVER (PARTITION BY host ORDER BY time RANGE BETWEEN 1800 PRECEDING AND CURRENT ROW) AS BIGINT) AS total_events,
  CAST(count(*) OVER (PARTITION BY host, event_id ORDER BY time RANGE BETWEEN 1800 PRECEDING AND CURRENT ROW) AS BIGINT) AS total_per_event
FROM ({source}) src
WHERE event_id IN ({WATCHED_SQL}) AND time IS NOT NULL AND host IS NOT NULL
"""


def carried_features_sql(activity: str, label: bool = True) -> str:
    """Carried features from an activity table: for each key row and watched
    id, the total_per_event at the latest earlier-or-equal second within
    1800 s where that id occurred on the host (an as-of join), else 0."""
    lab_sel = ", is_malicious" if label else ""
    lab_out = "k.is_malicious, " if label else ""
    joins, cols = [], []
    for i in HOST_EVENT_IDS:
        a = f"o{i}"
        joins.append(f"ASOF LEFT JOIN (SELECT DISTINCT time, host, total_per_event FROM act WHERE event_id = {i}) {a} "
                     f"ON {a}.host = k.host AND {a}.time <= k.time")
        cols.append(f"CAST(CASE WHEN {a}.time >= k.time - 1800 THEN {a}.total_per_event ELSE 0 END AS BIGINT) AS event_{i}")
    return f"""
WITH act AS ({activity}),
keys AS (SELECT DISTINCT time, host, total_events{lab_sel} FROM act)
SELECT k.time, k.host, k.total_events, {lab_out}{', '.join(cols)}
FROM keys k
{chr(10).join(joins)}
"""


def exact_features_sql(source: str) -> str:
    """Exact features: per key row, count of kept rows per watched id on the
    host within [time-1800, time] (a range join)."""
    counts = ", ".join(
        f"CAST(count(*) FILTER (WHERE r.event_id = {i}) AS BIGINT) AS event_{i}" for i in HOST_EVENT_IDS)
    return f"""
WITH kept AS (SELECT * FROM ({source}) s WHERE event_id IN ({WATCHED_SQL}) AND time IS NOT NULL AND host IS NOT NULL),
keys AS (SELECT DISTINCT time, host, is_malicious FROM kept)
SELECT k.time, k.host, CAST(count(*) AS BIGINT) AS total_events, k.is_malicious, {counts}
FROM keys k JOIN kept r ON r.host = k.host AND r.time BETWEEN k.time - 1800 AND k.time
GROUP BY k.time, k.host, k.is_malicious
"""


def model_table_sql(features: str) -> str:
    """Indicator sums and every feature divided by total_events."""
    ind = []
    for name, ids in INDICATORS:
        ind.append(("(" + " + ".join(f"event_{i}" for i in ids) + ")", name))
    cols = [f"CAST(event_{i} AS DOUBLE) / total_events AS event_{i}" for i in HOST_EVENT_IDS]
    cols += [f"CAST({expr} AS DOUBLE) / total_events AS {name}" for expr, name in ind]
    return f"""
SELECT time, host, is_malicious, total_events, {', '.join(cols)}
FROM ({features}) f
"""
