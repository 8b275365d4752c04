"""Property checks of the rolling counts against brute force, and plan checks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.operators.rolling import activity_counts, entity_features

IDS = (1, 4624, 4625)
WIDTH = 100
SCHEMA = "time long, host string, event_id int, is_malicious int"

events = st.lists(
    st.tuples(st.integers(0, 400), st.sampled_from(["A", "B"]), st.sampled_from([1, 4624, 4625, 7]),
              st.integers(0, 1)),
    min_size=1, max_size=40)


def _brute_counts(rows):
    kept = [r for r in rows if r[2] in IDS]
    out = {}
    for t, h, e, m in kept:
        total = sum(1 for t2, h2, _, _ in kept if h2 == h and t - WIDTH <= t2 <= t)
        per = sum(1 for t2, h2, e2, _ in kept if h2 == h and e2 == e and t - WIDTH <= t2 <= t)
        out[(t, h, e, m)] = (total, per)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=events, bucket=st.sampled_from([None, 200, 250]))
def test_activity_matches_brute_force(spark, rows, bucket):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {(r.time, r.host, r.event_id, r.is_malicious): (r.total_events, r.total_per_event)
           for r in activity_counts(df, "host", IDS, WIDTH, bucket_seconds=bucket).collect()}
    assert got == _brute_counts(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=events)
def test_exact_sums_to_total_and_carried_dominates(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    cols = [f"event_{i}" for i in IDS]
    exact = {(r.time, r.host, r.is_malicious): r for r in
             entity_features(df, "host", IDS, WIDTH, mode="exact", bucket_seconds=200).collect()}
    carried = {(r.time, r.host, r.is_malicious): r for r in
               entity_features(df, "host", IDS, WIDTH, mode="carried", bucket_seconds=200).collect()}
    assert exact.keys() == carried.keys()
    for key, row in exact.items():
        assert sum(row[c] for c in cols) == row.total_events
        assert all(carried[key][c] >= row[c] for c in cols)


def test_relational_plans_stay_parallel_and_in_the_jvm(spark, small_dir):
    from eventlens.plans import activity, feed, profiling, timeline, users
    jobs = [activity.host_activity, activity.host_features, activity.all_host_features, users.user_activity,
            feed.batch_alerts, feed.alert_source_events, timeline.process_event_merge,
            profiling.capture_null_profile, profiling.distinct_field_values]
    for job in jobs:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan, job.__name__
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            # One task may only ever combine per-partition results: partial
            # aggregates, or row counts keyed by partition id.
            if "Exchange SinglePartition" in line:
                below = lines[i + 1]
                assert "partial_" in below or "keys=[_pid" in below, (job.__name__, below)
