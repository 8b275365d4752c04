"""Trailing counts and feature tables on hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from eventlens.operators.rolling import activity_counts, entity_features, rolling_counts_by_event

IDS = (1, 4624, 4625)
SCHEMA = "time long, host string, event_id int, is_malicious int"
ROWS = [(0, "A", 4624, 0), (0, "A", 4624, 0), (1000, "A", 4624, 0), (1800, "A", 4625, 0),
        (1801, "A", 1, 1), (1801, "A", 4625, 0), (2000, "A", 9999, 0), (2801, "A", 1, 1),
        (5000, "A", 4625, 0), (1000, "B", 4624, 0), (None, "A", 1, 0), (100, None, 1, 0)]

ACTIVITY = {
    (0, "A", 4624, 0): (2, 2), (1000, "A", 4624, 0): (3, 3), (1800, "A", 4625, 0): (4, 1),
    (1801, "A", 1, 1): (4, 1), (1801, "A", 4625, 0): (4, 2), (2801, "A", 1, 1): (4, 2),
    (5000, "A", 4625, 0): (1, 1), (1000, "B", 4624, 0): (1, 1),
}
CARRIED = {
    (0, "A", 0): (2, [0, 2, 0]), (1000, "A", 0): (3, [0, 3, 0]), (1800, "A", 0): (4, [0, 3, 1]),
    (1801, "A", 0): (4, [1, 3, 2]), (1801, "A", 1): (4, [1, 3, 2]), (2801, "A", 1): (4, [2, 0, 2]),
    (5000, "A", 0): (1, [0, 0, 1]), (1000, "B", 0): (1, [0, 1, 0]),
}
EXACT = dict(CARRIED)
EXACT[(1801, "A", 0)] = (4, [1, 1, 2])
EXACT[(1801, "A", 1)] = (4, [1, 1, 2])


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("bucket", [None, 21600, 3600])
def test_activity_counts(events, bucket):
    rows = activity_counts(events, "host", IDS, 1800, bucket_seconds=bucket).collect()
    got = {(r.time, r.host, r.event_id, r.is_malicious): (r.total_events, r.total_per_event) for r in rows}
    assert len(rows) == len(got)
    assert got == ACTIVITY


@pytest.mark.parametrize("mode,expected", [("carried", CARRIED), ("exact", EXACT)])
@pytest.mark.parametrize("bucket", [None, 3600])
def test_entity_features(events, mode, expected, bucket):
    df = entity_features(events, "host", IDS, 1800, mode=mode, bucket_seconds=bucket)
    assert df.columns == ["time", "host", "total_events", "is_malicious", "event_1", "event_4624", "event_4625"]
    got = {(r.time, r.host, r.is_malicious): (r.total_events, [r.event_1, r.event_4624, r.event_4625])
           for r in df.collect()}
    assert got == expected


def test_carried_ratio_overshoot(events):
    row = entity_features(events, "host", IDS, 1800).where("time = 1801 and is_malicious = 0").first()
    assert (row.event_1 + row.event_4624 + row.event_4625) / row.total_events == pytest.approx(1.5)


def test_bucket_copies_never_leak(spark):
    # Dense seconds across several bucket edges: results must not depend on
    # the bucket size.
    rows = [(t, "H", (1, 4624, 4625)[t % 3], t % 2) for t in range(0, 20000, 7)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = entity_features(df, "host", IDS, 1800, bucket_seconds=None).orderBy("time", "is_malicious").collect()
    b = entity_features(df, "host", IDS, 1800, bucket_seconds=3600).orderBy("time", "is_malicious").collect()
    assert a == b


def test_open_vocabulary_counts(spark):
    # The disabled inline example: group a at 26, 29, 374; group b at 6050,
    # 6989, 8888; one-hour window.
    rows = [(26, "a", 1), (29, "a", 1), (374, "a", 1), (6050, "b", 1), (6989, "b", 1), (8888, "b", 1)]
    df = spark.createDataFrame(rows, "time long, username string, event_id int")
    got = sorted((r.username, r.time, r.total_events) for r in
                 rolling_counts_by_event(df, "username", 3600, bucket_seconds=None).collect())
    assert [g[2] for g in got] == [1, 2, 3, 1, 2, 3]


def test_open_vocabulary_keeps_every_row_and_null_groups(spark):
    rows = [(10, None, 5), (10, None, 5), (20, None, None), (20, "u", 5), (4000, None, 5)]
    df = spark.createDataFrame(rows, "time long, username string, event_id int")
    out = rolling_counts_by_event(df, "username", 3600, bucket_seconds=3600).collect()
    assert len(out) == 5
    got = sorted((r.time, r.username or "", r.event_id or 0, r.total_events, r.total_per_event) for r in out)
    assert got == [(10, "", 5, 2, 2), (10, "", 5, 2, 2), (20, "", 0, 3, 1), (20, "u", 5, 1, 1),
                   (4000, "", 5, 1, 1)]


def test_rolling_plan_has_no_python_and_aggregates_first(events):
    plan = entity_features(events, "host", IDS, 1800)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan


def test_any_number_of_ids_gives_the_same_rows(events):
    """More ids than one mask holds, with the watched ones at both ends of the vocabulary."""
    many = (1, *range(100, 140), 4624, 4625)
    few = {tuple(r) for r in activity_counts(events, "host", IDS, 1800).collect()}
    assert {tuple(r) for r in activity_counts(events, "host", many, 1800).collect()} == few
    names = ["time", "host", "is_malicious", "total_events", *(f"event_{i}" for i in IDS)]
    few = {tuple(r) for r in entity_features(events, "host", IDS, 1800).select(names).collect()}
    assert {tuple(r) for r in entity_features(events, "host", many, 1800).select(names).collect()} == few


def test_labels_are_binary(events):
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        activity_counts(events.withColumn("is_malicious", F.lit(2)), "host", IDS, 1800).collect()


def test_windows_may_be_longer_than_a_bucket(spark):
    width = 14400
    rows = [(t, "A", 1, 0) for t in range(0, 86400, 1700)]
    found = entity_features(spark.createDataFrame(rows, SCHEMA), "host", IDS, width, bucket_seconds=3600)
    expected = {t: sum(t - width <= s <= t for s, *_ in rows) for t, *_ in rows}
    assert {r.time: r.total_events for r in found.collect()} == expected
    assert {r.time: r.event_1 for r in found.collect()} == expected
