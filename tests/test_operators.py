"""Row-level windows, relational helpers and profiles on small built rows."""

from eventlens.operators.profile import distinct_values, event_coverage, frequencies, null_profile, pivot_counts
from eventlens.operators.relational import (align_features, conform, drop_incomplete, fill_zero,
                                            keep_entities, keep_events, merge_sources, split_rejects)
from eventlens.operators.remap import flagged_rows, remap_entities
from eventlens.operators.rolling import carry_forward, rolling_per_event, rolling_total

SCHEMA = "time long, host string, event_id int"
ROWS = [(0, "A", 4624), (0, "A", 4624), (1000, "A", 4624), (1800, "A", 4625), (1801, "A", 1),
        (1801, "A", 4625), (2801, "A", 1), (5000, "A", 4625), (1000, "B", 4624)]


def test_row_level_totals_and_per_event(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = rolling_per_event(rolling_total(df, "host", 1800), "host", 1800)
    got = sorted((r.time, r.host, r.event_id, r.total_events, r.total_per_event) for r in out.collect())
    assert got == sorted([(0, "A", 4624, 2, 2), (0, "A", 4624, 2, 2), (1000, "A", 4624, 3, 3),
                          (1800, "A", 4625, 4, 1), (1801, "A", 1, 4, 1), (1801, "A", 4625, 4, 2),
                          (2801, "A", 1, 4, 2), (5000, "A", 4625, 1, 1), (1000, "B", 4624, 1, 1)])


def test_carry_forward_keeps_values_within_the_window(spark):
    df = spark.createDataFrame([(0, "A", 5), (100, "A", None), (1900, "A", None), (2000, "A", 7), (2100, "B", None)],
                               "time long, host string, v long")
    got = {(r.time, r.host): r.v for r in carry_forward(df, ["v"], "host", 1800).collect()}
    assert got == {(0, "A"): 5, (100, "A"): 5, (1900, "A"): None, (2000, "A"): 7, (2100, "B"): None}


def test_relational_helpers(spark):
    df = spark.createDataFrame([("1", "h1", None), ("x", "h2", 3), (None, "h1", 4)], "t string, h string, e int")
    conformed = conform(df, {"t": "time", "h": "host", "e": "event_id"}, {"time": "bigint"})
    assert [r.time for r in conformed.collect()] == [1, None, None]
    assert keep_events(conformed, [3, 4]).count() == 2
    hosts = df.sparkSession.createDataFrame([("h1",)], "name string")
    assert keep_entities(conformed, "host", hosts).count() == 2
    assert keep_entities(conformed, "host", ["h2"]).count() == 1
    assert drop_incomplete(conformed).count() == 0
    assert fill_zero(conformed, ["event_id"]).where("event_id = 0").count() == 1
    aligned = align_features(conformed, ["event_id", "event_9"], keep=["host"])
    assert aligned.columns == ["host", "event_id", "event_9"]
    assert merge_sources(conformed, conformed.select("host")).count() == 6
    good, bad = split_rejects(conformed, conformed.time.isNull(), "no time")
    assert good.count() == 1 and bad.first().reject_reason == "no time"
    assert flagged_rows(conformed, conformed.where("time = 1"), ["host"]).count() == 2


def test_remap_keeps_every_row_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "Computer string")
    got = sorted((r.Computer or "") for r in remap_entities(df, "Computer", ["X", "Y"]).collect())
    assert got == ["", "X", "Y", "Y"]


def test_profiles(spark):
    df = spark.createDataFrame([(1, "a", 0.5), (1, None, float("nan")), (None, "a", None), (2, "", 1.0)],
                               "EventID int, s string, d double")
    freq = {r.EventID: r.row_count for r in frequencies(df, "EventID").collect()}
    assert freq == {1: 2, None: 1, 2: 1}
    prof = {r.column_name: (r.null_count, r.non_null_count, r.all_null) for r in null_profile(df, "t").collect()}
    assert prof == {"EventID": (1, 3, False), "s": (1, 3, False), "d": (2, 2, False)}
    cov = {r.event_id: r.events for r in event_coverage(df, [1, 2, 3], "cap").collect()}
    assert cov == {1: 2, 2: 1, 3: 0}
    values = {(r.column_name, r.value) for r in distinct_values(df, ["EventID", "s"]).collect()}
    assert values == {("EventID", "1"), ("EventID", None), ("EventID", "2"), ("s", "a"), ("s", None), ("s", "")}


def test_pivot_counts_with_given_ids(spark):
    df = spark.createDataFrame([(1, "u", 4624, 3), (1, "u", 4625, 1), (2, "u", 4624, 2)],
                               "time long, username string, event_id int, total_per_event long")
    rows = {r.time: (r.event_4624, r.event_4625, r.event_4627)
            for r in pivot_counts(df, ["time", "username"], [4624, 4625, 4627]).collect()}
    assert rows == {1: (3, 1, None), 2: (2, None, None)}
