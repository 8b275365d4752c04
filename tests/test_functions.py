"""Time parsing, remapping and indicator functions."""

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions.indicators import event_ratios, with_indicators
from eventlens.functions.timefmt import epoch_seconds, parse_utc, seconds_of_day, shift_back
from eventlens.operators.remap import global_positions, host_assignment


def test_seconds_of_day(spark):
    cases = [("2020-10-22 04:29:47", 16187), ("2019-03-19 23:59:59.999", 86399),
             ("2020-10-22T04:29:47.123Z", 16187), (" 2020-10-22 04:29:47+00:00 ", 16187),
             ("junk", None), ("", None), (None, None), ("10/22/2020 4:29 PM", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(seconds_of_day("s")).collect()]
    assert got == [e for _, e in cases]


def test_shift_and_epoch(spark):
    df = spark.createDataFrame([("2020-10-22 04:29:47",), ("2021-06-11 21:08:14",), ("bad",)], "s string")
    first = df.select(shift_back(parse_utc("s"), 50, 9, 22).alias("t")).select("t", epoch_seconds("t").alias("e"))
    rows = first.collect()
    assert rows[0].t == dt.datetime(1969, 12, 31, 4, 29, 47) and rows[0].e == -70213
    assert rows[2].t is None and rows[2].e is None
    second = df.select(epoch_seconds(shift_back(parse_utc("s"), 51, 5, 10)).alias("e")).collect()
    assert second[1].e == 76094


def test_parse_utc_fraction_and_zone(spark):
    df = spark.createDataFrame([("2024-09-08 20:01:43.186285999+00:00",), ("2024-09-08 22:01:43+02:00",),
                                ("2024-03-31 00:00:00",), ("2024-02-30 00:00:00",)], "s string")
    rows = df.select(parse_utc("s").alias("t")).collect()
    assert rows[0].t == dt.datetime(2024, 9, 8, 20, 1, 43, 186285)
    assert rows[1].t == dt.datetime(2024, 9, 8, 20, 1, 43)
    assert rows[3].t is None
    clamped = df.select(shift_back(parse_utc("s"), 0, 1, 0).alias("t")).collect()[2].t
    assert clamped == dt.datetime(2024, 2, 29)


def test_host_assignment_round_robin(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,), ("a",), ("B",)], "Computer string")
    got = {r.computer: r.target for r in host_assignment(df, "Computer", ["X", "Y"]).collect()}
    # Byte order puts upper case first: B, a, b, c.
    assert got == {"B": "X", "a": "Y", "b": "X", "c": "Y"}


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(7)
    rows = global_positions(df, "k", "pos").collect()
    assert sorted(r.pos for r in rows) == list(range(5000))
    assert all(r.pos == r.k for r in rows)


def test_indicators_and_ratios(spark):
    df = spark.createDataFrame([(4, 1, 3, 2, 0, 0, 0)],
                               "total_events long, event_1 long, event_4624 long, event_4625 long, "
                               "event_4648 long, event_4672 long, event_10 long")
    row = event_ratios(with_indicators(df), ["event_1", "total_authN_events", "hash_attack", "phishing"]).first()
    assert (row.total_authN_events, row.hash_attack, row.phishing) == (1.25, 0.75, 0.25)
    assert row.event_1 == 0.25


def test_runner_writes_result_and_rejects(spark, tmp_path):
    from eventlens.plans import run
    from helpers import sf_dir
    out = str(tmp_path / "activity")
    run.JOBS["host_activity"](spark, sf_dir("sf0.001"), out)
    assert spark.read.parquet(f"{out}/result").count() > 0
    assert "reject_reason" in spark.read.parquet(f"{out}/rejects").columns
    csv_out = str(tmp_path / "users")
    run.JOBS["user_activity"](spark, sf_dir("sf0.001"), csv_out)
    first = open(next((tmp_path / "users" / "result").glob("part-*.csv"))).readline()
    assert not first.startswith("time,")
