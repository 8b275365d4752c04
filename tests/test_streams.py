"""Streams equal their batch counterparts across restarts and late rows."""

import os
import tempfile
import time

import pandas as pd
import pyarrow.parquet as pq

import pytest

from eventlens.plans import activity
from eventlens.streaming.activity import host_log_stream, latest_activity, start_activity_stream
from helpers import rows_of, sf_dir


def _split_table(src, folder, parts, names):
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, names(i)))


def _same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(rows_of(a.toPandas()), key=key) == sorted(rows_of(b.toPandas()), key=key)


def test_activity_stream_with_late_rows_and_restart(spark):
    data = sf_dir("sf0.01")
    src = tempfile.mkdtemp(prefix="log-src-")
    work = tempfile.mkdtemp(prefix="log-run-")
    staged = tempfile.mkdtemp(prefix="log-all-")
    # File order keeps the late rows late: each later file may hold rows
    # timed before rows already seen.
    _split_table(f"{data}/host_log.parquet", staged, 5, lambda i: f"part-{i}.parquet")
    parts = sorted(os.listdir(staged))
    for p in parts[:3]:
        os.link(os.path.join(staged, p), os.path.join(src, p))
    start_activity_stream(host_log_stream(spark, src, max_files_per_trigger=1), f"{work}/sink",
                          f"{work}/ck").awaitTermination()
    for p in parts[3:]:
        os.link(os.path.join(staged, p), os.path.join(src, p))
    start_activity_stream(host_log_stream(spark, src, max_files_per_trigger=1), f"{work}/sink",
                          f"{work}/ck").awaitTermination()
    _same(latest_activity(spark, f"{work}/sink"), activity.all_host_activity(spark, data))


def test_activity_stream_with_lateness_bound(spark):
    data = sf_dir("sf0.01")
    src = tempfile.mkdtemp(prefix="log-src-")
    work = tempfile.mkdtemp(prefix="log-run-")
    _split_table(f"{data}/host_log.parquet", src, 4, lambda i: f"part-{i}.parquet")
    # Rows arrive at most six hours late: a seven-hour bound drops nothing,
    # while six-hour buckets already expire behind the watermark.
    start_activity_stream(host_log_stream(spark, src, max_files_per_trigger=1), f"{work}/sink",
                          f"{work}/ck", max_lateness_seconds=25200).awaitTermination()
    _same(latest_activity(spark, f"{work}/sink"), activity.all_host_activity(spark, data))


def test_a_key_with_few_rows_costs_little():
    from eventlens.streaming.activity import _updater

    class State:
        exists, hasTimedOut = False, False

        def update(self, value):
            self.value = value

    rows = pd.DataFrame({"time": [5, 5, 9, 2000], "event_id": [1, 1, 3, 1], "is_malicious": 0, "owned": [1, 1, 1, 1]})
    update, seconds = _updater(1800, 21600, False), []
    for _ in range(5):
        start = time.perf_counter()
        for _ in range(20):
            found = next(update(("h", 0), iter([rows]), State()))
        seconds.append(time.perf_counter() - start)
    assert found[["time", "event_id", "total_events", "total_per_event"]].values.tolist() == [[5, 1, 2, 2], [9, 3, 3, 1], [2000, 1, 1, 1]]
    assert min(seconds) / 20 < 0.005
