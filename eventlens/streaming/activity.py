"""Trailing host counts maintained incrementally over a stream of events.

Range windows are not available on streams, so the counts are kept as
per-second cells in ``applyInPandasWithState``. State is keyed by host *and*
a time bucket, so one busy host's history is spread over many keys; each
bucket also keeps the cells of the ``width`` seconds before it (copies of
the previous bucket's tail) as context. No row is ever dropped for
lateness: a late row updates its cell and the function re-emits every
output row whose window it touches, with a higher ``version``. The sink is
append-only; the current table is the latest version of each key, which
:func:`latest_activity` selects. State and sink progress are checkpointed,
so a restart resumes without changing results.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType)

from eventlens.constants import HOST_EVENT_IDS, HOST_WINDOW_SECONDS
from eventlens.sources.schemas import HOST_LOG

DEFAULT_BUCKET_SECONDS = 21600

OUTPUT = StructType([
    StructField("time", LongType()), StructField("host", StringType()), StructField("event_id", IntegerType()),
    StructField("is_malicious", IntegerType()), StructField("total_events", LongType()),
    StructField("total_per_event", LongType()), StructField("version", LongType())])
STATE = StructType([StructField("cells", BinaryType()), StructField("version", LongType())])
_CELL_COLUMNS = ["time", "event_id", "is_malicious", "owned", "n"]


def _updater(width: int, bucket_seconds: int, bounded: bool):
    # Everything the function uses is local, so it ships to the Python
    # workers by value and needs no package installed there.
    columns = list(_CELL_COLUMNS)

    def _pack(cells: np.ndarray) -> bytes:
        buf = io.BytesIO()
        np.savez_compressed(buf, **dict(zip(columns, cells)))
        return buf.getvalue()

    def _unpack(blob: bytes) -> np.ndarray:
        data = np.load(io.BytesIO(blob))
        return np.stack([data[c] for c in columns])

    def _summed(cells: np.ndarray) -> np.ndarray:
        """Cells in order of time, each once, with their counts added up."""
        cells = cells[:, np.lexsort(cells[-2::-1])]
        new = np.ones(cells.shape[1], bool)
        new[1:] = (cells[:-1, 1:] != cells[:-1, :-1]).any(axis=0)
        first = np.flatnonzero(new)
        counts = np.add.reduceat(cells[-1], first) if len(first) else cells[-1]
        return np.vstack([cells[:-1, first], counts])

    def _trailing(at: np.ndarray, n: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Sum of ``n`` over the places from ``start`` to ``end``, both included; ``at`` is in order."""
        total = np.concatenate([[0], np.cumsum(n)])
        return total[np.searchsorted(at, end, "right")] - total[np.searchsorted(at, start, "left")]

    def update(key, batches, state):
        host, bucket = key
        if state.hasTimedOut:
            # The watermark passed the end of this bucket: no row can reach it.
            state.remove()
            return iter([])
        # Many keys hold few rows, so the cells are plain arrays: building data frames would take most of the time.
        found = []
        for rows in batches:
            known = ~rows["is_malicious"].isna().to_numpy()
            found.append(np.stack([rows[c].to_numpy()[known].astype(np.int64) for c in columns[:-1]] + [np.ones(known.sum(), np.int64)]))
        cells = new = _summed(np.concatenate(found, axis=1))
        version = 0
        if state.exists:
            blob, version = state.get
            cells = _summed(np.concatenate([_unpack(blob), new], axis=1))
        version += 1
        state.update((_pack(cells), version))
        if bounded:
            # Rows of this bucket (and the copies it receives) are timed before
            # its end; once the watermark passes that, the state can go.
            end_ms = int((bucket + 1) * bucket_seconds * 1000)
            state.setTimeoutTimestamp(max(end_ms, state.getCurrentWatermarkMs() + 1))
        # Output rows touched: owned cells whose window [t - width, t] holds
        # a second that changed in this batch.
        time, event, label, owned, n = cells
        changed = new[0]
        touched = np.searchsorted(changed, time, "right") > np.searchsorted(changed, time - width, "left")
        touched &= owned == 1
        if not touched.any():
            return iter([])
        # One line of places for all events: each has a stretch of its own, longer than the times and a window.
        kind = np.unique(event, return_inverse=True)[1]
        place = kind * (time[-1] - time[0] + width + 1) + (time - time[0] + width)
        order = np.argsort(place, kind="stable")
        t, p = time[touched], place[touched]
        out = pd.DataFrame({"time": t, "host": host, "event_id": event[touched].astype("int32"),
                            "is_malicious": label[touched].astype("int32"),
                            "total_events": _trailing(time, n, t - width, t),
                            "total_per_event": _trailing(place[order], n[order], p - width, p),
                            "version": np.int64(version)})
        return iter([out])
    return update


def activity_updates(events: DataFrame, ids=HOST_EVENT_IDS, width: int = HOST_WINDOW_SECONDS,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     max_lateness_seconds: int | None = None) -> DataFrame:
    """Versioned trailing-count rows from a (streaming) canonical event
    DataFrame (time, host, event_id, is_malicious).

    By default no row is ever dropped and state is kept for every bucket.
    With ``max_lateness_seconds`` the stream promises that rows arrive at
    most that late: an event-time watermark trails the latest time by that
    much, rows behind it are dropped by Spark, and each bucket's state is
    removed once the watermark passes the bucket's end."""
    bucket_seconds = max(bucket_seconds, width)
    kept = events.where(F.col("event_id").isin(list(ids)) & F.col("time").isNotNull() & F.col("host").isNotNull())
    b = F.floor(F.col("time") / bucket_seconds)
    targets = F.when(F.col("time") >= (b + 1) * bucket_seconds - width, F.array(b, b + 1)).otherwise(F.array(b))
    routed = kept.select("time", "host", "event_id", "is_malicious",
                         F.posexplode(targets).alias("_copy", "bucket"))
    routed = routed.select(F.col("time").cast("bigint"), "host", F.col("event_id").cast("bigint"),
                           F.col("is_malicious").cast("bigint"), F.col("bucket").cast("bigint"),
                           F.when(F.col("_copy") == 0, 1).otherwise(0).cast("bigint").alias("owned"))
    bounded = max_lateness_seconds is not None
    timeout = GroupStateTimeout.NoTimeout
    if bounded:
        routed = (routed.withColumn("event_ts", F.timestamp_seconds("time"))
                  .withWatermark("event_ts", f"{int(max_lateness_seconds)} seconds"))
        timeout = GroupStateTimeout.EventTimeTimeout
    return routed.groupBy("host", "bucket").applyInPandasWithState(
        _updater(width, bucket_seconds, bounded), OUTPUT, STATE, "append", timeout)


def host_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """The host log as a stream of canonical events (label 0), file order.
    ``path`` is a folder; ``file_glob`` picks files in it."""
    reader = spark.readStream.schema(HOST_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    raw = reader.parquet(path)
    return raw.select(F.col("Time").cast("bigint").alias("time"), F.col("LogHost").alias("host"),
                      F.col("EventID").cast("int").alias("event_id"), F.lit(0).alias("is_malicious"))


def start_activity_stream(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None, max_lateness_seconds: int | None = None):
    updates = activity_updates(events, max_lateness_seconds=max_lateness_seconds)
    writer = (updates.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def latest_activity(spark: SparkSession, sink: str) -> DataFrame:
    """The current trailing-count table: latest version of each key."""
    rows = spark.read.parquet(sink)
    keys = ["time", "host", "event_id", "is_malicious"]
    w = Window.partitionBy(*keys).orderBy(F.col("version").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*keys, "total_events", "total_per_event"))
