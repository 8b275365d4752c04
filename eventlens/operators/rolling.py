"""Trailing-window event counts and per-entity feature tables.

Every frame is ``[t - width, t]`` over integer seconds, both ends inclusive,
so events in the same second see each other and repeated rows all count.

Plan, chosen for very large logs with a few very busy hosts:

1. **Per-second profile.** One hash aggregate per (entity, second) gives the
   total, one conditional count per watched id, and a 64-bit mask of the
   (id, label) pairs that occurred, all fixed-width buffers in generated
   code. Partial aggregation runs map-side, so a host that holds a third of
   all rows still ships at most one row per active second.
2. **Running sums, not sliding frames.** A count over ``[t-w, t]`` is the
   running sum up to ``t`` minus the running sum up to ``t-w-1``. Spark
   evaluates both growing frames incrementally, where a sliding frame would
   re-aggregate its whole buffer on every row.
3. **Time buckets.** Window partitions are (entity, bucket) rather than the
   entity alone, and each bucket also receives a copy of the rows in the
   ``reach`` seconds before it. A long history of one hot host is then spread
   over many tasks; copies only serve as context and are dropped after.
4. **Carried values** (the latest count of an event within the window) come
   from a running ``last`` and a running ``max`` of occurrence time over the
   same ordering, so they add a window node but no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.constants import HOST_EVENT_IDS, HOST_WINDOW_SECONDS

# Default time bucket for splitting one entity's history over tasks. Buckets grow
# where a window reaches further back than this.
DEFAULT_BUCKET_SECONDS = 21600

# Ids whose (id, label) pairs share one 64-bit mask.
IDS_PER_MASK = 31

_B, _OWN = "_bucket", "_owned"


def _as_list(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _bucketed(df: DataFrame, time: str, reach: int, bucket_seconds: int | None) -> DataFrame:
    """Tag rows with a time bucket and copy the last ``reach`` seconds of each
    bucket into the next one, flagged as not owned."""
    if not bucket_seconds:
        return df.withColumn(_B, F.lit(0)).withColumn(_OWN, F.lit(True))
    bucket_seconds = max(bucket_seconds, reach)
    b = F.floor(F.col(time) / F.lit(bucket_seconds))
    targets = F.when(F.col(time) >= (b + 1) * bucket_seconds - reach,
                     F.array(b, b + 1)).otherwise(F.array(b))
    return (df.select("*", F.posexplode(targets).alias("_copy", _B))
            .withColumn(_OWN, F.col("_copy") == 0).drop("_copy"))


def _trailing(col: Column, spec, time: str, width: int):
    """Sum of ``col`` over ``[t - width, t]`` as a difference of running sums."""
    upto = spec.orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    before = spec.orderBy(time).rangeBetween(Window.unboundedPreceding, -(width + 1))
    return F.sum(col).over(upto) - F.coalesce(F.sum(col).over(before), F.lit(0))


def second_profile(events: DataFrame, entity, ids=HOST_EVENT_IDS,
                   label: str | None = "is_malicious", time: str = "time",
                   event: str = "event_id") -> DataFrame:
    """One row per (entity, second) with watched events.

    Columns: entity keys, ``time``, ``_n`` (all watched events), ``_n1..`` one
    count per id in vocabulary order, and ``_keys``: the set of
    (position of id, label) pairs present. Labels are 0 or 1 (null counts
    as 0); any other label is an error. Rows with a null time, entity or id, or an unwatched id, are not
    counted.
    """
    keys = _as_list(entity)
    ids = list(ids)
    vocab = F.array(*[F.lit(i) for i in ids])
    watched = events.where(F.col(event).isin(ids) & F.col(time).isNotNull())
    for k in keys:
        watched = watched.where(F.col(k).isNotNull())
    pos = F.array_position(vocab, F.col(event)).cast("int")
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col(event) == i).alias(f"_n{k}") for k, i in enumerate(ids)]
    # Labels are binary, so the (id, label) pairs present fit 64-bit masks: the aggregate
    # keeps fixed-width buffers and stays a code-generated hash aggregate.
    lab = F.lit(0)
    if label:
        lab = F.coalesce(F.col(label), F.lit(0))
        lab = F.when(lab.isin(0, 1), lab).otherwise(F.raise_error(F.lit("labels must be 0 or 1")).cast("int"))
    for m in range(0, len(ids), IDS_PER_MASK):
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), ((pos - 1 - m) * 2 + lab).cast("int"))
        here = F.when((pos > m) & (pos <= m + IDS_PER_MASK), bit)
        aggs.append(F.coalesce(F.bit_or(here), F.lit(0)).alias(f"_mask{m // IDS_PER_MASK}"))
    prof = watched.groupBy(*keys, time).agg(*aggs)
    # Decode the masks with plain expressions (no lambdas): one optional
    # struct per bit, nulls compacted away.
    pairs = [F.when(F.col(f"_mask{k // IDS_PER_MASK}").bitwiseAND(F.lit(1 << (2 * (k % IDS_PER_MASK) + v))) != 0,
                    F.struct(F.lit(k + 1).alias("i"), (F.lit(v) if label else F.lit(None)).cast("int").alias("label")))
             for k in range(len(ids)) for v in (0, 1)]
    return prof.withColumn("_keys", F.array_compact(F.array(*pairs)))


def labels_present(prof: DataFrame) -> Column:
    """Distinct labels of a profile row, from its masks."""
    mask = reduce(lambda a, b: a.bitwiseOR(b), [F.col(c) for c in prof.columns if c.startswith("_mask")])
    even = sum(1 << (2 * i) for i in range(IDS_PER_MASK))
    return F.array_compact(F.array(F.when(mask.bitwiseAND(F.lit(even)) != 0, F.lit(0)),
                                   F.when(mask.bitwiseAND(F.lit(even << 1)) != 0, F.lit(1))))


def rolling_profile(events: DataFrame, entity, ids=HOST_EVENT_IDS, width: int = HOST_WINDOW_SECONDS,
                    label: str | None = "is_malicious", carried: bool = True, time: str = "time",
                    event: str = "event_id", bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per (entity, second): exact trailing counts ``_x`` (total) and
    ``_x0..`` per id and, when ``carried``, ``_c0..``: the exact count at the
    latest second within ``[t-width, t]`` at which that id occurred, else 0.
    """
    keys = _as_list(entity)
    ids = list(ids)
    prof = second_profile(events, keys, ids, label, time, event)
    reach = 2 * width if carried else width
    prof = _bucketed(prof, time, reach, bucket_seconds)
    spec = Window.partitionBy(*keys, _B)
    exact = {"_x": _trailing(F.col("_n"), spec, time, width)}
    exact.update({f"_x{k}": _trailing(F.col(f"_n{k}"), spec, time, width) for k in range(len(ids))})
    out = prof.withColumns(exact)
    if carried:
        upto = spec.orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
        carry = {}
        for k in range(len(ids)):
            seen = F.col(f"_n{k}") > 0
            last_value = F.last(F.when(seen, F.col(f"_x{k}")), ignorenulls=True).over(upto)
            last_time = F.max(F.when(seen, F.col(time))).over(upto)
            carry[f"_c{k}"] = F.when(last_time >= F.col(time) - width, last_value).otherwise(F.lit(0))
        out = out.withColumns(carry)
    return out.where(F.col(_OWN))


def activity_counts(events: DataFrame, entity: str = "host", ids=HOST_EVENT_IDS,
                    width: int = HOST_WINDOW_SECONDS, label: str | None = "is_malicious",
                    time: str = "time", event: str = "event_id",
                    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Trailing counts per entity and per entity and event, for watched ids.

    The id filter comes first, so totals cover watched events only. One row
    per distinct (time, entity, event_id[, label]) with ``total_events`` (all
    watched events of the entity in the window, either label) and
    ``total_per_event`` (the same for its event id).
    """
    ids = list(ids)
    prof = rolling_profile(events, entity, ids, width, label, carried=False, time=time,
                           event=event, bucket_seconds=bucket_seconds)
    vocab = F.array(*[F.lit(i) for i in ids])
    counts = F.array(*[F.col(f"_x{k}") for k in range(len(ids))])
    exploded = prof.select(time, entity, F.col("_x").alias("total_events"),
                           counts.alias("_xs"), F.explode("_keys").alias("_k"))
    cols = [F.col(time).cast("bigint").alias("time"), F.col(entity),
            F.element_at(vocab, F.col("_k.i")).cast("int").alias("event_id")]
    if label:
        cols.append(F.col("_k.label").cast("int").alias(label))
    cols += [F.col("total_events").cast("bigint"),
             F.element_at(F.col("_xs"), F.col("_k.i")).cast("bigint").alias("total_per_event")]
    return exploded.select(*cols)


def entity_features(events: DataFrame, entity: str = "host", ids=HOST_EVENT_IDS,
                    width: int = HOST_WINDOW_SECONDS, label: str | None = "is_malicious",
                    mode: str = "carried", time: str = "time", event: str = "event_id",
                    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Wide feature table: one row per distinct (time, entity[, label]).

    ``total_events`` is the entity's watched events in ``[t-width, t]``.
    ``event_<id>`` is, in ``carried`` mode, the trailing count of that id at
    the latest second within the window when it occurred (so values can be
    up to ``2*width`` old and sum to more than the total); in ``exact`` mode
    it is the id's own trailing count. When both labels occur in one second
    the two rows carry equal features.
    """
    if mode not in ("carried", "exact"):
        raise ValueError("mode must be 'carried' or 'exact'")
    ids = list(ids)
    carried = mode == "carried"
    prof = rolling_profile(events, entity, ids, width, label, carried=carried, time=time,
                           event=event, bucket_seconds=bucket_seconds)
    prefix = "_c" if carried else "_x"
    feats = [F.col(f"{prefix}{k}").cast("bigint").alias(f"event_{i}") for k, i in enumerate(ids)]
    head = [F.col(time).cast("bigint").alias("time"), F.col(entity),
            F.col("_x").cast("bigint").alias("total_events")]
    if label:
        return prof.select(*head, F.explode(labels_present(prof)).alias(label), *feats)
    return prof.select(*head, *feats)


def rolling_counts_by_event(events: DataFrame, entity: str, width: int, time: str = "time",
                            event: str = "event_id",
                            bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Trailing counts for an open event vocabulary, one row per input row.

    For every row: ``total_events`` = rows of the same entity with time in
    ``[t-width, t]``; ``total_per_event`` = those that also share its event.
    Null entity and null event each form their own group. Rows are first
    reduced to (entity, second, event) counts, windowed at that grain, and
    expanded back to one row per input row.
    """
    base = events.where(F.col(time).isNotNull())
    per = base.groupBy(entity, time, event).agg(F.count(F.lit(1)).alias("_n"))
    per = _bucketed(per, time, width, bucket_seconds)
    by_entity = Window.partitionBy(entity, _B)
    by_event = Window.partitionBy(entity, _B, event)
    # The entity-wide window is evaluated first: its hash partitioning on
    # (entity, bucket) also satisfies the finer (entity, bucket, event)
    # clustering, so the second window only re-sorts.
    out = per.withColumn("total_events", _trailing(F.col("_n"), by_entity, time, width))
    out = out.withColumn("total_per_event", _trailing(F.col("_n"), by_event, time, width))
    out = out.where(F.col(_OWN))
    return out.select(F.col(time).cast("bigint").alias("time"), F.col(entity), F.col(event),
                      F.col("total_events").cast("bigint"), F.col("total_per_event").cast("bigint"),
                      F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_r")).drop("_r")


def rolling_total(events: DataFrame, entity, width: int, time: str = "time") -> DataFrame:
    """Adds ``total_events``: the entity's rows in ``[t-width, t]``, per row."""
    keys = _as_list(entity)
    spec = Window.partitionBy(*keys)
    return events.withColumn("total_events", _trailing(F.lit(1), spec, time, width))


def rolling_per_event(events: DataFrame, entity, width: int, time: str = "time",
                      event: str = "event_id") -> DataFrame:
    """Adds ``total_per_event``: the entity's rows of the same event in the window."""
    keys = _as_list(entity) + [event]
    spec = Window.partitionBy(*keys)
    return events.withColumn("total_per_event", _trailing(F.lit(1), spec, time, width))


def carry_forward(df: DataFrame, cols, entity, width: int, time: str = "time") -> DataFrame:
    """Replace each column by its last non-null value at most ``width``
    seconds old (same entity), else null. All columns in one projection over
    growing frames: a running ``last`` plus the running time of the last
    non-null value."""
    keys = _as_list(entity)
    upto = Window.partitionBy(*keys).orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    out = {}
    for c in cols:
        value = F.last(F.col(c), ignorenulls=True).over(upto)
        seen = F.max(F.when(F.col(c).isNotNull(), F.col(time))).over(upto)
        out[c] = F.when(seen >= F.col(time) - width, value)
    return df.withColumns(out)


def sum_columns(cols) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])
