"""Groups of near-duplicate documents, by an exact Jaccard join on word shingles.

Two documents link when their sets of distinct five-word shingles overlap by at
least the threshold. The join finds the exact groups that links connect, without
comparing all pairs. It does not find every link inside a large group:

1. Documents with equal sets form one class; only classes are compared.
2. Shingles are put in a global order, rare ones first. Two sets that link must
   share a shingle among the first few of each (prefix filter), so only those
   are exchanged, packed into arrays per bucket of shingle hashes.
3. Classes that share such a shingle are candidates if their sizes (length
   filter) and the shingle's places in both sets (positional filter) still allow
   a link, and so do the counts of their shingles in parts of the hash range
   (suffix filter). Longer texts have more parts, so that two long texts with
   little in common differ in them as clearly as short ones do.
4. Each candidate pair is compared once, on whole texts.

A shingle that very many classes share would give all pairs among them. Such a
group is first linked sparsely: to neighbours in size, to one centre, and then to
a few random members. Only
pairs that are still in different components afterwards are compared as well,
so no link between components is lost and a large group of copies costs about
as many comparisons as it has members.

The order uses shingle frequencies from a fixed-size table of counters, summed
over all documents. It only decides how few candidates there are: any order gives
the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.counters import text_counts
from eventlens.llm.graph import components, stored
from eventlens.llm.text import Texts, blocks_for, chunks, mix, ngrams

SHINGLE_WORDS = 5
#: A link needs 100 x shared shingles >= PERCENT x shingles of both together.
PERCENT = 80
COUNTER_BITS = 18
#: The suffix filter splits the hash range into 2 ** FEWEST_PART_BITS parts at least, with
#: PER_PART shingles each at most, on average. Counts are stored in a byte.
FEWEST_PART_BITS = 6
PER_PART = 16
_MOST = 255
#: Classes that share a shingle are paired completely up to this number, sparsely beyond.
SMALL_GROUP = 16
#: About so many random members stand for a group in the sparse round.
SPOKESMEN = 64
#: Texts that are compared with one centre in one task.
COMPARED_AT_ONCE = 256


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    starts, ends, first = texts.words()
    hashes, begin = ngrams(texts.spans(starts, ends, lower=True), first, SHINGLE_WORDS)
    for i in range(len(texts)):
        yield np.unique(hashes[begin[i] : begin[i + 1]])


def least_overlap(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    """Shared shingles that sets of these sizes need for a link."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def _class_of(shingles: np.ndarray) -> int:
    return int(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D))).astype(np.int64))


def _parts(shingles: np.ndarray) -> bytes:
    """How many shingles lie in each part of the hash range, at most `_MOST`."""
    bits = max(FEWEST_PART_BITS, (len(shingles) // PER_PART).bit_length())
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, _MOST).astype(np.uint8).tobytes()


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunks(batch.column(1)):
            size, name, parts = [], [], []
            for s in shingle_sets(Texts.of(batch.column(1)[start:end])):
                size.append(len(s))
                name.append(_class_of(s))
                parts.append(_parts(s))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[start:end], pa.array(size, pa.int64()), pa.array(name, pa.int64()), pa.array(parts, pa.binary())],
                ["id", "size", "class", "parts"],
            )


# Within a bucket, 32 bits name a shingle. Two shingles with one name only give more candidates.
_POSTING = np.dtype([("shingle", "<u4"), ("class", "<i8"), ("size", "<i4"), ("place", "<i4")])


def _postings(counts: np.ndarray, buckets: int):
    """Prefix shingles of every text as packed records, one row per bucket and batch."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, where, seen = [], [], set()
            for start, end in chunks(batch.column(0)):
                for s in shingle_sets(Texts.of(batch.column(0)[start:end])):
                    name = _class_of(s)
                    if not len(s) or name in seen:
                        continue
                    seen.add(name)
                    order = np.lexsort((s, counts[(s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))
                    first = s[order[: len(s) - (PERCENT * len(s) + 99) // 100 + 1]]
                    record = np.empty(len(first), _POSTING)
                    record["shingle"] = (first // np.uint64(buckets)).astype(np.uint32)
                    record["class"], record["size"], record["place"] = name, len(s), np.arange(len(first))
                    found.append(record)
                    where.append((first % np.uint64(buckets)).astype(np.int64))
            if found:
                records, bucket = np.concatenate(found), np.concatenate(where)
                order = np.argsort(bucket, kind="stable")
                used, at = np.unique(bucket[order], return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array([x.tobytes() for x in np.split(records[order], at[1:])], pa.binary())], ["bucket", "records"]
                )

    return packed


def _possible(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether a link is possible if the given shingle is the first that both sets share."""
    left = np.minimum(x["size"] - x["place"], y["size"] - y["place"])
    return (x["class"] != y["class"]) & (left >= least_overlap(x["size"].astype(np.int64), y["size"]))


def _candidates(table: pa.Table) -> pa.Table:
    """Candidate pairs of one bucket; the members of large groups follow as rows of their own."""
    records = np.concatenate([np.frombuffer(x.as_py(), _POSTING) for x in table.column("records")])
    records = records[np.lexsort((records["place"], records["class"], records["size"], records["shingle"]))]
    same = records["shingle"][1:] == records["shingle"][:-1]
    again = same & (records["class"][1:] == records["class"][:-1])
    records = records[np.append(True, ~again)]
    start = np.flatnonzero(np.append(True, records["shingle"][1:] != records["shingle"][:-1]))
    size = np.diff(np.append(start, len(records)))
    records, size = records[np.repeat(size > 1, size)], size[size > 1]
    start = np.cumsum(size) - size
    group = np.repeat(np.arange(len(size)), size)
    large = np.repeat(size > SMALL_GROUP, size)
    pairs = []
    for step in range(1, min(SMALL_GROUP, max(size, default=1))):
        i = np.flatnonzero((group[step:] == group[:-step]) & ((step == 1) | ~large[step:]))
        pairs.append((records[i], records[i + step]))
    if large.any():
        order = np.lexsort((records["class"], group))
        pairs.append((records[order[start][group[large]]], records[large]))
    found = np.zeros((0, 2), np.int64)
    for x, y in pairs:
        fit = _possible(x, y)
        found = np.concatenate([found, np.sort(np.stack([x["class"][fit], y["class"][fit]], 1), axis=1)])
    found = np.unique(found, axis=0)
    more = records[large]
    shingle = (table.column("bucket")[0].as_py() << 32) + more["shingle"].astype(np.int64)
    none = np.zeros(len(found), np.int64)
    return pa.table({
        "a": np.concatenate([found[:, 0], more["class"]]), "b": np.concatenate([found[:, 1], none[:0], np.zeros(len(more), np.int64)]),
        "shingle": np.concatenate([none, shingle]),
        "size": np.concatenate([none, more["size"]]), "place": np.concatenate([none, more["place"]]),
    })


def _may_link(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Whether the counts of two sets' shingles per part still allow a link.

    Where one set has more parts than the other, its neighbouring parts are added up."""
    lengths = np.array([(len(x), len(y)) for x, y in zip(a, b, strict=True)])
    fit = np.zeros(len(a), bool)
    for pair in np.unique(lengths, axis=0):
        at = np.flatnonzero((lengths == pair).all(1))
        x, y = (np.frombuffer(b"".join(side[i] for i in at), np.uint8).reshape(len(at), -1) for side in (a, b))
        full = (x == _MOST).any(1) | (y == _MOST).any(1)
        x, y = (side.reshape(len(at), pair.min(), -1).sum(2, dtype=np.int64) for side in (x, y))
        fit[at] = full | (np.minimum(x, y).sum(1) >= least_overlap(x.sum(1), y.sum(1)))
    return fit


def _suffix_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            fit = _may_link(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            yield batch.select([0, 1]).filter(pa.array(fit))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by group, its centre first; keep the others that link with it."""
    group, centre, name = None, None, None
    for batch in batches:
        a, b = [], []
        for start, end in chunks(batch.column("text")):
            part = batch.slice(start, end - start)
            rows = zip(part.column("centre").to_pylist(), part.column("part").to_pylist(), part.column("id").to_pylist(), strict=True)
            for (c, k, i), s in zip(rows, shingle_sets(Texts.of(part.column("text"))), strict=True):
                if (c, k) != group:
                    group, centre, name = (c, k), s, i
                elif i != name:
                    both = np.concatenate([centre, s])
                    both.sort()
                    if (both[1:] == both[:-1]).sum() >= least_overlap(len(centre), len(s)):
                        a.append(c)
                        b.append(i)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of classes that pass the suffix filter, as pairs (x, y) of the documents that stand for them."""
    side = classes.select("class", "first", "parts")
    known = pairs.join(side.toDF("a", "x", "parts_a"), "a").join(side.toDF("b", "y", "parts_b"), "b")
    known = known.select("x", "y", "parts_a", "parts_b").mapInArrow(_suffix_filter, "x long, y long")
    return stored(known, "pairs")


def _meetings(known: DataFrame) -> DataFrame:
    """Which documents meet where: groups (centre, part) and the ids compared there, the centre's included."""
    count = known.groupBy("x").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).alias("n"))
    known = known.join(count, "x").select(F.col("x").alias("centre"), F.pmod(F.xxhash64("y"), "n").alias("part"), "y")
    return known.select("centre", "part", F.col("y").alias("id")).unionByName(
        known.select("centre", "part", F.col("centre").alias("id")).distinct()
    )


def _links(rows: DataFrame) -> DataFrame:
    """Those pairs of documents that link, from the texts that meet."""
    rows = rows.repartition("centre", "part").sortWithinPartitions("centre", "part", F.col("id") != F.col("centre"), "id")
    return stored(rows.select("centre", "part", "id", "text").mapInArrow(_compare, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns `key`, `n_shingles` and `component_id`, one row per document.

    `component_id` is the smallest key reachable over links, the document's own
    included. Keys are integers, and rows with one key have one text. Null texts and texts without words have
    no shingles and link with nothing. Other columns are ignored."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    profiles = stored(texts.mapInArrow(_profiles, "id long, size long, class long, parts binary"), "profiles")
    classes = profiles.where("size > 0").groupBy("class").agg(F.min("id").alias("first"), F.min("parts").alias("parts"))
    only_text = texts.select("text")
    buckets = blocks_for(texts)
    counts = text_counts(only_text, shingle_sets, COUNTER_BITS)
    found = only_text.mapInArrow(_postings(counts, buckets), "bucket long, records binary")
    kind = "a long, b long, shingle long, size long, place long"
    found = stored(found.groupBy("bucket").applyInArrow(_candidates, kind), "candidates")
    likely = _likely(found.where("size = 0").select("a", "b").distinct(), classes)
    members = found.where("size > 0").select("shingle", F.col("a").alias("class"), "size", "place")
    # One join fetches the texts that meet now and, without a centre, those that later rounds may need.
    # Both sides are sorted and merged at any size: the ids grow with the documents.
    nowhere = F.lit(None).cast("long")
    later = members.select("class").distinct().join(classes, "class").select(
        nowhere.alias("centre"), nowhere.alias("part"), F.col("first").alias("id")
    )
    rows = stored(texts.join(_meetings(likely).unionByName(later).hint("merge"), "id"), "compared")
    links = _links(rows.where("centre is not null"))
    if not members.isEmpty():
        texts = rows.where("centre is null").select("id", "text")
        for sparsely in (True, False):
            apart = _likely(_still_apart(members, links, classes, sparsely), classes)
            meetings = stored(_meetings(apart), "meetings")  # so that Spark knows how few they are
            links = links.unionByName(_links(meetings.join(texts, "id")))
    reached = components(links, "a", "b")
    out = profiles.join(classes.select("class", "first"), "class", "left").join(
        reached.select(F.col("node").alias("first"), "component"), "first", "left"
    )
    return out.select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.coalesce("component", "first")).alias("component_id"),
    )


def _still_apart(members: DataFrame, links: DataFrame, classes: DataFrame, sparsely: bool) -> DataFrame:
    """Pairs of large groups whose classes the links so far have not brought together.

    Every such pair has a member outside its group's largest component, so only
    those members are paired: `sparsely` with a few random members of the group,
    otherwise with the whole rest of it."""
    reached = components(links, "a", "b").select(F.col("node").alias("first"), "component")
    named = members.join(classes.select("class", "first"), "class").join(reached, "first", "left")
    named = stored(named.select("shingle", "class", "size", "place", F.coalesce("component", "first").alias("component")), "members")
    share = named.groupBy("shingle", "component").count()
    main = share.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n"), F.sum("count").alias("members"))
    named = named.join(main.where("n > 1").drop("n"), "shingle")
    outside = named.where("component <> main").select(
        "shingle", *(F.col(c).alias(f"{c}_x") for c in ("class", "size", "place", "component"))
    )
    if sparsely:
        chance = F.pmod(F.xxhash64("shingle", "class"), F.lit(1 << 30)) / (1 << 30)
        named = named.where(chance * F.col("members") < SPOKESMEN)
    left = F.least(F.col("size") - F.col("place"), F.col("size_x") - F.col("place_x"))
    fits = left * (100 + PERCENT) >= PERCENT * (F.col("size") + F.col("size_x"))
    pairs = outside.join(named, "shingle").where((F.col("component") != F.col("component_x")) & fits)
    return pairs.select(F.least("class", "class_x").alias("a"), F.greatest("class", "class_x").alias("b")).distinct()
