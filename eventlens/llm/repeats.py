"""Remove long passages that repeat anywhere in a corpus, byte for byte.

A byte goes if some 100-byte string over it also starts earlier: in a document
with a smaller key, or further ahead in the same one. The first copy stays.

Sorting the suffixes at every byte would exchange the corpus a hundred times
over. Every 100-byte string therefore names one anchor in itself: the start of
its 32-byte gram with the smallest hash. Equal strings have equal anchors, so it
is enough to sort the suffixes that start at anchors:

1. Count the anchor grams. Strings around a gram that occurs once are unique.
2. Each block of documents sorts the suffixes at its repeated anchors and sends
   them as front-coded runs: each suffix without the bytes it shares with the one
   before. Anchors with the same surroundings as an earlier one in the block are
   settled there and not sent, so copies cost little.
3. Each part of the suffix array merges its runs with a loser tree. A suffix
   carries the length of the prefix it is known to share with the last one
   written; suffixes that differ in this length are in order without a look at
   their bytes, and others are compared behind it only.
4. Shared prefixes in suffix order, and shared bytes to the left of the anchors,
   tell which strings are equal; all but the earliest are marked.

An anchor gram that very many documents share would fill one part. Its suffixes
are sent once for each 100-byte string instead, and spread by that string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.llm.text import Texts, blocks_for, chunks, mix, powers

LENGTH = 100
GRAM = 32
REACH = LENGTH - GRAM  # an anchor lies at most so far into its string
#: Blocks that share a gram from which its suffixes are spread by string.
MANY_BLOCKS = 5000

_GRAM = np.dtype([("gram", "<u8"), ("block", "<u4"), ("many", "u1")])
_SUFFIX = np.dtype([("id", "<i8"), ("place", "<i8"), ("near", "u1"), ("far", "u1"), ("known", "u1")])
_SPAN = np.dtype([("id", "<i8"), ("start", "<i8"), ("end", "<i8")])
#: Strings looked at together: a place among them takes 24 bits.
_SLICE = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)
#: Places in a document's second row start at 1 << ROW_BITS, and so on, so that a key and a place name one byte.
ROW_BITS = 32
#: Stands for a null key, which comes last.
NO_KEY = (1 << 63) - 1


def _least(grams: np.ndarray) -> np.ndarray:
    """Place of the smallest gram among each one and the REACH that follow it; of equal ones the first."""
    least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return (np.minimum(least[: len(grams) - REACH], least[REACH + 1 - width :]) & _PLACE).astype(np.int64)


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions in the data, the first and last start of the strings they stand for, and their grams' hashes."""
    n = len(texts.data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    total = texts.prefix_hashes()
    grams = mix((total[GRAM:] - total[:-GRAM]) * powers(n + 1, inverse=True)[: n - GRAM + 1])
    place = np.concatenate([_least(grams[a : a + _SLICE + REACH]) + a for a in range(0, n - LENGTH + 1, _SLICE)])
    start = np.arange(len(place))
    whole = np.zeros(len(place), bool)
    for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
        whole[a : max(a, b - LENGTH + 1)] = True
    start, place = start[whole], place[whole]
    if not len(start):
        return start, start, start, np.zeros(0, np.uint64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)))
    return place[new], start[new], start[np.append(new[1:], len(start)) - 1], grams[place[new]]


def _window(data: np.ndarray, start: np.ndarray, size: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """The next `size` bytes from each start, forwards or backwards, filled up with zeros."""
    at = start[:, None] + step * np.arange(width)
    return np.where(np.arange(width) < size[:, None], data[np.clip(at, 0, len(data) - 1)], 0).astype(np.uint8)


def _shared(rows: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the row before; 0 for the first."""
    if len(rows) < 2:
        return np.zeros(len(rows), np.int64)
    differ = rows[1:] != rows[:-1]
    return np.append(0, np.where(differ.any(1), differ.argmax(1), rows.shape[1]))


def _order(rows: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")


def _anchor_grams(buckets: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start, end in chunks(batch.column(1)):
                texts = Texts.of(batch.column(1)[start:end])
                place, _, _, grams = anchors(texts)
                blocks = batch.column(0)[start:end].to_numpy(zero_copy_only=False)
                records = np.zeros(len(place), _GRAM)
                records["gram"] = grams
                records["block"] = blocks[np.searchsorted(texts.offsets, place, "right") - 1]
                found.append(records)
            records = np.concatenate(found)
            if len(records):
                records = records[np.lexsort((records["block"], records["gram"], records["gram"] % np.uint64(buckets)))]
                new = np.flatnonzero(np.append(True, records[["gram", "block"]][1:] != records[["gram", "block"]][:-1]))
                more = np.diff(np.append(new, len(records))) > 1
                records = records[new]
                records["many"] = more
                bucket = (records["gram"] % np.uint64(buckets)).astype(np.int64)
                used, at = np.unique(bucket, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([x.tobytes() for x in np.split(records, at[1:])], pa.binary())], ["bucket", "grams"])

    return packed


def _repeated(table: pa.Table) -> pa.Table:
    """Of one bucket, the grams that occur again, for each block that has them."""
    records = np.concatenate([np.frombuffer(x.as_py(), _GRAM) for x in table.column("grams")])
    records = records[np.argsort(records["gram"], kind="stable")]
    new = np.flatnonzero(np.append(True, records["gram"][1:] != records["gram"][:-1]))
    size = np.diff(np.append(new, len(records)))
    again = np.repeat((size > 1) | np.maximum.reduceat(records["many"], new).astype(bool), size)
    records["many"] = np.repeat(size >= MANY_BLOCKS, size)
    records = records[again]
    records = records[np.argsort(records["block"], kind="stable")]
    used, at = np.unique(records["block"], return_index=True)
    parts = [x.tobytes() for x in np.split(records, at[1:])] if len(records) else []
    return pa.table({"block": pa.array(used.astype(np.int64)), "grams": pa.array(parts, pa.binary())})


def _by_age(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of a block's rows, by key and then by text, and in this order their keys and their numbers among equal keys."""
    ids = pc.fill_null(docs.column("id"), NO_KEY)
    named = pa.table({"id": ids, "text": docs.column("text")})
    order = pc.sort_indices(named, sort_keys=[("id", "ascending"), ("text", "ascending")]).to_numpy()
    ids = ids.to_numpy()[order]
    return order, ids, np.arange(len(ids)) - np.searchsorted(ids, ids)


_RUN = "part long, block long, suffixes binary, tails binary, lefts binary, spans binary"


def _runs(parts: int):
    """Of one block, its sorted suffixes at repeated anchors, one run for each part."""

    def sorted_runs(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        rows = {k: [] for k in ("part", "block", "suffixes", "tails", "lefts", "spans")}
        known = [np.frombuffer(x.as_py(), _GRAM) for x in repeated.column("grams")]
        if docs.num_rows and known:
            known = np.concatenate(known)
            known = known[np.argsort(known["gram"])]
            order, ids, number = _by_age(docs)
            texts = docs.column("text").take(pa.array(order)).combine_chunks()
            pieces = [_suffixes(ids[a:b], number[a:b], texts[a:b], known) for a, b in chunks(texts)]
            fixed, right, left, key, text = (np.concatenate(x) for x in zip(*pieces, strict=True))
            block = docs.column("block")[0].as_py()
            # Surroundings that an earlier anchor of the block has too are settled here.
            _, first = np.unique(text, return_index=True)
            again = np.ones(len(text), bool)
            again[first] = False
            spans = np.empty(again.sum(), _SPAN)
            spans["id"] = fixed["id"][again]
            spans["start"] = fixed["place"][again] - fixed["far"][again]
            spans["end"] = fixed["place"][again] - fixed["near"][again] + LENGTH
            part = (key % np.uint64(parts)).astype(np.int64)
            kept = np.sort(first)
            kept = kept[_order(right[kept])]
            kept = kept[np.argsort(part[kept], kind="stable")]
            used, at = np.unique(part[kept], return_index=True)
            for p, run in zip(used.tolist(), np.split(kept, at[1:]) if len(kept) else [], strict=True):
                suffixes, bytes_ = fixed[run], right[run]
                suffixes["known"] = np.minimum(_shared(bytes_), LENGTH - suffixes["near"])
                column = np.arange(LENGTH)
                tail = (column >= suffixes["known"][:, None]) & (column < LENGTH - suffixes["near"].astype(np.int64)[:, None])
                inside = np.arange(REACH) < suffixes["far"][:, None]
                for k, v in zip(rows, (p, block, suffixes.tobytes(), bytes_[tail].tobytes(), left[run][inside].tobytes(), None), strict=True):
                    rows[k].append(v)
            if len(spans):
                for k, v in zip(rows, (block % parts, block, None, None, None, spans.tobytes()), strict=True):
                    rows[k].append(v)
        return pa.table([pa.array(v, pa.int64() if k in ("part", "block") else pa.binary()) for k, v in rows.items()], list(rows))

    return sorted_runs


def _suffixes(ids: np.ndarray, number: np.ndarray, column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Suffixes at repeated anchors: fixed fields, bytes to the right and (backwards) to the left, and two hashes."""
    texts = Texts.of(column)
    place, first, last, grams = anchors(texts)
    at = np.minimum(np.searchsorted(known["gram"], grams), len(known) - 1)
    again = known["gram"][at] == grams
    place, first, last, grams, many = place[again], first[again], last[again], grams[again], known["many"][at][again] > 0
    # A gram that is everywhere: one suffix for each string around it.
    copies = np.where(many, last - first + 1, 1)
    step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    place, first, last, grams, many = (np.repeat(x, copies) for x in (place, first, last, grams, many))
    first = first + step
    last = np.where(many, first, last)
    doc = np.searchsorted(texts.offsets, place, "right") - 1
    fixed = np.zeros(len(place), _SUFFIX)
    fixed["id"] = ids[doc]
    fixed["place"] = (number[doc] << ROW_BITS) + place - texts.offsets[doc]
    fixed["near"], fixed["far"] = place - last, place - first
    around = texts.spans(first, last + LENGTH)
    text = mix(around ^ mix((place - first) * 256 + (last - first)))
    right = _window(texts.data, place, LENGTH - fixed["near"].astype(np.int64), LENGTH)
    left = _window(texts.data, place - 1, fixed["far"], REACH, -1)
    return fixed, right, left, np.where(many, around, grams), text


def merge(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs of strings, each given with the prefix lengths that neighbours share.

    Returns, in sorted order, each string's run, its place there, and the length
    of the prefix it shares with the string before. Inner nodes of the tree hold
    the loser of their last comparison with the prefix length it shares with the
    winner. The next string of a run shares a known prefix with the one just
    written, so a comparison starts behind what both are known to share."""
    size = 1
    while size < len(runs):
        size *= 2
    at = [0] * len(runs)
    ends = [len(strings) for strings, _ in runs]
    losers: list[tuple[int, int]] = [(-1, -1)] * size

    def play(a: int, known_a: int, b: int, known_b: int) -> tuple[int, int, int, int]:
        """Winner and loser, each with its known prefix; -1 stands for a run that has ended."""
        if b < 0 or a >= 0 and known_a > known_b:
            return a, known_a, b, known_b
        if a < 0 or known_b > known_a:
            return b, known_b, a, known_a
        x, y = runs[a][0][at[a]][known_a:], runs[b][0][at[b]][known_a:]
        if x == y:
            return (a, known_a, b, known_a + len(x)) if a < b else (b, known_b, a, known_a + len(x))
        width = max(len(x), len(y))
        differ = int.from_bytes(x.ljust(width, b"\0"), "big") ^ int.from_bytes(y.ljust(width, b"\0"), "big")
        shared = known_a + (min(len(x), len(y)) if not differ else min(len(x), len(y), width - (differ.bit_length() + 7) // 8))
        return (a, known_a, b, shared) if x < y else (b, known_b, a, shared)

    def first(node: int) -> tuple[int, int]:
        if node >= size:
            run = node - size
            return (run, 0) if run < len(runs) and ends[run] else (-1, -1)
        winner, known, loser, other = play(*first(2 * node), *first(2 * node + 1))
        losers[node] = (loser, other)
        return winner, known

    out_run, out_at, out_known = [], [], []
    winner, known = first(1)
    while winner >= 0:
        place = at[winner]
        out_run.append(winner)
        out_at.append(place)
        out_known.append(known)
        at[winner] = place + 1
        node = winner + size >> 1
        if place + 1 < ends[winner]:
            known = runs[winner][1][place + 1]
        else:
            winner, known = -1, -1
        while node:
            loser, other = losers[node]
            if loser >= 0 and other >= known:
                winner, known, loser, other = play(winner, known, loser, other)
                losers[node] = (loser, other)
            node >>= 1
    return out_run, out_at, out_known


def _decode(suffixes: np.ndarray, tails: bytes) -> list[bytes]:
    strings, last, at = [], b"", 0
    for known, end in zip(suffixes["known"].tolist(), (LENGTH - suffixes["near"].astype(int)).tolist(), strict=True):
        last = last[:known] + tails[at : at + end - known]
        at += end - known
        strings.append(last)
    return strings


def _merge_part(table: pa.Table) -> pa.Table:
    """Of one part, what goes: merged runs show which strings around anchors are equal."""
    spans, runs, fixed, lefts, blocks = [], [], [], [], []
    for row in table.to_pylist():
        if row["spans"] is not None:
            spans.append((row["block"], np.frombuffer(row["spans"], _SPAN)))
            continue
        suffixes = np.frombuffer(row["suffixes"], _SUFFIX)
        runs.append((_decode(suffixes, row["tails"]), suffixes["known"].tolist()))
        far = suffixes["far"].astype(np.int64)
        lefts.append(_window(np.frombuffer(row["lefts"] or b"\0", np.uint8), np.cumsum(far) - far, far, REACH))
        fixed.append(suffixes)
        blocks.append(np.full(len(suffixes), row["block"]))
    if runs:
        run, at, known = (np.array(x, np.int64) for x in merge(runs))
        begin = np.cumsum([0, *(len(x) for x in fixed)])
        order = begin[run] + at
        fixed, left, block = np.concatenate(fixed)[order], np.concatenate(lefts)[order], np.concatenate(blocks)[order]
        # Without a neighbour that shares enough bytes to the right, no string around an anchor recurs.
        enough = LENGTH - fixed["far"].astype(np.int64)
        near = (known >= enough) | (np.append(known[1:], 0) >= enough)
        group = np.cumsum(known < GRAM)
        spans += _equal_strings(fixed, left, block, known, near, group)
    rows = [(b, x[["id", "start", "end"]].tobytes()) for b, x in spans]
    return pa.table({"block": pa.array([b for b, _ in rows], pa.int64()), "spans": pa.array([x for _, x in rows], pa.binary())})


def _equal_strings(
    fixed: np.ndarray, left: np.ndarray, block: np.ndarray, known: np.ndarray, near: np.ndarray, group: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Spans of all strings around the anchors that also start earlier."""
    by_left = _order(left)
    shared = _shared(left[by_left])
    age = np.lexsort((fixed["place"], block, fixed["id"]))  # documents without a key are in several blocks
    age = age[near[age]]
    found = []
    for before in range(REACH + 1):
        some = age[(fixed["near"][age] <= before) & (before <= fixed["far"][age])]
        if len(some) < 2:
            continue
        right_class = np.cumsum(known < LENGTH - before)
        left_class = np.empty(len(fixed), np.int64)
        left_class[by_left] = np.cumsum(shared < before)
        _, first = np.unique(right_class[some] * (len(fixed) + 1) + left_class[some], return_index=True)
        again = np.ones(len(some), bool)
        again[first] = False
        found.append((some[again], np.full(again.sum(), before)))
    if not found:
        return []
    which, before = (np.concatenate(x) for x in zip(*found, strict=True))
    start = fixed["place"][which] - before
    order = np.lexsort((start, fixed["id"][which], block[which]))
    which, start = which[order], start[order]
    same = (fixed["id"][which][1:] == fixed["id"][which][:-1]) & (block[which][1:] == block[which][:-1])
    new = np.flatnonzero(np.append(True, ~same | (start[1:] > start[:-1] + LENGTH))) if len(which) else np.zeros(0, np.int64)
    spans = np.empty(len(new), _SPAN)
    spans["id"], spans["start"] = fixed["id"][which[new]], start[new]
    spans["end"] = start[np.append(new[1:], len(start)) - 1] + LENGTH if len(new) else 0
    blocks = block[which[new]]
    used, at = np.unique(blocks, return_index=True)
    return list(zip(used.tolist(), np.split(spans, at[1:]), strict=True)) if len(spans) else []


def _cut(docs: pa.Table, removed: pa.Table, decode: bool) -> pa.Table:
    """Texts of one block without what goes, as bytes or decoded."""
    spans = np.concatenate([np.zeros(0, _SPAN), *(np.frombuffer(x.as_py(), _SPAN) for x in removed.column("spans"))])
    order, ids, _ = _by_age(docs)
    row = order[np.searchsorted(ids, spans["id"]) + (spans["start"] >> ROW_BITS)]
    by_row = np.lexsort((spans["start"], row))
    spans, row = spans[by_row], row[by_row]
    for side in ("start", "end"):
        spans[side] &= (1 << ROW_BITS) - 1
    begin, end = (np.searchsorted(row, np.arange(len(ids)), side) for side in ("left", "right"))
    out = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept")}
    for text, a, b in zip(docs.column("text"), begin, end, strict=True):
        data = (text.as_py() or "").encode()
        pieces, at, removed_bytes, count = [], 0, 0, 0
        for start, stop in zip(spans["start"][a:b].tolist(), spans["end"][a:b].tolist(), strict=True):
            if start > at or not count:
                pieces.append(data[at:start])
                count += 1
                at = start
            removed_bytes += max(0, stop - at)
            at = max(at, stop)
        pieces.append(data[at:])
        for k, v in zip(out, (len(data), removed_bytes, count, b"".join(pieces).decode("utf-8", "ignore") if decode else b"".join(pieces)), strict=True):
            out[k].append(v)
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string() if decode else pa.binary())
    columns = [pa.array(v, t) for v, t in zip(out.values(), kinds, strict=True)]
    return pa.table([docs.column("id"), *columns, *docs.columns[3:]], ["id", *out, *docs.column_names[3:]])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = (), decode: bool = False) -> DataFrame:
    """Columns `key`, `n_bytes`, `n_removed`, `n_spans` and `kept`, one row for each row of `docs`.

    `n_spans` counts the maximal removed runs, and `kept` holds the remaining
    bytes, joined; a character can be cut apart. With `decode` it is a text, and such a
    character goes as a whole. Keys are integers. Rows with one key
    count as documents of their own, in the order of their texts; of rows that are
    equal in both, one keeps its text. Rows with a null key are documents as well and
    come after all others, in a fixed order. A null text counts as empty. The columns
    named in `keep` follow unchanged."""
    blocks = blocks_for(docs, text)
    spread = F.xxhash64(key, F.when(F.col(key).isNull(), F.col(text)))
    keyed = docs.select(
        F.pmod(spread, F.lit(blocks)).alias("block"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
        *(F.col(c).alias(f"keep_{k}") for k, c in enumerate(keep)),
    )
    grams = keyed.select("block", "text").mapInArrow(_anchor_grams(blocks), "bucket long, grams binary")
    repeated = grams.groupBy("bucket").applyInArrow(_repeated, "block long, grams binary")
    by_block = keyed.groupBy("block")
    runs = by_block.cogroup(repeated.groupBy("block")).applyInArrow(_runs(blocks), _RUN)
    removed = runs.groupBy("part").applyInArrow(_merge_part, "block long, spans binary")
    kind = StructType.fromDDL("id long, n_bytes long, n_removed long, n_spans long, kept " + ("string" if decode else "binary"))
    kind = StructType([*kind, *keyed.schema[3:]])
    out = by_block.cogroup(removed.groupBy("block")).applyInArrow(lambda docs, removed: _cut(docs, removed, decode), kind)
    return out.toDF(key, "n_bytes", "n_removed", "n_spans", "kept", *keep)
