"""Repair conversations so that roles alternate, by the cheapest edits.

A sound conversation is empty, or a system turn if any and then pairs of a user and an
assistant turn. Blank and repeated turns are deleted. Beyond that, deleting a turn,
changing its role or inserting an empty one each has a price, and the cheapest edits win.

What the rest of a conversation costs from each role is found from its end backwards. A
long conversation lies in several chunks, which are all run at once: each starts from a
guess of the costs behind it. Only differences between costs matter, and after a few
turns these rarely depend on the guess. Where they do, the chunk is run again from the
costs that other chunks arrived at, until no new ones appear. Stitched together, the runs
tell every chunk its true costs and the role it starts after, and the edits are read off
from front to back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.graph import stored

#: Prices of the edits, and of a truncated turn that stays.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
ROLES = ("system", "user", "assistant")
#: A chunk holds about this many bytes of text, 64 added for each turn.
CHUNK_BYTES = 16 << 20

_BLANKS = " \t\n\x0b\x0c\r"
_LAST = (1 << 63) - 1  # place behind all turns

# What a conversation holds so far: nothing, or a last turn of the system, the user or the assistant.
# Each state allows one role besides the system's.
_KEPT = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})  # by state and role: the state after the turn
_OTHER = (2, 2, 3, 2)  # the state after an inserted or changed turn
_END = (0, 2 * INSERT, INSERT, 0)  # by state: cost of coming to a sound end

Costs = tuple[int, ...]


def _before(kind: int, after: Costs) -> list[int]:
    """By state, the cost of a turn and all that follows. A kind is twice the role, plus 1 if truncated."""
    role, loss = kind >> 1, TRUNCATED * (kind & 1)
    costs = []
    for state, follows in enumerate(after):
        options = [DELETE + follows, REROLE + loss + after[_OTHER[state]]]
        if role in _KEPT[state]:
            options.append(loss + after[_KEPT[state][role]])
        costs.append(min(options))
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_OTHER[state]]) for state, cost in enumerate(costs)]
    return costs


class _Steps:
    """Remembered steps through turns, backwards for costs and forwards for edits."""

    def __init__(self):
        self.costs: dict[tuple[int, Costs], Costs] = {}
        self.edits: dict[tuple[int, Costs, int], tuple[str, int]] = {}

    def back(self, kind: int, after: Costs) -> Costs:
        """The costs before a turn, less the smallest of them."""
        found = self.costs.get((kind, after))
        if found is None:
            costs = _before(kind, after)
            found = self.costs[kind, after] = tuple(c - min(costs) for c in costs)
        return found

    def run(self, kinds: list[int], end: Costs, known: list[Costs] | None = None) -> list[Costs]:
        """The costs before each turn and at the end. From where they equal the known ones, those are taken."""
        costs = [end]
        for i in range(len(kinds) - 1, -1, -1):
            costs.append(self.back(kinds[i], costs[-1]))
            if known and costs[-1] == known[i]:
                return known[:i] + costs[::-1]
        return costs[::-1]

    def forth(self, kind: int, after: Costs, state: int) -> tuple[str, int]:
        """The first of the cheapest edits at a turn, inserted turns before it included, and the state after it."""
        found = self.edits.get((kind, after, state))
        if found is None:
            role, loss, costs, edits, now = kind >> 1, TRUNCATED * (kind & 1), _before(kind, after), "", state
            while not edits or edits[-1] == "I":
                if costs[now] == DELETE + after[now]:
                    edits += "D"
                elif costs[now] == INSERT + costs[_OTHER[now]]:
                    edits, now = edits + "I", _OTHER[now]
                elif role in _KEPT[now] and costs[now] == loss + after[_KEPT[now][role]]:
                    edits, now = edits + "K", _KEPT[now][role]
                else:
                    edits, now = edits + "R", _OTHER[now]
            found = self.edits[kind, after, state] = edits, now
        return found

    def trace(self, kinds: list[int], costs: list[Costs], state: int) -> tuple[list[tuple[str, int]], int]:
        """The edits at every turn, each with the state after it, and the last state."""
        steps = []
        for kind, after in zip(kinds, costs[1:], strict=True):
            steps.append(self.forth(kind, after, state))
            state = steps[-1][1]
        return steps, state


def _chunk_costs(pieces: DataFrame) -> DataFrame:
    """For pieces of conversations that lie in several chunks: the costs behind each, and the state before it."""
    kind = pieces.schema["id"].dataType.simpleString()
    run_kind = f"id {kind}, chunk long, after array<int>, before array<int>, states array<int>"
    names = ["id", "chunk", "after", "before", "states"]

    def runs(starts: list[Costs]) -> DataFrame:
        """Every piece run from each of these costs, with the last state for each first one."""

        def ran(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            steps = _Steps()
            for batch in batches:
                for i, kinds in enumerate(batch.column("kinds").to_pylist()):
                    guess = steps.run(kinds, _END)
                    found = [steps.run(kinds, start, guess) for start in starts]
                    ends = [[steps.trace(kinds, costs, state)[1] for state in range(4)] for costs in found]
                    n = len(starts)
                    lists = [pa.array([list(x) for x in column], pa.list_(pa.int32())) for column in (starts, [c[0] for c in found], ends)]
                    keys = [pa.concat_arrays([batch.column(c)[i : i + 1]] * n) for c in ("id", "chunk")]
                    yield pa.RecordBatch.from_arrays([*keys, *lists], names)

        return pieces.select("id", "chunk", "kinds").mapInArrow(ran, run_kind)

    # All costs are small differences, so only a few sets of them exist, however many chunks there are.
    known: set[Costs] = set()
    new, found = [_END], None
    while new:
        more = stored(runs(new), "chunk-costs")
        found = more if found is None else found.unionByName(more)
        known.update(new)
        new = sorted({tuple(r.before) for r in more.select("before").distinct().collect()} - known)

    def stitched(rows: pd.DataFrame) -> pd.DataFrame:
        chunks = sorted(set(rows["chunk"]))
        run = {(c, tuple(a)): (tuple(b), s) for c, a, b, s in zip(rows["chunk"], rows["after"], rows["before"], rows["states"], strict=True)}
        behind = {}
        costs = _END
        for chunk in reversed(chunks):
            behind[chunk] = costs
            costs = run[chunk, costs][0]
        states = [0]
        for chunk in chunks:
            states.append(run[chunk, behind[chunk]][1][states[-1]])
        found = {"id": [rows["id"].iloc[0]] * len(chunks), "chunk": chunks, "after": [list(behind[c]) for c in chunks]}
        return pd.DataFrame({**found, "state": states[:-1], "last": [c == chunks[-1] for c in chunks]})

    return found.groupBy("id").applyInPandas(stitched, f"id {kind}, chunk long, after array<int>, state int, last boolean")


def _edits(pieces: DataFrame) -> DataFrame:
    """Columns `id`, `place`, `step`, `edit` and `new_role`: the edits of all turns, and the turns inserted before and behind them."""
    kind = pieces.schema["id"].dataType.simpleString()

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = _Steps()
        for batch in batches:
            owner, out = [], []
            columns = (batch.column(c).to_pylist() for c in ("kinds", "places", "after", "state", "last"))
            for i, (kinds, places, after, state, last) in enumerate(zip(*columns, strict=True)):
                state = state or 0
                traced, end = steps.trace(kinds, steps.run(kinds, tuple(after or _END)), state)
                for place, (edits, now) in zip(places, traced, strict=True):
                    for step, edit in enumerate(edits):
                        if edit == "I":
                            state = _OTHER[state]
                        new = None if edit == "D" else ROLES[(state if edit == "I" else now) - 1]
                        out.append((place, step, edit, new))
                    state = now
                step = 0
                while last is not False and _END[end]:
                    end = _OTHER[end]
                    out.append((_LAST, step, "I", ROLES[end - 1]))
                    step += 1
                owner += [i] * (len(out) - len(owner))
            if out:
                place, step, edit, new = zip(*out, strict=True)
                ids = batch.column("id").take(pa.array(owner))
                columns = [ids, pa.array(place), pa.array(step, pa.int32()), pa.array(edit), pa.array(new, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "place", "step", "edit", "new_role"])

    return pieces.mapInArrow(edited, f"id {kind}, place long, step int, edit string, new_role string")


def _fault(text: Column) -> Column:
    """What a text alone shows: blank, truncated (it doesn't end in a full stop, question or exclamation mark), or null."""
    end = F.right(F.rtrim(text, F.lit(_BLANKS)), F.lit(1))
    return F.when(end == "", "blank").when(~end.isin(".", "?", "!"), "truncated")


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every turn of all conversations with its fault and edit, and the inserted turns.

    Columns: `key`, `place` and `step` (their order), `turn`, `role`, `text`, `fault`
    (blank, duplicate, truncated or null), `edit` (Keep, Rerole, Delete or Insert, by initial)
    and `new_role` (null if deleted). An inserted turn has an empty text and no `turn` or
    `role`. Of equally cheap edits, those whose initials come first in the alphabet win.

    Turns go by `turn`, nulls first, and equal ones by role and text (its first 200
    characters, then a hash). Null roles and texts count as empty, and a null key names one
    conversation. A role counts by its initial; one other than s, u or a can't stay. Texts are
    compared by a 128-bit digest. A conversation of any length is spread over chunks."""
    rows = turns.select(
        F.col(key).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    ).withColumn("head", F.left("text", F.lit(200))).withColumn("rest", F.xxhash64("text")).withColumn("spread", F.rand(0))
    total = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    order = ("id", "turn", "role", "head", "rest", "spread")  # equal turns, in any number, may lie in several chunks
    rows = rows.repartitionByRange(total // chunk_bytes + 1, *order).sortWithinPartitions(*order)
    rows = stored(rows.select("id", F.monotonically_increasing_id().alias("place"), "turn", "role", "text", _fault(F.col("text")).alias("fault")), "turns")

    texts = rows.where("fault is null or fault <> 'blank'").select("id", "place", "role", F.md5("text").alias("digest"), "fault")
    first = texts.groupBy("id", "role", "digest").agg(F.min(F.struct("place", "fault")).alias("first")).select("id", "role", "first.*")
    role_number = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    kind = 2 * F.when(role_number > 0, role_number - 1).otherwise(3) + F.col("fault").isNotNull().cast("int")
    live = first.select("id", F.shiftright("place", 33).alias("chunk"), F.struct("place", kind.cast("int").alias("kind")).alias("turn"))
    pieces = live.groupBy("id", "chunk").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    pieces = stored(pieces.select("id", "chunk", F.col("turns.place").alias("places"), F.col("turns.kind").alias("kinds")), "pieces")

    spread = pieces.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("id").alias("of"))
    costs = _chunk_costs(pieces.join(spread, F.col("id").eqNullSafe(F.col("of")), "left_semi"))
    costs = costs.select(F.col("id").alias("of"), F.col("chunk").alias("in"), "after", "state", "last")
    at = F.col("id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("in"))
    edits = stored(_edits(pieces.join(costs, at, "left").select("id", "kinds", "places", "after", "state", "last")), "edits")

    own = edits.where("edit <> 'I'").drop("id")
    fault = F.when(F.col("edit").isNull() & ~F.col("fault").eqNullSafe(F.lit("blank")), "duplicate").otherwise(F.col("fault"))
    old = rows.join(own, "place", "left").select(
        "id", "place", F.coalesce("step", F.lit(0)).alias("step"), "turn", "role", "text", fault.alias("fault"), F.coalesce("edit", F.lit("D")).alias("edit"), "new_role",
    )
    inserted = edits.where("edit = 'I'").withColumn("text", F.lit(""))
    return old.unionByName(inserted, allowMissingColumns=True).withColumnRenamed("id", key)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_PRICE = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}


class _Report:
    """Counts of one conversation, its edits and the digest of its repaired turns, taken turn by turn."""

    def __init__(self, row: dict):
        self.row, self.counts, self.edits = row, dict.fromkeys(_COUNTS, 0), []
        self.digest, self.empty, self.turn, self.role = hashlib.sha256(), True, None, None

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        counts = self.counts
        self.edits.append(edit)
        counts["cost"] += _PRICE[edit]
        if edit != "I":
            if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
                counts["illegal"] += 1
            if turn is not None and self.turn is not None and turn != self.turn:
                counts["gaps"] += turn - self.turn - 1
            self.role, self.turn = role, turn
        if fault:
            counts[fault] += 1
            counts["cost"] += TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            named = role if edit == "K" else new_role
            self.digest.update(f"{'' if self.empty else chr(10)}{named}:{text}".encode())
            self.empty = False


def report(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: `key`, numbers of faults, `cost`, `audit` and `repaired_sha256`.

    `gaps` counts the turn numbers missing between the first and the last, and `illegal`
    the neighbouring turns whose roles don't follow each other. `audit` holds the initials of
    all edits. The digest covers the repaired turns as `role:text`, a line each.
    Conversations are read as a stream, so a very long one takes no more memory than its audit."""
    rows = repaired.withColumnRenamed(key, "id")
    rows = rows.repartition("id").sortWithinPartitions("id", "place", "step")
    kind = ", ".join([f"id {rows.schema['id'].dataType.simpleString()}", *(f"{c} long" for c in _COUNTS), "audit string, repaired_sha256 string"])
    fields = ("turn", "role", "text", "fault", "edit", "new_role")

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, now, done = None, None, []

        def finished() -> pa.RecordBatch:
            rows = [{"id": r.row, **r.counts, "audit": "".join(r.edits), "repaired_sha256": r.digest.hexdigest()} for r in done]
            done.clear()
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        for batch in batches:
            texts = [("audit", pa.string()), ("repaired_sha256", pa.string())]
            schema = schema or pa.schema([("id", batch.schema.field("id").type), *((c, pa.int64()) for c in _COUNTS), *texts])
            for conversation, *turn in zip(*(batch.column(c).to_pylist() for c in ("id", *fields)), strict=True):
                if now is None or now.row != conversation:
                    done += [now] if now else []
                    if len(done) >= 1000:
                        yield finished()
                    now = _Report(conversation)
                now.add(*turn)
        if now:
            done.append(now)
            yield finished()

    return rows.select("id", *fields).mapInArrow(reported, kind).withColumnRenamed("id", key)
