"""Format conversations as training texts that fit a budget.

A long conversation becomes several windows of whole turns. Each repeats the
system turn and a limited piece of history, and adds new turns. The loss covers
the text of new assistant turns only, so every assistant turn is learned exactly
once, with context.

A turn is `<|im_start|>`, its role, a line break, its text, `<|im_end|>` and a line
break. Control strings inside texts are broken by a backslash after their first
character, and backslashes are doubled, so that the text can be read back.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat models treat as control tokens.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(re.escape(x[0]) + f"(?={re.escape(x[1:])})" for x in CONTROL))
_ESCAPED = re.compile(r"\\([\\n]?)")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)

#: Characters of one window, and of the history that it repeats.
BUDGET, HISTORY = 4096, 1024


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def _role(role: str) -> str:
    """A role stands on one line: its line breaks are written as a backslash and n."""
    return escape(role).replace("\n", "\\n")


class Window:
    """New turns of one conversation, in the order in which they arrive."""

    def __init__(self, system: str, history: list[str], first: int):
        self.parts = [x for x in (system, *history) if x]
        self.repeated = len(self.parts)
        self.size = sum(map(len, self.parts))
        self.first = first
        self.loss: list[tuple[int, int]] = []
        self.turns: list[str] = []

    def add(self, role: str, text: str) -> None:
        turn = f"{START}{_role(role)}\n{escape(text)}{END}"
        if role == "assistant":
            end = self.size + len(turn) - len(END)
            self.loss.append((end - len(escape(text)), end))
        self.turns.append(turn)
        self.size += len(turn)

    def history(self, limit: int) -> list[str]:
        """The longest run of last turns that takes at most `limit` characters."""
        total = [0]
        for turn in self.turns:
            total.append(total[-1] + len(turn))
        return self.turns[bisect_left(total, total[-1] - limit) :]


def windows(turns: Iterator[tuple[str, str]], budget: int = BUDGET, history: int = HISTORY) -> Iterator[Window]:
    """Windows of one conversation. A turn that alone exceeds the budget has a window without history."""
    system, window, count = "", None, 0
    for role, text in turns:
        size = len(START) + len(_role(role)) + 1 + len(escape(text)) + len(END)
        if window is None:
            window = Window("", [], 0)
        elif window.turns and window.size + size > budget:
            yield window
            room = min(history, budget - len(system) - size)
            # The system turn stands first in any case; the history never holds it twice.
            earlier = [x for x in window.history(room) if x is not system] if room > 0 else []
            window = Window(system, earlier, count)
        window.add(role, text)
        if count == 0 and role == "system":
            system = window.turns[0]
        count += 1
    if window:
        yield window


_WINDOW = "id {}, window long, text string, first_turn long, repeated long, loss array<struct<start:long,end:long>>"


def _by_conversation(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    budget: int = BUDGET, history: int = HISTORY,
) -> DataFrame:
    """Windows of all conversations: `key`, `window`, `text`, `first_turn`, `repeated` and `loss`.

    `first_turn` counts the turns before the new ones, `repeated` the turns that the
    window repeats at its start, and `loss` holds the spans of the text that are
    learned. Turns are taken in order of `turn`, and equal ones in order of role and
    text. Null roles and texts count as empty. Conversations are read as a stream, so a
    very long one needs no more memory than one window. The windows of a conversation
    lie together, in order."""
    rows = turns.select(
        F.col(key).alias("id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    names = ("id", "window", "text", "first_turn", "repeated", "loss")
    kind = _WINDOW.format(rows.schema["id"].dataType.simpleString())
    types = pa.schema([("a", pa.int64()), ("l", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _by_conversation(batches, ("id", "role", "text"))
        ahead = next(stream, None)
        done, id_type = [], None

        def of(conversation: object) -> Iterator[tuple[str, str]]:
            nonlocal ahead
            while ahead and ahead[0] == conversation:
                yield ahead[1:]
                ahead = next(stream, None)

        def batch() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True))
            arrays = [pa.array(columns[0], id_type), pa.array(columns[1]), pa.array(columns[2], pa.string()), *map(pa.array, columns[3:5])]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(columns[5], types.field("l").type)], names)

        while ahead:
            conversation = ahead[0]
            for k, w in enumerate(windows(of(conversation), budget, history)):
                spans = [{"start": a, "end": b} for a, b in w.loss]
                done.append((conversation, k, "".join(w.parts + w.turns), w.first, w.repeated, spans))
                if len(done) >= 2000:
                    yield batch()
                    done = []
        if done:
            yield batch()

    return rows.select("id", "role", "text").mapInArrow(formatted, kind).withColumnRenamed("id", key)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted window."""
    return [(unescape(a), unescape(b)) for a, b in _TURN.findall(text)]
