"""Repaired conversations against a plain search for the cheapest edits."""

import hashlib
import re
from functools import lru_cache

import numpy as np
import pytest

from eventlens.llm import repair

KIND = "conv_id long, turn long, role string, text string, place string, fault int"
END = re.compile(r"[^\x20\x09-\x0D]")
SOUND = re.compile(r"(s?(ua)+)?")


def plain_report(turns):
    """One conversation's report from (turn, role, text), trying every edit at every turn."""
    rows = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:200]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        seen = END.findall(text)
        same = any((role, text) == r[1:] for r in rows[:i])
        faults.append("blank" if not seen else "duplicate" if same else None if seen[-1] in ".?!" else "truncated")

    def allowed(before, role):
        return SOUND.fullmatch(before + role) or SOUND.fullmatch(before + role + "a") or SOUND.fullmatch(before + role + "ua")

    @lru_cache(None)
    def best(i, before, inserted=0):
        """Cost, edits and turns of the cheapest way on; `before` has the roles so far, shortened."""
        options = []
        if i == len(rows):
            if SOUND.fullmatch(before):
                options.append((0, "", ()))
        else:
            _, role, text = rows[i]
            options.append(add(4, "D", None, best(i + 1, before)))
            if faults[i] not in ("blank", "duplicate"):
                loss = 3 * (faults[i] == "truncated")
                if allowed(before, role[:1] or "?"):
                    options.append(add(loss, "K", f"{role}:{text}", best(i + 1, short(before + role[0]))))
                options += [add(3 + loss, "R", f"{r}:{text}", best(i + 1, short(before + r[0]))) for r in ("user", "assistant") if allowed(before, r[0])]
        if inserted < 2:
            options += [add(3, "I", f"{r}:", best(i, short(before + r[0]), inserted + 1)) for r in ("user", "assistant") if allowed(before, r[0])]
        return min(options, default=(10**9, "", ()))

    def short(roles):
        return re.sub("^(ua)+(?=ua)", "", roles.removeprefix("s") if "u" in roles else roles)

    def add(cost, edit, turn, rest):
        return cost + rest[0], edit + rest[1], (() if turn is None else (turn,)) + rest[2]

    cost, audit, kept = best(0, "")
    numbers = {t for t, *_ in rows if t is not None}
    roles = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def found_reports(spark, rows, **options):
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], KIND).repartition(3)
    return {r[0]: tuple(r)[1:] for r in repair.report(repair.repair(turns, **options)).collect()}


def wanted_reports(rows):
    return {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations with all kinds of faults."""
    rng = np.random.default_rng(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "and then", " ", "", None, "Why?\n", "ends. \t", "é", "x" * 300 + "."]
    out = []
    for c in range(150):
        for _ in range(rng.integers(1, 9)):
            turn = None if rng.random() < 0.1 else int(rng.integers(0, 12))
            text = texts[rng.integers(0, len(texts))] if rng.random() < 0.5 else f"turn {rng.integers(0, 10**6)}."
            out.append((c, turn, roles[rng.integers(0, len(roles))], text))
    return [*out, *out[:9], (None, 1, "user", "a."), (None, 2, "user", "b.")]


def test_reports_equal_the_plain_search(spark, rows):
    want = wanted_reports(rows)
    assert found_reports(spark, rows) == want
    assert found_reports(spark, rows, chunk_bytes=600) == want  # conversations cut into chunks


@pytest.mark.parametrize("roles", [["user", "assistant"], ["system"], ["tool", "user", "user"], ["assistant"]])
def test_a_long_conversation_is_repaired_in_chunks(spark, roles):
    """Where no turn can stay, costs at the far end matter everywhere."""
    rows = [(1, i, roles[i % len(roles)], f"line {i}." if i % 41 else "") for i in range(251)] + [(2, 0, "user", "hi.")]
    assert found_reports(spark, rows, chunk_bytes=1500) == wanted_reports(rows)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 0, "user", "same.")] * 200 + [(1, 1, "assistant", "other.")]
    assert found_reports(spark, rows, chunk_bytes=1000) == wanted_reports(rows)
    assert found_reports(spark, []) == {}
