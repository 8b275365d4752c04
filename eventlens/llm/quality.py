"""Quality of documents: boosted trees over simple statistics of their texts.

The trees are trained on labelled documents, with gradient boosting on the logistic
loss. Chosen features are monotonic: more symbols, repeated lines or repeated
words can never raise a document's score. All trees are stored as flat node arrays,
so a batch of documents walks down each tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.sampling import labelled_sample
from eventlens.llm.text import Texts, chunks, mix, ngrams

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines")
#: Per feature: -1 if more of it can only lower the score, 0 if free.
MONOTONIC = {"log_words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "distinct_words": 0, "line_words": 0}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_INSIDE = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a character


def _again(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its text has it more than once, and whether it has it earlier."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    own = mix(keys + mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, row, count = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    return count[row] > 1, first[row] != np.arange(len(keys))


def _per_text(flags: np.ndarray, begin: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[begin[1:]] - total[begin[:-1]]


def statistics(texts: Texts) -> np.ndarray:
    """The numbers named in COUNTS, one row per text.

    `n_repeat_words` counts the words inside three-word windows that the text has
    twice or more. `n_dup_lines` counts lines with a word that equal an earlier line."""
    starts, ends, first = texts.words()
    count = np.diff(first)
    words = texts.spans(starts, ends)
    inside = np.zeros(len(texts.data) + 1, np.int64)
    inside[starts], inside[-1:] = 1, 0
    np.subtract.at(inside, ends, 1)
    chars = _per_text((np.cumsum(inside[:-1]) > 0) & _INSIDE[texts.data], texts.offsets)

    long = np.where(count >= 3, count, 0)
    windows, begin = ngrams(words, first, 3)
    text = np.repeat(np.arange(len(texts)), np.diff(begin))
    twice, _ = _again(windows, text)
    at = (np.arange(len(windows)) - begin[text] + first[text])[twice & (long[text] > 0)]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[at + k] = True

    breaks = np.flatnonzero(texts.data == 10)
    line_starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(texts.data)), len(texts.data))
    owner = np.searchsorted(texts.offsets, line_starts, "right") - 1
    line_ends = line_ends - (texts.data[line_ends - 1] == 10) if len(line_ends) else line_ends
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, owner = line_starts[full], line_ends[full], owner[full]
    _, earlier = _again(texts.spans(line_starts, line_ends), owner)
    _, known = _again(words, np.repeat(np.arange(len(texts)), count))
    return np.stack([
        count, chars, _per_text(_SYMBOL[texts.data], texts.offsets), np.bincount(owner[earlier], minlength=len(texts)),
        _per_text(covered, first), _per_text(~known, first), np.bincount(owner, minlength=len(texts)),
    ], 1).astype(np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """The features named in MONOTONIC."""
    words, chars, symbols, dup_lines, repeated, distinct, lines = counts.T.astype(np.float64)
    some, rows = np.maximum(words, 1), np.maximum(lines, 1)
    return np.stack([np.log1p(words), chars / some, symbols / some, dup_lines / rows, repeated / some, distinct / some, words / rows], 1)


@dataclass
class Trees:
    """Nodes of all trees; a leaf points at itself. `roots` are the trees' first nodes."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.2, bins: int = 32, least: int = 10) -> Trees:
    """Boost trees on features and labels 0 or 1. With one label only, every score is near it."""
    directions = np.array(list(MONOTONIC.values()))
    nodes: list[list] = []
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    total, roots = np.full(len(x), base), []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        value = float(np.clip(-g[rows].sum() / (h[rows].sum() + 1), low, high))
        node = len(nodes)
        nodes.append([0, np.inf, node, node, value * rate])
        best = (1e-6, 0, 0.0, 0.0, 0.0)
        all_g, all_h = g[rows].sum(), h[rows].sum()
        for f in range(x.shape[1]) if level < depth else ():
            at = np.searchsorted(cuts[f], x[rows, f])
            n, gs, hs = (np.cumsum(np.bincount(at, w, minlength=len(cuts[f]) + 1))[:-1] for w in (None, g[rows], h[rows]))
            a, b = np.clip(-gs / (hs + 1), low, high), np.clip((gs - all_g) / (all_h - hs + 1), low, high)
            gain = -(gs * a + (hs + 1) * a * a / 2) - ((all_g - gs) * b + (all_h - hs + 1) * b * b / 2) + all_g * value + (all_h + 1) * value * value / 2
            gain[(n < least) | (len(rows) - n < least) | (directions[f] * (b - a) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], f, cuts[f][k], a[k], b[k])
        gain, f, cut, a, b = best
        if gain > 1e-6:
            middle, goes = (a + b) / 2, x[rows, f] <= cut
            bounds = {0: ((low, high), (low, high)), -1: ((middle, high), (low, middle)), 1: ((low, middle), (middle, high))}[int(directions[f])]
            left = grow(rows[goes], g, h, level + 1, *bounds[0])
            right = grow(rows[~goes], g, h, level + 1, *bounds[1])
            nodes[node][:4] = [f, cut, left, right]
        return node

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-total))
        begin = len(nodes)
        roots.append(grow(np.arange(len(x)), p - y, p * (1 - p), 0, -np.inf, np.inf))
        flat = [np.array(c) for c in zip(*nodes, strict=True)]
        total = total - base + np.log((q := Trees(*flat, np.array([begin]), depth, base).score(x)) / (1 - q))
    flat = [np.array(c) for c in zip(*nodes, strict=True)] if nodes else [np.zeros(0, np.int64)] * 5
    return Trees(*flat, np.array(roots, np.int64), depth, base)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = 3000) -> Trees:
    """Train on at most `per_label` labelled texts of each label."""
    pairs = labelled_sample(docs.select(key, text).join(labels.select(key, label), key), key, text, label, per_label)
    column = pa.array([x for x, _ in pairs], pa.large_string())
    rows = [np.zeros((0, len(COUNTS)), np.int64), *(statistics(Texts.of(column[a:b])) for a, b in chunks(column))]
    return train(features(np.concatenate(rows)), np.array([int(y) for _, y in pairs], np.float64))


def judge(docs: DataFrame, trees: Trees, key: str = "doc_id", text: str = "text", least_score: float = 0.5) -> DataFrame:
    """Columns `key`, the numbers in COUNTS, `score`, `base_failed` and `kept`, one row per document.

    Two plain rules come first: a text of fewer than 50 words, or with more than half
    of its words in repeated three-word windows, fails. Of the others, those that the
    trees score below `least_score` are not kept. A null text has no words."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch.column(1)):
                counts = statistics(Texts.of(batch.column(1)[start:end]))
                score = trees.score(features(counts))
                failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
                columns = [batch.column(0)[start:end], *map(pa.array, (*counts.T, score, failed, ~failed & (score >= least_score)))]
                yield pa.RecordBatch.from_arrays(columns, ["id", *COUNTS, "score", "base_failed", "kept"])

    numbers = ", ".join(f"{c} long" for c in COUNTS)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = f"id {rows.schema['id'].dataType.simpleString()}, {numbers}, score double, base_failed boolean, kept boolean"
    return rows.mapInArrow(judged, kind).withColumnRenamed("id", key)
