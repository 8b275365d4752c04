"""Toxicity scores from a bidirectional gated recurrent network.

A text is cut into overlapping windows of words, and every window is scored:
each word enters the network as a hashed word embedding beside the mean
embedding of its hashed character trigrams, so unseen spellings of a known
insult still count. Two gated recurrent layers read the window in both
directions, attention pools their states, and a logistic unit scores the pool.
A text's score is that of its worst window. Texts without words score 0.

Only whole texts carry labels. Training therefore alternates: the current
network picks the worst window of every text, and then learns from that window
with the text's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.sampling import labelled_sample
from eventlens.llm.text import Texts, chunks

WORD_BITS, TRIGRAM_BITS = 15, 14
WORD_DIM, TRIGRAM_DIM, HIDDEN = 8, 8, 8
WINDOW, STRIDE = 32, 24

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_EDGE = np.zeros(256, bool)
_EDGE[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


@dataclass
class Words:
    """Words of some texts: each word's row among the distinct words, and their features."""

    row: np.ndarray
    first: np.ndarray  # where each text's words begin in `row`
    word: np.ndarray  # hashed word of each distinct word
    trigram: np.ndarray  # hashed trigrams of the distinct words, one after the other
    begin: np.ndarray  # where each distinct word's trigrams begin
    name: np.ndarray  # full hash of each distinct word, in rising order

    @classmethod
    def of(cls, texts: Texts) -> Words:
        starts, ends, first = texts.words()
        for _ in range(2):  # punctuation around a word is no part of it
            ends = ends - (_EDGE[texts.data[ends - 1]] & (ends - starts > 1))
            starts = starts + (_EDGE[texts.data[starts]] & (ends - starts > 1))
        name, at, row = np.unique(texts.spans(starts, ends, lower=True), return_index=True, return_inverse=True)
        word = (texts.spans(starts, ends, lower=True)[at] >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        size = (ends - starts)[at]
        begin = np.concatenate([[0], np.cumsum(size)])[:-1]
        step = np.arange(size.sum()) - np.repeat(begin, size)
        here = np.repeat(starts[at], size) + step
        last = step == np.repeat(size, size) - 1
        data = _FOLD[texts.data]
        before = np.where(step == 0, 32, data[here - 1])
        after = np.where(last, 32, data[np.minimum(here + 1, len(data) - 1)])
        code = ((before * 0x01000193 ^ data[here]) * 0x01000193 ^ after) * 0x9E3779B1 & 0xFFFFFFFF
        return cls(row, first, word, (code >> (32 - TRIGRAM_BITS)).astype(np.int64), begin, name)

    @classmethod
    def of_many(cls, column: pa.Array) -> Words:
        """The words of all texts, read a few megabytes at a time to save memory."""
        parts = [cls.of(Texts.of(column[start:end])) for start, end in chunks(column)]
        name, at, place = np.unique(np.concatenate([x.name for x in parts]), return_index=True, return_inverse=True)
        places = np.split(place, np.cumsum([len(x.name) for x in parts])[:-1])
        words = np.cumsum([0, *(len(x.row) for x in parts)])
        trigrams = np.cumsum([0, *(len(x.trigram) for x in parts)])
        first = [x.first[:-1] + n for x, n in zip(parts, words[:-1], strict=True)]
        every = cls(
            np.concatenate([p[x.row] for x, p in zip(parts, places, strict=True)]), np.concatenate([*first, words[-1:]]),
            np.concatenate([x.word for x in parts]), np.concatenate([x.trigram for x in parts]),
            np.concatenate([x.begin + n for x, n in zip(parts, trigrams[:-1], strict=True)]), np.concatenate([x.name for x in parts]),
        )
        return every.only(at)

    def only(self, used: np.ndarray) -> Words:
        """With the given ones of the distinct words; `row` is left as it is."""
        size = np.diff(np.append(self.begin, len(self.trigram)))[used]
        begin = np.cumsum(size) - size
        at = np.repeat(self.begin[used] - begin, size) + np.arange(size.sum())
        return Words(self.row, self.first, self.word[used], self.trigram[at], begin, self.name[used])

    def among(self, rows: np.ndarray) -> tuple[Words, np.ndarray]:
        """Only the distinct words that some windows use, and the windows with their rows in these."""
        used, place = np.unique(rows, return_inverse=True)
        if used[0] < 0:
            used, place = used[1:], place - 1
        return self.only(used), place.reshape(rows.shape)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct-word rows of every window, -1 where it has no word, and each window's text."""
        count = np.diff(self.first)
        windows = np.where(count > 0, np.maximum(0, -(-(count - WINDOW) // STRIDE)) + 1, 0)
        text = np.repeat(np.arange(len(count)), windows)
        step = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (self.first[text] + step * STRIDE)[:, None] + np.arange(WINDOW)
        inside = at < self.first[text + 1][:, None]
        return np.where(inside, self.row[np.minimum(at, max(len(self.row) - 1, 0))], -1) if len(text) else at, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _read(inputs: np.ndarray, weights: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States of one recurrent layer over (step, window, 3 x hidden) projected inputs."""
    h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states = np.empty((*inputs.shape[:2], HIDDEN), np.float32)
    for t, x in enumerate(inputs):
        g = h @ weights
        gates = _sigmoid(x[:, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + r * g[:, 2 * HIDDEN :])
        if kept is not None:
            kept.append((h, z, r, new, g[:, 2 * HIDDEN :]))
        h = new + z * (h - new)
        states[t] = h
    return states


def _read_back(kept: list, weights: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of the recurrent weights, given those of the states."""
    inputs, grad, carry = np.empty((*back.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(weights), 0
    for t in range(len(kept) - 1, -1, -1):
        h, z, r, new, g = kept[t]
        d = back[t] + carry
        dn = d * (1 - z) * (1 - new * new)
        dz, dr = d * (h - new) * z * (1 - z), dn * g * r * (1 - r)
        dg = np.concatenate([dz, dr, dn * r], 1)
        inputs[t] = np.concatenate([dz, dr, dn], 1)
        grad += h.T @ dg
        carry = d * z + dg @ weights.T
    return inputs, grad


class Network:
    """The weights, and scoring with them."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)

        def some(*shape: int, scale: float = 0.3) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        size = WORD_DIM + TRIGRAM_DIM
        self.weights = {
            "word": some(1 << WORD_BITS, WORD_DIM, scale=0.01), "trigram": some(1 << TRIGRAM_BITS, TRIGRAM_DIM, scale=0.01),
            "in0": some(size, 3 * HIDDEN), "in1": some(size, 3 * HIDDEN),
            "bias0": np.zeros(3 * HIDDEN, np.float32), "bias1": np.zeros(3 * HIDDEN, np.float32),
            "state0": some(HIDDEN, 3 * HIDDEN), "state1": some(HIDDEN, 3 * HIDDEN),
            "look": some(2 * HIDDEN), "out": some(2 * HIDDEN), "bias": np.zeros(1, np.float32),
        }
        self._squares = {k: np.full_like(v, 1e-6) for k, v in self.weights.items()}

    def __getstate__(self) -> dict:
        return {"weights": self.weights}

    def project(self, x: np.ndarray, layer: int, absent: np.ndarray | int) -> np.ndarray:
        """What word vectors add to a layer's gates. Where there is no word, the state stays as it is."""
        out = x @ self.weights[f"in{layer}"] + self.weights[f"bias{layer}"]
        out[absent, :HIDDEN] = 30
        return out

    def embed(self, words: Words) -> np.ndarray:
        """Input vector of every distinct word; a last row of zeros stands for no word."""
        w = self.weights
        size = np.diff(np.append(words.begin, len(words.trigram)))[:, None]
        out = np.zeros((len(words.word) + 1, WORD_DIM + TRIGRAM_DIM), np.float32)
        if len(words.word):
            out[:-1, :WORD_DIM] = w["word"][words.word]
            for k in range(TRIGRAM_DIM):
                out[:-1, WORD_DIM + k] = np.add.reduceat(w["trigram"][:, k][words.trigram], words.begin)
            out[:-1, WORD_DIM:] /= size
        return out

    def pool(self, states: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        attention = states @ self.weights["look"]
        attention[rows.T < 0] = -1e9
        attention = np.exp(attention - attention.max(0))
        attention /= attention.sum(0)
        pooled = np.einsum("tb,tbh->bh", attention, states)
        return attention, pooled, _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])

    def score_windows(self, words: Words, rows: np.ndarray, batch: int = 4096) -> np.ndarray:
        w, x = self.weights, self.embed(words)
        projected = [self.project(x, k, -1) for k in (0, 1)]
        out = np.zeros(len(rows), np.float32)
        for at in range(0, len(rows), batch):
            some = rows[at : at + batch]
            ahead = _read(projected[0][some.T], w["state0"])
            behind = _read(projected[1][some.T[::-1]], w["state1"])[::-1]
            out[at : at + batch] = self.pool(np.concatenate([ahead, behind], 2), some)[2]
        return out

    def score(self, texts: Texts) -> np.ndarray:
        """Score of the worst window of every text; 0 for a text without words."""
        words = Words.of(texts)
        rows, text = words.windows()
        out = np.zeros(len(texts))
        if len(rows):
            np.maximum.at(out, text, self.score_windows(words, rows))
        return out

    def learn(self, words: Words, rows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step on some windows, by backpropagation through time with per-weight rates."""
        words, rows = words.among(rows)
        w, x = self.weights, self.embed(words)[rows.T]
        kept = ([], [])
        ahead = _read(self.project(x, 0, rows.T < 0), w["state0"], kept[0])
        behind = _read(self.project(x, 1, rows.T < 0)[::-1], w["state1"], kept[1])[::-1]
        states = np.concatenate([ahead, behind], 2)
        attention, pooled, score = self.pool(states, rows)
        off = ((score - labels) / len(labels)).astype(np.float32)
        back = off[:, None] * w["out"]
        seen = np.einsum("tbh,bh->tb", states, back)
        looked = attention * (seen - (attention * seen).sum(0))
        d_states = attention[:, :, None] * back + looked[:, :, None] * w["look"]
        grad = {"out": pooled.T @ off, "bias": off.sum(keepdims=True), "look": np.einsum("tb,tbh->h", looked, states)}
        in0, grad["state0"] = _read_back(kept[0], w["state0"], d_states[:, :, :HIDDEN])
        in1, grad["state1"] = _read_back(kept[1], w["state1"], d_states[::-1, :, HIDDEN:])
        in1 = in1[::-1]
        for k, d in enumerate((in0, in1)):
            grad[f"in{k}"] = np.einsum("tbi,tbj->ij", x, d, optimize=True)
            grad[f"bias{k}"] = d.sum((0, 1))
        inside = rows.T >= 0
        per_word = np.zeros((len(words.word), x.shape[2]), np.float32)
        np.add.at(per_word, rows.T[inside], (in0 @ w["in0"].T + in1 @ w["in1"].T)[inside])
        size = np.diff(np.append(words.begin, len(words.trigram)))
        grad["word"], grad["trigram"] = np.zeros_like(w["word"]), np.zeros_like(w["trigram"])
        np.add.at(grad["word"], words.word, per_word[:, :WORD_DIM])
        np.add.at(grad["trigram"], words.trigram, np.repeat(per_word[:, WORD_DIM:] / size[:, None], size, axis=0))
        for k, g in grad.items():
            self._squares[k] += g * g
            w[k] -= rate * g / np.sqrt(self._squares[k])


def _first_guess(words: Words, labels: np.ndarray) -> np.ndarray:
    """How much likelier each distinct word is in texts of label 1, as a logarithm."""
    text = np.repeat(np.arange(len(labels)), np.diff(words.first))
    pairs = np.unique(text * len(words.word) + words.row)
    bad = labels[pairs // len(words.word)] == 1
    count = [np.bincount((pairs % len(words.word))[x], minlength=len(words.word)) for x in (bad, ~bad)]
    return np.log((count[0] + 0.5) / (labels.sum() + 1)) - np.log((count[1] + 0.5) / ((1 - labels).sum() + 1))


def train(pairs: list[tuple[str, int]], epochs: int = 8, batch: int = 64, rate: float = 0.05, seed: int = 5) -> Network:
    """Fit on (text, 0 or 1) pairs. Without both labels, every text scores near the labels' mean."""
    network = Network(seed)
    labels = np.array([int(y) for _, y in pairs])
    if len(set(labels.tolist())) < 2:
        network.weights["out"][:] = 0
        network.weights["bias"][:] = 4 if labels.any() else -4
        return network
    words = Words.of_many(pa.array([x for x, _ in pairs], pa.large_string()))
    rows, text = words.windows()
    rng = np.random.default_rng(seed)
    guess = np.append(_first_guess(words, labels), 0)
    scores = guess[rows].max(1)
    for epoch in range(epochs):
        order = np.lexsort((scores, text))
        worst = order[np.append(np.flatnonzero(np.diff(text[order])), len(order) - 1)]
        other = rng.integers(0, len(rows), len(worst))
        chosen = np.concatenate([worst, other[labels[text[other]] == 0]])
        rng.shuffle(chosen)
        for at in range(0, len(chosen), batch):
            some = chosen[at : at + batch]
            network.learn(words, rows[some], labels[text[some]], rate)
        if epoch + 1 < epochs:
            scores = network.score_windows(words, rows)
    return network


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", per_label: int = 2000) -> Network:
    """Train on at most `per_label` labelled texts of each label."""
    labelled = docs.select(key, text).join(labels.select(key, label), key)
    return train(labelled_sample(labelled, key, text, label, per_label))


def toxicity(text: Column, network: Network) -> Column:
    """Score of every text, 0 to 1."""

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        parts = [network.score(Texts.of(column[start:end])) for start, end in chunks(column)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return scored(text)
