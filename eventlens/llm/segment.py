"""Sampled subword segmentations without replacement, and decoding.

All ways to cut a text into vocabulary pieces form a lattice. Summing it backwards
gives, at every place, the probability of each next piece. With these sums as an
exact heuristic, a best-first search over sets of segmentations with Gumbel noise
added to their log-probabilities emits distinct samples in order: it takes the set
with the greatest perturbed score, emits that set's best segmentation, and puts
back what is left of the set, split by the place of the first other piece.

No piece reaches from one word into the next, so the lattice falls apart into those
of the words, and each distinct word is built once for many texts.

A text is preceded by a blank, as in SentencePiece. Characters without a piece are
written as bytes. Words may have any length: between two places that no piece spans,
the lattice is summed on its own. A file that stores merge ranks has no probabilities; its pieces are weighted by Zipf's law.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import Texts, chunks, powers

_FILTER_BITS = 20


class Vocabulary:
    """Pieces as bytes with log-weights, ready to be found by length and hash."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.byte_ids = np.zeros(256, np.int32)
        for i in ids:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.byte_ids[value], self.pieces[i] = i, bytes([value])
            elif model.is_control(i) or model.is_unknown(i):
                self.pieces[i] = b""
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            scores = -np.log(10.0 - scores)
            scores -= np.log(np.exp(scores).sum())
        self.byte_score = float(scores.min()) - 2
        size = np.array([len(self.pieces[i]) for i in plain])
        texts = Texts(np.frombuffer(b"".join(self.pieces[i] for i in plain), np.uint8), np.concatenate([[0], np.cumsum(size)]))
        total = texts.prefix_hashes()
        hashes = np.diff(total[texts.offsets]) * powers(len(texts.data) + 1, inverse=True)[texts.offsets[:-1]]
        self.by_size = {}
        for n in np.unique(size).tolist():
            some = np.flatnonzero(size == n)
            some = some[np.argsort(hashes[some])]
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[(hashes[some] >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
            self.by_size[n] = (seen, hashes[some], np.array(plain, np.int32)[some], scores[some])


@dataclass
class Lattice:
    """Edges of all distinct words, ordered by the node that they leave, the longest first."""

    first: np.ndarray  # first edge of each node, and the number of edges
    upto: np.ndarray  # probability that a node's next piece is this edge or one before
    chance: np.ndarray  # log-probability of the edge at its node
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    last: np.ndarray  # whether a node is the end of a word

    @classmethod
    def of(cls, texts: Texts, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[Lattice, np.ndarray]:
        """The lattice of some words of a text, and each word's first node."""
        size = ends - starts
        node = np.cumsum(size + 1) - (size + 1)
        nodes = int((size + 1).sum())
        word = np.repeat(np.arange(len(starts)), size + 1)
        step = np.arange(nodes) - node[word]
        left = size[word] - step
        at = starts[word] + step
        data = np.append(texts.data, np.uint8(0))
        lead = data[at]
        width = np.where(lead < 0x80, 1, np.where(lead < 0xE0, 2, np.where(lead < 0xF0, 3, 4)))
        total, inverse = texts.prefix_hashes(), powers(len(texts.data) + 1, inverse=True)
        single, edges = np.zeros(nodes, bool), []
        open_ = np.flatnonzero((left > 0) & (lead & 0xC0 != 0x80))
        before, inverse = total[at[open_]], inverse[at[open_]]
        for n, (seen, hashes, ids, scores) in sorted(vocabulary.by_size.items()):
            enough = left[open_] >= n
            if not enough.all():
                open_, before, inverse = open_[enough], before[enough], inverse[enough]
            if not len(open_):
                break
            code = (total[at[open_] + n] - before) * inverse
            hit = np.flatnonzero(seen[(code >> np.uint64(64 - _FILTER_BITS)).view(np.int64)])
            place = np.minimum(np.searchsorted(hashes, code[hit]), len(hashes) - 1)
            same = hashes[place] == code[hit]
            hit, place = open_[hit[same]], place[same]
            single[hit[width[hit] == n]] = True
            edges.append((hit, hit + n, ids[place], scores[place]))
        bare = np.flatnonzero((left > 0) & (lead & 0xC0 != 0x80) & ~single)
        for k in range(4):
            some = bare[width[bare] > k] + k
            edges.append((some, some + 1, vocabulary.byte_ids[data[at[some]]], np.full(len(some), vocabulary.byte_score)))
        start, end, piece, score = (np.concatenate(x) for x in zip(*edges, strict=True))

        # Backwards: what all ways from a node to the next place that every way passes weigh together.
        passed = np.cumsum(np.bincount(start + 1, minlength=nodes) - np.bincount(end, minlength=nodes)) == 0
        places = np.append(np.flatnonzero(passed), nodes)
        ahead = places[np.searchsorted(places, np.arange(nodes), "right")] - np.arange(nodes)
        weight, onward = np.full(nodes, -np.inf), np.where(passed, 0.0, -np.inf)
        order = np.argsort((ahead[start] * nodes + start) * 128 + end - start)
        start, end, piece, score = start[order], end[order], piece[order], score[order]
        cuts = np.searchsorted(ahead[start], np.arange(1, int(ahead.max(initial=0)) + 2))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b:
                own = start[a:b]
                new = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                weight[own[new]] = np.logaddexp.reduceat(score[a:b] + onward[end[a:b]], new)
                inner = own[new][~passed[own[new]]]
                onward[inner] = weight[inner]
        with np.errstate(invalid="ignore"):
            chance = score + onward[end] - weight[start]
        chance[np.isnan(chance)] = -np.inf
        order = np.argsort(start * 128 + 127 - (end - start))
        start, end, piece, chance = start[order], end[order], piece[order], chance[order]
        first = np.searchsorted(start, np.arange(nodes + 1))
        # Summed node by node, so that no number depends on the other words at hand.
        upto = np.exp(chance)
        later = np.flatnonzero(np.append(False, start[1:] == start[:-1])[: len(start)])
        rank = later - first[start[later]]
        for k in range(1, int(rank.max(initial=0)) + 1):
            some = later[rank == k]
            upto[some] += upto[some - 1]
        upto[np.append(start[1:] != start[:-1], True)[: len(start)]] = 2
        return cls(first, upto, chance, start, end, piece, left == 0), node

    def walk(self, nodes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Edges of a random way from each node to its word's end, one after the other."""
        which, at, edges, owner = np.arange(len(nodes)), nodes, [], []
        while len(which):
            edge, chance = self.first[at], rng.random(len(at))
            over = np.flatnonzero(chance >= self.upto[edge])
            while len(over):
                edge[over] += 1
                over = over[chance[over] >= self.upto[edge[over]]]
            edges.append(edge)
            owner.append(which)
            at = self.end[edge]
            more = ~self.last[at]
            which, at = which[more], at[more]
        return np.concatenate(edges)[np.argsort(np.concatenate(owner), kind="stable")] if edges else np.zeros(0, np.int64)


def _below(bound: float, mass: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Greatest perturbed score in sets of given log-probability, all known to lie below a bound."""
    with np.errstate(over="ignore", divide="ignore"):
        return -np.log(np.exp(-bound) - np.log(rng.random(len(mass))) * np.exp(-mass))


def sample(lattice: Lattice, words: np.ndarray, count: int, rng: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
    """Up to `count` distinct segmentations of a text: pieces, log-probability and log-probability of inclusion.

    `words` holds the first node of each word. The last number is the logarithm of
    the chance that a sample of this size contains the segmentation, given the first
    score that was left out."""
    found: list[tuple[np.ndarray, float]] = []
    agenda: list[np.ndarray] = []  # for each found segmentation, the perturbed score of what else branches off at each step
    used: dict[tuple[int, int], list[int]] = {}
    path, score, fixed = lattice.walk(words, rng), float(rng.gumbel()), 0
    while True:
        chance = lattice.chance[path]
        before = np.concatenate([[0.0], np.cumsum(chance)])
        # Further on, what branches off weighs less than a double can tell from nothing.
        near = path[: np.searchsorted(-before, 700)]
        with np.errstate(divide="ignore"):
            rest = before[: len(near)] + np.log(np.maximum(-np.expm1(np.minimum(chance[: len(near)], 0)), 0))
        branches = np.full(len(near), -np.inf)
        branches[fixed:] = _below(score, rest[fixed:], rng)
        nodes = lattice.start[near]
        branches[lattice.first[nodes + 1] - lattice.first[nodes] < 2] = -np.inf
        found.append((path, float(before[-1])))
        agenda.append(branches)
        best = [float(b.max(initial=-np.inf)) for b in agenda]
        k = int(np.argmax(best))
        if len(found) == count or best[k] == -np.inf:
            break
        # The next one leaves segmentation k at step i by a piece that none has taken there.
        i, score = int(agenda[k].argmax()), best[k]
        old = found[k][0]
        node = lattice.start[old[i]]
        taken = used.setdefault((k, i), [int(old[i])])
        edges = np.arange(lattice.first[node], lattice.first[node + 1])
        edges = edges[~np.isin(edges, taken)]
        weight = np.exp(lattice.chance[edges])
        edge = int(rng.choice(edges, p=weight / weight.sum()))
        taken.append(edge)
        left = weight.sum() - np.exp(lattice.chance[edge])
        prefix = float(lattice.chance[old[:i]].sum())
        agenda[k][i] = _below(score, np.array([prefix + np.log(left)]), rng)[0] if len(edges) > 1 and left > 0 else -np.inf
        word = int(lattice.last[lattice.end[old[:i]]].sum())
        after = words[word + 1 :]
        if not lattice.last[lattice.end[edge]]:
            after = np.concatenate([[lattice.end[edge]], after])
        path, fixed = np.concatenate([old[:i], [edge], lattice.walk(after, rng)]), i + 1
    bound = max(best)
    included = [0.0 if bound == -np.inf else _log_inclusion(p - bound) for _, p in found]
    return [(lattice.piece[edges], p, q) for (edges, p), q in zip(found, included, strict=True)]


def _log_inclusion(x: float) -> float:
    """log(1 - exp(-exp(x)))"""
    return x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 30)))))


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words with the blanks before them, and where each text's words begin."""
    blank = texts.data == 32
    begins = np.zeros(len(texts.data) + 1, bool)
    begins[1:-1] = blank[1:] & ~blank[:-1]
    begins[texts.offsets] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts[1:], len(texts.data))
    return starts, ends, np.searchsorted(starts, texts.offsets)


def encode(docs: DataFrame, model_file: str, count: int = 2, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Columns `key`, `sample`, `pieces`, `log_prob` and `log_inclusion`: up to `count` segmentations of every text.

    The noise depends on the seed and the key alone, so a row gets the same samples
    in any run and on any executor. A null or empty text is one blank."""
    # Its fields alone are broadcast, since executors may lack this class.
    fields = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary(model_file)))
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(key, F.lit(seed)).alias("noise"), F.coalesce(text, F.lit("")).alias("text"))
    kind = f"id {rows.schema['id'].dataType.simpleString()}, sample int, pieces array<int>, log_prob double, log_inclusion double"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = SimpleNamespace(**fields.value)
        for batch in batches:
            for a, b in chunks(batch.column(2)):
                column = pc.binary_join_element_wise(pa.scalar(" ", batch.column(2).type), batch.column(2)[a:b], pa.scalar("", batch.column(2).type))
                texts = Texts.of(column)
                starts, ends, first = _words(texts)
                _, at, row = np.unique(texts.spans(starts, ends), return_index=True, return_inverse=True)
                lattice, node = Lattice.of(texts, starts[at], ends[at], vocabulary)
                nodes = node[row]
                owner, number, pieces, scores = [], [], [], []
                for i, noise in enumerate(batch.column(1)[a:b].to_pylist()):
                    drawn = sample(lattice, nodes[first[i] : first[i + 1]], count, np.random.default_rng(noise & (1 << 64) - 1))
                    for k, (ids, p, q) in enumerate(drawn):
                        owner.append(i)
                        number.append(k)
                        pieces.append(ids)
                        scores.append((p, q))
                ends_ = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                p, q = np.array(scores).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b].take(pa.array(owner)), pa.array(number, pa.int32()), pa.ListArray.from_arrays(ends_, np.concatenate(pieces)), pa.array(p), pa.array(q)],
                    ["id", "sample", "pieces", "log_prob", "log_inclusion"],
                )

    return rows.mapInArrow(encoded, kind).withColumnRenamed("id", key)


def decode(pieces: list[int], vocabulary: Vocabulary) -> str:
    """The text of a segmentation."""
    return b"".join(vocabulary.pieces[i] for i in pieces)[1:].decode()
