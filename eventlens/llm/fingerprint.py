"""I-Match fingerprints: documents that share their telling words share signatures.

Words that occur in very few or very many documents say little about whether two
texts have one origin. The lexicon is the band between, by document frequency. A
signature is a hash over the sorted distinct lexicon words of a text. One lexicon
alone breaks with the first changed word, so a fingerprint has several, each over
a random subset of the lexicon; small subsets survive many changes, large ones
tell similar texts apart.

Words are counted by hash, in a table of fixed size over all documents, and the
lexicon is the set of counters inside the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.counters import text_counts
from eventlens.llm.text import Texts, chunks, mix

BITS = 20
#: Shares of documents between which a word belongs to the lexicon.
BAND = (0.004, 0.25)
#: Share of the lexicon in each random subset.
SUBSETS = (0.5,) * 2 + (0.25,) * 2 + (0.1,) * 4 + (0.05,) * 4 + (0.02,) * 8 + (0.01,) * 12
_WIDTH = 8  # hexadecimal digits of a signature
_NONE = "0" * _WIDTH


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and where each text's words begin."""
    starts, ends, first = texts.words()
    return texts.spans(starts, ends, lower=True), first


def distinct_terms(texts: Texts) -> Iterator[np.ndarray]:
    terms, first = _terms(texts)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.unique(terms[a:b])


def lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """For each counter, the subsets it belongs to as bits; 0 outside the band."""
    counts = text_counts(docs.select(text), distinct_terms, BITS)
    rows = max(1, docs.count())
    inside = (counts >= max(2, band[0] * rows)) & (counts <= band[1] * rows)
    slots = np.arange(1 << BITS, dtype=np.uint64)
    member = np.zeros(1 << BITS, np.uint32)
    for k, share in enumerate(SUBSETS):
        drawn = mix(slots * np.uint64(len(SUBSETS)) + np.uint64(k)) < np.uint64(int(share * (1 << 64)))
        member |= (drawn.astype(np.uint32)) << np.uint32(k)
    return np.where(inside, member, 0).astype(np.uint32)


def _signatures(texts: Texts, member: np.ndarray) -> list[str]:
    out = []
    terms, first = _terms(texts)
    slots = (terms >> np.uint64(64 - BITS)).astype(np.int64)
    subsets = member[slots]
    for a, b in zip(first[:-1], first[1:], strict=True):
        used = np.unique(slots[a:b][subsets[a:b] > 0])
        if not len(used):  # no lexicon word: every signature is that of all words
            code = int(np.add.reduce(mix(np.unique(terms[a:b])))) | 1
            out.append(f"{code & 0xFFFFFFFF:0{_WIDTH}x}" * len(SUBSETS))
            continue
        inside = member[used][:, None] >> np.arange(len(SUBSETS), dtype=np.uint32) & np.uint32(1)
        # The words are in order, so a sum of hashes stands for the sorted list.
        total = (mix(used.astype(np.uint64) + np.uint64(1))[:, None] * inside.astype(np.uint64)).sum(0, dtype=np.uint64)
        out.append("".join(f"{x >> 32:0{_WIDTH}x}" for x in total.tolist()))
    return out


def fingerprint(text: Column, member: np.ndarray) -> Column:
    """All signatures of a text, each 8 hexadecimal digits; zeros where a subset has none of its words.

    Equal texts have equal fingerprints. A null text counts as empty."""

    @F.arrow_udf("string")
    def signed(column: pa.Array) -> pa.Array:
        return pa.array([x for a, b in chunks(column) for x in _signatures(Texts.of(column[a:b]), member)], pa.string())

    return signed(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of signatures in which two fingerprints agree, among those that one of them has."""
    pairs = [(F.substring(a, 1 + _WIDTH * k, _WIDTH), F.substring(b, 1 + _WIDTH * k, _WIDTH)) for k in range(len(SUBSETS))]
    known = sum(((x != _NONE) | (y != _NONE)).cast("int") for x, y in pairs)
    same = sum(((x == y) & (x != _NONE)).cast("int") for x, y in pairs)
    return F.when(a == b, 1.0).otherwise(same / F.greatest(known, F.lit(1)))
