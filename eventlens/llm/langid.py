"""Language identification with averaged subword embeddings.

Every text is the mean of the embeddings of its hashed 3- and 4-byte subwords,
followed by a linear softmax. Embeddings and weights are trained together by
stochastic gradient descent. Because mean and softmax input are linear, the
trained model is one table of logits per subword, and scoring a text is a
lookup and a sum over all its bytes.

Texts that are null or hold no letter get the language `und` and score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.sampling import labelled_sample
from eventlens.llm.text import Texts, chunks

UNDETERMINED = "und"
BITS = 16

# ASCII letters are lower-cased; other ASCII bytes all become a blank, which marks a word's edge.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subwords starting at each byte, one row per length; 0 stands for none."""
    data = _FOLD[texts.data]
    found = np.zeros((2, len(data)), np.int32)
    left = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(len(data))
    for row, n in enumerate((3, 4)):
        if len(data) < n:
            continue
        gram = np.full(len(data) - n + 1, n, np.uint32)
        for k in range(n):
            gram = gram * np.uint32(0x01000193) ^ data[k : len(data) - n + 1 + k]
        gram *= np.uint32(0x9E3779B1)
        code = (gram >> np.uint32(32 - BITS)).astype(np.int32)
        code[left[: len(code)] < n] = 0
        found[row, : len(code)] = code
    return found, (found > 0).sum(0)


@dataclass
class LanguageModel:
    """Languages, logits per subword, and what turns logits into a judgement."""

    languages: list[str]
    table: np.ndarray  # one row per language, one column per subword
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, texts: Texts) -> np.ndarray:
        found, known = subwords(texts)
        # A blank sum at the end keeps reduceat defined for empty texts, which are then reset.
        starts = np.minimum(texts.offsets[:-1], max(len(known) - 1, 0))
        out = np.tile(self.bias, (len(texts), 1))
        if not len(known):
            return out
        empty = np.diff(texts.offsets) == 0
        count = np.maximum(np.where(empty, 0, np.add.reduceat(known, starts)), 1)
        for k, column in enumerate(self.table):
            total = np.add.reduceat(column[found[0]] + column[found[1]], starts, dtype=np.float64)
            out[:, k] += np.where(empty, 0.0, total) / count
        return out

    def scores(self, texts: Texts) -> np.ndarray:
        z = self.logits(texts) / self.temperature
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def _passages(pairs: list[tuple[str, str]], rng: np.random.Generator) -> tuple[list[bytes], np.ndarray]:
    """Every sampled text whole, and one short passage of it, so that short texts are learned too."""
    texts, labels = [], []
    languages = sorted({y for _, y in pairs})
    for text, language in pairs:
        start = int(rng.integers(0, max(1, len(text) - 60)))
        texts += [text.encode(), text[start : start + int(rng.integers(10, 120))].encode()]
        labels += [languages.index(language)] * 2
    return texts, np.array(labels, np.int64)


def train(
    pairs: list[tuple[str, str]], dim: int = 16, epochs: int = 6, rate: float = 4.0, batch: int = 32,
    rejected_share: float = 0.001, seed: int = 7,
) -> LanguageModel:
    """Fit on (text, language) pairs.

    A fifth of the pairs is kept back to calibrate: the temperature that makes
    probabilities honest, and the score below which a text is rejected, set so
    that at most `rejected_share` of these texts would be lost."""
    languages = sorted({y for _, y in pairs})
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((len(languages), 1 << BITS), np.float32), np.zeros(len(languages)))
    rng = np.random.default_rng(seed)
    texts, labels = _passages(pairs, rng)
    held = (np.arange(len(texts)) // 2) % 5 == 4
    bags = []
    for text in texts:
        found, _ = subwords(Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
        ids, counts = np.unique(found[found > 0], return_counts=True)
        bags.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    embedding = rng.normal(0, 0.1, (1 << BITS, dim)).astype(np.float32)
    weights = rng.normal(0, 0.3, (dim, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    rows = np.flatnonzero(~held)
    steps = epochs * -(-len(rows) // batch)
    step = 0
    for _ in range(epochs):
        rng.shuffle(rows)
        for at in range(0, len(rows), batch):
            some = [i for i in rows[at : at + batch] if len(bags[i][0])]
            if not some:
                continue
            ids = np.concatenate([bags[i][0] for i in some])
            share = np.concatenate([bags[i][1] for i in some])[:, None]
            begin = np.cumsum([0, *(len(bags[i][0]) for i in some[:-1])])
            mean = np.add.reduceat(embedding[ids] * share, begin)
            z = mean @ weights + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(some)), labels[some]] -= 1
            now = rate * (1 - step / steps)
            back = np.repeat(p @ weights.T, [len(bags[i][0]) for i in some], axis=0) * share
            weights -= now / len(some) * mean.T @ p
            bias -= now / len(some) * 0.1 * p.sum(0)
            np.add.at(embedding, ids, -now * back)
            step += 1
    model = LanguageModel(languages, np.ascontiguousarray((embedding @ weights).T), bias.astype(np.float64))
    model.table[:, 0] = 0
    kept = np.flatnonzero(held)[::2]
    if len(kept):
        z = np.concatenate([
            model.logits(Texts(np.frombuffer(texts[i], np.uint8), np.array([0, len(texts[i])]))) for i in kept
        ])

        def loss(t: float) -> float:
            s = z / t - (z / t).max(1, keepdims=True)
            return float((np.log(np.exp(s).sum(1)) - s[np.arange(len(kept)), labels[kept]]).mean())

        model.temperature = min((0.25 * 1.25**k for k in range(20)), key=loss)
        s = np.exp((z - z.max(1, keepdims=True)) / model.temperature)
        model.least_score = min(0.5, float(np.quantile(1 / s.sum(1), rejected_share)))
    return model


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 600) -> LanguageModel:
    """Train on at most `per_language` labelled rows of each language."""
    return train(labelled_sample(docs, key, text, lang, per_language))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted language, its calibrated probability, and whether that is enough to accept it."""
    kind = "struct<lang_pred:string,score:double,accepted:boolean>"

    @F.arrow_udf(kind)
    def predicted(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for start, end in chunks(column):
            p = model.scores(Texts.of(column[start:end]))
            names.append(p.argmax(1))
            scores.append(p.max(1))
        best = np.concatenate([np.zeros(0, np.int64), *names])
        score = np.concatenate([np.zeros(0), *scores])
        return pa.StructArray.from_arrays(
            [pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score), pa.array(score >= model.least_score)],
            ["lang_pred", "score", "accepted"],
        )

    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return none
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(none)
