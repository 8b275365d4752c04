"""Language, toxicity and quality: held-out accuracy, exact statistics, and odd texts."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import jobs, langid, quality, toxicity
from helpers import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_language_of_held_out_documents(spark):
    folder = sf_dir("sf0.1")
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang").dropna()
    found = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, accepted = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.99 and accepted > 0.99


def test_language_of_odd_texts(documents, odd_rows):
    pairs = [("the cat and the dog in the house", "en"), ("der Hund und die Katze im Haus", "de")] * 40
    rows = odd_rows + [(1000, "12 34 !"), (1001, "the dog and the house")]
    docs = documents(rows)
    found = {r.doc_id: r.found for r in docs.select("doc_id", langid.identify(F.col("text"), langid.train(pairs)).alias("found")).collect()}
    assert found[1001].lang_pred == "en"
    for i, text in rows:
        letters = text and re.search(r"[^\W\d_]", text)
        assert (found[i].lang_pred in ("en", "de")) if letters else (found[i].lang_pred, found[i].score) == ("und", 0.0)
        assert 0 <= found[i].score <= 1


def test_language_without_labels(documents, odd_rows):
    docs = documents(odd_rows)
    found = docs.select(langid.identify(F.col("text"), langid.fit(docs)).alias("found")).select("found.lang_pred").distinct().collect()
    assert [r.lang_pred for r in found] == ["und"]


def test_toxicity_of_held_out_documents(spark):
    folder = sf_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic").dropna()
    found = jobs.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count()
    n = {(r.toxic, r.predicted): r["count"] for r in found.collect()}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.8  # about 300 toxic texts to learn from
    assert n[1, 1] / (n[1, 1] + n.get((0, 1), 0)) > 0.9


@pytest.mark.parametrize("pairs", [[], [("fine words", 0)], [("foul words", 1)]])
def test_toxicity_of_odd_texts_after_training_on_too_little(documents, odd_rows, pairs):
    scored = documents(odd_rows).select(toxicity.toxicity(F.col("text"), toxicity.train(pairs)).alias("s")).collect()
    assert len(scored) == len(odd_rows) and all(0 <= r.s <= 1 for r in scored)


def test_gradients_agree_with_differences():
    network = toxicity.Network()
    texts = toxicity.Texts(np.frombuffer(b"some plain words here and a bad one", np.uint8), np.array([0, 35]))
    words = toxicity.Words.of(texts)
    rows, _ = words.windows()
    before = {k: v.copy() for k, v in network.weights.items()}

    def loss():
        return -float(np.log(network.score_windows(words, rows)[0]))

    slopes = {}
    for name in ("out", "look", "state0", "state1", "in0", "in1"):
        weight = network.weights[name].reshape(-1)
        at = weight[3]
        weight[3] = at + 0.01
        up = loss()
        weight[3] = at - 0.01
        slopes[name] = (up - loss()) / 0.02
        weight[3] = at
    network.learn(words, rows, np.array([1]), 1e-3)
    for name, slope in slopes.items():
        if abs(slope) > 1e-3:
            assert np.sign(before[name].reshape(-1)[3] - network.weights[name].reshape(-1)[3]) == np.sign(slope), name


def plain_statistics(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
    count = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_and_base_rules(documents, odd_rows):
    rows = odd_rows + [(2000, "a # b\n\na # b\n a # b\nü|<>"), (2001, "x y z x y z")]
    x = np.random.default_rng(0).random((200, 7))
    trees = quality.train(x, (x[:, 2] < 0.5).astype(float))
    found = quality.judge(documents(rows), trees).collect()
    assert len(found) == len(rows)
    for r in found:
        want = plain_statistics(dict(rows)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_chosen_features_never_raise_the_score():
    rng = np.random.default_rng(1)
    x = rng.random((600, 7))
    y = ((x[:, 2] + 0.3 * np.sin(20 * x[:, 2]) + x[:, 0] + rng.normal(0, 0.2, 600)) < 1).astype(float)
    trees = quality.train(x, y)
    assert ((trees.score(x) > 0.5) == y).mean() > 0.85
    for k, way in enumerate(quality.MONOTONIC.values()):
        if way:
            line = np.repeat(x[:50], 30, axis=0)
            line[:, k] = np.tile(np.linspace(0, 1, 30), 50)
            assert (np.diff(trees.score(line).reshape(50, 30), axis=1) <= 1e-12).all()


def test_quality_of_held_out_documents(spark):
    folder = sf_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality").dropna()
    found = jobs.document_quality(spark, folder).where("not base_failed").join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    assert found.agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_words_read_in_parts_equal_those_read_at_once(odd_rows, monkeypatch):
    column = toxicity.pa.array([t for _, t in odd_rows] + ["One, ONE (two)"], toxicity.pa.large_string())
    whole = toxicity.Words.of(toxicity.Texts.of(column))
    monkeypatch.setattr(toxicity, "chunks", lambda x: [(k, min(k + 4, len(x))) for k in range(0, len(x), 4)])
    parts = toxicity.Words.of_many(column)
    for field in vars(whole):
        assert np.array_equal(getattr(whole, field), getattr(parts, field)), field
