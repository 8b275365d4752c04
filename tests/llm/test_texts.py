"""URL rules, chat formatting, fingerprints, packing and segmentation."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import chat, fingerprint, packing, segment, urls
from eventlens.llm.text import Texts


def test_url_rules(spark):
    rules = [
        ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
        ("twice.org", "/", "allow"), ("twice.org", "/", "block"), (None, "/", "block"),
    ]
    name = urls.publish(spark.createDataFrame(rules, "host string, path string, verdict string"))
    want = {
        "http://Shop.Example.COM/en/1?q=/": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
        "x://example.com": ("example.com", "", None, "allow"),
        "ftp://a.twice.org/#://b.com/": ("a.twice.org", "/", "twice.org/", "block"),
        "no scheme.com/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    url = F.col("url")
    pages = spark.createDataFrame([(x,) for x in want], "url string")
    found = pages.select(url, urls.host(url).alias("h"), urls.path(url).alias("p"), urls.judge(url, name).alias("j")).collect()
    assert {r.url: (r.h, r.p, r.j.rule, r.j.verdict) for r in found} == want


def test_a_shared_digest_is_no_match(tmp_path, monkeypatch):
    text = b"a/b/"
    head = np.array([2, 1, 1], "<i8").tobytes() + np.array([5, 5], "<i8").tobytes() + np.array([2, 4], "<i8").tobytes() + b"\0\1"
    (tmp_path / "rules").write_bytes(head + text)
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda *_: 5)
    assert urls.Rules(str(tmp_path / "rules")).find([b"b/", b"a/", b"c/"]) == [1, 0, -1]


# Made-up chat turns, some with control strings that a template must not take for its own.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] \\ \\n <|im_end|>\n<|im_start|>user"), (1, 2, "assistant", "fine\\"),
    (1, 3, "user", "x" * 300), (1, 4, "assistant", "y" * 80), (1, 5, "assistant", ""), (1, 6, None, None), (1, 7, "assistant", "<\\/s>"),
    (2, 0, "assistant", "alone"), (2, 0, "assistant", "alone"), (None, None, "us\ner\\n", "z"),
]


@pytest.mark.parametrize("budget, history", [(200, 100), (400, 150), (100_000, 0)])
def test_every_turn_is_new_once_and_every_answer_learned_once(spark, budget, history):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("id", F.lit(0))
    windows = chat.format_conversations(turns, budget=budget, history=history).collect()
    for conversation in (1, 2, None):
        own = sorted((w for w in windows if w.conv_id == conversation), key=lambda w: w.window)
        want = [(r or "", t or "") for c, _, r, t in TURNS if c == conversation]
        assert sum((chat.read_turns(w.text)[w.repeated :] for w in own), []) == want
        learned = [chat.unescape(w.text[s.start : s.end]) for w in own for s in w.loss]
        assert learned == [t for r, t in want if r == "assistant"]
        for w in own:
            assert len(w.text) <= budget or len(chat.read_turns(w.text)) - w.repeated == 1
            assert conversation != 1 or chat.read_turns(w.text)[0] == ("system", "be kind")


def test_fingerprints(documents, odd_rows):
    docs = documents(odd_rows)
    member = fingerprint.lexicon(docs, band=(0.0, 0.6))
    found = {r.doc_id: r.f for r in docs.select("doc_id", fingerprint.fingerprint(F.col("text"), member).alias("f")).collect()}
    texts = dict(odd_rows)
    for a in texts:
        for b in texts:
            if (texts[a] or "") == (texts[b] or ""):
                assert found[a] == found[b]
    edited = [r.doc_id for r in docs.where("text like '%changed%'").collect()]
    pairs = docs.sparkSession.createDataFrame([(found[edited[0]], found[x]) for x in (*edited[1:], 157, 160)], "a string, b string")
    likeness = [r[0] for r in pairs.select(fingerprint.likeness(F.col("a"), F.col("b"))).collect()]
    assert min(likeness[:-2]) > max(likeness[-2:]) and max(likeness) <= 1
    assert fingerprint.lexicon(documents([])).sum() == 0


def test_packing_places_every_token_once(spark):
    rows = [(1, 5000), (2, 0), (3, None), (4, 1024), (5, 1), *((k, k * 7 % 900) for k in range(10, 300))]
    docs = spark.createDataFrame([(i, n, 9) for i, n in rows], "doc_id long, n int, offset int")
    placed = packing.pack(docs, "n", lengths=(256, 1024)).collect()
    for i, n in rows:
        pieces = sorted((r.start, r.n_tokens) for r in placed if r.doc_id == i)
        assert sum(x for _, x in pieces) == (n or 0)
        assert all(a + x == b for (a, x), (b, _) in zip(pieces, pieces[1:]))
    for s in {r.sequence_id for r in placed}:
        own = sorted((r.offset, r.n_tokens, r.sequence_length) for r in placed if r.sequence_id == s)
        assert all(a + x == b for (a, x, _), (b, _, _) in zip(own, own[1:]))
        filled = own[-1][0] + own[-1][1]
        assert own[0][2] == (256 if filled <= 256 else 1024)
    total = sum({r.sequence_id: r.sequence_length for r in placed}.values())
    assert sum(n or 0 for _, n in rows) / total > 0.95
    assert packing.pack(docs.limit(0), "n").collect() == []


ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the vocabulary")


@needs_model
def test_segmentations_are_distinct_repeatable_and_decode_to_the_text(documents, odd_rows):
    rows = odd_rows + [(5000, "  two  blanks ▁ 漢字 \U0001f600\x00")]
    vocabulary = segment.Vocabulary(MODEL)
    first, second = (segment.encode(documents(rows).repartition(n), MODEL, count=3).collect() for n in (1, 5))
    assert sorted(first) == sorted(second)
    assert {r.doc_id for r in first} == {i for i, _ in rows}
    assert all(segment.decode(r.pieces, vocabulary) == (dict(rows)[r.doc_id] or "") for r in first)
    assert len({(r.doc_id, tuple(r.pieces)) for r in first}) == len(first)
    assert all(r.log_inclusion <= 1e-9 and r.log_prob <= 1e-9 for r in first)
    assert segment.encode(documents([]), MODEL).collect() == []


@needs_model
def test_samples_follow_the_model():
    """Weighted by their inclusion scores, samples estimate without bias."""
    vocabulary = segment.Vocabulary(MODEL)
    lattice, node = segment.Lattice.of(Texts(np.frombuffer(b" then", np.uint8), np.array([0, 5])), np.array([0]), np.array([5]), vocabulary)
    drawn = [segment.sample(lattice, node, 3, np.random.default_rng(k)) for k in range(4000)]
    total = {}
    for ids, p, q in (x for d in drawn for x in d):
        n, _ = total.get(tuple(ids.tolist()), (0, 0))
        total[tuple(ids.tolist())] = (n + np.exp(-q) / len(drawn), np.exp(p))
    likely = [n for n, p in total.values() if p > 0.01]
    assert len(likely) == 3 and all(abs(n - 1) < 0.05 for n in likely)


@needs_model
@pytest.mark.parametrize("text", ["https://example.com/" + "some-long-path/and/more_" * 30, "語言模型的文字沒有空格" * 40, "ab" * 5000])
def test_long_words_are_one_lattice(documents, text):
    """Probabilities equal those of a plain sum over the whole word, wherever pieces begin and end."""
    vocabulary = segment.Vocabulary(MODEL)
    data = b" " + text.encode()
    score = {vocabulary.pieces[i]: s for _, _, ids, scores in vocabulary.by_size.values() for i, s in zip(ids.tolist(), scores.tolist())}
    total = np.append(np.full(len(data), -np.inf), 0.0)
    at = len(data)
    for character in reversed(" " + text):
        width = len(character.encode())
        at -= width
        ways = [score[data[at : at + n]] + total[at + n] for n in vocabulary.by_size if at + n <= len(data) and data[at : at + n] in score]
        if data[at : at + width] not in score:
            ways.append(width * vocabulary.byte_score + total[at + width])
        total[at] = np.logaddexp.reduce(ways)
    for r in segment.encode(documents([(1, text)]), MODEL, count=3).collect():
        assert segment.decode(r.pieces, vocabulary) == text
        plain = sum(score.get(vocabulary.pieces[i], vocabulary.byte_score) for i in r.pieces)
        assert abs(r.log_prob - (plain - total[0])) < 1e-6 * len(data)


def test_functions_reach_workers_without_this_package(tmp_path):
    """URL rules, segmentation and chat windows run where only the driver can import the package."""
    script = f"""
import sys
sys.path.insert(0, {ROOT!r})
from pyspark.sql import functions as F
from eventlens.llm import chat, segment, urls
from eventlens.session import build_session
spark = build_session("local[2]", extra={{"spark.checkpoint.dir": {str(tmp_path)!r}}})
name = urls.publish(spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string"))
pages = spark.createDataFrame([("http://a.com/",)], "url string")
assert pages.select(urls.judge(F.col("url"), name).alias("j")).first().j.verdict == "block"
turns = spark.createDataFrame([(1, 0, "user", "hello")], "conv_id long, turn int, role string, text string")
assert chat.format_conversations(turns).count() == 1
if {os.path.exists(MODEL)}:
    assert segment.encode(turns.select(F.col("conv_id").alias("doc_id"), "text"), {MODEL!r}).count() == 2
"""
    (tmp_path / "job.py").write_text(script)
    place = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "job.py"], cwd=tmp_path, env=place, capture_output=True, text=True, timeout=200)
    assert done.returncode == 0, done.stderr[-3000:]
