"""Two tokenizers aligned on odd texts, against a plain version that compares every token with every other."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="TOKENIZER_DIR names no folder with the vocabularies")


def placed(ids, side):
    ends = np.cumsum([len(side.pieces[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def plain_alignment(rows):
    with open(FILES[0], "rb") as ranks, open(FILES[1], "rb") as model:
        sides = alignment.byte_level(ranks.read()), alignment.subword(model.read())
    links, found = {}, {}
    for key, text in rows:
        a, b = (side.encode([text or ""])[0] for side in sides)
        spelled = [b"".join(side.pieces[i] for i in ids) for ids, side in zip((a, b), sides)]
        if not text or set(spelled) != {b" " + text.encode()}:
            continue
        a, b = placed(a, sides[0]), placed(b, sides[1])
        links[key] = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for _, e, i in side if start < e <= end) for side in (a, b)))
            start = end
        found[key] = len(a), len(b), len(groups), len(links[key]), hashlib.sha256(";".join(groups).encode()).hexdigest()
    count = Counter(pair for own in links.values() for pair in own)
    top = {}
    for (_, b), n in count.items():
        top[b] = max(top.get(b, 0), n)
    return {
        key: (*found[key][:4], sum(count[p] == top[p[1]] for p in links[key]), sum(count[p] for p in links[key]), found[key][4])
        if key in found else (0, 0, 0, 0, 0, 0, "")
        for key, _ in rows
    }, count


@pytest.fixture(scope="module")
def rows(odd_rows):
    # Marks, control strings and blanks that tokenizers could take for their own.
    more = ["▁", "a ▁b", " ", "  a  b ", "a \n b\t", "<s> </s> <0x41> <|endoftext|>", "漢字　仮名 \U0001f600", "\x00 \x1c a", "don't I'M", "é ﬁ"]
    return [(i, t) for i, t in odd_rows if len(t or "") < 5000] + [(7000 + i, t) for i, t in enumerate(more)]


@pytest.mark.parametrize("block", [8, 1 << 16])
def test_alignment_equals_the_plain_version(documents, rows, block, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_DOCS", block)  # many small blocks, or few large ones
    monkeypatch.setattr(alignment, "SLICE", 50)
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 300)
    want, count = plain_alignment(rows)
    aligned = alignment.align(documents(rows).repartition(3), *FILES)
    found = alignment.document_links(aligned).collect()
    assert len(found) == len(rows) and {r.doc_id: tuple(r)[1:] for r in found} == want
    assert {(r.a, r.b): r.n_links for r in alignment.linked_pairs(aligned).collect()} == count


def test_texts_without_tokens(spark, documents):
    assert alignment.document_links(alignment.align(documents([]), *FILES)).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    found = alignment.document_links(alignment.align(rows, *FILES)).collect()
    assert sorted((r.doc_id is None, r.n_a, r.n_links, r.count_sum) for r in found) == [(False, 0, 0, 0), (True, 2, 2, 4), (True, 2, 2, 4)]


def test_bitmaps_give_back_their_documents():
    rng = np.random.default_rng(0)
    keys = np.unique(np.concatenate([rng.integers(0, 5000, 4000), 65536 * 3 + rng.integers(0, 5000, 30), [65536 * 7]])).astype(np.uint64)
    pair, count, maps = alignment._bitmaps(keys, 5000)
    row, doc = alignment._members(maps, 5000)
    assert pair.tolist() == [0, 3, 7] and count.sum() == len(keys) and len(maps[0].as_py()) == 625 and len(maps[2].as_py()) == 2
    assert np.array_equal(np.sort(pair[row].astype(np.int64) * 65536 + doc), keys.astype(np.int64))
