"""Sequences filled with tokens give back every text, and passages repeat across long texts."""

import numpy as np

from eventlens.llm import packing, repeats
from eventlens.llm.text import Texts


def test_filled_sequences_give_back_every_text(documents, odd_rows, monkeypatch):
    monkeypatch.setattr(packing, "FILL_TOKENS", 20_000)
    rows = [*odd_rows, (1, "same key"), (None, "no key"), (None, "no key"), (8000, "a" * 255), (8001, "é" * 512), (8002, "b" * 1024)]
    found = packing.sequences(documents(rows), lengths=(256, 1024)).collect()
    assert len({s.sequence_id for s in found}) == len(found)
    pieces = []
    for s in found:
        assert s.sequence_length == (256 if len(s.tokens) <= 256 else 1024)
        assert [d.offset for d in s.documents] == np.cumsum([0, *(d.n_tokens for d in s.documents)])[:-1].tolist()
        pieces += [(d.doc_id, d.start, s.tokens[d.offset : d.offset + d.n_tokens]) for d in s.documents]
    texts, whole = [], {}
    for key, start, tokens in sorted(pieces, key=lambda p: (p[0] is None, p[0] or 0, p[1])):
        if start == 0 and tokens[-1] == packing.END:
            texts.append((key, bytes(tokens[:-1]).decode()))
            continue
        whole[key] = whole.get(key, []) + tokens
        assert len(whole[key]) == start + len(tokens)
    texts += [(key, bytes(tokens[:-1]).decode()) for key, tokens in whole.items()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(texts, key=order) == sorted(((i, t or "") for i, t in rows), key=order)
    assert sum(len(s.tokens) for s in found) / sum(s.sequence_length for s in found) > 0.9
    assert packing.sequences(documents([])).collect() == []


def test_equal_strings_have_equal_anchors_anywhere_in_a_long_text(monkeypatch):
    rng = np.random.default_rng(8)
    data = rng.integers(97, 123, 40_000).astype(np.uint8)
    passage = np.tile(rng.integers(97, 123, 40).astype(np.uint8), 5)  # equal grams within reach of each other
    places = [100, 3990, 4096 - 60, 20_480 - 150]
    for at in places[:2] + places[3:]:
        data[at : at + 200] = passage
    monkeypatch.setattr(repeats, "_SLICE", 4096)
    place, first, last, _ = repeats.anchors(Texts(data, np.array([0, len(data)])))
    anchor = np.zeros(len(data), np.int64)
    for p, a, b in zip(place, first, last):
        anchor[a : b + 1] = p - np.arange(a, b + 1)
    for at in (3990, 20_480 - 150):
        assert np.array_equal(anchor[at : at + 101], anchor[100:201])
