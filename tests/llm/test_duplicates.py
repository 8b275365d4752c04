"""Near duplicates and repeated passages against plain Python on small texts."""

import re
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from eventlens.llm import jaccard, repeats
from eventlens.llm.graph import components


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def expected_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    root = smallest_reachable(sets, links)
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("small_group", [2, 16])
def test_near_duplicates_equal_brute_force(documents, odd_rows, monkeypatch, small_group):
    monkeypatch.setattr(jaccard, "SMALL_GROUP", small_group)  # 2: nearly every shared shingle is a large group
    found = jaccard.near_duplicates(documents(odd_rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(odd_rows)
    assert len(found) == len(odd_rows)


def test_suffix_filter_keeps_links_and_drops_long_strangers():
    """Sizes on both sides of a change in the number of parts."""
    random = np.random.default_rng(1)
    for size in (1, 60, 1023, 1024, 1100, 20000):
        one, other = (np.unique(random.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)) for _ in range(2))
        near = np.sort(np.concatenate([one, other[: len(one) // 4]]))  # shares 80 % or more with `one`
        fit = jaccard._may_link([jaccard._parts(one)] * 3, [jaccard._parts(x) for x in (one, near, other)])
        assert fit[:2].all()
        assert size < 60 or not fit[2]


def test_near_duplicates_of_nothing(documents):
    assert jaccard.near_duplicates(documents([])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in components(links, "a", "b").collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def prose(seed, n=60):
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


def test_one_row_of_each_group_stays(spark, documents):
    """Document 5 stands there twice; 7 names two texts, one of them a copy of 5."""
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(5, a), (5, a), (7, a), (7, b), (9, c), (8, c)]
    kept = corpus_pipeline.one_of_each_group(spark, documents(rows), "")
    assert kept.columns == documents(rows).columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(5, a), (7, b), (8, c)]


def test_documents_without_an_id_stay_unless_they_are_copies(spark, documents):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(None, a), (5, a), (None, b), (None, c), (None, c), (None, None), (6, None)]
    kept = corpus_pipeline.one_of_each_group(spark, documents(rows), "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted([("5", a), ("None", b), ("None", c), ("None", "None"), ("6", "None")])


def expected_rest(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if (piece := data[s : s + 100]) in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(piece)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("blocks, many", [(1, 5000), (7, 5000), (7, 2)])
def test_repeated_passages_equal_brute_force(documents, odd_rows, monkeypatch, blocks, many):
    monkeypatch.setattr(repeats, "blocks_for", lambda *_: blocks)
    monkeypatch.setattr(repeats, "MANY_BLOCKS", many)  # 2: suffixes are spread by string wherever they repeat
    found = repeats.without_repeats(documents(odd_rows), keep=("part",)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found}
    assert got == expected_rest(odd_rows)
    assert {r.part for r in found} == {"x"}


@pytest.mark.parametrize("blocks", [1, 7])
def test_first_of_rows_with_one_key_keeps_its_text(documents, monkeypatch, blocks):
    monkeypatch.setattr(repeats, "blocks_for", lambda *_: blocks)
    a, b, c = sorted(prose(k) for k in (1, 2, 3))
    rows = [(5, b), (2, a), (5, b), (5, c + b), (2, a), (9, c), (5, None)]
    found = repeats.without_repeats(documents(rows)).collect()
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept).decode()) for r in found)
    n, m, k = len(a), len(b), len(c)
    assert got == sorted([
        (2, n, 0, a), (2, n, n, ""), (5, 0, 0, ""), (5, m, 0, b), (5, m, m, ""), (5, k + m, m, c), (9, k, k, ""),
    ])


@pytest.mark.parametrize("blocks", [1, 7])
def test_passages_of_documents_without_a_key_stay_once(documents, monkeypatch, blocks):
    monkeypatch.setattr(repeats, "blocks_for", lambda *_: blocks)
    known, new = prose(1), prose(2)
    ends = [letter + prose(k) for k, letter in enumerate("abcdefghijkl", 3)]
    rows = [(None, new + end) for end in ends] + [(None, known), (5, known), (None, None)]
    found = repeats.without_repeats(documents(rows)).collect()
    assert len(found) == len(rows)
    kept = [(r.doc_id, bytes(r.kept).decode()) for r in found]
    assert [i for i, text in kept if known in text] == [5]
    assert sum(new in text for _, text in kept) == 1
    assert all(sum(end in text for _, text in kept) == 1 for end in ends)
    assert sum(len(text) for _, text in kept) == len(known) + len(new) + sum(map(len, ends))


def test_repeated_passages_of_nothing(documents):
    assert repeats.without_repeats(documents([])).collect() == []


def test_merge_gives_sorted_order_and_shared_prefixes():
    runs = [[b"", b"aa", b"ab"], [], [b"aa", b"aab", b"b"], [b"abc"]]

    def shared(a, b):
        return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    run, at, known = repeats.merge([(r, [shared(a, b) for a, b in zip([b"", *r], r)]) for r in runs])
    merged = [runs[r][k] for r, k in zip(run, at)]
    assert merged == sorted(sum(runs, []))
    assert known[1:] == [shared(a, b) for a, b in zip(merged, merged[1:])]
