"""How two tokenizers cut the same texts: shared borders, overlapping tokens, and how often each pair overlaps.

Two tokens are linked where they cover a common byte. For every block of documents
and every pair of linked tokens, a compressed bitmap says which documents of the
block link the pair, and further bitmaps, one per binary digit, say how often.
Counting bits gives each pair's documents and links in the whole corpus. The same
bitmaps then carry the pairs' counts back to their documents, so no text is read twice.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.graph import stored
from eventlens.llm.text import chunks

#: How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Both tokenizers start a token at a blank after another character, so they cut what lies between on its own.
_WORD_BREAK = re.compile(r"(?<=\S) (?!\Z)")
#: Characters of a text that are split into words at once.
SLICE = 1 << 20
#: Distinct words that a task remembers.
KNOWN_WORDS = 300_000
#: A block of documents ends at this many documents or bytes of text.
BLOCK_DOCS, BLOCK_BYTES = 1 << 16, 16 << 20

#: Columns of a document's row, and of a posting: in which documents of a block a pair is linked.
_DOCUMENT = {"doc": "int", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
_POSTING = {"a": "int", "b": "int", "weight": "long", "first": "boolean", "n": "long", "docs": "binary"}
_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}


class _Side:
    """A vocabulary: `encode` gives the tokens of a blank and each word, `pieces` the bytes of every token."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.lengths = np.array([len(p) for p in pieces])

    def tokens(self, words: list[str]) -> list[list[int]]:
        """Tokens of every word, none if they don't spell exactly that."""
        spelled = self.pieces.__getitem__
        return [x if b"".join(map(spelled, x)) == b" " + w.encode() else [] for w, x in zip(words, self.encode(words), strict=True)]


def byte_level(ranks: bytes) -> _Side:
    """The vocabulary of a file of ranks."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    coder = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    return _Side(lambda words: [coder.encode_ordinary(" " + w) for w in words], sorted(known, key=known.get))


def subword(model: bytes) -> _Side:
    """The vocabulary of a SentencePiece file."""
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
    pieces = [bytes([int(p[3:5], 16)]) if coder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    return _Side(lambda words: coder.encode(words, num_threads=1), pieces)


def _before(n: np.ndarray) -> np.ndarray:
    """Sum of all numbers before each place."""
    return np.cumsum(n) - n


class _Words:
    """Known words, aligned: per word its numbers of tokens, groups and links, its links (from `first` on), and its groups as text."""

    def __init__(self, a: _Side, b: _Side):
        self.sides = a, b
        self.number: dict[str, int] = {}
        self.links, self.first = np.zeros(0, np.uint64), np.zeros(1, np.int64)
        self.counts, self.groups = np.zeros((0, 4), np.int64), []

    def numbers(self, words: list[str]) -> np.ndarray:
        """Number of every word; new ones are numbered and wait for `learn`."""
        number = self.number
        return np.array([number.setdefault(w, len(number)) for w in words], np.int32)

    def learn(self) -> None:
        """Align the words that are new."""
        a, b = self.sides
        words = list(islice(self.number, len(self.groups), None))
        if not words:
            return
        found = [(x, y) if x and y else ([], []) for x, y in zip(a.tokens(words), b.tokens(words), strict=True)]
        n_a, n_b = (np.array([len(x) for x in side]) for side in zip(*found, strict=True))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*found, strict=True))
        end_a, end_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
        stop_a, stop_b = np.zeros((2, int(a.lengths[ids_a].sum()) + 1), bool)
        stop_a[end_a] = stop_b[end_b] = True
        # Each stretch between neighbouring ends of either side is covered by one token of each: a link.
        cuts = np.flatnonzero(stop_a | stop_b)
        link_a, link_b = _before(stop_a[cuts]), _before(stop_b[cuts])
        owner = np.repeat(np.arange(len(words)), n_a)
        links = ids_a[link_a].astype(np.uint64) << np.uint64(40) | ids_b[link_b].astype(np.uint64) << np.uint64(16)
        n_links = np.bincount(owner[link_a], minlength=len(words))
        last_a, last_b = (stop_a & stop_b)[end_a], (stop_a & stop_b)[end_b]
        counts = np.stack([n_a, n_b, np.bincount(owner[last_a], minlength=len(words)), n_links], 1)
        self.links = np.concatenate([self.links, links])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(n_links)])
        self.counts = np.concatenate([self.counts, counts])
        # All tokens by group, those of A first. The last one of a side closes it by a mark of its own.
        order = np.argsort(np.concatenate([2 * _before(last_a), 2 * _before(last_b) + 1]), kind="stable")
        marks = np.concatenate([np.where(last_a, "|", ","), np.where(last_b, ";", ",")])[order].tolist()
        texts = [f"{i}{mark}" for i, mark in zip(np.concatenate([ids_a, ids_b])[order].tolist(), marks, strict=True)]
        ends = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(texts[x:y])[:-1].encode() for x, y in zip([0, *ends], ends)]


def _words_of(text: str) -> Iterator[list[str]]:
    """All words of a text, each without the blank before it, some at a time."""
    start, end = 0, 0
    while end < len(text) or not start:
        cut = _WORD_BREAK.search(text, start + SLICE) if len(text) > start + SLICE else None
        end = cut.start() if cut else len(text)
        yield _WORD_BREAK.split(text[start:end])
        start = end + 1


def _aligned(texts: list[str], words: _Words) -> tuple[list[tuple], tuple[np.ndarray, np.ndarray]]:
    """Each text's row, numbered from 0, and the distinct links (pair, then text) with how often they occur."""
    found = [np.concatenate([words.numbers(some) for some in _words_of(text)]) for text in texts]
    words.learn()
    rows, links = [], []
    for i, own in enumerate(found):
        count = words.counts[own]
        if not count[:, 0].all():
            rows.append((i, 0, 0, 0, 0, ""))
            continue
        digest = hashlib.sha256()
        for k in range(0, len(own), SLICE):
            digest.update(b";" * (k > 0) + b";".join(map(words.groups.__getitem__, own[k : k + SLICE].tolist())))
        rows.append((i, *count.sum(0).tolist(), digest.hexdigest()))
        n = count[:, 3]
        at = np.arange(n.sum()) + np.repeat(words.first[own] - _before(n), n)
        links.append(words.links[at] | np.uint64(i))
    return rows, np.unique(np.concatenate([np.zeros(0, np.uint64), *links]), return_counts=True)


def _bitmaps(keys: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Token pairs, numbers of documents and compressed bitmaps of sorted keys (pair, then 16 bits of document).

    A bitmap has a bit per document of the block. If a list of 16-bit numbers is shorter, it is stored instead."""
    pair = keys >> np.uint64(16)
    start = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(start, len(keys)))
    width = (docs + 7) // 8
    dense = 2 * count >= width
    size = np.where(dense, width, 2 * count)
    offset = np.concatenate([[0], np.cumsum(size)])
    data = np.zeros(offset[-1], np.uint8)
    number, full = (keys & np.uint64(0xFFFF)).astype(np.int64), np.repeat(dense, count)
    at = np.repeat(offset[:-1], count)
    np.bitwise_or.at(data, at[full] + number[full] // 8, (1 << number[full] % 8).astype(np.uint8))
    place = (at + 2 * (np.arange(len(keys)) - np.repeat(start, count)))[~full]
    data[place], data[place + 1] = number[~full] & 255, number[~full] >> 8
    column = pa.Array.from_buffers(pa.large_binary(), len(count), [None, pa.py_buffer(offset.astype(np.int64)), pa.py_buffer(data)])
    return pair[start], count, column.cast(pa.binary())


def _members(column: pa.Array, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The bitmap and the document of every bit that is set in a column of compressed bitmaps."""
    column = column.cast(pa.large_binary())
    _, offset, data = column.buffers()
    offset = np.frombuffer(offset, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)
    width = (docs + 7) // 8
    size = np.diff(offset)
    lists, maps = np.flatnonzero(size < width), np.flatnonzero(size >= width)
    row = np.repeat(lists, size[lists] // 2)
    begin = np.cumsum(size[lists] // 2) - size[lists] // 2
    at = offset[row] + 2 * (np.arange(len(row)) - np.repeat(begin, size[lists] // 2))
    rows, found = [row], [data[at].astype(np.int64) | data[at + 1].astype(np.int64) << 8]
    for k in maps.tolist():
        found.append(np.flatnonzero(np.unpackbits(data[offset[k] : offset[k + 1]], bitorder="little")))
        rows.append(np.full(len(found[-1]), k))
    return np.concatenate(rows), np.concatenate(found)


def _postings(parts: list[tuple[np.ndarray, np.ndarray]], docs: int) -> Iterator[tuple]:
    """Columns of a block's postings: which documents link a pair, then a plane per binary digit of how often beyond once."""
    keys, times = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order] - 1
    digits = int(times.max(initial=0)).bit_length()
    for digit in range(-1, digits):
        pair, count, bitmaps = _bitmaps(keys if digit < 0 else keys[times >> digit & 1 > 0], docs)
        a, b = (pair >> np.uint64(24)).astype(np.int32), (pair & np.uint64(0xFFFFFF)).astype(np.int32)
        yield a, b, np.full(len(a), 1 << max(digit, 0)), np.full(len(a), digit < 0), count, bitmaps


def _few(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with little text and at most a quarter of a block's documents."""
    for start, end in chunks(column):
        for k in range(start, end, BLOCK_DOCS // 4):
            yield k, min(k + BLOCK_DOCS // 4, end)


def align(docs: DataFrame, ranks_file: str, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenizers on every text and store the result: document rows and, with a token `a`, postings.

    `ranks_file` holds a byte-level vocabulary as ranks (A), `model_file` a SentencePiece
    vocabulary (B). Both encode the text after one blank, without special tokens. A null
    or empty text, or one that a tokenizer doesn't reproduce byte by byte, has no tokens.
    Rows may share a key or lack one; each is aligned for itself. Other columns are ignored.
    Memory holds a block of documents, or one text with its tokens if that is longer."""
    with open(ranks_file, "rb") as ranks, open(model_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((ranks.read(), model.read()))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    fields = {**_DOCUMENT, **_POSTING, "block": "long"}
    kind = ", ".join([f"id {rows.schema['id'].dataType.simpleString()}", *(f"{c} {t}" for c, t in fields.items())])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level(files.value[0]), subword(files.value[1])
        words = _Words(*sides)
        block, links, n_docs, n_bytes = TaskContext.get().partitionId() << 32, [], 0, 0
        schema = None

        def batch(n: int, /, **columns: pa.Array) -> pa.RecordBatch:
            columns["block"] = pa.array(np.full(n, block))
            return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        def postings() -> Iterator[pa.RecordBatch]:
            for columns in _postings(links, n_docs):
                for k in range(0, len(columns[0]), 20_000):
                    some = [pa.array(x[k : k + 20_000]) for x in columns]
                    yield batch(len(some[0]), **dict(zip(_POSTING, some, strict=True)))

        for rows in batches:
            schema = schema or pa.schema([("id", rows.schema.field("id").type), *((c, _ARROW[t]) for c, t in fields.items())])
            for start, end in _few(rows.column("text")):
                texts = rows.column("text")[start:end]
                if links and (n_docs + len(texts) > BLOCK_DOCS or n_bytes + texts.nbytes > BLOCK_BYTES):
                    yield from postings()
                    block, links, n_docs, n_bytes = block + 1, [], 0, 0
                if len(words.number) > KNOWN_WORDS:
                    words = _Words(*sides)
                found, (pairs, times) = _aligned(texts.to_pylist(), words)
                columns = [pa.array(x, _ARROW[t]) for x, t in zip(zip(*found, strict=True), _DOCUMENT.values(), strict=True)]
                columns[0] = pc.add(columns[0], pa.scalar(n_docs, pa.int32()))
                yield batch(len(found), id=rows.column("id")[start:end], **dict(zip(_DOCUMENT, columns, strict=True)))
                links.append((pairs + np.uint64(n_docs), times))
                n_docs, n_bytes = n_docs + len(found), n_bytes + texts.nbytes
        if links:
            yield from postings()

    return stored(rows.mapInArrow(aligned, kind), "alignment")


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """Columns `a`, `b`, `n_docs` and `n_links`: how many documents link two tokens, and how often."""
    count = F.sum(F.col("n") * F.col("weight")).alias("n_links")
    return aligned.where("a is not null").groupBy("a", "b").agg(F.sum(F.when(F.col("first"), F.col("n"))).alias("n_docs"), count)


def document_links(aligned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: its tokens, groups and links, and how its links fare in the whole corpus.

    A group ends where tokens of both sides end. `n_best` counts the links whose pair is
    the most frequent one of its B token, ties included, and `count_sum` adds up the links'
    corpus-wide counts. `groups_sha256` names all groups in order."""
    pairs = linked_pairs(aligned)
    pairs = pairs.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")))
    scored = aligned.where("a is not null").select("block", "a", "b", "weight", "docs").join(pairs, ["a", "b"])
    count, best = F.col("weight") * F.col("n_links"), F.col("weight") * F.col("best").cast("long")
    scored = scored.select(F.col("block").alias("of"), "docs", count.alias("count"), best.alias("best"))
    docs = aligned.where("a is null").select("block", "id", *_DOCUMENT)

    def returned(rows: pa.Table, postings: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc")
        totals = np.zeros((2, len(rows)), np.int64)
        for batch in postings.to_batches():
            posting, doc = _members(batch.column("docs"), len(rows))
            for total, column in zip(totals, ("best", "count"), strict=True):
                np.add.at(total, doc, batch.column(column).to_numpy()[posting])
        rows = rows.drop_columns(["block", "doc"])
        best, count = map(pa.array, totals)
        return rows.add_column(5, "n_best", best).add_column(6, "count_sum", count)

    numbers = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    kind = f"id {docs.schema['id'].dataType.simpleString()}, {numbers}"
    both = docs.groupBy("block").cogroup(scored.groupBy("of"))
    return both.applyInArrow(returned, kind).withColumnRenamed("id", key)
