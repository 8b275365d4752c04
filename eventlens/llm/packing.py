"""Pack documents into training sequences of several permitted lengths.

Documents are placed longest first, each into the open sequence that it fills
best. If none has room, a new one is opened at the length that promises the least
cost per token, given what is left to place. At the end every sequence shrinks to
the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, ShortType, StructField, StructType

LENGTHS = (1024, 2048, 4096, 8192, 16384)
#: Tokens that are packed together in one task.
GROUP_TOKENS = 1 << 26


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, a linear part and attention."""
    return 128 + length + length * length / 65536


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Place sizes, given in falling order, none above the greatest length.

    Returns the sequence and the offset of every item, and each sequence's final length."""
    lengths = sorted(lengths)
    costs = [sequence_cost(n) for n in lengths]
    left = sum(sizes)
    free: dict[int, list[int]] = {}
    rooms = 0  # bit n is set if some open sequence has exactly n tokens free
    sequence, offset, filled, room = [], [], [], []
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            place = free[space].pop()
            if not free[space]:
                rooms ^= 1 << space
        else:
            _, space = min((cost / max(1, min(n, left)), n) for n, cost in zip(lengths, costs, strict=True) if n >= size)
            place = len(filled)
            filled.append(0)
            room.append(space)
        sequence.append(place)
        offset.append(filled[place])
        filled[place] += size
        left -= size
        space -= size
        if space:
            free.setdefault(space, []).append(place)
            rooms |= 1 << space
    at = np.searchsorted(lengths, filled)
    return sequence, offset, [lengths[i] for i in at.tolist()]


def pack(docs: DataFrame, tokens: str, key: str = "doc_id", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Places of all documents, given their numbers of tokens in the column `tokens`.

    A document longer than the greatest length is cut into pieces of that length
    and a rest. One row per piece: `key`, `piece`, `start` (its first token in the
    document), `n_tokens`, `sequence_id`, `offset` in the sequence, and
    `sequence_length`. A null or negative number of tokens counts as 0, and such a
    document has one piece of no tokens. Other columns are ignored."""
    most = max(lengths)
    docs = docs.select(F.col(key).alias("id"), F.greatest(F.coalesce(F.col(tokens).cast("long"), F.lit(0)), F.lit(0)).alias("tokens"))
    groups = (docs.agg(F.sum("tokens")).first()[0] or 0) // GROUP_TOKENS + 1
    last = F.greatest(F.ceil(F.col("tokens") / most) - 1, F.lit(0))
    pieces = docs.select("id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    pieces = pieces.select(
        F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).alias("group"), "id", "piece", (F.col("piece") * most).alias("start"),
        F.least(F.lit(most).cast("long"), F.col("tokens") - F.col("piece") * most).alias("n_tokens"),
    )

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_tokens", "descending"), ("id", "ascending"), ("piece", "ascending")])
        sequence, offset, length = best_fit(table.column("n_tokens").to_pylist(), lengths)
        sequence = np.array(sequence, np.int64)
        added = (table.column("group").to_numpy() << 32 | sequence, np.array(offset, np.int64), np.array(length, np.int64)[sequence])
        return pa.table([*table.columns[1:], *map(pa.array, added)], [*table.column_names[1:], "sequence_id", "offset", "sequence_length"])

    kind = f"id {docs.schema['id'].dataType.simpleString()}, piece long, start long, n_tokens long, sequence_id long, offset long, sequence_length long"
    return pieces.groupBy("group").applyInArrow(packed, kind).withColumnRenamed("id", key)


def byte_tokens(text: str) -> Column:
    """Number of byte-level tokens of a text and its end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


#: Ends every document. The other byte-level tokens are the bytes of its text.
END = 256
#: Tokens that are packed into filled sequences in one task, which holds their text.
FILL_TOKENS = 1 << 23


def _pieces(docs: DataFrame, key: str, text: str, most: int) -> DataFrame:
    """Texts in pieces of at most `most` tokens, as bytes; `ends` marks the piece that takes the end mark as well."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    last = F.floor(F.octet_length(data) / most).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
        (k.cast("long") * most).alias("start"), F.substring(data, k * most + 1, F.lit(most)).alias("data"), (k == last).alias("ends")))
    return docs.select(F.col(key).alias("id"), F.inline(cut))


def sequences(docs: DataFrame, key: str = "doc_id", text: str = "text", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Training sequences filled with the byte-level tokens of all texts, each text followed by END.

    Columns `sequence_id`, `sequence_length` (the permitted length to pad to), `tokens` and
    `documents`: for each piece of a document in the sequence its `key`, `start` (the piece's
    first token in the document), `offset` in the sequence and `n_tokens`. A document longer
    than the greatest length is cut into pieces. Every row of `docs` is packed once, whether
    its key is null or repeated, and a null text counts as empty. Other columns are ignored."""
    most = max(lengths)
    # A piece weighs its tokens, and something for its own handling: very many empty texts are no small group.
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 16)).first()[0] or 0
    groups = total // FILL_TOKENS + 1
    pieces = _pieces(docs, key, text, most).withColumn("group", F.floor(F.rand(0) * groups))

    def filled(table: pa.Table) -> pa.Table:
        size = pc.add(pc.binary_length(table.column("data")), table.column("ends").cast(pa.int32()))
        table = table.append_column("n_tokens", size).sort_by([("n_tokens", "descending"), ("id", "ascending"), ("start", "ascending"), ("data", "ascending")])
        sequence, offset, length = best_fit(table.column("n_tokens").to_pylist(), lengths)
        sequence, offset = np.array(sequence, np.int64), np.array(offset, np.int64)
        order = np.lexsort((offset, sequence))
        table, sequence, offset = table.take(pa.array(order)), sequence[order], offset[order]
        size = table.column("n_tokens").to_numpy().astype(np.int64)
        tokens = np.full(size.sum(), END, np.int16)
        is_text = np.ones(len(tokens), bool)
        is_text[np.cumsum(size)[table.column("ends").to_numpy()] - 1] = False
        tokens[is_text] = np.frombuffer(b"".join(table.column("data").to_pylist()), np.uint8)
        first = np.flatnonzero(np.diff(sequence, prepend=-1))
        begin = np.append(np.cumsum(size)[first] - size[first], len(tokens)).astype(np.int32)
        columns = [table.column("id").combine_chunks(), table.column("start").combine_chunks(), pa.array(offset), pa.array(size)]
        documents = pa.StructArray.from_arrays(columns, [key, "start", "offset", "n_tokens"])
        return pa.table({
            "sequence_id": table.column("group").to_numpy()[first] << 32 | sequence[first], "sequence_length": np.array(length, np.int64),
            "tokens": pa.ListArray.from_arrays(begin, pa.array(tokens)),
            "documents": pa.ListArray.from_arrays(np.append(first, len(size)).astype(np.int32), documents),
        })

    piece = StructType([StructField(key, docs.schema[key].dataType), *(StructField(c, LongType()) for c in ("start", "offset", "n_tokens"))])
    kind = StructType([StructField("sequence_id", LongType()), StructField("sequence_length", LongType()),
                       StructField("tokens", ArrayType(ShortType())), StructField("documents", ArrayType(piece))])
    return pieces.groupBy("group").applyInArrow(filled, kind)
