"""In how many texts hashed features occur, counted in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.text import Texts, chunks

_PARTS = 16
_KIND = "part long, counts binary"


def _sum(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in table.column("counts"))
    return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()])})


def text_counts(texts: DataFrame, features: Callable[[Texts], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """For each of 2^bits counters, the number of texts with a feature in it.

    `texts` has one column. `features` gives the distinct 64-bit hashes of each text;
    their highest bits name the counter. The result's size doesn't depend on the data."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, np.int32)
        for batch in batches:
            for start, end in chunks(batch.column(0)):
                found = [(x >> np.uint64(64 - bits)).astype(np.int64) for x in features(Texts.of(batch.column(0)[start:end]))]
                table += np.bincount(np.concatenate(found), minlength=len(table)).astype(np.int32)
        for k, part in enumerate(np.split(table, _PARTS)):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([part.tobytes()])], ["part", "counts"])

    rows = texts.mapInArrow(counted, _KIND).groupBy("part").applyInArrow(_sum, _KIND).collect()
    table = np.zeros((_PARTS, (1 << bits) // _PARTS), np.int64)
    for row in rows:
        table[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return table.ravel()
