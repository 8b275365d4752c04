"""Bounded samples of labelled rows, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int):
    """Fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(
    rows: DataFrame, key: str, text: str, label: str, per_class: int, max_text_bytes: int = 100_000
) -> list[tuple[str, object]]:
    """About `per_class` (text, label) pairs of every label, chosen by a hash of the key.

    Rows with a null text or label, and texts beyond `max_text_bytes`, are not
    sampled, so the driver holds a bounded amount however large the table is.
    The same table always gives the same sample, in the same order."""
    rows = rows.where(
        F.col(text).isNotNull() & F.col(label).isNotNull() & (F.octet_length(text) <= max_text_bytes)
    ).select(F.xxhash64(key).alias("_order"), F.col(text).alias("_text"), F.col(label).alias("_label"))
    counts = {r["_label"]: r["count"] for r in rows.groupBy("_label").count().collect()}
    picked = []
    for value, count in sorted(counts.items()):
        share = min(1.0, 1.2 * per_class / count)
        bound = int(share * (1 << 63)) - 1
        some = rows.where((F.col("_label") == F.lit(value)) & (F.abs("_order") <= bound))
        picked += [(r["_text"], value) for r in some.orderBy("_order", "_text").limit(per_class).collect()]
    return picked
