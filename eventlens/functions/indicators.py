"""Attack indicators and per-total ratios (column arithmetic, one projection)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.constants import INDICATORS


def indicator_sum(df: DataFrame, ids) -> F.Column:
    """Sum of the ``event_<id>`` columns; an absent column counts as 0."""
    present = set(df.columns)
    terms = [F.col(f"event_{i}") if f"event_{i}" in present else F.lit(0) for i in ids]
    return reduce(lambda a, b: a + b, terms)


def with_indicators(df: DataFrame, groups=INDICATORS) -> DataFrame:
    """Add one column per indicator: the plain sum of its event counts.

    Indicators are computed on counts, before any division by the total.
    """
    return df.withColumns({name: indicator_sum(df, ids) for name, ids in groups})


def event_ratios(df: DataFrame, features, total: str = "total_events") -> DataFrame:
    """Divide each feature by ``total`` (which is not itself a feature).

    ``try_divide`` gives null on a zero total instead of failing the job.
    """
    return df.withColumns({
        c: F.try_divide(F.col(c).cast("double"), F.col(total).cast("double"))
        for c in features})
