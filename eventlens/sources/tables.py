"""Landed Parquet tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Known layouts are read with their declared schema, so Parquet column
    pruning and filter pushdown apply and no inference job runs.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
