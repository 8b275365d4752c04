"""Land log exports whose columns nobody has declared as typed tables.

The layout is found by one aggregate over all rows, not guessed from the first
ones: a column that turns up once in a billion rows is landed too. A column
becomes ``bigint`` only if nothing is lost by it, everything else stays text.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventlens.sources.files import csv_reader, quoted, read_csv_logs, read_json_logs, write_table

LAYOUT = "column string, type string, filled bigint"


@contextmanager
def _exact_names(spark: SparkSession):
    """Keep columns apart whose names differ only by case."""
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


def json_layout(spark: SparkSession, path: str) -> DataFrame:
    """Columns of JSON lines: ``column``, ``type`` and ``filled`` (rows with a value).

    Each line is taken apart into its fields, which are counted per name before
    anything is exchanged. A column is ``bigint`` if all its values are unquoted
    whole 64-bit numbers. One that is null throughout isn't found, and lines
    that aren't JSON objects add nothing."""
    lines = spark.read.text(path).select(F.try_parse_json("value").alias("line"))
    fields = lines.where(F.schema_of_variant("line").startswith("OBJECT")).lateralJoin(
        spark.tvf.variant_explode(F.col("line").outer()))
    kind = F.schema_of_variant("value")
    found = fields.where(kind != "VOID").groupBy(F.col("key").alias("column")).agg(
        F.when(F.bool_and(kind == "BIGINT"), "bigint").otherwise("string").alias("type"), F.count("*").alias("filled"))
    return found.select("column", "type", "filled").orderBy("column")


def csv_layout(spark: SparkSession, path: str) -> DataFrame:
    """Columns of CSV files with a header, described as by :func:`json_layout`.

    A column is ``bigint`` if all its values are whole 64-bit numbers that print
    as the same text, so ``007`` stays text. One without values is ``string``."""
    with _exact_names(spark):
        rows = csv_reader(spark, header=True).csv(path)
        described = []
        for name in rows.columns:
            value = rows[quoted(name)]
            whole = F.coalesce(F.bool_and(value.try_cast("bigint").cast("string").eqNullSafe(value)), F.lit(False))
            described.append(F.struct(
                F.lit(name).alias("column"), F.when(whole & (F.count(value) > 0), "bigint").otherwise("string").alias("type"),
                F.count(value).alias("filled")))
        return rows.agg(F.array(*described).alias("found")).select(F.inline("found"))


def layout_schema(layout: DataFrame) -> StructType:
    """The schema that a layout describes."""
    types = {"bigint": LongType(), "string": StringType()}
    return StructType([StructField(r["column"], types[r["type"]]) for r in layout.collect()])


def land_log(spark: SparkSession, path: str, target: str, fmt: str) -> DataFrame:
    """Write an export (``fmt`` is ``json`` or ``csv``) as a typed Parquet table and return its layout.

    The layout is computed once; its rows are as many as the table has columns.
    A JSON line that can't be read lands as a row of nulls."""
    layout = {"json": json_layout, "csv": csv_layout}[fmt](spark, path)
    found = spark.createDataFrame(layout.collect(), LAYOUT)
    schema = layout_schema(found)
    with _exact_names(spark):
        rows = read_json_logs(spark, path, schema) if fmt == "json" else read_csv_logs(spark, path, schema)
        write_table(rows, target)
    return found
