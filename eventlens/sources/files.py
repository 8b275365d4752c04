"""JSON-lines and CSV sources and sinks for exported logs.

Readers take a declared schema. Where nobody has declared one, ``sources.intake``
finds it from all rows; Spark's own inference would turn text times into timestamps.
Writers write in parallel, one file per task, unless one file is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Most rows of a compressed text file. One task reads such a file from end to end.
COMPRESSED_ROWS = 100_000


def quoted(name: str) -> str:
    """A column's name as Spark reads it in expressions, dots and all."""
    return f"`{name.replace('`', '``')}`"


def read_json_logs(spark: SparkSession, path: str, schema: StructType,
                   case_sensitive: bool = True) -> DataFrame:
    """Scan JSON lines with a declared schema; absent fields read as null.

    With ``case_sensitive`` the field names must match exactly, so two
    spellings such as ``ProcessId`` and ``ProcessID`` stay distinct columns.
    The setting is applied for this read's analysis only.
    """
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true" if case_sensitive else "false")
    try:
        df = (spark.read.schema(schema)
              .option("mode", "PERMISSIVE")
              .option("multiLine", "false")
              .json(path))
        # Resolve the plan while the setting is in force.
        df = df.select(*[df[quoted(f.name)] for f in schema.fields])
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    return df


# The CSV parser hands an unquoted empty field to Spark as the configured null
# text and a quoted empty field ("") as the empty text. Spark then nulls any
# field equal to the null text, so a null text that never occurs in data is
# what keeps "" as an empty string while empty unquoted fields stay null.
_UNQUOTED_EMPTY = "\u0000\u0001null\u0001\u0000"


def csv_reader(spark: SparkSession, header: bool = True):
    """A reader for CSV as :func:`write_table` writes it, with no schema set.

    Quoted fields may hold commas, quotes and line breaks. An empty quoted
    string stays an empty string and an unquoted empty field reads as null."""
    return (spark.read
            .option("header", "true" if header else "false")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("nullValue", _UNQUOTED_EMPTY)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("maxCharsPerColumn", "-1")
            .option("mode", "FAILFAST"))


def read_csv_logs(spark: SparkSession, path: str, schema: StructType,
                  header: bool = True) -> DataFrame:
    """Scan CSV with a declared schema; headerless files bind by position, and
    a header must name the schema's columns in order."""
    return csv_reader(spark, header).schema(schema).option("enforceSchema", "true" if not header else "false").csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True,
                single_file: bool = False, mode: str = "errorifexists", files: int | None = None,
                compression: str | None = None) -> str:
    """Write a table in parallel; ``single_file`` funnels it through one task
    and ``files`` spreads it round-robin over that many writer tasks.

    ``compression`` names a codec, such as ``gzip``. A compressed text format
    then goes to files of at most ``COMPRESSED_ROWS`` rows, unless one file is asked for.

    CSV is written with a header (unless ``header=False``), quotes escaped by
    doubling, empty strings quoted so they stay distinct from null, leading
    and trailing blanks kept, and no index column.
    """
    if single_file:
        df = df.coalesce(1)
    elif files:
        df = df.repartition(files)
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
        if fmt in ("csv", "json", "text") and not single_file:
            writer = writer.option("maxRecordsPerFile", COMPRESSED_ROWS)
    if fmt == "csv":
        (writer.option("header", "true" if header else "false")
         .option("escape", '"')
         .option("quoteAll", "false")
         .option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false")
         .csv(path))
    elif fmt == "json":
        writer.option("ignoreNullFields", "true").json(path)
    elif fmt == "text":
        writer.text(path)
    else:
        writer.format(fmt).save(path)
    return path
