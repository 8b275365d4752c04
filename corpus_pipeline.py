"""Turn raw documents into packed training sequences.

Documents without a recognisable language and toxic ones go, one document of each
group of near duplicates stays, passages that repeat across documents are cut
out, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import jaccard, langid, packing, repeats, toxicity
from eventlens.llm.graph import stored
from eventlens.llm.jobs import TOXIC


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language the model recognises with enough certainty."""
    found = langid.identify(F.col("text"), langid.fit(docs))
    return docs.where(found["accepted"])


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a toxic passage."""
    network = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), network) < TOXIC)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows equal in id and text are one document, of which one row stays. Rows that
    share only the id are documents of their own, and so are rows without an id: they
    stay unless they are near duplicates of a document with an id or of each other."""
    names = docs.select(F.xxhash64("doc_id", "text").alias("name"), "doc_id", "text")
    ids = names.groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    groups = jaccard.near_duplicates(names, "name").select("name", "component_id").distinct().join(ids, "name")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "name", "rows")).alias("first"))
    first = stored(first.select("first.name", F.col("first.rows").alias("rows")), "first-documents")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("name"), F.struct(*docs.columns).alias("row"))
    once = rows.join(first.where("rows = 1"), "name", "left_semi")
    more = rows.join(first.where("rows > 1"), "name", "left_semi").dropDuplicates(["name"])  # few rows are repeated
    return once.unionAll(more).select("row.*")


def unrepeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that appeared before. A character that is cut apart goes as a whole."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = repeats.without_repeats(docs.select("doc_id", "text", F.struct("doc_id", *rest).alias("row")), keep=("row",), decode=True)
    kept = kept.select("row", F.col("kept").alias("text"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*({"text": F.col("text"), "n_chars": n_chars}.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of byte-level tokens, with the borders of the documents in them."""
    return packing.sequences(docs)


STAGES = [
    ("language_id", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", unrepeated_text),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
