"""Training-data jobs over whole tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import alignment, discriminant, jaccard, langid, packing, quality, repeats, segment, toxicity
from eventlens.llm.sampling import fold

#: Score from which a document counts as toxic.
TOXIC = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training to measure accuracy."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = langid.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), langid.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from training to measure quality."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    network = toxicity.fit(docs.where(~held_out), table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard.near_duplicates(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that also start earlier, as a digest."""
    kept = repeats.without_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of byte-level tokens, each text followed by an end mark."""
    return packing.sequences(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to keep; a fifth is held out from training."""
    docs = table(spark, data_dir, "documents")
    trees = quality.fit(docs.where(fold("doc_id", 5) != 0), table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judge(docs, trees).select(*first, "score")


def sampled_segmentations(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Two distinct subword segmentations of every document, for training with varied tokens.

    The vocabulary defaults to the SentencePiece file in the folder that TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segment.encode(table(spark, data_dir, "documents"), model_file)


def tokenizer_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document, and how common its pairs of tokens are.

    The vocabularies lie in `folder`, which defaults to the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignment.document_links(alignment.align(table(spark, data_dir, "documents"), *files))


def document_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one; a third of the documents is held out from training to measure this."""
    measured = discriminant.measure(table(spark, data_dir, "documents")).withColumn("held_out", fold("doc_id", 3) == 1)
    model = discriminant.fit(measured.where("not held_out"), table(spark, data_dir, "labels"))
    scored = measured.select("doc_id", "held_out", discriminant.quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
