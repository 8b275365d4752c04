"""Stages of the corpus pipeline on small tables with clashing columns, repeated rows and nulls."""

from pyspark.sql import functions as F

import corpus_pipeline
from helpers import sf_dir


def test_stages_keep_columns_and_clean_documents(spark):
    folder = sf_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.lit(c) for c in ("name", "kept", "n_bytes", "row", "id")})
    docs = docs.unionAll(docs.where("doc_id % 100 = 1"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == before.columns and docs.schema["n_chars"].dataType == before.schema["n_chars"].dataType
        assert docs.where("name <> 'name' or kept <> 'kept' or n_bytes <> 'n_bytes' or row <> 'row' or id <> 'id'").isEmpty()
        assert 0.5 * before.count() < docs.count() <= before.count()
        if name == "near_duplicates":
            assert docs.count() == docs.select("doc_id", "text").distinct().count()
    found = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    parts = found.select(F.explode("documents").alias("d")).groupBy("d.doc_id").agg(F.sum("d.n_tokens").alias("n"))
    assert parts.join(docs, "doc_id").where("n <> octet_length(text) + 1").isEmpty() and parts.count() == docs.count()
