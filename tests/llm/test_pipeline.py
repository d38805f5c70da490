"""The stages from raw documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from copiste.llm import queries


def test_stages_hand_documents_on(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
        docs = docs.persist()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] <= sizes[4]
    packed = corpus_pipeline.pack(spark, docs, sf0001)
    pieces = packed.filter("piece = 0")
    assert pieces.count() == docs.count()


def test_repeated_rows_count_once_and_rows_without_id_stay(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(40).persist()
    without_id = docs.limit(1).withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    twice = docs.unionAll(docs).unionAll(without_id)
    ids = docs.select("doc_id")
    assert corpus_pipeline._only(twice, ids.unionAll(ids)).count() == 81
    once = corpus_pipeline.drop_copies(spark, twice, sf0001).persist()
    assert once.count() == corpus_pipeline.drop_copies(spark, docs, sf0001).count() + 1
    uses = [corpus_pipeline.mix(spark, d, sf0001).groupBy("doc_id").count() for d in (once, once.filter("doc_id IS NOT NULL"))]
    assert sorted(uses[0].filter("doc_id IS NOT NULL").collect()) == sorted(uses[1].collect())
    docs.unionAll(docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.exact_copy_groups(spark, str(tmp_path)).count() == 80
