"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), works on all documents that the stage before it kept,
and returns a DataFrame, which is written as Parquet before the next stage reads it. All but
the last return the columns of the documents. ``folder`` holds the labels. Rows that repeat an id
and its text count as one document. Rows without an id cannot be judged and pass every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copiste.llm.copies import drop_exact_copies
from copiste.llm.importance import resample
from copiste.llm.mixing import mix_sources
from copiste.llm.packing import pack_pieces
from copiste.llm.queries import quality_labels
from copiste.llm.similarity import similar_documents
from copiste.llm.tokens import token_pieces
from copiste.session import join_per_file, land

MAX_REPETITIONS = 1.5
SEQUENCE_TOKENS = 4096


def _with_id(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull())


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of the listed ids, and those without an id."""
    ids = land(ids.select("doc_id").distinct(), "stage-ids")
    return join_per_file(_with_id(docs), ids, "doc_id", "left_semi", row_bytes=16).unionAll(docs.filter(F.col("doc_id").isNull()))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the importance weights reject."""
    return _only(docs, resample(_with_id(docs), quality_labels(spark, folder)))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the one with the smallest id."""
    return drop_exact_copies(_with_id(docs)).unionAll(docs.filter(F.col("doc_id").isNull()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts linked by four fifths of their five-word shingles, keep the one with the smallest id."""
    groups = similar_documents(_with_id(docs), width=5, percent=80)
    return _only(docs, groups.filter(F.col("doc_id") == F.col("component_id")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Read every document once, and those of small sources up to ``MAX_REPETITIONS`` times."""
    uses = mix_sources(_with_id(docs), max_repetitions=MAX_REPETITIONS)
    uses = land(uses.groupBy("doc_id").agg(F.countDistinct("epoch").cast("int").alias("uses")), "stage-uses")
    repeated = join_per_file(_with_id(docs), uses, "doc_id", "inner", row_bytes=16)
    repeated = repeated.withColumn("uses", F.explode(F.sequence(F.lit(1), "uses")))
    return repeated.select(docs.columns).unionAll(docs.filter(F.col("doc_id").isNull()))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    # Each use of a document is dealt out on its own, so that repetitions share a sequence by chance only.
    uses = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("use")).alias("use"), "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(uses, tokenizer, SEQUENCE_TOKENS, id_col="use")
    packed = pack_pieces(pieces, SEQUENCE_TOKENS, key=("use", "piece"))
    return packed.select("use.doc_id", *[c for c in packed.columns if c != "use"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
