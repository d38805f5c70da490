"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copiste.llm.alignment import Tokenizers, align_tokens, usual_links
from copiste.llm.copies import exact_copies, one_space
from copiste.llm.decontamination import contamination
from copiste.llm.importance import resample
from copiste.llm.language_model import score_texts
from copiste.llm.lines import drop_frequent_lines
from copiste.llm.manifest import manifest, row_digest
from copiste.llm.mixing import mix_sources
from copiste.llm.neighbours import nearest_neighbours
from copiste.llm.packing import pack_pieces
from copiste.llm.passages import repeated_passages
from copiste.llm.sharding import write_shards
from copiste.llm.similarity import similar_documents
from copiste.llm.tokens import token_pieces
from copiste.llm.words import TEXT_BATCHES
from copiste.session import land, work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _text(name: str = "text"):
    return F.coalesce(F.col(name), F.lit(""))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, with a digest of every text."""
    documents = _documents(spark, folder)
    digests = documents.select("doc_id", F.sha2(one_space("text"), 256).alias("text_sha256"))
    digests = digests.groupBy("doc_id").agg(F.max("text_sha256").alias("text_sha256"))  # rows may repeat
    return exact_copies(documents).join(digests, "doc_id").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def frequent_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it had, how many at least ten documents share, and a digest of the rest."""
    cleaned = drop_frequent_lines(_documents(spark, folder).select("doc_id", "text"), min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(_text(), 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 16 randomly ordered shards of equal row counts."""
    written = write_shards(_documents(spark, folder), f"{work_dir(spark, 'shards')}/written", n_shards=16)
    return written.select(
        "doc_id",
        (F.octet_length(_text()) + 1).cast("long").alias("size"),
        F.crc32(_text().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(_documents(spark, folder), tokenizer, max_tokens=4096)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=4096)


def passages_in_several_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where long passages repeat across documents, and which document keeps each."""
    return repeated_passages(_documents(spark, folder))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; good ones are of high quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", good.alias("good"))


def quality_resampled(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that stay when the corpus is resampled towards its good labelled documents."""
    return resample(_documents(spark, folder), quality_labels(spark, folder))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy component of every document: 85 hundredths of their four-word shingles in common."""
    return similar_documents(_documents(spark, folder), width=4, percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(_documents(spark, folder), held_out)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings to every twentieth of them."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are read in which epoch when small sources are repeated up to twice."""
    return mix_sources(_documents(spark, folder), max_repetitions=2.0)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in ten consecutive words of a benchmark item, and a digest of the items."""
    report = contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), width=10)
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tamper_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and whether it still leads to the root after half of them lost their line feeds."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = F.when(tampered, row_digest(*columns, F.translate("text", "\n", "")))
    proofs = manifest(_documents(spark, folder), "doc_id", "source", row_digest(*columns, "text"), changed)
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.col("proof").alias("proof_sha256"),
        F.col("version_root").alias("folded_root"),
        (F.col("version_root") == F.col("root")).alias("verified"),
    )


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual their meetings are in all."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(_documents(spark, folder), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = land(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens", TEXT_BATCHES)
    usual = usual_links(aligned, n_pieces=len(Tokenizers.load(*files).b_size))
    return usual.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
