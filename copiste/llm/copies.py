"""Exact copies among documents, found by progressive refinement.

Documents are grouped by length, then by a hash of their first characters, then by a hash
of the whole text. Each step looks only at documents that shared their group with another
one in the step before, so whole texts are hashed for likely copies alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copiste.session import BROADCAST_BUDGET_BYTES, land

PREFIX_CHARS = 128
_ID_BYTES = 16


def one_space(text: str) -> Column:
    """The text with every run of white space (space, 0x09-0x0D) as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _whole_texts(documents: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, whole): hash of the whole text of the listed documents. Texts are never shuffled."""
    whole = F.sha2(one_space(text_col), 256).alias("whole")
    if ids.count() * _ID_BYTES <= BROADCAST_BUDGET_BYTES:
        return documents.join(F.broadcast(ids), id_col, "left_semi").select(id_col, whole)
    return documents.select(id_col, whole).join(ids, id_col, "left_semi")


def exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size and kept.

    Texts are equal when they are identical after ``one_space``. Of equal texts the document
    with the smallest id stays (``kept``); ``keep_id`` names it and ``group_size`` counts the
    group. Null texts count as empty ones. Rows that repeat an id with the same text stay or
    go together and each counts. Other columns are ignored, and an empty table gives an
    empty result. Ids must not be null.
    """
    documents = documents.select(id_col, text_col)
    text = one_space(text_col)
    rest = land(
        documents.select(
            id_col, F.length(text).alias("length"), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix")
        ),
        "copies-keys",
    )
    single = []
    for key in (["length"], ["length", "prefix"]):
        # The groups are landed so that the join deals out both sides and can split a hot group.
        shared = land(rest.groupBy(key).count().filter("count > 1").select(key), "copies-groups")
        single.append(rest.join(shared, key, "left_anti").select(id_col))
        rest = rest.join(shared, key, "left_semi")
    whole = land(_whole_texts(documents, rest.select(id_col).distinct(), id_col, text_col), "copies-whole")
    groups = land(
        whole.groupBy("whole").agg(F.min(id_col).alias("keep_id"), F.count("*").alias("group_size")), "copies-kept"
    )
    grouped = whole.join(groups, "whole").select(id_col, "keep_id", "group_size")
    alone = single[0].unionAll(single[1]).select(id_col, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return grouped.unionAll(alone).withColumn("kept", F.col(id_col) == F.col("keep_id"))


def drop_exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each text, that of the smallest id; all columns stay."""
    copies = exact_copies(documents, id_col, text_col).filter(~F.col("kept")).select(id_col)
    left = documents.join(land(copies, "copies-dropped"), id_col, "left_anti").select(documents.columns)
    repeated = land(documents.groupBy(id_col).count().filter("count > 1").select(id_col), "repeated-ids")
    if repeated.isEmpty():
        return left
    whole = F.sha2(one_space(text_col), 256)
    single = left.join(repeated, id_col, "left_semi").withColumn("_whole", whole).dropDuplicates([id_col, "_whole"])
    return left.join(repeated, id_col, "left_anti").unionAll(single.select(documents.columns))
