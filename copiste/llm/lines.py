"""Removal of lines that many documents share.

How many documents hold each line is kept in sorted runs, as a log-structured merge tree
keeps its keys: every batch of documents is counted on its own, leaves out the lines that the
runs already know to be frequent (a merge anti-join), and adds its counts as a new run.
Once a level holds ``FAN_IN`` runs, they are merged into one run of the next level. Runs are
bucketed and sorted by line, so that merging and joining them needs no shuffle of the runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copiste.session import land, staging_path

BATCHES = 4
FAN_IN = 3
_SPACES = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_lines(text: Column) -> Column:
    """The text split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """Hash of the line without white space at its ends and with A-Z as a-z; null if nothing is left."""
    bare = F.btrim(line, F.lit(_SPACES))
    ascii_only = F.length(bare) == F.octet_length(bare)
    folded = F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))
    return F.when(F.length(bare) > 0, F.xxhash64(folded))


class LineRuns:
    """Document counts of lines, held as levels of sorted runs."""

    def __init__(self, min_documents: int, buckets: int):
        self.min_documents = min_documents
        self.buckets = buckets
        self.levels: list[list[str]] = [[]]

    def add(self, keys: DataFrame) -> None:
        """Count a batch: ``keys`` has one row per document and distinct line."""
        spark = keys.sparkSession
        counts = keys.groupBy("key").agg(F.count("*").alias("n_documents"))
        for run in self._names():
            frequent = spark.table(run).filter(F.col("n_documents") >= self.min_documents)
            counts = counts.join(frequent.hint("merge"), "key", "left_anti")
        self.levels[0].append(self._write(counts))
        for level, runs in enumerate(self.levels):
            if len(runs) < FAN_IN:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._merged(spark, runs)))
            self._forget(spark, runs)

    def frequent(self, spark) -> DataFrame:
        """Lines found in at least ``min_documents`` documents."""
        merged = self._merged(spark, self._names())
        return land(merged.filter(F.col("n_documents") >= self.min_documents).select("key"), "frequent-lines")

    def close(self, spark) -> None:
        """Drop all runs."""
        for runs in self.levels:
            self._forget(spark, runs)

    def _names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _merged(self, spark, names: list[str]) -> DataFrame:
        merged = spark.table(names[0])
        for name in names[1:]:
            other = spark.table(name).withColumnRenamed("n_documents", "more")
            n = F.coalesce("n_documents", F.lit(0)) + F.coalesce("more", F.lit(0))
            merged = merged.join(other.hint("merge"), "key", "full").select("key", n.alias("n_documents"))
        return merged

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = counts.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
        path = staging_path(counts.sparkSession, name)
        (writer.option("path", path) if path else writer).saveAsTable(name)
        return name

    @staticmethod
    def _forget(spark, names: list[str]) -> None:
        for name in list(names):
            spark.sql(f"DROP TABLE {name}")
            names.remove(name)


def drop_frequent_lines(
    documents: DataFrame, min_documents: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without the lines that at least ``min_documents`` of them hold.

    Lines are compared by ``line_key`` (64-bit hashes; a line in a million million is lost to
    a collision at most). Lines of white space only always stay. The text keeps its other
    lines, joined by line feeds, and is null only if it was null. Adds n_lines (before) and
    n_dropped, in place of columns of these names. Ids must be unique and not null; other
    columns are kept as they are.
    """
    spark = documents.sparkSession
    lines = land(
        documents.select(F.col(id_col).alias("id"), F.transform(split_lines(F.col(text_col)), line_key).alias("keys")), "line-keys"
    )
    runs = LineRuns(min_documents, int(spark.conf.get("spark.sql.shuffle.partitions")))
    try:
        for batch in range(BATCHES):
            part = lines.filter(F.pmod(F.xxhash64("id"), F.lit(BATCHES)) == batch)
            runs.add(part.select(F.explode(F.array_distinct("keys")).alias("key")).filter("key IS NOT NULL"))
        frequent = runs.frequent(spark)
    finally:
        runs.close(spark)
    dropped = (
        lines.select("id", F.posexplode("keys").alias("at", "key"))
        .join(frequent, "key", "left_semi")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("at")).alias("dropped_at"))
    )
    documents = documents.drop("n_lines", "n_dropped")
    joined = documents.join(dropped, documents[id_col] == dropped["id"], "left")
    dropped_at = dropped["dropped_at"]
    # The lines are a column of their own, so that a text is split once and not for every line.
    split = joined.select(*[documents[c] for c in documents.columns], dropped_at.alias("_at"), split_lines(documents[text_col]).alias("_lines"))
    n_lines = F.size("_lines")
    ends = F.concat(F.array(F.lit(-1)), F.col("_at"), F.array(n_lines))
    between = F.transform(
        F.sequence(F.lit(0), F.size("_at")), lambda i: F.slice("_lines", F.get(ends, i) + 2, F.get(ends, i + 1) - F.get(ends, i) - 1)
    )
    text = F.when(F.col("_at").isNull(), F.col(text_col)).otherwise(F.array_join(F.flatten(between), "\n"))
    return split.select(
        *[text.alias(c) if c == text_col else F.col(c) for c in documents.columns],
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("_at"), F.lit(0)).cast("long").alias("n_dropped"),
    )
