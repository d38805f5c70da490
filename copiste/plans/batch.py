"""One batch of exams: the input tables of a folder and every stage derived from them.

``ExamBatch.open(spark, folder)`` reads ``<folder>/<table>.parquet`` for the exam office's
tables (exams, roster_files, result_files, result_lines) and exposes the derived stages
as lazily built DataFrames. Each stage is built once per batch, so one query plan that
uses a stage twice gets the same subtree and Spark reuses its shuffle. The decoded
roster grid is landed as a table the first time it is needed and read back afterwards.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copiste.operators import headers as hdr
from copiste.operators import quality, reconcile, stats, uploads
from copiste.session import apply_policy, join_per_file, land
from copiste.sources import results as res
from copiste.sources.xlsx import land_decoded

EXAM_TABLES = ["exams", "roster_files", "result_files", "result_lines"]


class ExamBatch:
    """Inputs and derived stages of one folder of exam-office tables."""

    _open: dict[tuple[str, str], ExamBatch] = {}

    def __init__(self, spark: SparkSession, folder: str, sentinel: str = quality.UNREADABLE):
        apply_policy(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.sentinel = sentinel

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ExamBatch:
        """The batch of ``folder`` for this application, reused across queries.

        Input folders are treated as snapshots: a batch lands its decoded grid once.
        """
        key = (spark.sparkContext.applicationId, os.path.abspath(folder) if "://" not in folder else folder)
        if key not in cls._open:
            cls._open[key] = cls(spark, folder)
        return cls._open[key]

    def close(self) -> None:
        """Release the batch: unpersist its persisted stages and forget it.

        Landed tables stay in the checkpoint folder; the next ``open`` of the same folder
        builds a fresh batch.
        """
        for value in list(self.__dict__.values()):
            if isinstance(value, DataFrame) and value.is_cached:
                value.unpersist()
        for key, batch in list(type(self)._open.items()):
            if batch is self:
                del type(self)._open[key]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    # ---- inputs -------------------------------------------------------------------
    @cached_property
    def exams(self) -> DataFrame:
        return self.table("exams")

    @cached_property
    def roster_files(self) -> DataFrame:
        return self.table("roster_files")

    @cached_property
    def result_files(self) -> DataFrame:
        return self.table("result_files")

    @cached_property
    def result_lines(self) -> DataFrame:
        return self.table("result_lines").select("file_id", "exam_id", "line_no", "text")

    # ---- uploads ------------------------------------------------------------------
    @cached_property
    def roster_uploads(self) -> DataFrame:
        return uploads.mark_current(self.roster_files, "roster")

    @cached_property
    def result_uploads(self) -> DataFrame:
        return uploads.mark_current(self.result_files, "results")

    @cached_property
    def current_rosters(self) -> DataFrame:
        return self.roster_uploads.filter(F.col("is_current")).select("file_id", "exam_id", "file_name", "uploaded_at")

    @cached_property
    def current_results(self) -> DataFrame:
        return self.result_uploads.filter(F.col("is_current")).select("file_id", "exam_id", "file_name", "uploaded_at")

    @cached_property
    def n_roster_files(self) -> int:
        """Current roster uploads: the bound on every one-row-per-file roster table."""
        return self.current_rosters.count()

    @cached_property
    def n_result_files(self) -> int:
        """Result uploads, current or not: the bound on every one-row-per-file result table."""
        return self.result_files.count()

    # ---- roster workbooks -----------------------------------------------------------
    @cached_property
    def decoded(self) -> DataFrame:
        # Only ids are matched against the workbook bytes, so the bytes are not shuffled
        # before the decoder spreads them.
        files = join_per_file(
            self.roster_files.select("file_id", "exam_id", "content"),
            self.current_rosters.select("file_id"),
            "file_id",
            "left_semi",
            self.n_roster_files,
            row_bytes=16,
        )
        return land_decoded(files)

    @cached_property
    def replaced_grid(self) -> DataFrame:
        """Grid rows of the roster workbooks that a later upload replaced."""
        replaced = self.roster_uploads.filter(~F.col("is_current")).select("file_id")
        content = self.roster_files.select("file_id", "exam_id", "content")
        files = join_per_file(content, replaced, "file_id", "left_semi", row_bytes=16)
        return land_decoded(files).filter(F.col("row_idx").isNotNull()).select("exam_id", "file_id", "row_idx", "cells", "kinds")

    @cached_property
    def grid(self) -> DataFrame:
        return self.decoded.filter(F.col("row_idx").isNotNull()).select(
            "exam_id", "file_id", "row_idx", "cells", "kinds"
        )

    @cached_property
    def decode_status(self) -> DataFrame:
        return self.decoded.filter(F.col("row_idx").isNull()).select(
            "exam_id", "file_id", F.col("status").alias("decode_status"), "detail", "n_rows"
        )

    @cached_property
    def headers(self) -> DataFrame:
        return hdr.find_header(self.grid)

    @cached_property
    def template_headers(self) -> DataFrame:
        return hdr.find_header_trimmed(self.grid)

    @cached_property
    def roster(self) -> DataFrame:
        return hdr.roster_rows(self.grid, self.headers, n_files=self.n_roster_files)

    @cached_property
    def listing(self) -> DataFrame:
        return reconcile.roster_list(self.roster)

    @cached_property
    def template_rows(self) -> DataFrame:
        return reconcile.template_rows(self.grid, self.template_headers, self.n_roster_files)

    # ---- result exports -------------------------------------------------------------
    @cached_property
    def papers(self) -> DataFrame:
        """Parsed papers of the current result files, landed once for every later job.

        The landed rows are clustered and sorted by exam, so Parquet row-group statistics
        let a job on a few exams skip the rest.
        """
        parsed = res.parse_lines(self.result_lines, self.current_results, n_files=self.n_result_files)
        return land(res.cluster_by_exam(parsed), "papers")

    @cached_property
    def replaced_papers(self) -> DataFrame:
        """Parsed papers of the result files that a later upload replaced, a small share of all."""
        replaced = self.result_uploads.filter(~F.col("is_current")).select("file_id", "exam_id", "uploaded_at")
        return res.parse_lines(self.result_lines, replaced, n_files=self.n_result_files)

    @cached_property
    def cleaned(self) -> DataFrame:
        return quality.split_unidentified(self.papers, self.sentinel)

    @cached_property
    def clean(self) -> DataFrame:
        return stats.clean_only(self.cleaned)

    @cached_property
    def lookup_groups(self) -> DataFrame:
        return reconcile.lookup_groups(self.clean)

    @cached_property
    def lookup(self) -> DataFrame:
        return self.lookup_groups.drop("grades_differ")

    @cached_property
    def transferred(self) -> DataFrame:
        return reconcile.transfer_grades(self.template_rows, self.lookup)

    @cached_property
    def merged(self) -> DataFrame:
        return reconcile.merged_gradebook(self.roster, self.clean)

    # ---- file reports ---------------------------------------------------------------
    @cached_property
    def result_file_status(self) -> DataFrame:
        lines = self.result_lines
        body_line = res.clean_line(F.col("text"), F.lit(False))
        per_file = lines.groupBy("file_id").agg(
            F.count("*").alias("n_lines"),
            F.count_if((F.col("line_no") >= 1) & (body_line != "")).alias("n_data"),
        )
        heads = res.file_headers(lines, self.result_files).select("file_id", "header")
        parsed = self.papers.groupBy("file_id").agg(
            F.count("*").alias("n_papers"), F.count_if("malformed").alias("n_malformed")
        )
        missing = F.coalesce(
            res.missing_names(F.col("header")), F.lit(", ".join(res.REQUIRED_RESULT_COLUMNS))
        )
        n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
        status = (
            F.when(~F.col("is_current"), F.lit("superseded"))
            .when(n_lines == 0, F.lit("no_lines"))
            .when(F.col("header").isNull() | res.missing_names(F.col("header")).isNotNull(), F.lit("missing_columns"))
            .when(F.col("n_data") == 0, F.lit("no_data"))
            .otherwise(F.lit("ok"))
        )
        return (
            self.result_uploads.select("file_id", "exam_id", "is_current")
            .join(per_file, "file_id", "left")
            .join(heads, "file_id", "left")
            .join(parsed, "file_id", "left")
            .withColumn("status", status)
            .select(
                "file_id",
                "exam_id",
                "status",
                F.when(F.col("status") == "missing_columns", missing).alias("missing"),
                n_lines.cast("bigint").alias("n_lines"),
                F.when(F.col("status") == "ok", F.coalesce("n_papers", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_papers"),
                F.when(F.col("status") == "ok", F.coalesce("n_malformed", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_malformed"),
            )
        )

    @cached_property
    def roster_file_status(self) -> DataFrame:
        head = self.headers.select("file_id", "header_idx")
        tmpl = self.template_headers.select("file_id", F.lit(True).alias("has_template"))
        n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
        body = F.when(F.col("header_idx").isNotNull(), n_rows - F.col("header_idx") - 1).otherwise(F.lit(0))
        status = (
            F.when(~F.col("is_current"), F.lit("superseded"))
            .when(F.col("decode_status") == "no_content", F.lit("no_content"))
            .when(F.col("decode_status") == "unreadable", F.lit("unreadable"))
            .when(F.col("header_idx").isNull(), F.lit("no_header"))
            .when(body <= 0, F.lit("no_students"))
            .otherwise(F.lit("ok"))
        )
        return (
            self.roster_uploads.select("file_id", "exam_id", "is_current")
            .join(self.decode_status.select("file_id", "decode_status", "n_rows"), "file_id", "left")
            .join(head, "file_id", "left")
            .join(tmpl, "file_id", "left")
            .select(
                "file_id",
                "exam_id",
                status.alias("status"),
                n_rows.cast("bigint").alias("n_rows"),
                body.cast("bigint").alias("n_body_rows"),
                F.coalesce(F.col("has_template"), F.lit(False)).alias("transfer_ready"),
            )
        )
