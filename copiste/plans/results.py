"""Result-export jobs: parsing, file reports, cleaning rules and the grade lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copiste.functions import parse_comma_decimal
from copiste.operators import ordering, quality, reconcile
from copiste.plans.batch import ExamBatch
from copiste.session import join_per_file
from copiste.sources import results as res

PAPER_COLUMNS = ["exam_id", "file_id", "line_no", "read_code", "code", "name", "grade"]
SPLIT_COLUMNS = ["exam_id", "file_id", "line_no", "read_code", "code", "grade", "reason"]


def parse_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per paper line of every current result export."""
    return ExamBatch.open(spark, folder).papers.select(*PAPER_COLUMNS, "malformed")


def results_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """Result exports read with ',' accepted as decimal mark in grades."""
    b = ExamBatch.open(spark, folder)
    return b.papers.select("exam_id", "file_id", "line_no", "read_code", "code", parse_comma_decimal("grade_text").alias("grade"))


def result_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every uploaded result file can be used, and why not."""
    return ExamBatch.open(spark, folder).result_file_status


def result_header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts of the current result files."""
    b = ExamBatch.open(spark, folder)
    heads = res.file_headers(b.result_lines, b.current_results).filter(F.col("header").isNotNull())
    return (
        heads.groupBy(F.array_join("header", ";").alias("layout"))
        .agg(F.count("*").alias("n_files"), F.first("header").alias("header"))
        .select("layout", "n_files", res.missing_names(F.col("header")).isNull().alias("has_required"))
    )


def results_clean_and_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every paper with its reason: 'unidentified' for unreadable codes, null when clean."""
    return ExamBatch.open(spark, folder).cleaned.select(*PAPER_COLUMNS, "reason")


def split_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Stricter split: unidentified papers and papers without read code or grade."""
    return quality.split_incomplete(ExamBatch.open(spark, folder).papers).select(*SPLIT_COLUMNS)


def split_code_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Unidentified papers, then papers whose read code differs numerically from the code."""
    return quality.split_code_mismatch(ExamBatch.open(spark, folder).papers).select(*SPLIT_COLUMNS)


def strict_results_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Incomplete papers, then non-canonical read codes; clean rows take the read code."""
    return quality.strict_cleaning(ExamBatch.open(spark, folder).papers).select(*SPLIT_COLUMNS)


def anomaly_workbooks_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Unidentified and mismatched papers, one row per paper and reason."""
    rows = quality.anomalies_by_reason(ExamBatch.open(spark, folder).papers)
    return rows.select("exam_id", "reason", "file_id", "line_no", "read_code", "code", "name", "grade")


def results_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per result file, missing values, unparsed grades, short lines and grades above 20."""
    return quality.results_null_audit(ExamBatch.open(spark, folder).papers)


def results_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` clean papers of every exam in paper order."""
    clean = ExamBatch.open(spark, folder).clean
    top = ordering.first_n(clean, ["exam_id"], [F.col(c) for c in res.PAPER_ORDER], n)
    return top.select("exam_id", F.col("rank").cast("int"), "file_id", "line_no", "read_code", "code", "name", "grade")


def grade_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One grade per exam and normalised read code, the last paper winning."""
    return ExamBatch.open(spark, folder).lookup


def repeated_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Students with several clean papers in an exam, and whether their grades differ."""
    return reconcile.repeated_papers(ExamBatch.open(spark, folder).lookup_groups)


def results_reupload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Grade changes between each replaced result file and the file that replaced it.

    Replacing files are current, so their papers come from the landed parse; only the
    replaced files, a small share of all uploads, are parsed here.
    """
    b = ExamBatch.open(spark, folder)
    replaced = b.result_uploads.filter(~F.col("is_current")).select(
        "exam_id", F.col("file_id").alias("old_file_id"), F.col("superseded_by").alias("new_file_id")
    )
    new_files = replaced.select(F.col("new_file_id").alias("file_id")).distinct()
    new_papers = join_per_file(b.papers, new_files, "file_id", "left_semi", b.n_result_files, row_bytes=16)
    papers = b.replaced_papers.unionByName(new_papers)
    clean = quality.split_unidentified(papers, b.sentinel).filter(F.col("reason").isNull())
    # Within one file the paper order is the line order, so a lookup scoped to the file keeps it.
    per_file = reconcile.lookup_groups(clean, scope="file_id").select("file_id", "code_key", "grade")
    return reconcile.reupload_changes(per_file, replaced)
