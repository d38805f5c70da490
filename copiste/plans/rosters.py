"""Roster jobs: decoded sheets, headers, named roster rows, lists and roster reports.

Every function takes the Spark session and the folder holding the batch's tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copiste.functions import normalize_code, strip
from copiste.operators import headers as hdr
from copiste.operators import ordering, quality, reconcile, stats, uploads
from copiste.operators.identity import identity_clusters
from copiste.plans.batch import ExamBatch
from copiste.session import join_per_file

ROSTER_ROW_COLUMNS = [
    "exam_id",
    "file_id",
    "row_idx",
    "body_idx",
    "code",
    "national_id",
    "last_name",
    "first_name",
    "birth_date",
    "group_name",
    "exam_number",
    "old_grade",
]
SHORT_ROW_COLUMNS = ["exam_id", "file_id", "row_idx", "code", "last_name", "first_name"]


def current_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster and result upload, flagged current or replaced by a later one."""
    b = ExamBatch.open(spark, folder)
    return b.roster_uploads.unionByName(b.result_uploads)


def exam_file_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each exam with its current roster and result files, and whether both exist."""
    b = ExamBatch.open(spark, folder)
    return uploads.exam_file_pairs(b.exams, b.current_rosters, b.current_results)


def late_result_uploads(spark: SparkSession, folder: str, days: float = 14.0) -> DataFrame:
    """Days between each sitting and each of its result uploads, flagging late ones."""
    b = ExamBatch.open(spark, folder)
    return uploads.late_result_uploads(b.result_files, b.exams, days)


def roster_sheet_grid(spark: SparkSession, folder: str) -> DataFrame:
    """First sheet of every current roster workbook as rows of cell texts and kinds."""
    return ExamBatch.open(spark, folder).grid


def roster_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each uploaded roster workbook decodes, has a list header and has students."""
    return ExamBatch.open(spark, folder).roster_file_status


def find_header(spark: SparkSession, folder: str) -> DataFrame:
    """Row of each sheet holding the exact 'Code', 'Nom' and 'Prénom' cells."""
    return ExamBatch.open(spark, folder).headers.select("exam_id", "file_id", "header_idx", "header", "preamble_rows")


def find_header_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Row of each sheet holding the eight template headers, spaces around cells allowed."""
    return ExamBatch.open(spark, folder).template_headers.select("exam_id", "file_id", "header_idx", "header")


def clean_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Usable names of every template header position."""
    return hdr.clean_header_names(ExamBatch.open(spark, folder).template_headers)


def split_preamble(spark: SparkSession, folder: str) -> DataFrame:
    """Free rows above each sheet's list header, kept for a rewrite."""
    b = ExamBatch.open(spark, folder)
    return hdr.split_preamble(b.grid, b.headers, b.n_roster_files)


def missing_columns(spark: SparkSession, folder: str, skip: int = 0) -> DataFrame:
    """Required list columns absent from the row declared as header (row ``skip``)."""
    b = ExamBatch.open(spark, folder)
    decoded = b.decode_status.filter((F.col("decode_status") == "ok") & (F.col("n_rows") > 0)).select(
        "exam_id", "file_id"
    )
    return hdr.missing_columns(decoded, b.grid, skip)


def roster_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Named student rows below each sheet's list header, every body row kept."""
    return ExamBatch.open(spark, folder).roster.select(*ROSTER_ROW_COLUMNS)


def roster_rows_manual_offset(spark: SparkSession, folder: str, skip: int = 0) -> DataFrame:
    """Roster rows under a header placed by the user at row ``skip``."""
    b = ExamBatch.open(spark, folder)
    rows = hdr.roster_rows_manual_offset(b.grid, skip, b.n_roster_files)
    return rows.select("exam_id", "file_id", "row_idx", "body_idx", "code", "last_name", "first_name")


def _complete(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("code").isNotNull() & F.col("last_name").isNotNull() & F.col("first_name").isNotNull())


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows carrying a code, a last name and a first name."""
    return _complete(ExamBatch.open(spark, folder).roster).select(*SHORT_ROW_COLUMNS)


def skip_rows(spark: SparkSession, folder: str, n: int = 0) -> DataFrame:
    """Complete roster rows after the first ``n`` of each file (a manual trim)."""
    rows = _complete(ExamBatch.open(spark, folder).roster).select(*SHORT_ROW_COLUMNS)
    return ordering.drop_first_n(rows, ["file_id"], ["row_idx"], n)


def roster_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` body rows of every roster file."""
    rows = ExamBatch.open(spark, folder).roster
    return rows.filter(F.col("body_idx") < F.lit(n)).select(
        "exam_id", "file_id", "body_idx", "code", "last_name", "first_name"
    )


def roster_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster file, body rows missing a code or a name, and codes that are not digits."""
    b = ExamBatch.open(spark, folder)
    audit = quality.roster_null_audit(b.roster)
    files = b.headers.select("exam_id", "file_id")
    out = files.join(audit.drop("exam_id"), "file_id", "left")
    counts = ["n_rows", "n_null_code", "n_null_last_name", "n_null_first_name", "n_incomplete", "n_bad_code"]
    return out.select("exam_id", "file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def roster_list_export(spark: SparkSession, folder: str) -> DataFrame:
    """The Code,Name list for the marking tool, per roster file."""
    return ExamBatch.open(spark, folder).listing.select("exam_id", "file_id", "code", "name", "first_row_idx")


def code_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Codes listed under more than one name within one roster file."""
    return reconcile.code_name_conflicts(ExamBatch.open(spark, folder).listing)


def cross_exam_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised codes whose names differ anywhere across the rosters of all exams."""
    return reconcile.cross_exam_name_conflicts(ExamBatch.open(spark, folder).roster)


def student_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Codes linked through shared national ids, grouped into one cluster per person."""
    rows = ExamBatch.open(spark, folder).roster
    links = rows.select(
        normalize_code("code").alias("code"),
        F.upper(strip("national_id")).alias("national_id"),
    ).filter(F.col("code").isNotNull())
    links = links.withColumn("national_id", F.when(F.col("national_id") != "", F.col("national_id")))
    return identity_clusters(links)


def approx_distinct_students(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct student codes per department over all current rosters."""
    b = ExamBatch.open(spark, folder)
    codes = b.roster.select("exam_id", normalize_code("code").alias("code")).filter(F.col("code").isNotNull())
    with_dept = join_per_file(codes, b.exams.select("exam_id", "department"), "exam_id", "inner", row_bytes=128)
    return stats.approx_distinct_codes(with_dept, "department")
