"""Grade transfer and statistics jobs over all exams of a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copiste.functions import BONUS_STEPS, PASS_MARK
from copiste.operators import headers as hdr
from copiste.operators import reconcile, stats
from copiste.plans.batch import ExamBatch
from copiste.session import join_per_file


def transfer_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every template roster row with the grade found for its normalised code."""
    return ExamBatch.open(spark, folder).transferred.select("exam_id", "file_id", "row_idx", "code", "grade")


def overwritten_roster_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades already in the template that the transfer erases or changes."""
    return reconcile.overwritten_roster_grades(ExamBatch.open(spark, folder).transferred)


def workbook_grade_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Template sheets with codes and grades rewritten in place, all other cells kept."""
    b = ExamBatch.open(spark, folder)
    return reconcile.fill_sheet(b.grid, b.template_headers, b.lookup, b.n_roster_files)


def merged_gradebook(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows joined to the clean papers carrying their exact code."""
    return ExamBatch.open(spark, folder).merged


def merged_gradebook_with_preamble(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows joined to every paper, with the sheet's preamble rows on top."""
    b = ExamBatch.open(spark, folder)
    body = reconcile.merged_gradebook(b.roster, b.papers).withColumn("section", F.lit("body"))
    pre = hdr.split_preamble(b.grid, b.headers, b.n_roster_files).join(b.headers.select("file_id", "header"), "file_id")
    preamble = pre.select(
        "exam_id",
        "file_id",
        F.lit("preamble").alias("section"),
        "row_idx",
        *[hdr.cell_named(F.col("cells"), F.col("header"), name).alias(col) for col, name in
          (("code", "Code"), ("last_name", "Nom"), ("first_name", "Prénom"))],
        F.lit(None).cast("bigint").alias("paper_file_id"),
        F.lit(None).cast("int").alias("paper_line_no"),
        F.lit(None).cast("double").alias("grade"),
    )
    return preamble.unionByName(body).select(
        "exam_id", "file_id", "section", "row_idx", "code", "last_name", "first_name",
        "paper_file_id", "paper_line_no", "grade",
    )


def papers_not_on_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Clean papers whose read code matches no student of the exam's rosters."""
    b = ExamBatch.open(spark, folder)
    return reconcile.papers_not_on_roster(b.clean, b.roster)


def absent_students(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolled students for whom no clean paper carries their code."""
    b = ExamBatch.open(spark, folder)
    return reconcile.absent_students(b.roster, b.lookup)


def student_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's transferred grade in every exam they are listed for."""
    b = ExamBatch.open(spark, folder)
    per_pair = (
        b.transferred.filter(F.col("code").isNotNull())
        .groupBy("code", "exam_id")
        .agg(F.max("grade").alias("grade"), F.count("*").alias("n_roster_rows"))
    )
    exams = b.exams.select("exam_id", "course_code", "session", "exam_date")
    return join_per_file(per_pair, exams, "exam_id", "inner", row_bytes=128).select(
        "code", "exam_id", "course_code", "session", "exam_date", "grade", "n_roster_rows"
    )


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows, list rows, papers, clean papers and anomalies per exam."""
    b = ExamBatch.open(spark, folder)
    return stats.row_counts(b.exams, b.roster, b.listing, b.cleaned)


def grading_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Clean papers found, graded and missing a grade per exam."""
    return stats.grading_coverage(ExamBatch.open(spark, folder).clean)


def attendance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance per exam under the roster and merged counting conventions."""
    b = ExamBatch.open(spark, folder)
    return stats.attendance_summary(b.exams, b.roster, reconcile.merged_sizes(b.roster, b.clean), b.cleaned)


def exam_statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolled, present, unidentified, absent and pass rate per exam."""
    b = ExamBatch.open(spark, folder)
    return stats.exam_statistics(b.exams, b.roster, b.cleaned)


def pass_rate(spark: SparkSession, folder: str, threshold: float = PASS_MARK) -> DataFrame:
    """Percent of clean papers at or above the pass mark, per exam."""
    return stats.pass_counts(ExamBatch.open(spark, folder).clean, threshold)


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each exact grade per exam."""
    return stats.grade_distribution(ExamBatch.open(spark, folder).clean)


def distinct_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct grades per exam, null included, in order of first appearance."""
    return stats.distinct_grades(ExamBatch.open(spark, folder).clean)


def grade_frequency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of each exam ranked from most to least frequent."""
    return stats.grade_frequency_ranking(stats.grade_distribution(ExamBatch.open(spark, folder).clean))


def bonus_impact(spark: SparkSession, folder: str, bonuses: list[float] = BONUS_STEPS) -> DataFrame:
    """Pass rate of every exam after each bonus."""
    return stats.bonus_impact(ExamBatch.open(spark, folder).clean, bonuses)


def bonus_distribution(spark: SparkSession, folder: str, bonuses: list[float] = BONUS_STEPS) -> DataFrame:
    """Grade distribution of every exam after each bonus."""
    return stats.bonus_distribution(ExamBatch.open(spark, folder).clean, bonuses)


def bonus_to_target(spark: SparkSession, folder: str, target: float = 50.0) -> DataFrame:
    """Smallest bonus lifting each exam's pass rate to ``target`` percent."""
    return stats.bonus_to_target(stats.bonus_impact(ExamBatch.open(spark, folder).clean), target)


def approx_grade_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of clean grades per exam."""
    return stats.grade_quantiles(ExamBatch.open(spark, folder).clean)


def department_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Pass rates rolled up by department and session, every clean paper weighing the same."""
    b = ExamBatch.open(spark, folder)
    return stats.department_pass_rates(stats.pass_counts(b.clean), b.exams)


def anomaly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of unidentified, mismatched and incomplete papers per exam."""
    return stats.anomaly_rates(ExamBatch.open(spark, folder).papers)


def empty_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Exams whose roster, list, results or clean results are empty."""
    b = ExamBatch.open(spark, folder)

    def present(df: DataFrame, name: str) -> DataFrame:
        return df.select("exam_id").distinct().withColumn(name, F.lit(True))

    out = (
        b.exams.select("exam_id")
        .join(present(b.roster, "r"), "exam_id", "left")
        .join(present(b.listing, "l"), "exam_id", "left")
        .join(present(b.papers, "p"), "exam_id", "left")
        .join(present(b.clean, "c"), "exam_id", "left")
    )
    return out.select(
        "exam_id",
        F.col("r").isNull().alias("empty_roster"),
        F.col("l").isNull().alias("empty_list"),
        F.col("p").isNull().alias("empty_results"),
        F.col("c").isNull().alias("empty_clean"),
    )


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def exam_readiness_report(spark: SparkSession, folder: str) -> DataFrame:
    """One status per exam: ready for transfer and reports, or what blocks it."""
    b = ExamBatch.open(spark, folder)
    rs = b.roster_file_status.filter(F.col("status") != "superseded").groupBy("exam_id").agg(
        F.count_if(F.col("status") == "ok").alias("ok_rosters"),
        F.count_if(F.col("status") != "ok").alias("bad_roster_files"),
        F.count_if((F.col("status") == "ok") & F.col("transfer_ready")).alias("ready_rosters"),
    )
    ss = b.result_file_status.filter(F.col("status") != "superseded").groupBy("exam_id").agg(
        F.count_if(F.col("status") == "ok").alias("ok_results"),
        F.count_if(F.col("status") != "ok").alias("bad_result_files"),
    )
    clean = b.clean.groupBy("exam_id").agg(F.count("*").alias("n_clean"))
    out = b.exams.select("exam_id").join(rs, "exam_id", "left").join(ss, "exam_id", "left").join(clean, "exam_id", "left")
    status = (
        F.when(_zero_if_null("ok_rosters") == 0, F.lit("no_roster"))
        .when(_zero_if_null("ok_results") == 0, F.lit("no_results"))
        .when(_zero_if_null("n_clean") == 0, F.lit("no_clean_papers"))
        .when(_zero_if_null("ready_rosters") == 0, F.lit("no_transfer_header"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "exam_id",
        status.alias("status"),
        _zero_if_null("bad_roster_files").cast("bigint").alias("bad_roster_files"),
        _zero_if_null("bad_result_files").cast("bigint").alias("bad_result_files"),
    )
