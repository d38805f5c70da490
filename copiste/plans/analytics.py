"""Follow-up analyses: resit outcomes, upload activity per staff account, questions, and fair exam means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copiste.functions import PASS_MARK, parse_comma_decimal, parse_plain_decimal
from copiste.operators import quality, uploads
from copiste.operators.adjusted import adjusted_means
from copiste.plans.batch import ExamBatch
from copiste.session import join_per_file
from copiste.sources import results as res

QUESTION_NAME = r"^Q[0-9]+\z"
ROUNDING = 1e-12  # relative


def resit_outcomes(spark: SparkSession, folder: str, threshold: float = PASS_MARK) -> DataFrame:
    """Per student code and course: the regular and resit grades and the outcome.

    For each session the latest sitting of the course counts. outcome is 'passed_regular'
    when the regular grade reaches the mark, else 'passed_resit' when the resit grade does,
    else 'failed' when some grade exists, else 'no_grade'.
    """
    b = ExamBatch.open(spark, folder)
    exams = b.exams.select("exam_id", "course_code", "session", "exam_date")
    rows = join_per_file(b.transferred.filter(F.col("code").isNotNull()), exams, "exam_id", "inner", row_bytes=128)

    def latest(session: str, field: str):
        when = F.when(F.col("session") == session, F.struct("exam_date", "exam_id"))
        return F.max_by(F.col(field), when)

    per_course = rows.groupBy("code", "course_code").agg(
        latest("regular", "exam_id").alias("regular_exam_id"),
        latest("regular", "grade").alias("regular_grade"),
        latest("resit", "exam_id").alias("resit_exam_id"),
        latest("resit", "grade").alias("resit_grade"),
    )
    mark = F.lit(float(threshold))
    outcome = (
        F.when(F.col("regular_grade") >= mark, F.lit("passed_regular"))
        .when(F.col("resit_grade") >= mark, F.lit("passed_resit"))
        .when(F.col("regular_grade").isNotNull() | F.col("resit_grade").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("no_grade"))
    )
    return per_course.withColumn("outcome", outcome)


def staff_upload_activity(spark: SparkSession, folder: str, days: float = 14.0) -> DataFrame:
    """Per staff account: result uploads, re-exports, replaced uploads and late uploads.

    An upload without an account counts under 'unknown'.
    """
    b = ExamBatch.open(spark, folder)
    marked = b.result_uploads.select("file_id", "is_current", "superseded_by")
    replacing = marked.filter(F.col("superseded_by").isNotNull()).select(F.col("superseded_by").alias("file_id")).distinct()
    late = uploads.late_result_uploads(b.result_files, b.exams, days).select("file_id", "late", "delay_days")
    rows = (
        b.result_files.select("file_id", F.coalesce("uploaded_by", F.lit("unknown")).alias("uploaded_by"))
        .join(marked, "file_id")
        .join(late, "file_id", "left")
        .join(replacing.withColumn("replaces_earlier", F.lit(True)), "file_id", "left")
    )
    return rows.groupBy("uploaded_by").agg(
        F.count("*").alias("uploads"),
        F.count_if(F.coalesce("replaces_earlier", F.lit(False))).alias("re_exports"),
        F.count_if(~F.col("is_current")).alias("replaced"),
        F.count_if(F.coalesce("late", F.lit(False))).alias("late"),
        F.percentile_approx("delay_days", 0.5, 10000).alias("median_delay_days"),
    )


def _answers(b: ExamBatch) -> DataFrame:
    """exam_id, file_id and answers (question, text) of every clean paper of current result files."""
    heads = res.file_headers(b.result_lines, b.current_results).filter(
        F.col("header").isNotNull() & res.missing_names(F.col("header")).isNull()
    )

    def question(name, i):
        """The name of a question's column, else null; of equal names the first column counts."""
        return F.when(name.rlike(QUESTION_NAME) & (F.array_position("header", name) == i + 1), name)

    layout = heads.select(
        "file_id",
        "exam_id",
        F.transform("header", question).alias("questions"),
        (F.array_position("header", F.lit(res.READ_CODE)) - 1).cast("int").alias("p_read_code"),
    )
    body = b.result_lines.filter(F.col("line_no") >= 1).select(
        "file_id", res.clean_line(F.col("text"), F.lit(False)).alias("line")
    ).filter(F.col("line") != "")
    joined = join_per_file(body, layout, "file_id", "inner", b.n_result_files).withColumn(
        "fields", res.raw_fields(F.col("line"))
    )
    read_code = res.blank_to_null(res.unquote(F.get("fields", F.col("p_read_code"))))
    clean = joined.filter(~quality.is_unidentified(read_code))

    # The fields are an argument and not used inside the function, so that a line is split once.
    answers = F.zip_with(
        "questions", "fields", lambda name, f: F.struct(name.alias("question"), res.blank_to_null(res.unquote(f)).alias("text"))
    )
    return clean.select("exam_id", "file_id", F.filter(answers, lambda a: a["question"].isNotNull()).alias("answers"))


def question_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per exam and question column (Q01, Q02, ...): answered, blank and mean score.

    Over the clean papers (read code not the unreadable sentinel) of current result files.
    A score is a plain decimal number; any other non-empty text counts as neither.
    """
    cells = _answers(ExamBatch.open(spark, folder)).select("exam_id", F.inline("answers"))
    scored = cells.withColumn("score", parse_plain_decimal("text"))
    return scored.groupBy("exam_id", "question").agg(
        F.count("score").alias("answered"),
        F.count_if(F.col("text").isNull()).alias("blank"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )


def question_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Per result file and question, how its scores go with those on the paper's other questions.

    The Pearson correlation over clean papers with a score for every question; scores may have a
    decimal comma. Null when either side is the same on all papers. Low or negative values point to
    faulty questions.
    """
    scores = F.transform("answers", lambda a: F.struct(a["question"].alias("question"), parse_comma_decimal(a["text"]).alias("score")))
    papers = _answers(ExamBatch.open(spark, folder)).select("exam_id", "file_id", scores.alias("scores"))

    def total(of):
        return F.aggregate("scores", F.lit(0.0), lambda sum_, s: sum_ + of(s["score"]))

    answered = F.when((F.size("scores") > 1) & F.forall("scores", lambda s: s["score"].isNotNull()), F.col("scores"))
    cells = papers.select("exam_id", "file_id", total(lambda x: x).alias("total"), total(F.abs).alias("size"), F.inline(answered))
    cells = cells.withColumn("rest", F.col("total") - F.col("score"))
    same_score = F.max("score") == F.min("score")
    # Sums of the same value may differ in their last digits.
    same_rest = F.max("rest") - F.min("rest") <= ROUNDING * F.max("size")
    # F.corr fails on equal scores in ANSI mode.
    correlation = F.try_divide(F.covar_pop("score", "rest"), F.stddev_pop("score") * F.stddev_pop("rest"))
    discrimination = F.when(~same_score & ~same_rest, F.nanvl(correlation, F.lit(None).cast("double")))
    return cells.groupBy("exam_id", "file_id", "question").agg(F.count("*").alias("n_papers"), discrimination.alias("discrimination"))


def student_adjusted_exam_means(spark: SparkSession, folder: str) -> DataFrame:
    """The mean grade of each exam if the same students had sat them all, to see where bonus points are due."""
    lookup = ExamBatch.open(spark, folder).lookup
    graded = lookup.filter(F.col("grade").isNotNull() & (F.col("code_key") != quality.UNREADABLE))
    return adjusted_means(graded.select("exam_id", "code_key", "grade"))
