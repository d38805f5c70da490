"""Jobs that help staff follow up: what is missing, what changed, and where a grade may belong."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copiste.functions import normalize_code, strip
from copiste.operators import headers as hdr
from copiste.operators import quality, reconcile, standing
from copiste.plans import reports
from copiste.plans.batch import ExamBatch
from copiste.session import join_per_file


def _missing(cells: list[tuple[str, str]]) -> Column:
    """Names of the null columns among (column, header name), in that order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for c, name in cells]))


def incomplete_row_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row and paper that lacks a required cell, with the names of those cells."""
    b = ExamBatch.open(spark, folder)
    roster = _missing([("last_name", "Nom"), ("first_name", "Prénom"), ("code", "Code")])
    results = _missing([("read_code", "A:Code"), ("code", "Code"), ("name", "Nom"), ("grade_text", "Note")])
    marks = b.roster.select(
        F.lit("roster").alias("kind"), "exam_id", "file_id", F.col("row_idx").alias("row_no"), roster.alias("missing")
    ).unionByName(
        b.papers.select(
            F.lit("results").alias("kind"),
            "exam_id",
            "file_id",
            F.col("line_no").cast("bigint").alias("row_no"),
            results.alias("missing"),
        )
    )
    return marks.filter(F.size("missing") > 0)


def exam_grade_history(spark: SparkSession, folder: str, pass_mark: float = 10.0) -> DataFrame:
    """Every grade of a student in a course, over this year's sittings and the archive of earlier years."""
    now = reports.student_transcripts(spark, folder).filter(F.col("grade").isNotNull()).select(
        "code", "course_code", "exam_date", "session", "grade", "exam_id", F.lit(None).cast("bigint").alias("record_id")
    )
    past = ExamBatch.open(spark, folder).table("past_grades").withColumn("code", normalize_code("student_code"))
    past = past.filter(F.col("code").isNotNull()).groupBy("code", "course_code", "exam_date").agg(
        F.max_by(F.struct("session", "grade", "record_id"), "record_id").alias("last")
    )
    past = past.select(
        "code", "course_code", "exam_date", "last.session", "last.grade",
        F.lit(None).cast("bigint").alias("exam_id"), "last.record_id",
    ).filter(F.col("grade").isNotNull() & ~F.isnan("grade"))
    order = Window.partitionBy("code", "course_code").orderBy("exam_date", F.asc_nulls_first("exam_id"))
    failed = F.when(F.col("grade") < pass_mark, 1).otherwise(0)
    return past.unionByName(now).select(
        "code",
        "course_code",
        F.row_number().over(order).cast("bigint").alias("attempt"),
        "exam_date",
        "session",
        "grade",
        F.sum(failed).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("failures"),
        "exam_id",
        "record_id",
    )


def grade_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Which grade each student had in an exam at any time, and the upload that brought it.

    One row per unbroken period with the same grade. valid_to is null for grades that still stand.
    """
    b = ExamBatch.open(spark, folder)
    clean = quality.split_unidentified(b.papers.unionByName(b.replaced_papers), b.sentinel).filter(F.col("reason").isNull())
    exams = b.result_files.select("file_id", "exam_id")
    periods = standing.upload_periods(b.result_files).join(exams, "file_id")
    per_file = reconcile.lookup_groups(clean, scope="file_id").select("file_id", "code_key", "grade")
    return standing.grade_periods(join_per_file(per_file, periods, "file_id", "inner", b.n_result_files, row_bytes=64))


def _one_character_off(code: Column) -> Column:
    """The code once per position, with that position left open; two codes share one if they differ there at most."""
    n = F.length(code)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(i.alias("at"), F.concat(F.substring(code, F.lit(1), i - 1), F.lit("\0"), F.substring(code, i + 1, n)).alias("rest")),
    )


def lost_paper_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """For each clean paper that reaches no student, the students of the exam it may belong to."""
    b = ExamBatch.open(spark, folder)
    lost = reports.papers_not_on_roster(spark, folder)
    roster = b.roster.withColumn("student_code", normalize_code("code")).filter(F.col("student_code").isNotNull())
    students = roster.select("exam_id", "student_code").distinct()
    name = F.upper(strip(F.concat("last_name", F.lit(" "), "first_name")))
    names = roster.select("exam_id", "student_code", name.alias("key")).filter(F.col("key").isNotNull()).distinct()
    open_codes = students.select("exam_id", "student_code", F.explode(_one_character_off(F.col("student_code"))).alias("key"))
    paper = ["exam_id", "file_id", "line_no"]
    read = normalize_code("read_code")
    ways = {
        "same_code": (lost.select(*paper, normalize_code("code").alias("key")), students.withColumn("key", F.col("student_code"))),
        "one_character": (lost.select(*paper, F.explode(_one_character_off(read)).alias("key")), open_codes),
        "same_name": (lost.select(*paper, F.upper(strip("name")).alias("key")), names),
    }
    found = reduce(
        DataFrame.unionByName,
        [
            papers.filter(F.col("key").isNotNull())
            .join(keys, ["exam_id", "key"])
            .select(*paper, "student_code", *[F.lit(w == way).alias(w) for w in ways])
            for way, (papers, keys) in ways.items()
        ],
    )
    found = found.groupBy(*paper, "student_code").agg(*[F.max(w).alias(w) for w in ways])
    counted = b.lookup.select("exam_id", F.col("code_key").alias("student_code"), F.lit(True).alias("counted"))
    return found.join(counted, ["exam_id", "student_code"], "left").select(
        *paper, "student_code", *ways, F.coalesce("counted", F.lit(False)).alias("has_paper")
    )


def roster_changes_between_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Students that a roster workbook gained or lost when it was uploaded again under the same name."""
    b = ExamBatch.open(spark, folder)
    grid = b.grid.unionByName(b.replaced_grid)
    headers = hdr.find_header(grid)
    uploads = b.roster_files.select("file_id", "exam_id", "file_name", "uploaded_at").join(headers.select("file_id"), "file_id")
    by_time = Window.partitionBy("exam_id", "file_name").orderBy("uploaded_at", "file_id")
    steps = uploads.select("exam_id", F.lag("file_id").over(by_time).alias("old_file_id"), F.col("file_id").alias("new_file_id"))
    steps = steps.filter(F.col("old_file_id").isNotNull())
    rows = hdr.roster_rows(grid, headers).withColumn("code", normalize_code("code"))
    students = rows.filter(F.col("code").isNotNull() & (F.col("code") != "CODE")).groupBy("file_id", "code").agg(
        F.min_by(F.struct("last_name", "first_name"), "row_idx").alias("who")
    )

    def of(side: str) -> DataFrame:
        here = steps.join(students.withColumnRenamed("file_id", side), side)
        return here.select("exam_id", "old_file_id", "new_file_id", "code", "who", F.lit(side == "new_file_id").alias("is_new"))

    both = of("old_file_id").unionByName(of("new_file_id"))
    alone = both.groupBy("exam_id", "old_file_id", "new_file_id", "code").agg(
        F.count("*").alias("n"), F.first("is_new").alias("is_new"), F.first("who").alias("who")
    )
    change = F.when(F.col("is_new"), "added").otherwise("removed")
    return alone.filter("n = 1").select("exam_id", "old_file_id", "new_file_id", "code", change.alias("change"), "who.*")


def simultaneous_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Students with papers in two exams that started at the same time."""
    b = ExamBatch.open(spark, folder)
    lookup = b.lookup.filter(F.col("code_key") != quality.UNREADABLE).join(b.exams.select("exam_id", "exam_date"), "exam_id")
    listed = b.roster.select("exam_id", normalize_code("code").alias("code")).distinct().withColumn("listed", F.lit(True))
    lookup = lookup.select("exam_id", F.col("code_key").alias("code"), "exam_date", "grade")
    marked = lookup.join(listed, ["exam_id", "code"], "left").withColumn("listed", F.coalesce("listed", F.lit(False)))

    def side(name: str) -> DataFrame:
        return marked.select("code", "exam_date", *[F.col(c).alias(f"{c}_{name}") for c in ("exam_id", "grade", "listed")])

    pairs = side("a").join(side("b"), ["code", "exam_date"]).filter("exam_id_a < exam_id_b")
    return pairs.select(
        "code", F.col("exam_id_a").alias("exam_a"), F.col("exam_id_b").alias("exam_b"), "exam_date",
        "grade_a", "grade_b", "listed_a", "listed_b",
    )


def result_file_best_exam(spark: SparkSession, folder: str) -> DataFrame:
    """For each result file, the exam whose roster lists most of its students, to find uploads under a wrong exam.

    Ties go to the file's own exam, then to the smallest exam id. A file whose students are on no
    roster has no best exam.
    """
    b = ExamBatch.open(spark, folder)
    students = b.clean.select("file_id", "exam_id", normalize_code("read_code").alias("code"))
    students = students.filter(F.col("code") != quality.UNREADABLE).distinct()
    lists = b.roster.select(F.col("exam_id").alias("listing"), normalize_code("code").alias("code")).filter(F.col("code").isNotNull()).distinct()
    found = students.join(lists, "code").groupBy("file_id", "exam_id", "listing").agg(F.count("*").alias("n"))
    own = F.col("listing") == F.col("exam_id")
    best = found.groupBy("file_id").agg(
        F.max_by(F.struct("listing", "n"), F.struct("n", own.alias("own"), -F.col("listing"))).alias("best"),
        F.max(F.when(own, F.col("n"))).alias("n_listed_own"),
    )
    sizes = lists.groupBy(F.col("listing").alias("exam_id")).agg(F.count("*").alias("own_list"))
    files = students.groupBy("file_id", "exam_id").agg(F.count("*").alias("n_students"))
    return files.join(sizes, "exam_id", "left").join(best, "file_id", "left").select(
        "file_id",
        "exam_id",
        "n_students",
        F.coalesce("own_list", F.lit(0)).cast("bigint").alias("own_list"),
        F.coalesce("n_listed_own", F.lit(0)).cast("bigint").alias("n_listed_own"),
        F.col("best.listing").alias("best_exam_id"),
        F.coalesce("best.n", F.lit(0)).cast("bigint").alias("n_listed_best"),
    )
