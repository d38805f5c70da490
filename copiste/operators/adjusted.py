"""Exam means adjusted for who sat each exam, by least squares over students and exams.

Each grade is taken as the student's number plus the exam's number. With the students' numbers
eliminated, one equation per exam is left, and conjugate gradients solve them all at once. Every
step is a join of the observations with one row per exam and two grouped sums; only three
sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copiste.operators.identity import identity_clusters
from copiste.session import join_per_file, land

PRECISION = 1e-9  # largest mean error per grade, as a share of the largest at the start
MAX_STEPS = 1000


def _exam_numbers(links: DataFrame) -> DataFrame:
    """exam_id and its number, for exams with students who sat several; ``links`` holds their grades."""
    student = Window.partitionBy("code_key")

    def off_student_mean(rows: DataFrame, value: str) -> DataFrame:
        off = rows.select("exam_id", (F.col(value) - F.avg(value).over(student)).alias("off"))
        return off.groupBy("exam_id").agg(F.sum("off").alias("off"), F.count("*").alias("n"))

    zero = F.lit(0.0)
    # x: solution, r: what is left to explain, p and s: direction of the last step and its effect.
    state = off_student_mean(links, "grade").select("exam_id", "n", zero.alias("x"), F.col("off").alias("r"), zero.alias("p"), zero.alias("s"))
    state = land(state, "exam-equations")
    n_exams, first = state.count(), None
    last_rr, last_step = None, None
    for _ in range(MAX_STEPS):
        ahead = state.withColumn("u", F.col("r") / F.col("n"))
        tried = join_per_file(links.select("exam_id", "code_key"), ahead.select("exam_id", "u"), "exam_id", "inner", n_exams, row_bytes=64)
        effect = off_student_mean(tried, "u").select("exam_id", F.col("off").alias("w"))
        ahead = land(ahead.join(effect, "exam_id"), "exam-equations")
        rr, ru, worst = ahead.agg(F.sum(F.col("r") * F.col("u")), F.sum(F.col("w") * F.col("u")), F.max(F.abs("u"))).first()
        first = worst if first is None else first
        if not worst or worst <= PRECISION * first or ru <= 0:
            return state.select("exam_id", F.col("x").alias("number"))
        turn = 0.0 if last_rr is None else rr / last_rr
        curve = ru if last_rr is None else ru - turn * rr / last_step
        if curve <= 0:  # rounding has used up the direction: start afresh from here
            turn, curve = 0.0, ru
        step = rr / curve
        p, s = F.col("u") + turn * F.col("p"), F.col("w") + turn * F.col("s")
        state = ahead.select("exam_id", "n", (F.col("x") + step * p).alias("x"), (F.col("r") - step * s).alias("r"), p.alias("p"), s.alias("s"))
        last_rr, last_step = rr, step
    raise ArithmeticError(f"exam numbers have not settled after {MAX_STEPS} steps")


def adjusted_means(grades: DataFrame) -> DataFrame:
    """Per exam, the mean grade it would have if all students linked to it had sat it.

    ``grades`` has one row per exam_id and code_key, with a grade. Exams that share a student are
    linked, directly or through others, and form a set with their students. Returns exam_id,
    n_grades, mean_grade, set_exams, set_students and adjusted_mean. The means of exams in
    different sets cannot be compared.
    """
    grades = land(grades.withColumn("sat", F.count("*").over(Window.partitionBy("code_key"))), "exam-grades")
    links = land(grades.filter("sat > 1").select("exam_id", "code_key", "grade"), "exam-links")
    exams = grades.groupBy("exam_id").agg(F.count("*").alias("n_grades"), F.avg("grade").alias("mean_grade"))
    sets = identity_clusters(grades.select(F.col("exam_id").cast("string").alias("code"), F.when(F.col("sat") > 1, F.col("code_key")).alias("national_id")))
    sets = sets.select(F.col("code").cast("bigint").alias("exam_id"), F.col("cluster_id").alias("set"), F.col("n_codes").alias("set_exams"))
    exams = exams.join(sets, "exam_id").join(_exam_numbers(links), "exam_id", "left")
    # An exam whose students sat no other is a set of its own; any number does for it.
    exams = land(exams.withColumn("number", F.coalesce("number", F.lit(0.0))), "exam-numbers")
    placed = join_per_file(grades, exams.select("exam_id", "set", "number"), "exam_id", "inner", row_bytes=64)
    # Each student counts once: their grades share a weight of one.
    share = (F.col("grade") - F.col("number")) / F.col("sat")
    students = placed.groupBy("set").agg(F.sum(share).alias("total"), F.sum(1 / F.col("sat")).alias("students"))
    mean = F.col("total") / F.col("students")
    return exams.join(students, "set").select(
        "exam_id",
        "n_grades",
        "mean_grade",
        "set_exams",
        F.round("students").cast("bigint").alias("set_students"),
        (F.col("number") + mean).alias("adjusted_mean"),
    )
