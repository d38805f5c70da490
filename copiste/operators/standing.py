"""Which grade stood when: periods of each student's grade while uploads come and are replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copiste.operators.uploads import UPLOAD_KEY


def upload_periods(files: DataFrame) -> DataFrame:
    """file_id, since and until of every upload that was ever current; until is null while it still is.

    Of uploads with the same exam, name and time, only the one with the largest id ever counts.
    """
    by_time = Window.partitionBy(*UPLOAD_KEY).orderBy("uploaded_at", "file_id")
    periods = files.select("file_id", F.col("uploaded_at").alias("since"), F.lead("uploaded_at").over(by_time).alias("until"))
    return periods.filter(F.col("until").isNull() | (F.col("until") > F.col("since")))


def grade_periods(held: DataFrame) -> DataFrame:
    """Unbroken periods in which a student of an exam stands with the same grade.

    ``held`` has one row per exam_id, code_key and file that held the student: grade, file_id,
    since, until. The file uploaded last counts, ties going to the larger id. When it is
    withdrawn without a successor that holds the student, the latest of the other files counts
    again, and only then are a student's files searched. A null grade is a grade of its own.
    """
    student = ["exam_id", "code_key"]
    files = held.groupBy(*student).agg(F.sort_array(F.collect_list(F.struct("since", "file_id", "until", "grade"))).alias("files"))
    withdrawn = F.array_except(F.array_compact("files.until"), F.col("files.since"))

    def left_at(time):
        stands = F.filter("files", lambda f: (f["since"] <= time) & F.coalesce(f["until"] > time, F.lit(True)))
        last = F.try_element_at(stands, F.lit(-1))
        return F.struct(time.alias("since"), last["file_id"].alias("file_id"), last["until"].alias("until"), last["grade"].alias("grade"))

    steps = files.select(*student, F.inline(F.concat("files", F.transform(withdrawn, left_at))))
    by_time = Window.partitionBy(*student).orderBy("since", "file_id")
    # Of files uploaded at one time, the last one counts.
    steps = steps.withColumn("next", F.lead("since").over(by_time)).filter(F.col("next").isNull() | (F.col("next") > F.col("since")))
    state = F.struct(F.col("file_id").isNotNull().alias("stands"), "grade")
    steps = steps.withColumn("state", state).withColumn("before", F.lag("state").over(by_time))
    changes = steps.filter(~F.col("state").eqNullSafe(F.col("before"))).withColumn("valid_to", F.lead("since").over(by_time))
    return changes.filter("state.stands").select(
        *student, F.col("since").alias("valid_from"), "valid_to", "grade", F.col("file_id").alias("source_file_id")
    )
