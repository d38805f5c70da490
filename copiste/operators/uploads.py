"""Upload bookkeeping: which uploads are current, and how exams pair with their files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPLOAD_KEY = ["exam_id", "file_name"]


def mark_current(files: DataFrame, kind: str) -> DataFrame:
    """Flag the current upload of every (exam_id, file_name) group of one kind of file.

    The current upload is the latest by uploaded_at, ties going to the larger file_id.
    The winner of each group is found with a partially aggregated ``max_by`` and joined
    back, so a group with very many uploads never lands in a single sort.
    """
    base = files.select("file_id", "exam_id", "file_name", "uploaded_at")
    winners = base.groupBy(*UPLOAD_KEY).agg(
        F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("current_id")
    )
    marked = base.join(winners, UPLOAD_KEY, "left")
    is_current = F.col("file_id") == F.col("current_id")
    return marked.select(
        F.lit(kind).alias("kind"),
        "file_id",
        "exam_id",
        "file_name",
        "uploaded_at",
        is_current.alias("is_current"),
        F.when(~is_current, F.col("current_id")).alias("superseded_by"),
    )


def current_uploads(roster_files: DataFrame, result_files: DataFrame) -> DataFrame:
    """Every roster and result upload with its current flag and replacing upload."""
    return mark_current(roster_files, "roster").unionByName(mark_current(result_files, "results"))


def exam_file_pairs(exams: DataFrame, current_rosters: DataFrame, current_results: DataFrame) -> DataFrame:
    """Per exam: counts and latest upload times of its current roster and result files."""

    def per_exam(files: DataFrame, prefix: str) -> DataFrame:
        return files.groupBy("exam_id").agg(
            F.count("*").alias(f"{prefix}_files_n"), F.max("uploaded_at").alias(f"last_{prefix}_upload")
        )

    out = (
        exams.select("exam_id")
        .join(per_exam(current_rosters, "roster"), "exam_id", "left")
        .join(per_exam(current_results, "result"), "exam_id", "left")
    )
    rn = F.coalesce("roster_files_n", F.lit(0)).cast("bigint")
    sn = F.coalesce("result_files_n", F.lit(0)).cast("bigint")
    return out.select(
        "exam_id",
        rn.alias("roster_files_n"),
        sn.alias("result_files_n"),
        "last_roster_upload",
        "last_result_upload",
        ((rn > 0) & (sn > 0)).alias("ready"),
    )


def late_result_uploads(result_files: DataFrame, exams: DataFrame, days: float = 14.0) -> DataFrame:
    """Delay in days between each result upload and its sitting, and whether it is late."""
    delay = (F.unix_micros("uploaded_at") - F.unix_micros("exam_date")) / F.lit(86_400_000_000.0)
    return (
        result_files.select("file_id", "exam_id", "uploaded_at")
        .join(exams.select("exam_id", "exam_date"), "exam_id", "left")
        .select("file_id", "exam_id", delay.alias("delay_days"))
        .withColumn("late", F.col("delay_days") > F.lit(float(days)))
    )
