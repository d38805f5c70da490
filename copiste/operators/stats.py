"""Per-exam statistics: head counts, pass rates, grade distributions and bonus effects.

Every statistic is a grouped aggregate with a map-side partial step, so the mass exam
costs one partial row per task. Bonus scenarios are generated from the small table of
(exam, grade) counts, never from the papers themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copiste.functions import BONUS_STEPS, PASS_MARK, add_bonus, numbers_equal, passes, percent
from copiste.operators.quality import UNREADABLE, is_unidentified
from copiste.operators.reconcile import paper_order_key


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def clean_only(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("reason").isNull())


def pass_counts(clean: DataFrame, threshold: float = PASS_MARK) -> DataFrame:
    """exam_id, n_clean, n_pass (a missing grade fails), pass_rate."""
    return (
        clean.groupBy("exam_id")
        .agg(F.count("*").alias("n_clean"), F.count_if(passes(F.col("grade"), threshold)).alias("n_pass"))
        .withColumn("pass_rate", percent(F.col("n_pass"), F.col("n_clean")))
    )


def grading_coverage(clean: DataFrame) -> DataFrame:
    return clean.groupBy("exam_id").agg(
        F.count("*").alias("found"),
        F.count("grade").alias("graded"),
        F.count_if(F.col("grade").isNull()).alias("missing_grade"),
    )


def grade_distribution(clean: DataFrame) -> DataFrame:
    """Frequency of each exact non-null grade per exam; no binning."""
    return clean.filter(F.col("grade").isNotNull()).groupBy("exam_id", "grade").agg(F.count("*").alias("n"))


def grade_frequency_ranking(distribution: DataFrame) -> DataFrame:
    """Most frequent grade first, ties to the smaller grade; ranks without gaps."""
    w = Window.partitionBy("exam_id").orderBy(F.col("n").desc(), F.col("grade").asc())
    return distribution.select("exam_id", F.row_number().over(w).alias("rank"), "grade", "n")


def distinct_grades(clean: DataFrame) -> DataFrame:
    """Distinct grades per exam (null included) ranked by their first paper."""
    firsts = clean.groupBy("exam_id", "grade").agg(F.min(paper_order_key()).alias("_first"))
    w = Window.partitionBy("exam_id").orderBy("_first")
    return firsts.select("exam_id", "grade", F.row_number().over(w).alias("first_seen"))


def _grade_counts(clean: DataFrame) -> DataFrame:
    """Papers per (exam, grade), null grades kept: the small table bonus scenarios use."""
    return clean.groupBy("exam_id", "grade").agg(F.count("*").alias("n"))


def _with_bonuses(counts: DataFrame, bonuses: list[float]) -> DataFrame:
    steps = F.array(*[F.lit(float(b)) for b in bonuses])
    return counts.withColumn("bonus", F.explode(steps)).withColumn(
        "bonused", add_bonus(F.col("grade"), F.col("bonus"))
    )


def bonus_impact(clean: DataFrame, bonuses: list[float] = BONUS_STEPS, threshold: float = PASS_MARK) -> DataFrame:
    """Pass rate of every exam after each bonus, capped at 20."""
    scen = _with_bonuses(_grade_counts(clean), bonuses)
    return (
        scen.groupBy("exam_id", "bonus")
        .agg(
            F.sum("n").cast("bigint").alias("n_clean"),
            F.sum(F.when(passes(F.col("bonused"), threshold), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("n_pass"),
        )
        .withColumn("pass_rate", percent(F.col("n_pass"), F.col("n_clean")))
    )


def bonus_distribution(clean: DataFrame, bonuses: list[float] = BONUS_STEPS) -> DataFrame:
    """Grade distribution of every exam after each bonus; null grades left out."""
    scen = _with_bonuses(_grade_counts(clean).filter(F.col("grade").isNotNull()), bonuses)
    return scen.groupBy("exam_id", "bonus", F.col("bonused").alias("grade")).agg(F.sum("n").cast("bigint").alias("n"))


def bonus_to_target(impact: DataFrame, target: float = 50.0) -> DataFrame:
    """Smallest bonus whose pass rate reaches ``target`` percent, per exam."""
    reaches = F.col("pass_rate") >= F.lit(float(target))
    return impact.groupBy("exam_id").agg(
        F.min(F.when(reaches, F.col("bonus"))).alias("bonus"),
        F.min_by(F.col("pass_rate"), F.when(reaches, F.col("bonus"))).alias("pass_rate"),
        F.max(F.when(F.col("bonus") == 0, F.col("pass_rate"))).alias("base_rate"),
    )


def grade_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of non-null grades per exam (each an actual grade)."""
    graded = clean.filter(F.col("grade").isNotNull())
    q = F.percentile_approx("grade", [0.25, 0.5, 0.75], accuracy)
    return graded.groupBy("exam_id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "exam_id", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def approx_distinct_codes(codes: DataFrame, group: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct codes per group."""
    return codes.groupBy(group).agg(F.approx_count_distinct("code", rsd).cast("double").alias("n_students_est"))


def department_pass_rates(per_exam: DataFrame, exams: DataFrame) -> DataFrame:
    joined = per_exam.join(exams.select("exam_id", "department", "session"), "exam_id")
    return (
        joined.groupBy("department", "session")
        .agg(
            F.count("*").alias("n_exams"),
            F.sum("n_clean").cast("bigint").alias("n_clean"),
            F.sum("n_pass").cast("bigint").alias("n_pass"),
        )
        .withColumn("pass_rate", percent(F.col("n_pass"), F.col("n_clean")))
    )


def anomaly_rates(papers: DataFrame, sentinel: str = UNREADABLE) -> DataFrame:
    """Shares of unidentified, mismatched and incomplete papers per exam."""
    unid = is_unidentified(F.col("read_code"), sentinel)
    mismatch = ~unid & ~numbers_equal(F.col("read_code"), F.col("code"))
    incomplete = unid | F.col("read_code").isNull() | F.col("grade").isNull()
    agg = papers.groupBy("exam_id").agg(
        F.count("*").alias("papers"),
        F.count_if(unid).alias("unidentified"),
        F.count_if(mismatch).alias("mismatch"),
        F.count_if(incomplete).alias("incomplete"),
    )
    return agg.select(
        "*",
        *[percent(F.col(c), F.col("papers")).alias(f"{c}_pct") for c in ("unidentified", "mismatch", "incomplete")],
    )


def paper_counts(cleaned: DataFrame) -> DataFrame:
    """exam_id, papers, clean, anomalies from papers carrying an unidentified reason."""
    return cleaned.groupBy("exam_id").agg(
        F.count("*").alias("papers"),
        F.count_if(F.col("reason").isNull()).alias("clean"),
        F.count_if(F.col("reason") == "unidentified").alias("anomalies"),
        F.count_if(F.col("reason").isNull() & passes(F.col("grade"))).alias("n_pass"),
    )


def count_by_exam(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("exam_id").agg(F.count("*").alias(name))


def row_counts(exams: DataFrame, roster: DataFrame, listing: DataFrame, cleaned: DataFrame) -> DataFrame:
    out = (
        exams.select("exam_id")
        .join(count_by_exam(roster, "roster_rows"), "exam_id", "left")
        .join(count_by_exam(listing, "list_rows"), "exam_id", "left")
        .join(paper_counts(cleaned), "exam_id", "left")
    )
    return out.select("exam_id", *[_zero(c) for c in ("roster_rows", "list_rows", "papers", "clean", "anomalies")])


def attendance_summary(exams: DataFrame, roster: DataFrame, merged_sizes: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Attendance under the roster basis, the merged basis, and merged without the unidentified term.

    ``merged_sizes`` has exam_id and total_merged, the rows of the merged gradebook.
    """
    out = (
        exams.select("exam_id")
        .join(count_by_exam(roster, "total_roster"), "exam_id", "left")
        .join(merged_sizes, "exam_id", "left")
        .join(paper_counts(cleaned), "exam_id", "left")
        .select(
            "exam_id",
            _zero("total_roster"),
            _zero("total_merged"),
            F.coalesce(F.col("clean"), F.lit(0)).cast("bigint").alias("present"),
            F.coalesce(F.col("anomalies"), F.lit(0)).cast("bigint").alias("unidentified"),
        )
    )
    return out.select(
        "*",
        (F.col("total_roster") - F.col("present") - F.col("unidentified")).alias("absent_roster"),
        (F.col("total_merged") - F.col("present") - F.col("unidentified")).alias("absent_merged"),
        (F.col("total_merged") - F.col("present")).alias("absent_merged_keep"),
    )


def exam_statistics(exams: DataFrame, roster: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Enrolled, present, unidentified, absent (unclamped) and pass rate per exam."""
    out = (
        exams.select("exam_id")
        .join(count_by_exam(roster, "total"), "exam_id", "left")
        .join(paper_counts(cleaned), "exam_id", "left")
        .select(
            "exam_id",
            _zero("total"),
            F.coalesce(F.col("clean"), F.lit(0)).cast("bigint").alias("present"),
            F.coalesce(F.col("anomalies"), F.lit(0)).cast("bigint").alias("unidentified"),
            F.coalesce(F.col("n_pass"), F.lit(0)).cast("bigint").alias("n_pass"),
        )
    )
    return out.select(
        "exam_id",
        "total",
        "present",
        "unidentified",
        (F.col("total") - F.col("present") - F.col("unidentified")).alias("absent"),
        percent(F.col("n_pass"), F.col("present")).alias("pass_rate"),
    )
