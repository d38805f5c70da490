"""What each cleaning rule would change, and the files that staff hand on once they have chosen one.

The rules are those of ``copiste.operators.quality.CLEANING_RULES``. Every job takes the names of
the rules to apply, all of them by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copiste.functions import csv_field, decimal_text, normalize_code, passes, percent
from copiste.operators import reconcile
from copiste.operators.quality import CLEANING_RULES, papers_by_rule
from copiste.plans.batch import ExamBatch
from copiste.session import join_per_file, land, work_dir
from copiste.sources import writers
from copiste.sources.file_sink import write_files


def _once_per_rule(rows: DataFrame, rules: list[str] | None) -> DataFrame:
    return rows.withColumn("rule", F.explode(F.array(*[F.lit(r) for r in rules or list(CLEANING_RULES)])))


def exam_report_by_cleaning_rule(spark: SparkSession, folder: str, rules: list[str] | None = None) -> DataFrame:
    """Head counts and pass rate of every exam under each rule, to see what a stricter rule costs."""
    b = ExamBatch.open(spark, folder)
    papers = papers_by_rule(b.papers, rules)
    clean = F.col("reason").isNull()
    counts = papers.groupBy("exam_id", "rule").agg(
        F.count_if(clean).alias("present"),
        F.count_if(~clean).alias("rejected"),
        F.count_if(clean & F.col("grade").isNotNull()).alias("graded"),
        F.count_if(clean & passes(F.col("grade"))).alias("n_pass"),
    )
    # A roster row with k papers gives k rows of the merged gradebook, so only k - 1 are new.
    listed = b.roster.filter(F.col("code").isNotNull()).groupBy("exam_id", "code").agg(F.count("*").alias("rows"))
    copies = papers.filter(clean & F.col("code").isNotNull()).groupBy("exam_id", "code", "rule").agg(F.count("*").alias("papers"))
    more = listed.join(copies, ["exam_id", "code"]).groupBy("exam_id", "rule").agg(F.sum(F.col("rows") * (F.col("papers") - 1)).alias("more"))
    total = b.roster.groupBy("exam_id").agg(F.count("*").alias("total"))
    out = _once_per_rule(b.exams.select("exam_id"), rules).join(total, "exam_id", "left")
    out = out.join(counts, ["exam_id", "rule"], "left").join(more, ["exam_id", "rule"], "left")
    out = out.fillna(0, ["total", "present", "rejected", "graded", "n_pass", "more"])
    return out.select(
        "exam_id",
        "rule",
        "total",
        "present",
        "rejected",
        (F.col("total") - F.col("present") - F.col("rejected")).alias("absent"),
        "graded",
        (F.col("total") + F.col("more")).cast("bigint").alias("merged"),
        percent(F.col("n_pass"), F.col("present")).alias("pass_rate"),
    )


def write_papers_by_rule(papers: DataFrame, out_dir: str) -> DataFrame:
    """Write the outcome of ``papers_by_rule`` and return, per exam and rule, papers found and graded.

    ``clean/<rule>/exam_id=<exam>/papers.csv`` has the clean papers as ';' text with a header, in
    paper order, and ``rejected/<rule>/exam_id=<exam>/`` the others as XLSX with their reasons.
    """
    papers = land(papers, "papers-by-rule")
    clean, rejected = papers.filter("reason IS NULL"), papers.filter("reason IS NOT NULL")
    cells = [csv_field("read_code"), csv_field("code"), csv_field("name"), csv_field(decimal_text("grade"))]
    lines = clean.select("exam_id", "rule", *reconcile.PAPER_ORDER, F.concat_ws(";", *cells).alias("text"))
    header = clean.select("exam_id", "rule").distinct().withColumn("text", F.lit("A:Code;Code;Nom;Note"))
    lines = lines.unionByName(header, allowMissingColumns=True)
    place = F.concat(F.col("rule"), F.lit("/"), writers.exam_path("papers.csv"))
    write_files(lines, f"{out_dir}/clean", place, reconcile.PAPER_ORDER, "text")
    sheets = writers.paper_workbooks(rejected, "rule", "Rejets", with_reason=True)
    place = F.concat(F.col("rule"), F.lit("/"), writers.exam_path("rejected_part", F.col("part"), ".xlsx"))
    write_files(sheets, f"{out_dir}/rejected", place, [])
    return clean.groupBy("exam_id", "rule").agg(F.count("*").alias("found"), F.count("grade").alias("graded"))


def grade_transfer_by_cleaning_rule(
    spark: SparkSession, folder: str, rules: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """The grade transfer once per cleaning rule, so that staff can compare and choose a rule.

    The clean and rejected papers behind it are written by ``write_papers_by_rule``, and the counts
    of papers as Parquet in ``counts/``; without ``out_dir`` to a fresh folder under the session's
    checkpoint folder.
    """
    b = ExamBatch.open(spark, folder)
    out = (out_dir or work_dir(spark, "rules")).rstrip("/")
    papers = papers_by_rule(b.papers, rules)
    write_papers_by_rule(papers, out).write.mode("overwrite").parquet(f"{out}/counts")
    clean = papers.filter(F.col("reason").isNull())
    lookup = reconcile.lookup_groups(clean.withColumn("scope", F.struct("exam_id", "rule")), scope="scope").select(
        "scope.exam_id",
        "scope.rule",
        F.col("code_key").alias("code"),
        "grade",
        F.col("source_file_id").alias("paper_file_id"),
        F.col("source_line_no").alias("paper_line_no"),
    )
    rows = b.template_rows.select("exam_id", "file_id", "row_idx", normalize_code("raw_code").alias("code"))
    return reconcile.left_join_on_key(_once_per_rule(rows, rules), lookup, ["exam_id", "rule", "code"]).select(
        "rule", "exam_id", "file_id", "row_idx", "code", "grade", "paper_file_id", "paper_line_no"
    )


def gradebook_lines(b: ExamBatch, rules: list[str] | None = None) -> DataFrame:
    """';' lines of every roster sheet with all its columns and its papers' grades last, per rule.

    Line 0 is the sheet's header. The sheet's own first 'Note' column gives way to the papers'
    grades; a row with several papers is repeated, and one without has an empty grade.
    """
    at = lambda name: (F.array_position("header", F.lit(name)) - 1).cast("int")
    heads = b.headers.select("file_id", "header_idx", at("Note").alias("note_at"), at("Code").alias("code_at"))
    grid = join_per_file(b.grid, heads, "file_id", "inner", b.n_roster_files, row_bytes=32).filter("row_idx >= header_idx")
    body = F.col("row_idx") > F.col("header_idx")
    cells = F.transform(F.filter("cells", lambda c, i: i != F.col("note_at")), lambda c: csv_field(c))
    grid = grid.select(
        "exam_id", "file_id", "row_idx", body.alias("body"), F.when(body, F.get("cells", F.col("code_at"))).alias("code"), cells.alias("kept")
    )
    with_rows = grid.filter("body").select("file_id").distinct()
    grid = join_per_file(grid, with_rows, "file_id", "left_semi", b.n_roster_files, row_bytes=16)
    papers = papers_by_rule(b.papers, rules).filter("reason IS NULL")
    papers = papers.select("exam_id", "rule", "code", F.struct(*reconcile.PAPER_ORDER).alias("paper"), "grade")
    merged = reconcile.left_join_on_key(_once_per_rule(grid, rules), papers, ["exam_id", "rule", "code"])
    grade = F.when(F.col("body"), F.coalesce(decimal_text("grade"), F.lit(""))).otherwise(F.lit("Note"))
    # One sheet and its papers: bounded by what a sheet can hold.
    order = Window.partitionBy("rule", "file_id").orderBy("row_idx", "paper")
    return merged.select(
        "rule",
        "exam_id",
        "file_id",
        (F.row_number().over(order) - 1).cast("int").alias("line_no"),
        F.array_join(F.concat("kept", F.array(grade)), ";").alias("text"),
    )


def gradebook_files_by_cleaning_rule(
    spark: SparkSession, folder: str, rules: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """The lines of ``gradebook_lines``, which are also written as one CSV per rule and roster file.

    Files are named ``<rule>/exam_id=<exam>/<file_id>.csv``, and the list of them with their numbers
    of lines is beside them (see ``write_files``). Without ``out_dir`` they go to a fresh folder
    under the session's checkpoint folder.
    """
    lines = land(gradebook_lines(ExamBatch.open(spark, folder), rules), "gradebook-lines")
    place = F.concat(F.col("rule"), F.lit("/"), writers.exam_path(F.col("file_id"), ".csv"))
    write_files(lines, out_dir or work_dir(spark, "gradebooks-by-rule"), place, ["line_no"], "text")
    return lines
