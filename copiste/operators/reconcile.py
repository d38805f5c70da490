"""Matching papers to roster rows: the grade lookup, transfers, merges and their reports.

All joins are equi-joins on (exam_id, student code). Rows whose key is null can never
match, so they bypass the join and are added back, which keeps a large number of blank
codes from piling up in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copiste.functions import decimal_text, display_name, normalize_code, parse_plain_decimal
from copiste.operators.headers import header_names
from copiste.session import join_per_file

PAPER_ORDER = ["uploaded_at", "file_id", "line_no"]


def paper_order_key() -> Column:
    """Order of papers in an exam: upload time, then file, then line."""
    return F.struct(*PAPER_ORDER)


def left_join_on_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` whose last key may be null on the left.

    A null key can never match, but hashed as is it would pile every such row into one
    shuffle partition. Those rows get a salted key instead, together with a flag the
    right side never carries, so they still match nothing and spread evenly. The left
    side is read once.
    """
    nullable = keys[-1]
    missing = F.col(nullable).isNull()
    salt = F.concat(F.lit("~"), F.xxhash64(*[F.col(c) for c in left.columns]).cast("string"))
    salted = left.withColumn("_missing", missing).withColumn(
        "_key", F.when(missing, salt).otherwise(F.col(nullable))
    )
    other = right.withColumnRenamed(nullable, "_key").withColumn("_missing", F.lit(False))
    return salted.join(other, [*keys[:-1], "_key", "_missing"], "left").drop("_key", "_missing")


def lookup_groups(clean: DataFrame, scope: str = "exam_id") -> DataFrame:
    """Group clean papers by (scope, normalised read code), keeping the last paper.

    The scope is the exam by default; a per-file lookup uses file_id.

    ``max_by`` over the paper order is partially aggregated on the map side, so a key or
    an exam with very many papers costs one small row per task before the shuffle.
    Returns scope, code_key, grade, source_file_id, source_line_no, n_papers and
    grades_differ (null grades count as a value of their own).
    """
    keyed = clean.withColumn("code_key", normalize_code("read_code")).filter(F.col("code_key").isNotNull())
    g = F.col("grade")
    agg = keyed.groupBy(scope, "code_key").agg(
        F.max_by(F.struct(g.alias("grade"), "file_id", "line_no"), paper_order_key()).alias("last"),
        F.count("*").alias("n_papers"),
        F.min(g).alias("_min"),
        F.max(g).alias("_max"),
        F.count(g).alias("_graded"),
    )
    differ = (F.col("_max") > F.col("_min")) | (
        (F.col("_graded") > 0) & (F.col("_graded") < F.col("n_papers"))
    )
    return agg.select(
        scope,
        "code_key",
        F.col("last.grade").alias("grade"),
        F.col("last.file_id").alias("source_file_id"),
        F.col("last.line_no").alias("source_line_no"),
        "n_papers",
        F.coalesce(differ, F.lit(False)).alias("grades_differ"),
    )


def grade_lookup(clean: DataFrame) -> DataFrame:
    return lookup_groups(clean).drop("grades_differ")


def repeated_papers(lookup: DataFrame) -> DataFrame:
    return lookup.filter(F.col("n_papers") > 1).select(
        "exam_id", "code_key", "n_papers", F.col("grade").alias("last_grade"), "grades_differ"
    )


def template_positions(template_headers: DataFrame) -> DataFrame:
    """file_id, header_idx and the positions of the first 'Code' and 'Note' header names."""
    names = header_names(F.col("header"), F.col("header_kinds"))
    return template_headers.select(
        "file_id",
        "header_idx",
        (F.array_position(names, F.lit("Code")) - 1).cast("int").alias("code_pos"),
        (F.array_position(names, F.lit("Note")) - 1).cast("int").alias("note_pos"),
    )


def template_rows(grid: DataFrame, template_headers: DataFrame, n_files: int | None = None) -> DataFrame:
    """Body rows of template sheets with their raw code and old grade cells.

    Positions come from the cleaned header names: the first 'Code' and the first 'Note'.
    """
    h = template_positions(template_headers)
    return (
        join_per_file(grid, h, "file_id", "inner", n_files, row_bytes=32)
        .filter(F.col("row_idx") > F.col("header_idx"))
        .select(
            "exam_id",
            "file_id",
            "row_idx",
            F.get("cells", F.col("code_pos")).alias("raw_code"),
            F.get("cells", F.col("note_pos")).alias("old"),
        )
    )


def transfer_grades(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """One output row per template body row: normalised code and the looked-up grade."""
    keyed = rows.withColumn("code", normalize_code("raw_code"))
    lk = lookup.select("exam_id", F.col("code_key").alias("code"), "grade")
    return left_join_on_key(keyed, lk, ["exam_id", "code"]).select(
        "exam_id", "file_id", "row_idx", "code", "grade", "old"
    )


def overwritten_roster_grades(transferred: DataFrame) -> DataFrame:
    """Template rows whose existing grade cell the transfer erases or changes."""
    old_value = parse_plain_decimal("old")
    changed = F.col("grade").isNull() | old_value.isNull() | (old_value != F.col("grade"))
    return transferred.filter(F.col("old").isNotNull() & changed).select(
        "exam_id", "file_id", "row_idx", "code", "old", "grade"
    )


def fill_sheet(
    grid: DataFrame, template_headers: DataFrame, lookup: DataFrame, n_files: int | None = None
) -> DataFrame:
    """Grid rows of template sheets with the code and grade cells rewritten in place.

    Rows up to the header are unchanged. Below it, the first 'Code' cell becomes the
    normalised code and the first 'Note' cell the looked-up grade (kind 'number'), or
    null when nothing matches; every other cell and kind is kept.
    """
    h = template_positions(template_headers)
    rows = join_per_file(grid, h, "file_id", "inner", n_files, row_bytes=32).select(
        "exam_id",
        "file_id",
        "row_idx",
        "cells",
        "kinds",
        (F.col("row_idx") > F.col("header_idx")).alias("body"),
        "code_pos",
        "note_pos",
    )
    keyed = rows.withColumn("code", F.when(F.col("body"), normalize_code(F.get("cells", F.col("code_pos")))))
    lk = lookup.select("exam_id", F.col("code_key").alias("code"), "grade")
    joined = left_join_on_key(keyed, lk, ["exam_id", "code"])
    grade_text = decimal_text("grade")
    new_cells = F.transform(
        F.col("cells"),
        lambda v, j: F.when(j == F.col("code_pos"), F.col("code"))
        .when(j == F.col("note_pos"), grade_text)
        .otherwise(v),
    )
    new_kinds = F.transform(
        F.col("kinds"),
        lambda k, j: F.when(j == F.col("code_pos"), F.when(F.col("code").isNotNull(), F.lit("text")))
        .when(j == F.col("note_pos"), F.when(F.col("grade").isNotNull(), F.lit("number")))
        .otherwise(k),
    )
    return joined.select(
        "exam_id",
        "file_id",
        "row_idx",
        F.when(F.col("body"), new_cells).otherwise(F.col("cells")).alias("cells"),
        F.when(F.col("body"), new_kinds).otherwise(F.col("kinds")).alias("kinds"),
    )


def merged_gradebook(roster: DataFrame, papers: DataFrame) -> DataFrame:
    """Left join of roster rows to papers of the same exam on the exact code text.

    A roster row with k matching papers gives k rows; the paper's grade replaces the
    roster's own grade column.
    """
    p = papers.select(
        "exam_id",
        "code",
        F.col("file_id").alias("paper_file_id"),
        F.col("line_no").alias("paper_line_no"),
        "grade",
    )
    r = roster.select("exam_id", "file_id", "row_idx", "code", "last_name", "first_name")
    return left_join_on_key(r, p, ["exam_id", "code"]).select(
        "exam_id", "file_id", "row_idx", "code", "last_name", "first_name", "paper_file_id", "paper_line_no", "grade"
    )


def merged_sizes(roster: DataFrame, papers: DataFrame) -> DataFrame:
    """Rows of the merged gradebook per exam (exam_id, total_merged), without building them."""
    rows = roster.groupBy("exam_id", "code").agg(F.count("*").alias("rows"))
    copies = papers.groupBy("exam_id", "code").agg(F.count("*").alias("papers"))
    joined = rows.join(copies, ["exam_id", "code"], "left")
    return joined.groupBy("exam_id").agg(F.sum(F.col("rows") * F.coalesce("papers", F.lit(1))).alias("total_merged"))


def roster_list(roster: DataFrame) -> DataFrame:
    """The Code,Name list of every roster file: complete rows, one row per distinct pair."""
    complete = roster.filter(
        F.col("code").isNotNull() & F.col("last_name").isNotNull() & F.col("first_name").isNotNull()
    )
    return (
        complete.withColumn("name", display_name("code", "last_name", "first_name"))
        .groupBy("exam_id", "file_id", "code", "name")
        .agg(F.min("row_idx").alias("first_row_idx"))
    )


def code_name_conflicts(listing: DataFrame) -> DataFrame:
    """Codes listed under more than one name in the same roster file."""
    return (
        listing.groupBy("exam_id", "file_id", "code")
        .agg(F.count_distinct("name").alias("n_names"), F.array_sort(F.collect_set("name")).alias("names"))
        .filter(F.col("n_names") > 1)
    )


def cross_exam_name_conflicts(roster: DataFrame) -> DataFrame:
    """Normalised codes whose (last name, first name) differ between roster rows anywhere."""
    rows = roster.filter(
        F.col("code").isNotNull() & F.col("last_name").isNotNull() & F.col("first_name").isNotNull()
    ).select(
        normalize_code("code").alias("code"),
        "exam_id",
        F.concat(F.col("last_name"), F.lit(" "), F.col("first_name")).alias("full"),
        F.struct("last_name", "first_name").alias("pair"),
    ).filter(F.col("code").isNotNull())
    # Distinct pairs and distinct (code, exam) first: per-code groups then hold names and
    # exams, never roster rows, and both steps aggregate partially before the shuffle.
    pairs = rows.select("code", "pair", "full").distinct()
    names = (
        pairs.groupBy("code")
        .agg(F.count("*").alias("n_names"), F.array_sort(F.collect_set("full")).alias("names"))
        .filter(F.col("n_names") > 1)
    )
    exams = rows.select("code", "exam_id").distinct().groupBy("code").agg(F.count("*").alias("n_exams"))
    return names.join(exams, "code").select("code", "n_names", "n_exams", "names")


def papers_not_on_roster(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Clean papers whose normalised read code matches no roster row of the exam."""
    keyed = clean.withColumn("code_key", normalize_code("read_code")).filter(F.col("code_key").isNotNull())
    codes = roster.select("exam_id", normalize_code("code").alias("code_key")).filter(F.col("code_key").isNotNull())
    return keyed.join(codes, ["exam_id", "code_key"], "left_anti").select(
        "exam_id", "file_id", "line_no", "read_code", "code", "name", "grade"
    )


def absent_students(roster: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roster rows whose normalised code is not a key of the exam's grade lookup."""
    keyed = roster.withColumn("code_key", normalize_code("code")).filter(F.col("code_key").isNotNull())
    keys = lookup.select("exam_id", "code_key")
    return keyed.join(keys, ["exam_id", "code_key"], "left_anti").select(
        "exam_id", "file_id", "row_idx", "code", "last_name", "first_name"
    )


def reupload_changes(per_file_lookup: DataFrame, replaced: DataFrame) -> DataFrame:
    """Grade changes between each replaced result file and the upload that replaced it.

    ``per_file_lookup``: file_id, code_key, grade (one lookup per file).
    ``replaced``: exam_id, old_file_id, new_file_id.
    """
    old = replaced.join(
        per_file_lookup.withColumnRenamed("file_id", "old_file_id").withColumnRenamed("grade", "old_grade"),
        "old_file_id",
    ).select("exam_id", "old_file_id", "new_file_id", "code_key", "old_grade", F.lit(True).alias("in_old"))
    new = replaced.join(
        per_file_lookup.withColumnRenamed("file_id", "new_file_id").withColumnRenamed("grade", "new_grade"),
        "new_file_id",
    ).select("exam_id", "old_file_id", "new_file_id", "code_key", "new_grade", F.lit(True).alias("in_new"))
    both = old.join(new, ["exam_id", "old_file_id", "new_file_id", "code_key"], "full")
    change = (
        F.when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.col("in_old").isNull(), F.lit("added"))
        .when(~F.col("old_grade").eqNullSafe(F.col("new_grade")), F.lit("changed"))
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "exam_id", "old_file_id", "new_file_id", "code_key", "change", "old_grade", "new_grade"
    )
