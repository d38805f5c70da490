"""Header discovery in decoded sheets, and named roster rows below the header.

A decoded sheet is a grid: exam_id, file_id, row_idx, cells, kinds. Header search is a
filter plus a partially aggregated ``min_by`` per file, so only candidate rows move.
Roster rows are the grid rows below the header, each column taken by name from the
header's position, so files with different column orders are read together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copiste.functions import strip
from copiste.session import join_per_file

# Header cells that mark the list header of a roster sheet.
LIST_HEADER = ["Code", "Nom", "Prénom"]
# Header cells of the administration's eight-column template.
TEMPLATE_HEADER = ["Code", "CNE", "Nom", "Prénom", "DATE_NAI_IND", "Groupe", "N° Exam", "Note"]
# Order in which missing list columns are reported.
LIST_COLUMNS_REPORT_ORDER = ["Nom", "Prénom", "Code"]
# Output column and the header cell it is read from.
ROSTER_FIELDS = [
    ("code", "Code"),
    ("national_id", "CNE"),
    ("last_name", "Nom"),
    ("first_name", "Prénom"),
    ("birth_date", "DATE_NAI_IND"),
    ("group_name", "Groupe"),
    ("exam_number", "N° Exam"),
    ("old_grade", "Note"),
]


def contains_all(cells: Column, required: list[str]) -> Column:
    """True when every required text is an element of ``cells``; never null."""
    checks = [F.coalesce(F.array_contains(cells, F.lit(r)), F.lit(False)) for r in required]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def stripped_cells(cells: Column) -> Column:
    return F.transform(cells, lambda c: strip(c))


def _first_qualifying(grid: DataFrame, qualifies: Column) -> DataFrame:
    return (
        grid.filter(qualifies)
        .groupBy("exam_id", "file_id")
        .agg(F.min_by(F.struct("row_idx", "cells", "kinds"), "row_idx").alias("h"))
        .select(
            "exam_id",
            "file_id",
            F.col("h.row_idx").alias("header_idx"),
            F.col("h.cells").alias("header"),
            F.col("h.kinds").alias("header_kinds"),
        )
    )


def find_header(grid: DataFrame, required: list[str] = LIST_HEADER) -> DataFrame:
    """First row of each file holding every required text as an exact cell.

    Returns exam_id, file_id, header_idx, header, header_kinds, preamble_rows. A grid
    holds every row from the top, so the rows above the header number header_idx.
    """
    found = _first_qualifying(grid, contains_all(F.col("cells"), required))
    return found.withColumn("preamble_rows", F.col("header_idx"))


def find_header_trimmed(grid: DataFrame, required: list[str] = TEMPLATE_HEADER) -> DataFrame:
    """First row whose cells, stripped of surrounding whitespace, hold every required text."""
    # Stripping every cell of every row is slow, so rows without the first text anywhere are left out before.
    possible = F.array_join("cells", "").contains(required[0])
    return _first_qualifying(grid.filter(possible), contains_all(stripped_cells(F.col("cells")), required))


def header_names(header: Column, kinds: Column) -> Column:
    """Usable column names: stripped text, or 'Unnamed_<position>' for blank and non-text cells."""
    return F.transform(
        header,
        lambda c, j: F.when(F.get(kinds, j) == "text", strip(c)).otherwise(
            F.concat(F.lit("Unnamed_"), j.cast("string"))
        ),
    )


def clean_header_names(headers: DataFrame) -> DataFrame:
    """One row per header position: exam_id, file_id, position, name."""
    return headers.select(
        "exam_id",
        "file_id",
        F.posexplode(header_names(F.col("header"), F.col("header_kinds"))).alias("position", "name"),
    ).select("exam_id", "file_id", F.col("position").cast("int"), "name")


def cell_named(cells: Column, header: Column, name: str) -> Column:
    """Cell at the first header position equal to ``name``; null when there is none."""
    return F.get(cells, (F.array_position(header, F.lit(name)) - 1).cast("int"))


def column_positions(headers: DataFrame, fields: list[tuple[str, str]] = ROSTER_FIELDS) -> DataFrame:
    """file_id, header_idx and the 0-based position of every named column (-1 when absent).

    A fixed number of integers per file, so the table's size is bounded by the file count.
    """
    return headers.select(
        "file_id",
        "header_idx",
        *[(F.array_position("header", F.lit(name)) - 1).cast("int").alias(f"p_{col}") for col, name in fields],
    )


def roster_rows(
    grid: DataFrame,
    headers: DataFrame,
    fields: list[tuple[str, str]] = ROSTER_FIELDS,
    n_files: int | None = None,
) -> DataFrame:
    """Every grid row below its file's header, with named columns and body_idx.

    Grid rows are contiguous from the top of the sheet, so the rank of a body row is its
    distance to the header and needs no window.
    """
    h = column_positions(headers, fields)
    body = join_per_file(grid, h, "file_id", "inner", n_files, row_bytes=16 + 8 * len(fields)).filter(
        F.col("row_idx") > F.col("header_idx")
    )
    return body.select(
        "exam_id",
        "file_id",
        "row_idx",
        (F.col("row_idx") - F.col("header_idx") - 1).alias("body_idx"),
        *[F.get("cells", F.col(f"p_{col}")).alias(col) for col, _ in fields],
    )


def declared_header(grid: DataFrame, skip: int) -> DataFrame:
    """The row at ``row_idx == skip`` of every file, as a header."""
    return grid.filter(F.col("row_idx") == F.lit(skip)).select(
        "exam_id",
        "file_id",
        F.col("row_idx").alias("header_idx"),
        F.col("cells").alias("header"),
        F.col("kinds").alias("header_kinds"),
    )


def missing_columns(decoded_files: DataFrame, grid: DataFrame, skip: int = 0) -> DataFrame:
    """Required list columns absent from the declared header row of each decoded file."""
    declared = declared_header(grid, skip).select("file_id", "header")
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    absent = F.array_compact(
        F.array(
            *[
                F.when(~F.coalesce(F.array_contains(header, F.lit(n)), F.lit(False)), F.lit(n))
                for n in LIST_COLUMNS_REPORT_ORDER
            ]
        )
    )
    missing = F.when(F.size(absent) > 0, F.array_join(absent, ", "))
    return (
        decoded_files.select("exam_id", "file_id")
        .join(declared, "file_id", "left")
        .select("exam_id", "file_id", missing.alias("missing"))
        .withColumn("ok", F.col("missing").isNull())
    )


def roster_rows_manual_offset(grid: DataFrame, skip: int = 0, n_files: int | None = None) -> DataFrame:
    """Roster rows under a header the user places at ``row_idx == skip``.

    The header row must hold exact 'Code', 'Nom' and 'Prénom' cells; the rows after it
    are all kept, so no student row is skipped twice.
    """
    headers = declared_header(grid, skip).filter(contains_all(F.col("header"), LIST_HEADER))
    fields = [f for f in ROSTER_FIELDS if f[0] in ("code", "last_name", "first_name")]
    return roster_rows(grid, headers, fields, n_files)


def split_preamble(grid: DataFrame, headers: DataFrame, n_files: int | None = None) -> DataFrame:
    """Grid rows above each file's header, blank rows included."""
    h = headers.select("file_id", "header_idx")
    return (
        join_per_file(grid, h, "file_id", "inner", n_files, row_bytes=16)
        .filter(F.col("row_idx") < F.col("header_idx"))
        .select("exam_id", "file_id", "row_idx", "cells", "kinds")
    )
