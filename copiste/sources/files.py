"""Uploaded files read straight from storage into the exam office's table shapes.

``read_export_files`` turns folders of result exports into the upload register and the line
table (one row per physical line), ``read_workbook_files`` turns folders of roster workbooks
into the roster upload table with the bytes in ``content``, and ``read_workbook_grids`` decodes
them where they are read. The exam of a file comes from its path through a configurable pattern;
the upload time is the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copiste.session import join_per_file
from copiste.sources.raw_exports import export_files, physical_lines
from copiste.sources.xlsx import land_decoded_in_place

# Default path patterns: 'notes/<course>_<exam>_lot<n>.csv' and 'listes/<course>_<exam>_groupe<n>.xlsx'.
EXPORT_EXAM_PATTERN = r"_([0-9]+)_lot[0-9]+\.csv$"
WORKBOOK_EXAM_PATTERN = r"_([0-9]+)_groupe[0-9]+\.xlsx$"


def _file_name(path: str, relative_to: str | None) -> Column:
    return F.regexp_replace(path, "^.*?" + relative_to.rstrip("/") + "/", "") if relative_to else F.col(path)


def _workbooks(spark: SparkSession, path: str, exam_pattern: str) -> DataFrame:
    raw = spark.read.format("binaryFile").load(path)
    exam = F.regexp_extract("path", exam_pattern, 1).try_cast("bigint")
    return raw.select(F.xxhash64("path").alias("file_id"), exam.alias("exam_id"), "path", "modificationTime", "content")


def read_export_files(
    spark: SparkSession, path: str, exam_pattern: str = EXPORT_EXAM_PATTERN, relative_to: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(result_files, result_lines) of the export files at ``path`` (a folder or glob).

    Large files are read by several tasks; line numbers are exact all the same.
    """
    found = export_files(spark, path, exam_pattern)
    files = found.select(
        "file_id", "exam_id", _file_name("path", relative_to).alias("file_name"), "uploaded_at", F.lit(None).cast("string").alias("uploaded_by")
    )
    lines = join_per_file(physical_lines(spark, path), found.select("file_id", "exam_id"), "file_id", "inner", row_bytes=32)
    return files, lines.select("file_id", "exam_id", "line_no", "text")


def read_workbook_files(
    spark: SparkSession, path: str, exam_pattern: str = WORKBOOK_EXAM_PATTERN, relative_to: str | None = None
) -> DataFrame:
    """roster_files rows (file_id, exam_id, file_name, uploaded_at, content) of the workbooks at ``path``."""
    return _workbooks(spark, path, exam_pattern).select(
        "file_id", "exam_id", _file_name("path", relative_to).alias("file_name"), F.col("modificationTime").alias("uploaded_at"), "content"
    )


def read_workbook_grids(spark: SparkSession, path: str, exam_pattern: str = WORKBOOK_EXAM_PATTERN) -> DataFrame:
    """Decoded rows and one status row per workbook at ``path``; see ``decode_workbooks``.

    Each task decodes the workbooks that it reads, so their bytes are never shuffled.
    """
    return land_decoded_in_place(_workbooks(spark, path, exam_pattern).select("file_id", "exam_id", "content"))
