"""The marking tool's result exports, read from a table of raw lines.

Every physical line of every uploaded export is one row (file_id, exam_id, line_no, text).
Parsing is done with native expressions only: fields are split with one regular
expression that honours double quotes, the header line of each file names the columns,
and every body line is mapped by name, so exports with different column orders are read
in the same job. Lines that are cut short stay, flagged as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copiste.functions import blank_to_null, parse_comma_decimal, parse_plain_decimal
from copiste.session import join_per_file

# Header names of the export columns the grade jobs need.
READ_CODE = "A:Code"
CODE = "Code"
NAME = "Nom"
GRADE = "Note"
REQUIRED_RESULT_COLUMNS = [READ_CODE, CODE, NAME, GRADE]

# One ';'-separated field, preceded by its separator: a quoted run (with doubled quotes
# inside), or any other characters up to the next separator.
_FIELD = r';((?:"(?:[^"]|"")*+"|[^;"]++|")*+)'

PAPER_ORDER = ["uploaded_at", "file_id", "line_no"]


def clean_line(text: Column, header: Column) -> Column:
    """One trailing CR removed, and a leading byte-order mark on the header line."""
    text = text.cast("string")  # a table without lines may have no type for them
    no_cr = F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    return F.when(header, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def raw_fields(line: Column) -> Column:
    """Fields of a ';' line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), 1)


def unquote(f: Column) -> Column:
    """A field wrapped in double quotes loses them, and doubled quotes inside become one."""
    wrapped = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    return F.when(wrapped, F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)


def split_fields(line: Column) -> Column:
    """Fields of a ';' line; a field wrapped in double quotes is unwrapped."""
    return F.transform(raw_fields(line), unquote)


def missing_names(header: Column, required: list[str] = REQUIRED_RESULT_COLUMNS) -> Column:
    """Required names absent from ``header``, in the given order, joined by ', '; null if none."""
    absent = F.array_compact(
        F.array(*[F.when(~F.array_contains(header, F.lit(n)), F.lit(n)) for n in required])
    )
    return F.when(F.size(absent) > 0, F.array_join(absent, ", "))


def file_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Header fields of every given file: file_id, exam_id, uploaded_at, header (null if no line 0)."""
    head = lines.filter(F.col("line_no") == 0).select(
        "file_id", split_fields(clean_line(F.col("text"), F.lit(True))).alias("header")
    )
    return files.select("file_id", "exam_id", "uploaded_at").join(head, "file_id", "left")


def _field(fields: Column, position: Column) -> Column:
    """Field at a 0-based position (null when the line is shorter), unquoted; empty is null."""
    return blank_to_null(unquote(F.get(fields, position)))


def _position(header: Column, name: str) -> Column:
    return (F.array_position(header, F.lit(name)) - 1).cast("int")


# Lines per block when papers are spread for writing: a single huge file is written by
# many tasks, each holding whole blocks of consecutive lines.
LINE_BLOCK = 65_536


def cluster_by_exam(papers: DataFrame) -> DataFrame:
    """Papers spread over tasks by exam, file and block of lines, then sorted by exam.

    Row groups then cover few exams, so readers skip the others by their statistics,
    and no exam or file, however large, is written by a single task.
    """
    block = F.floor(F.col("line_no") / F.lit(LINE_BLOCK))
    return papers.repartition("exam_id", "file_id", block).sortWithinPartitions("exam_id", "file_id", "line_no")


def parse_lines(
    lines: DataFrame, files: DataFrame, decimal_comma: bool = False, n_files: int | None = None
) -> DataFrame:
    """One typed row per paper line of the given files.

    ``files`` holds the uploads to read (file_id, exam_id, uploaded_at). A file without
    a header line, or whose header lacks one of the required names, gives no rows. Empty
    lines are skipped. Returns exam_id, file_id, line_no, read_code, code, name, grade,
    grade_text, malformed, uploaded_at.
    """
    headers = file_headers(lines, files).filter(
        F.col("header").isNotNull() & missing_names(F.col("header")).isNull()
    )
    # Only the positions of the needed fields travel with each file: a few bytes per file,
    # so the table can be broadcast for over a million files.
    layout = headers.select(
        "file_id",
        "exam_id",
        "uploaded_at",
        _position(F.col("header"), READ_CODE).alias("p_read_code"),
        _position(F.col("header"), CODE).alias("p_code"),
        _position(F.col("header"), NAME).alias("p_name"),
        _position(F.col("header"), GRADE).alias("p_grade"),
        F.size("header").alias("n_fields"),
    )
    body = lines.filter(F.col("line_no") >= 1).select(
        "file_id", "line_no", clean_line(F.col("text"), F.lit(False)).alias("line")
    ).filter(F.col("line") != "")
    bound = n_files if n_files is not None else files.count()
    joined = join_per_file(body, layout, "file_id", "inner", bound, row_bytes=64).withColumn(
        "fields", raw_fields(F.col("line"))
    )
    fields = F.col("fields")
    grade_text = _field(fields, F.col("p_grade"))
    parse = parse_comma_decimal if decimal_comma else parse_plain_decimal
    return joined.select(
        "exam_id",
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        _field(fields, F.col("p_read_code")).alias("read_code"),
        _field(fields, F.col("p_code")).alias("code"),
        _field(fields, F.col("p_name")).alias("name"),
        parse(grade_text).alias("grade"),
        grade_text.alias("grade_text"),
        (F.size(fields) != F.col("n_fields")).alias("malformed"),
        "uploaded_at",
    )
