"""Raw result exports of any size: exact line numbers, and records whose quoted fields hold line breaks.

Spark reads a large export in splits, one task each. A split cannot know its first line number, nor
whether it begins inside a quoted field. So each line is judged for both cases within its split, and
the splits of a file, one small row each, are then gone through in order to pick the case.

Fields end at ';'. A field that starts with a double quote runs to the next one that is not doubled;
other quotes are plain text. Records end at a line feed outside such fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copiste.functions import blank_to_null, parse_comma_decimal, parse_plain_decimal
from copiste.session import join_per_file, land
from copiste.sources.results import CODE, GRADE, NAME, READ_CODE, REQUIRED_RESULT_COLUMNS, missing_names

# What follows an opening quote up to and with the closing one; possessive, so Java never backtracks.
_TO_CLOSING = r'[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:"{_TO_CLOSING}[^;]*+|(?!")[^;]*+)'
# Lines after which no quoted field is open, when none was before them, and when one was.
_CLOSED = rf"\A{_FIELD}(?:;{_FIELD})*+\z"
_CLOSING = rf"\A{_TO_CLOSING}[^;]*+(?:;{_FIELD})*+\z"
_QUOTED = rf'(?s)\A"({_TO_CLOSING[:-1]})"(.*)\z'


def export_files(spark: SparkSession, path: str, exam_pattern: str) -> DataFrame:
    """(file_id, exam_id, path, uploaded_at) of the files at ``path``; contents are not read.

    Files without a byte give no rows to any reader. They are known from the list of names only and
    have no upload time.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    names = [(re.sub(r"^(\w+):///", r"\1:/", name),) for name in found.inputFiles()]
    times = found.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("uploaded_at"))
    return spark.createDataFrame(names, "path string").join(times, "path", "left").select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", exam_pattern, 1).try_cast("bigint").alias("exam_id"),
        "path",
        "uploaded_at",
    )


def _lines_by_split(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Lines (file_id, block, at, value, valid), ``at`` counting from 0 in each split, and the splits' sizes."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    # Ids grow within a split, in the order of its lines; writing them fixes them.
    raw = raw.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        "value",
        F.is_valid_utf8("value").alias("valid"),
    )
    raw = land(raw, "raw-lines")
    splits = land(raw.groupBy("file_id", "block").agg(F.min("id").alias("first"), F.count("*").alias("n_lines")), "raw-splits")
    placed = join_per_file(raw, splits, ["file_id", "block"], "inner", row_bytes=64)
    return placed.withColumn("at", F.col("id") - F.col("first")).drop("id", "first", "n_lines"), splits


def physical_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_id, line_no, text) of every line, whatever its quotes; a large file is read by many tasks."""
    lines, splits = _lines_by_split(spark, path)
    earlier = Window.partitionBy("file_id").orderBy("block")
    before = splits.select("file_id", "block", (F.sum("n_lines").over(earlier) - F.col("n_lines")).alias("before"))
    lines = join_per_file(lines, before, ["file_id", "block"], "inner", row_bytes=32)
    return lines.select("file_id", (F.col("before") + F.col("at")).cast("int").alias("line_no"), F.col("value").alias("text"))


def _judged(lines: DataFrame) -> DataFrame:
    """Lines of a split, with what holds if it begins outside (0) or inside (1) a quoted field.

    open_<case>: whether a field is open before the line; n_<case>: records begun so far; from_<case>:
    where in the split the line's record began, null if before it.
    """
    first = (F.col("block") == 0) & (F.col("at") == 0)
    text = F.when(first, F.regexp_replace("value", "\\A\ufeff", "")).otherwise(F.col("value"))
    lines = lines.withColumn("text", text)
    closed, closing = F.col("text").rlike(_CLOSED), F.col("text").rlike(_CLOSING)
    # A line either leaves the case as it is, or turns it round, or settles it.
    lines = lines.withColumns(
        {
            "turns": (~closed & closing).cast("int"),
            "settles": F.when(closed == closing, (~closed).cast("int")),
        }
    )
    order = Window.partitionBy("file_id", "block").orderBy("at")
    before, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("turned", F.sum("turns").over(so_far))
    settled = F.when(F.col("settles").isNotNull(), F.struct("settles", "turned"))
    lines = lines.withColumns({"last": F.last(settled, ignorenulls=True).over(before), "turned_before": F.col("turned") - F.col("turns")})
    blank = F.col("text").isin("", "\r")
    after = {}
    for case in (0, 1):
        start = F.coalesce(F.col("last.settles"), F.lit(case))
        is_open = (start + F.col("turned_before") - F.coalesce(F.col("last.turned"), F.lit(0))) % 2 == 1
        lines = lines.withColumn(f"open_{case}", is_open)
        begins = ~F.col(f"open_{case}") & ~blank
        after[f"n_{case}"] = F.sum(begins.cast("long")).over(so_far)
        after[f"from_{case}"] = F.last(F.when(begins, F.col("at")), ignorenulls=True).over(so_far)
        after[f"ends_open_{case}"] = F.when(F.col(f"open_{case}"), ~closing).otherwise(~closed)
    return lines.withColumns(after).drop("value", "turns", "settles", "turned", "last", "turned_before")


def _splits_in_order(lines: DataFrame) -> DataFrame:
    """(file_id, block, line, open, records, start) for every split: what lies before it in its file.

    One more row per file, with block null, tells how the file ends.
    """
    ends = [F.max_by(f"{c}_{case}", "at").alias(f"{c}_{case}") for c in ("ends_open", "n", "from") for case in (0, 1)]
    splits = lines.groupBy("file_id", "block").agg(F.count("*").alias("n_lines"), *ends)
    held = splits.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("block", *splits.columns[2:]))).alias("splits"))
    kind = "struct<block:bigint,line:bigint,open:boolean,records:bigint,start:bigint>"
    nothing = F.array(F.struct(F.lit(None), F.lit(0), F.lit(False), F.lit(0), F.lit(None)).cast(kind))

    def add(done: Column, split: Column) -> Column:
        """``done`` ends with the state before the split; it gets the split's block, and the state after it follows."""
        now = F.element_at(done, -1)
        pick = lambda c: F.when(now["open"], split[f"{c}_1"]).otherwise(split[f"{c}_0"])
        here = F.struct(split["block"], *[now[c] for c in ("line", "open", "records", "start")]).cast(kind)
        start = F.coalesce(pick("from") + now["line"], now["start"])
        then = F.struct(F.lit(None), now["line"] + split["n_lines"], pick("ends_open"), now["records"] + pick("n"), start).cast(kind)
        return F.concat(F.slice(done, 1, F.size(done) - 1), F.array(here, then))

    return held.select("file_id", F.inline(F.aggregate("splits", nothing, add)))


def numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Every line of the files at ``path``, and how each file ends.

    Lines: file_id, line_no (from 0), text (without the line feed, and without a byte-order mark
    before the first), valid (is UTF-8), record_no (from 0, the header), start_line of its record,
    and whether the record goes on before (open) and after it (goes_on). Blank lines outside quoted
    fields have no record of their own. Files: file_id, unclosed (first line of a last record whose
    quoted field never ends, else null).
    """
    lines = land(_judged(_lines_by_split(spark, path)[0]), "judged-lines")
    splits = land(_splits_in_order(lines), "export-splits")
    before = splits.filter("block IS NOT NULL").withColumnRenamed("open", "inside")
    lines = join_per_file(lines, before, ["file_id", "block"], "inner", row_bytes=96)
    pick = lambda c: F.when(F.col("inside"), F.col(f"{c}_1")).otherwise(F.col(f"{c}_0"))
    lines = lines.select(
        "file_id",
        (F.col("line") + F.col("at")).alias("line_no"),
        "text",
        "valid",
        (F.col("records") + pick("n") - 1).alias("record_no"),
        F.coalesce(F.col("line") + pick("from"), F.col("start")).alias("start_line"),
        pick("open").alias("open"),
        pick("ends_open").alias("goes_on"),
    )
    ends = splits.filter("block IS NULL").select("file_id", F.when(F.col("open"), F.col("start")).alias("unclosed"))
    return lines, ends


def records(lines: DataFrame, ends: DataFrame) -> DataFrame:
    """(file_id, record_no, start_line, text) of the records of ``numbered_lines``.

    Only the lines of records that span several are brought together. A last record that never
    closes could be as long as its file; it is left out.
    """
    whole = lines.filter(~F.col("open") & ~F.col("goes_on") & ~F.col("text").isin("", "\r"))
    parts = lines.filter(F.col("open") | F.col("goes_on"))
    parts = join_per_file(parts, ends, "file_id", "inner", row_bytes=32)
    parts = parts.filter(F.col("unclosed").isNull() | (F.col("start_line") < F.col("unclosed")))
    held = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    joined = parts.groupBy("file_id", "record_no", "start_line").agg(held.alias("held"))
    joined = joined.withColumn("text", F.array_join(F.transform("held", lambda x: x["text"]), "\n"))
    columns = ["file_id", "record_no", "start_line", "text"]
    return whole.select(columns).unionByName(joined.select(columns))


def fields(text: str) -> Column:
    """Fields of a record as written; a carriage return at its end is dropped."""
    line = F.concat(F.lit(";"), F.regexp_replace(text, r"\r\z", ""))
    return F.regexp_extract_all(line, F.lit(rf";({_FIELD})"), F.lit(1))


def field_text(field: Column) -> Column:
    """A field without its quotes, doubled ones inside made single."""
    inner = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(_QUOTED), F.concat(inner, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)


def read_raw_exports(spark: SparkSession, path: str, exam_pattern: str, decimal_comma: bool = False) -> DataFrame:
    """One typed row per record after the header of every export at ``path``.

    Returns exam_id (from the path, by ``exam_pattern``), file_id, record_no (from 1), start_line
    (from 0), read_code, code, name and grade. Line breaks inside quotes stay and nothing is trimmed;
    an empty field is null. Columns are found by the header's names; a file that lacks one gives
    no rows (see ``raw_export_status`` for those).
    """
    found = land(records(*numbered_lines(spark, path)).withColumn("fields", fields("text")).drop("text"), "raw-records")
    names = F.transform("fields", field_text)
    header = found.filter("record_no = 0").select("file_id", names.alias("header")).filter(missing_names(F.col("header")).isNull())
    columns = {READ_CODE: "read_code", CODE: "code", NAME: "name", GRADE: "grade"}
    at = [(F.array_position("header", F.lit(n)) - 1).cast("int").alias(f"at_{columns[n]}") for n in REQUIRED_RESULT_COLUMNS]
    files = export_files(spark, path, exam_pattern).select("file_id", "exam_id")
    layout = files.join(header.select("file_id", *at), "file_id")
    rows = join_per_file(found.filter("record_no > 0"), layout, "file_id", "inner", row_bytes=64)
    cell = {c: blank_to_null(field_text(F.get("fields", F.col(f"at_{c}")))) for c in columns.values()}
    cell["grade"] = (parse_comma_decimal if decimal_comma else parse_plain_decimal)(cell["grade"])
    return rows.select("exam_id", "file_id", "record_no", "start_line", *[c.alias(name) for name, c in cell.items()])


def raw_export_status(spark: SparkSession, path: str, exam_pattern: str) -> DataFrame:
    """Whether each export at ``path`` can be read, and the line where it first cannot.

    status is 'not_utf8', 'malformed' (a record with more fields than the first, or a quoted field
    that never ends), 'empty' (no record) or 'ok', the first that applies. bad_line counts from 0: the
    first line with invalid bytes, or the first of the first malformed record.
    """
    lines, ends = numbered_lines(spark, path)
    lines = land(lines, "numbered-lines")
    sizes = land(records(lines, ends).select("file_id", "record_no", "start_line", F.size(fields("text")).alias("n")), "record-sizes")
    first = sizes.filter("record_no = 0").select("file_id", F.col("n").alias("n_first"))
    wide = join_per_file(sizes, first, "file_id", "inner", row_bytes=32).filter("n > n_first")
    wide = wide.groupBy("file_id").agg(F.min("start_line").alias("wide"))
    seen = lines.groupBy("file_id").agg(F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("invalid"), F.max("record_no").alias("last_record"))
    files = export_files(spark, path, exam_pattern)
    for more in (seen, ends, wide):
        files = files.join(more, "file_id", "left")
    malformed = F.least("wide", "unclosed")
    status = (
        F.when(F.col("invalid").isNotNull(), "not_utf8")
        .when(malformed.isNotNull(), "malformed")
        .when(F.coalesce("last_record", F.lit(-1)) < 0, "empty")
        .otherwise("ok")
    )
    return files.select("file_id", "exam_id", "path", status.alias("status"), F.coalesce("invalid", malformed).alias("bad_line"))
