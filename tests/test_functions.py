"""Column helpers against plain Python statements of the same rules."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from copiste.functions import (
    canonical_number,
    csv_field,
    decimal_text,
    normalize_code,
    numbers_equal,
    parse_comma_decimal,
    parse_plain_decimal,
)
from copiste.sources.results import split_fields


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).collect()[0].o


def test_normalize_code(spark):
    assert one(spark, "\t 0123ab ", normalize_code("v")) == "0123AB"
    assert one(spark, " \t ", normalize_code("v")) is None
    assert one(spark, None, normalize_code("v")) is None


def test_plain_and_comma_decimals(spark):
    assert one(spark, " 12.5 ", parse_plain_decimal("v")) == 12.5
    assert one(spark, "12,5", parse_plain_decimal("v")) is None
    assert one(spark, "12,5", parse_comma_decimal("v")) == 12.5
    assert one(spark, "1e3", parse_plain_decimal("v")) is None
    assert one(spark, "NaN", parse_plain_decimal("v")) is None
    assert one(spark, "12d", parse_plain_decimal("v")) is None


def test_numeric_code_equality(spark):
    df = spark.createDataFrame(
        [("0100012345", "100012345"), ("12.50", "12.5"), ("-0", "0"), ("none", "1"), (None, "1"), (" 7 ", "7"),
         ("123456789012345678901234567890", "123456789012345678901234567891")],
        "a string, b string",
    )
    got = [r.eq for r in df.select(numbers_equal("a", "b").alias("eq")).collect()]
    assert got == [True, True, True, False, False, True, False]
    assert one(spark, "-000.500", canonical_number("v")) == "-0.5"


def test_decimal_text(spark):
    df = spark.createDataFrame([(12.0,), (12.5,), (100012345.0,), (0.1,), (None,), (1e20,)], "g double")
    assert [r.t for r in df.select(decimal_text("g").alias("t")).collect()] == ["12", "12.5", "100012345", "0.1", None, "1.0E20"]


def test_csv_field_quoting(spark):
    df = spark.createDataFrame([("a;b",), ('say "hi"',), (None,), ("plain",)], "v string")
    assert [r.o for r in df.select(csv_field("v").alias("o")).collect()] == ['"a;b"', '"say ""hi"""', "", "plain"]


field_text = st.text(alphabet=st.sampled_from(list('ab;" 1\t')), max_size=6)


@settings(max_examples=60, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=5))
def test_split_fields_reads_what_a_csv_writer_writes(spark, fields):
    buf = io.StringIO()
    csv.writer(buf, delimiter=";", quotechar='"', quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    line = buf.getvalue()
    got = one(spark, line, split_fields(F.col("v")))
    if fields == [""]:
        assert got in ([], [""])
    else:
        assert got == fields


def test_line_cleaning_removes_exactly_one_trailing_cr(spark):
    from copiste.sources.results import clean_line

    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\rb",), ("\ufeffh\r",)], "v string")
    got = [r.o for r in df.select(clean_line(F.col("v"), F.lit(True)).alias("o")).collect()]
    assert got == ["a\r", "a", "a\rb", "h"]


def test_canonical_whole_number_is_judged_on_the_whole_text(spark):
    from copiste.functions.text import CANONICAL_WHOLE

    df = spark.createDataFrame([("123",), ("123 ",), ("0123",), ("-0",), ("0",)], "v string")
    assert [r.o for r in df.select(F.col("v").rlike(CANONICAL_WHOLE).alias("o")).collect()] == [True, False, False, False, True]
