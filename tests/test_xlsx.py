"""XLSX decoding on hand-written workbooks, and the writer read back by the reader."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from builders import MAIN, xlsx
from copiste.sources.xlsx import (
    UnreadableWorkbook,
    _SheetCells,
    decode_workbooks,
    number_text,
    read_first_sheet,
    workbook_bytes,
)


def test_first_sheet_in_workbook_order_with_sparse_cells():
    first = [["Code", None, "Nom"], [], [100012345, 12.5, True]]
    second = [["other"]]
    rows = read_first_sheet(xlsx([first, second]))
    assert [r[0] for r in rows] == [["Code", None, "Nom"], [None, None, None], ["100012345", "12.5", "TRUE"]]
    assert rows[2][1] == ["number", "number", "bool"]
    assert rows[1][1] == [None, None, None]


def test_shared_strings_and_rich_text():
    shared = (
        f'<?xml version="1.0"?><sst xmlns="{MAIN}"><si><t>Prénom</t></si>'
        f"<si><r><t>Ab</t></r><r><t>c</t></r></si></sst>"
    )
    book = xlsx([[]], shared_sheet=shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as src, zipfile.ZipFile(buf, "w") as dst:
        for item in src.namelist():
            data = src.read(item)
            if item.startswith("xl/worksheets/"):
                data = (
                    f'<worksheet xmlns="{MAIN}"><sheetData><row r="2"><c r="B2" t="s"><v>0</v></c>'
                    f'<c r="C2" t="s"><v>1</v></c></row></sheetData></worksheet>'
                ).encode()
            dst.writestr(item, data)
    rows = read_first_sheet(buf.getvalue())
    assert rows == [([None, None, None], [None, None, None]), ([None, "Prénom", "Abc"], [None, "text", "text"])]


@pytest.mark.parametrize("content", [b"", b"Code;Nom;Pr\xc3\xa9nom\n1;a;b", b"PK\x03\x04truncated"])
def test_unreadable_content(content):
    with pytest.raises(UnreadableWorkbook):
        read_first_sheet(content)


def test_number_text():
    assert number_text("12.0") == "12"
    assert number_text("100012345") == "100012345"
    assert number_text("12.5") == "12.5"
    assert number_text("1E+16") == "10000000000000000"
    assert number_text("-0") == "0"


def test_writer_round_trip_keeps_texts_and_kinds():
    rows = [
        (["Titre", None], ["text", None]),
        ([None, None], [None, None]),
        (["  007\t", "12.5"], ["text", "number"]),
        (["a<b&\"c'", "TRUE"], ["text", "bool"]),
    ]
    assert read_first_sheet(workbook_bytes(rows)) == rows


def with_sheet(sheet: bytes) -> bytes:
    """A workbook whose first sheet part holds the given bytes."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(xlsx([[]]))) as src, zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as dst:
        for item in src.namelist():
            dst.writestr(item, sheet if item.startswith("xl/worksheets/") else src.read(item))
    return buf.getvalue()


def sheet_of(body: str) -> str:
    return f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'


def text_cell(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def test_rich_text_empty_values_formulas_and_comments():
    body = (
        '<row r="1"><c r="A1" t="inlineStr"><is><r><t>Ab</t></r><r><t xml:space="preserve"> c&amp;d</t></r></is></c>'
        '<c r="B1"><v></v></c><c r="C1" t="str"><f>A1</f><v>x</v></c><c r="D1" s="3"><v>7.50</v></c></row>'
        '<!-- <row r="2"><c r="A2"><v>1</v></c></row> -->'
    )
    rows = read_first_sheet(with_sheet(sheet_of(body).encode()))
    assert rows == [(["Ab c&d", None, "x", "7.5"], ["text", None, "text", "number"])]


def test_text_that_looks_like_an_escape_survives_a_round_trip():
    rows = [(["_x0041_", "a_xD83D__xDE00_", "line\r\nend", "_x005F_", "\x07"], ["text"] * 5)]
    assert read_first_sheet(workbook_bytes(rows)) == rows


def test_one_status_per_workbook_whatever_is_wrong_with_the_others(spark):
    # Made-up workbooks, four of them deliberately damaged.
    good = with_sheet(sheet_of('<row r="1">' + text_cell("A1", "é") + "</row>").encode())
    utf16 = with_sheet(('<?xml version="1.0" encoding="UTF-16"?>' + sheet_of('<row r="1">' + text_cell("A1", "é") + "</row>")).encode("utf-16"))
    cut = with_sheet(sheet_of('<row r="1">' + text_cell("A1", "a") + "</row><row").encode())
    half_pair = with_sheet(sheet_of('<row r="1">' + text_cell("A1", "_xD83D_") + "</row>").encode())
    packed = with_sheet(sheet_of("".join(f'<row r="{i}">{text_cell(f"A{i}", str(i * i))}</row>' for i in range(1, 400))).encode())
    at = packed.index(b"xl/worksheets/sheet1.xml") + 200
    damaged = packed[:at] + bytes(b ^ 0xFF for b in packed[at : at + 40]) + packed[at + 40 :]
    books = [good, utf16, cut, half_pair, damaged, b"", b"Code;Nom"]
    files = spark.createDataFrame([(i, 1, bytearray(c)) for i, c in enumerate(books)], "file_id bigint, exam_id bigint, content binary")
    rows = decode_workbooks(files, 2).collect()
    statuses = {r.file_id: r.status for r in rows if r.row_idx is None}
    assert statuses == {0: "ok", 1: "ok", 2: "unreadable", 3: "unreadable", 4: "unreadable", 5: "no_content", 6: "unreadable"}
    assert {r.file_id: r.cells for r in rows if r.row_idx is not None} == {0: ["é"], 1: ["é"]}


def test_a_task_decodes_many_small_workbooks(spark):
    # Made-up bytes, 12 MB in all; only their size matters.
    files = spark.range(96).select(F.col("id").alias("file_id"), F.lit(1).cast("bigint").alias("exam_id"), F.repeat(F.lit("x"), F.lit(2**17)).cast("binary").alias("content"))
    assert decode_workbooks(files).rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert decode_workbooks(files.limit(4)).rdd.getNumPartitions() > 1


def with_sheet(sheet: str) -> bytes:
    """A workbook whose only sheet part is ``sheet``."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook_bytes([]))) as src, zipfile.ZipFile(buf, "w") as dst:
        for item in src.namelist():
            dst.writestr(item, sheet if item.startswith("xl/worksheets/") else src.read(item))
    return buf.getvalue()


def test_cells_in_the_usual_form_cost_no_call_each(monkeypatch):
    calls = []
    start = _SheetCells.start

    def counted(self, name, attributes):
        calls.append(name)
        start(self, name, attributes)

    monkeypatch.setattr(_SheetCells, "start", counted)
    rows = [(["Alami", "12", None, "x"], ["text", "number", None, "text"])] * 50
    assert read_first_sheet(workbook_bytes(rows)) == rows
    assert len(calls) <= 50 + 2


def test_rows_in_the_usual_form_read_like_any_others():
    rows = (
        '<row r="2" spans="1:3"><c r="C2" s="4" t="inlineStr"><is><t>a\tb_x0041_</t></is></c><c r="A2" s="1"/>'
        '<c r="B2"><v>12.50</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t></t></is></c><c r="B3" t="b"><v>1</v></c><c r="D3" t="str"><v>007</v></c></row>'
        '<row><c><v>5</v></c><c t="inlineStr"><is><t>L&amp;B</t></is></c></row>'
        '<row r="3"><c r="B3"><v>007</v></c></row>'
        '<row r="6"><c r="A7"><v>1e3</v></c></row>'
    )
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>%s{rows}</sheetData></worksheet>'
    found = read_first_sheet(with_sheet(sheet % ""))
    assert found == read_first_sheet(with_sheet(sheet % "<!-- all by the XML parser -->"))
    assert [texts for texts, _ in found] == [
        [None] * 4, [None, "12.5", "a\tbA", None], ["", "7", None, "007"], ["5", "L&B", None, None],
        [None] * 4, [None] * 4, ["1000", None, None, None],
    ]


def test_rows_after_the_end_of_a_sheet_make_it_unreadable():
    with pytest.raises(UnreadableWorkbook, match="line 1, column"):
        read_first_sheet(with_sheet(f'<worksheet xmlns="{MAIN}"/><row r="1"><c r="A1"><v>1</v></c></row>'))
