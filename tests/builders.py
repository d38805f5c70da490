"""Small input tables built by the tests themselves.

Workbooks are written here as raw XML, independently of the library's own writer, so a
mistake shared by reader and writer cannot hide. All names, codes and grades are made up
for the tests.
"""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

T0 = datetime(2026, 1, 10, 8, 0, tzinfo=timezone.utc)


def col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def cell_xml(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'


def sheet_xml(rows: list[list]) -> str:
    body = []
    for r, row in enumerate(rows):
        cells = "".join(cell_xml(f"{col_letter(c)}{r + 1}", v) for c, v in enumerate(row))
        if cells:
            body.append(f'<row r="{r + 1}">{cells}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'


def xlsx(sheets: list[list[list]], shared_sheet: str | None = None) -> bytes:
    """Workbook whose sheets are listed in the given order; sheet parts are numbered backwards."""
    n = len(sheets)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr("_rels/.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG}"><Relationship Id="rId1" Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        entries = "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(n))
        zf.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{n - i}.xml"/>' for i in range(n)
        )
        if shared_sheet is not None:
            rels += f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
            zf.writestr("xl/sharedStrings.xml", shared_sheet)
        zf.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, rows in enumerate(sheets):
            zf.writestr(f"xl/worksheets/sheet{n - i}.xml", sheet_xml(rows))
    return buf.getvalue()


TEMPLATE = ["Code", "CNE", "Nom", "Prénom", "DATE_NAI_IND", "Groupe", "N° Exam", "Note"]

# A made-up roster: two preamble rows, the eight-column header, five students; 103 has no
# first name and 104 already carries a grade.
GOLDEN_ROSTER = [
    ["Faculté des sciences"],
    [],
    TEMPLATE,
    [101, "C1", "Alami", "Inès", "2004-01-02", "G1", 1, None],
    [102, "C2", "Brun", "Noé", "2004-03-04", "G1", 2, None],
    [103, "C3", "Chafik", None, "2004-05-06", "G2", 3, None],
    [104, "C4", "Dumas", "Léa", "2004-07-08", "G2", 4, 7],
    [105, "C5", "Fassi", "Sami", "2004-09-10", "G2", 5, None],
]

# A made-up result export for the roster above.
GOLDEN_RESULTS = [
    "A:Code;Code;Nom;Note",
    "101;101;Alami;8",
    "NONE;;?;11",
    "102;102;Brun;19.5",
    "101;101;Alami;12",
    "103;105;Fassi;",
]


def write_tables(folder: str, exams: list[dict], rosters: list[dict], result_files: list[dict], lines: list[dict]) -> str:
    """Write the four exam-office tables as Parquet under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    ts = pa.timestamp("us", tz="UTC")
    pq.write_table(
        pa.table(
            {
                "exam_id": pa.array([e["exam_id"] for e in exams], pa.int64()),
                "course_code": [e.get("course_code", "MTH101") for e in exams],
                "title": [e.get("title", "Analyse") for e in exams],
                "department": [e.get("department", "Mathématiques") for e in exams],
                "session": [e.get("session", "regular") for e in exams],
                "exam_date": pa.array([e.get("exam_date", T0) for e in exams], ts),
            }
        ),
        f"{folder}/exams.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "file_id": pa.array([r["file_id"] for r in rosters], pa.int64()),
                "exam_id": pa.array([r["exam_id"] for r in rosters], pa.int64()),
                "file_name": [r.get("file_name", f"listes/X_{r['exam_id']}_{r['file_id']}.xlsx") for r in rosters],
                "uploaded_at": pa.array([r.get("uploaded_at", T0 - timedelta(days=5)) for r in rosters], ts),
                "content": pa.array([r.get("content") for r in rosters], pa.binary()),
            }
        ),
        f"{folder}/roster_files.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "file_id": pa.array([r["file_id"] for r in result_files], pa.int64()),
                "exam_id": pa.array([r["exam_id"] for r in result_files], pa.int64()),
                "file_name": [r.get("file_name", f"notes/X_{r['exam_id']}_lot1.csv") for r in result_files],
                "uploaded_at": pa.array([r.get("uploaded_at", T0 + timedelta(days=2)) for r in result_files], ts),
                "uploaded_by": [r.get("uploaded_by", "agent001") for r in result_files],
            }
        ),
        f"{folder}/result_files.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "file_id": pa.array([r["file_id"] for r in lines], pa.int64()),
                "exam_id": pa.array([r["exam_id"] for r in lines], pa.int64()),
                "line_no": pa.array([r["line_no"] for r in lines], pa.int32()),
                "text": [r["text"] for r in lines],
            }
        ),
        f"{folder}/result_lines.parquet",
    )
    return folder


def result_lines(file_id: int, exam_id: int, texts: list[str]) -> list[dict]:
    return [{"file_id": file_id, "exam_id": exam_id, "line_no": i, "text": t} for i, t in enumerate(texts)]


def golden_folder(root: str) -> str:
    return write_tables(
        os.path.join(root, "golden"),
        [{"exam_id": 7}],
        [{"file_id": 1, "exam_id": 7, "content": xlsx([GOLDEN_ROSTER])}],
        [{"file_id": 2, "exam_id": 7}],
        result_lines(2, 7, GOLDEN_RESULTS),
    )


FIRST_YEAR = datetime(2024, 1, 10, tzinfo=timezone.utc)
TITLE = [None, None, None, None, "2025/2026"]


def student(code: int, last: str, first: str | None) -> list:
    return [code, "C", last, first, "2004-01-02", "G1", 1, None]


def school_folder(root: str) -> str:
    """Two made-up exams at one time. The roster of exam 1 was uploaded twice; that of exam 2 has three columns."""
    old = [TEMPLATE, student(101, "Ba", "Ali"), student(102, "Do", "Cé")]
    new = [TITLE, TEMPLATE, student(102, "Do", "Cé"), student(103, "Gh", "Ef"), student(104, "Ij", None)]
    other = [["Code", "Nom", "Prénom"], [103, "Gh", "Ef"]]
    results = {
        20: ["A:Code;Code;Nom;Note;Q01", "102;102;Do Cé;8;1,5", '102;103;"Do ""x""";15', "109;103; gh ef;11;2;9", "NONE;;?;;"],
        21: ["A:Code;Code;Nom;Note", "103;103;Gh Ef;9", "102;102;X;10"],
    }
    folder = write_tables(
        os.path.join(root, "school"),
        [{"exam_id": 1}, {"exam_id": 2, "course_code": "PHY1"}],
        [
            {"file_id": 10, "exam_id": 1, "file_name": "l.xlsx", "content": xlsx([old]), "uploaded_at": T0 - timedelta(days=9)},
            {"file_id": 11, "exam_id": 1, "file_name": "l.xlsx", "content": xlsx([new])},
            {"file_id": 12, "exam_id": 2, "content": xlsx([other])},
        ],
        [{"file_id": 20, "exam_id": 1}, {"file_id": 21, "exam_id": 2}],
        [{"file_id": f, "exam_id": f - 19, "line_no": i, "text": t} for f, lines in results.items() for i, t in enumerate(lines)],
    )
    dates = [FIRST_YEAR, FIRST_YEAR, FIRST_YEAR, FIRST_YEAR + timedelta(days=150)]
    past = {
        "record_id": pa.array([1, 2, 3, 4], pa.int64()),
        "student_code": [" 102\t", "102", None, "102"],
        "course_code": ["MTH101"] * 4,
        "session": ["regular", "regular", "regular", "resit"],
        "exam_date": pa.array(dates, pa.timestamp("us", tz="UTC")),
        "grade": pa.array([5.0, 7.0, 3.0, None]),
    }
    pq.write_table(pa.table(past), f"{folder}/past_grades.parquet")
    return folder
