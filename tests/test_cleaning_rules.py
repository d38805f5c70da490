"""The cleaning rules on two made-up exams, with every number worked out by hand, and the files they give."""

from __future__ import annotations

import os
from io import BytesIO
from zipfile import ZipFile

import pytest

from builders import school_folder
from copiste.plans import cleaning_rules
from copiste.sources.xlsx import WorkbookBuilder, read_first_sheet, row_xml


@pytest.fixture(scope="module")
def school(tmp_path_factory) -> str:
    return school_folder(str(tmp_path_factory.mktemp("rules")))


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_report_under_each_rule(spark, school):
    got = {(r.exam_id, r.rule): tuple(r)[2:] for r in cleaning_rules.exam_report_by_cleaning_rule(spark, school).collect()}
    # total, present, rejected, absent, graded, merged, pass_rate
    assert got == {
        (1, "unidentified"): (3, 3, 1, -1, 3, 4, 66.67),
        (1, "mismatch"): (3, 1, 3, -1, 1, 3, 0.0),
        (1, "strict"): (3, 3, 1, -1, 3, 4, 66.67),
        **{(2, rule): (1, 2, 0, -1, 2, 1, 50.0) for rule in ("unidentified", "mismatch", "strict")},
    }


def test_the_rule_changes_the_transferred_grade(spark, school, tmp_path):
    columns = ["rule", "code", "grade", "paper_file_id", "paper_line_no"]
    transfer = cleaning_rules.grade_transfer_by_cleaning_rule(spark, school, out_dir=str(tmp_path))
    got = [r for r in rows(transfer, *columns) if r[1] == "102"]
    assert got == [("mismatch", "102", 8.0, 20, 1), ("strict", "102", 15.0, 20, 2), ("unidentified", "102", 15.0, 20, 2)]
    clean = (tmp_path / "clean" / "strict" / "exam_id=1" / "papers.csv").read_text(encoding="utf-8")
    assert clean.splitlines() == ["A:Code;Code;Nom;Note", "102;102;Do Cé;8", '102;102;"Do ""x""";15', "109;109; gh ef;11"]
    rejected = read_first_sheet((tmp_path / "rejected" / "mismatch" / "exam_id=1" / "rejected_part0.xlsx").read_bytes())
    assert [r[0][-1] for r in rejected] == ["reason", "mismatch", "mismatch", "unidentified"]
    counts = spark.read.parquet(str(tmp_path / "counts")).filter("exam_id = 1")
    assert rows(counts, "rule", "found", "graded") == [("mismatch", 1, 1), ("strict", 3, 3), ("unidentified", 3, 3)]
    only = cleaning_rules.grade_transfer_by_cleaning_rule(spark, school, ["mismatch"], str(tmp_path / "one"))
    assert rows(only, "code", "grade") == [("102", 8.0), ("103", None), ("104", None)]


def test_gradebook_files(spark, school, tmp_path):
    lines = cleaning_rules.gradebook_files_by_cleaning_rule(spark, school, out_dir=str(tmp_path)).collect()
    head, same = "Code;CNE;Nom;Prénom;DATE_NAI_IND;Groupe;N° Exam;Note", "2004-01-02;G1;1"
    expected = {
        ("unidentified", 11): [head, f"102;C;Do;Cé;{same};8", f"103;C;Gh;Ef;{same};15", f"103;C;Gh;Ef;{same};11", f"104;C;Ij;;{same};"],
        ("mismatch", 11): [head, f"102;C;Do;Cé;{same};8", f"103;C;Gh;Ef;{same};", f"104;C;Ij;;{same};"],
        ("strict", 11): [head, f"102;C;Do;Cé;{same};8", f"102;C;Do;Cé;{same};15", f"103;C;Gh;Ef;{same};", f"104;C;Ij;;{same};"],
        **{(rule, 12): ["Code;Nom;Prénom;Note", "103;Gh;Ef;9"] for rule in ("unidentified", "mismatch", "strict")},
    }
    for (rule, file_id), text in expected.items():
        got = sorted((r.line_no, r.text) for r in lines if (r.rule, r.file_id) == (rule, file_id))
        assert got == list(enumerate(text))
        written = tmp_path / rule / f"exam_id={file_id - 10}" / f"{file_id}.csv"
        assert written.read_text(encoding="utf-8") == "".join(f"{line}\n" for line in text)
    assert sum(len(t) for t in expected.values()) == len(lines)


def test_a_large_sheet_is_held_compressed():
    book = WorkbookBuilder("Notes")
    for i in range(300_000):
        book.add(row_xml(i, [str(i), "made-up name"], None))
    assert book.buffer.tell() < 6_000_000
    with ZipFile(BytesIO(book.finish())) as archive:
        sheet = archive.read("xl/worksheets/sheet1.xml")
    assert len(sheet) > 30_000_000 and sheet.count(b"<row ") == 300_000 and sheet.endswith(b"</sheetData></worksheet>")
