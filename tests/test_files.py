"""Reading uploaded files from folders: exports as lines, workbooks as bytes."""

from __future__ import annotations


from builders import GOLDEN_RESULTS, GOLDEN_ROSTER, xlsx
from copiste.session import conf_override
from copiste.sources import results
from copiste.sources.files import read_export_files, read_workbook_files, read_workbook_grids
from copiste.sources.xlsx import land_decoded


def test_export_files_parse_like_the_line_table(spark, tmp_path):
    folder = tmp_path / "notes"
    folder.mkdir()
    # Made-up exports: one with a byte-order mark and CR line ends, one with quoted headers.
    (folder / "MTH101_7_lot1.csv").write_bytes(("\ufeff" + "\r\n".join(GOLDEN_RESULTS) + "\r\n").encode("utf-8"))
    (folder / "MTH101_8_lot1.csv").write_text('"A:Code";"Code";"Nom";"Note"\n201;201;"Doe; J";12,5\n', encoding="utf-8")
    files, lines = read_export_files(spark, str(folder), relative_to=str(tmp_path))
    assert sorted((r.exam_id, r.file_name) for r in files.collect()) == [(7, "notes/MTH101_7_lot1.csv"), (8, "notes/MTH101_8_lot1.csv")]
    papers = results.parse_lines(lines, files).collect()
    by_exam = {}
    for p in papers:
        by_exam.setdefault(p.exam_id, []).append(p)
    assert len(by_exam[7]) == 5 and sorted(p.line_no for p in by_exam[7]) == [1, 2, 3, 4, 5]
    (doe,) = by_exam[8]
    assert (doe.name, doe.grade, doe.grade_text, doe.malformed) == ("Doe; J", None, "12,5", False)


def test_workbook_files_decode(spark, tmp_path):
    folder = tmp_path / "listes"
    folder.mkdir()
    (folder / "MTH101_7_groupe1.xlsx").write_bytes(xlsx([GOLDEN_ROSTER]))
    (folder / "MTH101_7_groupe2.xlsx").write_bytes(b"not a workbook")
    files = read_workbook_files(spark, str(folder))
    decoded = land_decoded(files)
    status = {r.status for r in decoded.filter("row_idx is null").collect()}
    assert status == {"ok", "unreadable"}
    assert decoded.filter("row_idx is not null").count() == len(GOLDEN_ROSTER)
    in_place = read_workbook_grids(spark, str(folder))
    assert sorted(map(str, in_place.drop("detail").collect())) == sorted(map(str, decoded.drop("detail").collect()))


def test_a_large_export_is_read_in_splits_with_exact_line_numbers(spark, tmp_path):
    text = [f"line {i}" * (i % 9) for i in range(5000)]
    (tmp_path / "MTH101_7_lot1.csv").write_text("\n".join(text), encoding="utf-8")
    (tmp_path / "MTH101_8_lot1.csv").write_bytes(b"")
    with conf_override(spark, {"spark.sql.files.maxPartitionBytes": "4000", "spark.sql.files.openCostInBytes": "1"}):
        files, lines = read_export_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        assert {r.line_no: r.text for r in lines.collect()} == dict(enumerate(text))
    assert sorted(r.exam_id for r in files.collect()) == [7, 8]
