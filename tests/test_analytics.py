"""Resit outcomes and question scores on small hand-built exams (all values made up)."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest

from builders import T0, TEMPLATE, result_lines, write_tables, xlsx
from copiste.plans import analytics


def roster(codes):
    return xlsx([[TEMPLATE] + [[c, "X", f"N{c}", f"P{c}", "2004-01-01", "G1", i + 1, None] for i, c in enumerate(codes)]])


def test_resit_outcomes(spark, tmp_path):
    folder = write_tables(
        str(tmp_path / "resit"),
        [
            {"exam_id": 1, "course_code": "MTH101", "session": "regular", "exam_date": T0},
            {"exam_id": 2, "course_code": "MTH101", "session": "resit", "exam_date": T0 + timedelta(days=40)},
        ],
        [{"file_id": 10, "exam_id": 1, "content": roster([11, 12, 13])}, {"file_id": 20, "exam_id": 2, "content": roster([11])}],
        [{"file_id": 30, "exam_id": 1}, {"file_id": 40, "exam_id": 2, "uploaded_at": T0 + timedelta(days=45)}],
        result_lines(30, 1, ["A:Code;Code;Nom;Note", "11;11;N;8", "12;12;N;15"]) + result_lines(40, 2, ["A:Code;Code;Nom;Note", "11;11;N;12"]),
    )
    got = {r.code: (r.regular_grade, r.resit_grade, r.outcome) for r in analytics.resit_outcomes(spark, folder).collect()}
    assert got == {"11": (8.0, 12.0, "passed_resit"), "12": (15.0, None, "passed_regular"), "13": (None, None, "no_grade")}


def test_question_scores(spark, tmp_path):
    folder = write_tables(
        str(tmp_path / "questions"),
        [{"exam_id": 5}],
        [{"file_id": 50, "exam_id": 5, "content": roster([11, 12])}],
        [{"file_id": 60, "exam_id": 5}],
        result_lines(60, 5, ["Q02;A:Code;Code;Nom;Note;Q01", "1;11;11;N;8;2", ";12;12;N;9;3", "4;NONE;;?;7;4"]),
    )
    got = {r.question: (r.answered, r.blank, r.mean_score) for r in analytics.question_score_summary(spark, folder).collect()}
    assert got == {"Q01": (2, 0, 2.5), "Q02": (1, 1, 1.0)}


def test_questions_that_good_papers_fail(spark, tmp_path):
    head = "Q01;A:Code;Code;Nom;Note;Q02;Q03;Q01;Q4b"
    lines = [head, "1;11;11;N;8;0,1;3;9;", "2;12;12;N;9;0.2;1;9;", "3;13;13;N;9;0,3;1;9;", "4;14;14;N;9;;1;9;", "9;NONE;;?;7;4;4;9;"]
    # The other questions add up to 0.3 on every paper of file 61, though not with the same rounding.
    even = ["A:Code;Code;Nom;Note;Q1;Q2;Q3", "11;11;N;8;1;0.1;0.2", "12;12;N;8;2;0.3;0"]
    folder = write_tables(
        str(tmp_path / "discrimination"),
        [{"exam_id": 5}],
        [],
        [{"file_id": 60, "exam_id": 5, "file_name": "a"}, {"file_id": 61, "exam_id": 5, "file_name": "b"}, {"file_id": 62, "exam_id": 5, "file_name": "c"}],
        result_lines(60, 5, lines) + result_lines(61, 5, even) + result_lines(62, 5, ["A:Code;Code;Nom;Note;Q1", "11;11;N;8;1"]),
    )
    got = {(r.file_id, r.question): (r.n_papers, r.discrimination) for r in analytics.question_discrimination(spark, folder).collect()}
    first = [[1, 2, 3], [0.1, 0.2, 0.3], [3, 1, 1]]
    for i, name in enumerate(("Q01", "Q02", "Q03")):
        n, value = got.pop((60, name))
        rest = [sum(column) - column[i] for column in zip(*first)]
        assert n == 3 and value == pytest.approx(np.corrcoef(first[i], rest)[0, 1])
    assert got.pop((61, "Q1")) == (2, None)
    assert got.keys() == {(61, "Q2"), (61, "Q3")}
