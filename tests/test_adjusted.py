"""Adjusted exam means against numpy's least squares, on made-up grades."""

from __future__ import annotations

import numpy as np
import pytest

from copiste.operators.adjusted import adjusted_means


def least_squares(rows: list[tuple]) -> dict[int, tuple]:
    exams, students = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    system = np.zeros((len(rows), len(exams) + len(students)))
    for i, (exam, student, _) in enumerate(rows):
        system[i, exams.index(exam)] = system[i, len(exams) + students.index(student)] = 1
    numbers = np.linalg.lstsq(system, np.array([r[2] for r in rows]), rcond=None)[0]
    members = {e: {e} for e in exams}
    for _ in exams:
        for student in students:
            sat = [r[0] for r in rows if r[1] == student]
            joined = set().union(*[members[e] for e in sat])
            members |= {e: joined for e in joined}
    out = {}
    for i, exam in enumerate(exams):
        people = {r[1] for r in rows if r[0] in members[exam]}
        mean = np.mean([numbers[len(exams) + students.index(s)] for s in people])
        own = [r[2] for r in rows if r[0] == exam]
        out[exam] = (len(own), np.mean(own), len(members[exam]), len(people), numbers[i] + mean)
    return out


def grades() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = [(int(e), f"s{s}", float(rng.integers(0, 41) / 2)) for s in range(60) for e in rng.choice(8, rng.integers(1, 5), False)]
    # A chain of exams, each sharing one student with the next, is the hardest to settle.
    rows += [(100 + e + i, f"c{e}", float(rng.integers(0, 21))) for e in range(12) for i in (0, 1)]
    return rows + [(200, "alone", 7.0), (200, "too", 8.0)]


def test_equals_least_squares(spark):
    rows = grades()
    got = {r.exam_id: tuple(r)[1:] for r in adjusted_means(spark.createDataFrame(rows, "exam_id long, code_key string, grade double")).collect()}
    expected = least_squares(rows)
    assert got.keys() == expected.keys()
    for exam, values in expected.items():
        assert got[exam] == pytest.approx(values, rel=1e-5, abs=1e-5), exam


def test_no_grades(spark):
    assert adjusted_means(spark.createDataFrame([], "exam_id long, code_key string, grade double")).count() == 0
