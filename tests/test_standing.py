"""Periods of standing grades against a replay of every upload time, on random made-up uploads."""

from __future__ import annotations

import random

from builders import T0, result_lines, write_tables
from copiste.operators import standing
from copiste.plans import followup, results


def replay(files: list[tuple], grades: dict[int, dict[str, float | None]]) -> set[tuple]:
    """Decide the current uploads anew at every upload time and note each change of a grade."""
    periods, stands = set(), {}
    for now in sorted({f[3] for f in files}):
        current = {}
        for file_id, exam_id, name, time in sorted(files, key=lambda f: (f[3], f[0])):
            if time <= now:
                current[exam_id, name] = (time, file_id)
        found = {}
        for (exam_id, _), (_, file_id) in sorted(current.items(), key=lambda c: c[1]):
            for code, grade in grades[file_id].items():
                found[exam_id, code] = (grade, file_id)
        for key in stands.keys() | found.keys():
            old, new = stands.get(key), found.get(key)
            if old and (not new or new[0] != old[1]):
                periods.add((*key, old[0], now, *old[1:]))
                del stands[key]
            if new and key not in stands:
                stands[key] = (now, *new)
    return periods | {(*key, since, None, grade, file_id) for key, (since, grade, file_id) in stands.items()}


def test_equals_a_replay_of_all_uploads(spark):
    rng = random.Random(5)
    files = [(i, rng.randrange(40), rng.choice("abc"), rng.randrange(12)) for i in range(300)]
    grades = {f[0]: {c: rng.choice([None, 8.0, 12.0]) for c in "xyz" if rng.random() < 0.6} for f in files}
    uploads = spark.createDataFrame(files, "file_id long, exam_id long, file_name string, uploaded_at int")
    held = spark.createDataFrame(
        [(f[0], f[1], c, g) for f in files for c, g in grades[f[0]].items()], "file_id long, exam_id long, code_key string, grade double"
    )
    got = standing.grade_periods(held.join(standing.upload_periods(uploads), "file_id"))
    rows = [(r.exam_id, r.code_key, r.valid_from, r.valid_to, r.grade, r.source_file_id) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == replay(files, grades)


def test_standing_grades_are_those_of_the_lookup(spark, sf001):
    log = followup.grade_change_log(spark, sf001)
    standing_now = {(r.exam_id, r.code_key): r.grade for r in log.filter("valid_to IS NULL").collect()}
    assert standing_now == {(r.exam_id, r.code_key): r.grade for r in results.grade_lookup(spark, sf001).collect()}
    assert log.filter("valid_to IS NOT NULL").count()


def test_no_uploads_no_periods(spark, tmp_path):
    folder = write_tables(str(tmp_path / "none"), [{"exam_id": 1}], [], [{"file_id": 1, "exam_id": 1, "uploaded_at": T0}], result_lines(1, 1, []))
    assert followup.grade_change_log(spark, folder).count() == 0
