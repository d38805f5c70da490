"""Roster-side reports at sf0.01 recomputed in plain Python from the decoded grid and papers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from conftest import assert_same_rows, rows_of_spark
from copiste.functions.text import WHITESPACE
from copiste.plans import reports, results, rosters


def norm(code):
    if code is None:
        return None
    s = code.strip(WHITESPACE).upper()
    return s or None


@pytest.fixture(scope="module")
def data(spark, sf001):
    return {
        "roster": rosters.roster_rows(spark, sf001).collect(),
        "clean": [r for r in results.results_clean_and_quarantine(spark, sf001).collect() if r.reason is None],
        "cleaned": results.results_clean_and_quarantine(spark, sf001).collect(),
        "lookup": results.grade_lookup(spark, sf001).collect(),
        "exams": [r.exam_id for r in spark.read.parquet(f"{sf001}/exams.parquet").select("exam_id").collect()],
        "headers": rosters.find_header(spark, sf001).collect(),
    }


def test_absent_students(spark, sf001, data):
    keys = {(r.exam_id, r.code_key) for r in data["lookup"]}
    expected = [
        (r.exam_id, r.file_id, r.row_idx, r.code, r.last_name, r.first_name)
        for r in data["roster"]
        if norm(r.code) is not None and (r.exam_id, norm(r.code)) not in keys
    ]
    df = reports.absent_students(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))


def test_papers_not_on_roster(spark, sf001, data):
    codes = {(r.exam_id, norm(r.code)) for r in data["roster"] if norm(r.code)}
    expected = [
        (p.exam_id, p.file_id, p.line_no, p.read_code, p.code, p.name, p.grade)
        for p in data["clean"]
        if norm(p.read_code) and (p.exam_id, norm(p.read_code)) not in codes
    ]
    df = reports.papers_not_on_roster(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))


def test_merged_gradebook(spark, sf001, data):
    by_code = defaultdict(list)
    for p in data["clean"]:
        if p.code is not None:
            by_code[(p.exam_id, p.code)].append(p)
    expected = []
    for r in data["roster"]:
        matches = by_code.get((r.exam_id, r.code), []) if r.code is not None else []
        base = (r.exam_id, r.file_id, r.row_idx, r.code, r.last_name, r.first_name)
        if matches:
            expected += [(*base, p.file_id, p.line_no, p.grade) for p in matches]
        else:
            expected.append((*base, None, None, None))
    df = reports.merged_gradebook(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))


def test_statistics_and_counts(spark, sf001, data):
    total = Counter(r.exam_id for r in data["roster"])
    present = Counter(p.exam_id for p in data["clean"])
    unid = Counter(p.exam_id for p in data["cleaned"] if p.reason == "unidentified")
    passed = Counter(p.exam_id for p in data["clean"] if p.grade is not None and p.grade >= 10)
    expected = []
    for e in data["exams"]:
        rate = None if present[e] == 0 else round(10000.0 * passed[e] / present[e]) / 100
        expected.append((e, total[e], present[e], unid[e], total[e] - present[e] - unid[e], rate))
    df = reports.exam_statistics_report(spark, sf001)
    got = rows_of_spark(df, df.columns)
    # Python's round() also rounds ties to even; the rate is compared to 2 decimals.
    assert_same_rows(got, sorted(expected, key=repr))


def test_code_name_conflicts(spark, sf001, data):
    names = defaultdict(set)
    for r in data["roster"]:
        if r.code is not None and r.last_name is not None and r.first_name is not None:
            names[(r.exam_id, r.file_id, r.code)].add(f"{r.code} {r.last_name} {r.first_name}")
    expected = [(*k, len(v), tuple(sorted(v))) for k, v in names.items() if len(v) > 1]
    df = rosters.code_name_conflicts(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))


def test_roster_null_audit(spark, sf001, data):
    per_file = defaultdict(lambda: [0] * 6)
    exam_of = {h.file_id: h.exam_id for h in data["headers"]}
    for f in exam_of:
        per_file[f] = [0] * 6
    for r in data["roster"]:
        c = per_file[r.file_id]
        c[0] += 1
        c[1] += r.code is None
        c[2] += r.last_name is None
        c[3] += r.first_name is None
        c[4] += r.code is None or r.last_name is None or r.first_name is None
        c[5] += r.code is not None and re.fullmatch("[0-9]+", r.code.strip(WHITESPACE)) is None
    expected = [(exam_of[f], f, *c) for f, c in per_file.items()]
    df = rosters.roster_null_audit(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))


def test_student_transcripts(spark, sf001):
    rows = reports.transfer_grades(spark, sf001).collect()
    pairs = defaultdict(list)
    for r in rows:
        if r.code is not None:
            pairs[(r.code, r.exam_id)].append(r.grade)
    got = {(r.code, r.exam_id): (r.grade, r.n_roster_rows) for r in reports.student_transcripts(spark, sf001).collect()}
    assert set(got) == set(pairs)
    for k, grades in pairs.items():
        assert len(set(grades)) == 1 and got[k] == (grades[0], len(grades))


def test_approximate_quantiles_within_rank_error(spark, sf001, data):
    grades = defaultdict(list)
    for p in data["clean"]:
        if p.grade is not None:
            grades[p.exam_id].append(p.grade)
    rows = {r.exam_id: r for r in reports.approx_grade_quantiles(spark, sf001).collect()}
    assert set(rows) == set(grades)
    for exam, values in grades.items():
        n = len(values)
        r = rows[exam]
        assert r.n == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in values
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_approximate_distinct_students_within_five_percent(spark, sf001, data):
    dept = {r.exam_id: r.department for r in spark.read.parquet(f"{sf001}/exams.parquet").collect()}
    codes = defaultdict(set)
    for r in data["roster"]:
        if norm(r.code):
            codes[dept[r.exam_id]].add(norm(r.code))
    got = {r.department: r.n_students_est for r in rosters.approx_distinct_students(spark, sf001).collect()}
    assert set(got) == set(codes)
    for d, s in codes.items():
        assert abs(got[d] - len(s)) <= 0.05 * len(s)


def test_trims_and_previews(spark, sf001, data):
    complete = sorted(
        (r for r in data["roster"] if r.code is not None and r.last_name is not None and r.first_name is not None),
        key=lambda r: (r.file_id, r.row_idx),
    )
    by_file = defaultdict(list)
    for r in complete:
        by_file[r.file_id].append((r.exam_id, r.file_id, r.row_idx, r.code, r.last_name, r.first_name))
    skipped = [row for rows in by_file.values() for row in rows[2:]]
    df = rosters.skip_rows(spark, sf001, n=2)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(skipped, key=repr))
    df = rosters.drop_incomplete(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted((row for rows in by_file.values() for row in rows), key=repr))
    preview = [(r.exam_id, r.file_id, r.body_idx, r.code, r.last_name, r.first_name) for r in data["roster"] if r.body_idx < 3]
    df = rosters.roster_preview(spark, sf001, n=3)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(preview, key=repr))


def test_manual_offset_header(spark, sf001):
    grid = defaultdict(list)
    for r in rosters.roster_sheet_grid(spark, sf001).collect():
        grid[(r.exam_id, r.file_id)].append((r.row_idx, list(r.cells)))
    for skip in (0, 2):
        expected = []
        for (exam, file_id), rows in grid.items():
            rows.sort()
            if len(rows) <= skip:
                continue
            header = rows[skip][1]
            if not all(name in header for name in ("Code", "Nom", "Prénom")):
                continue
            pos = [header.index(n) for n in ("Code", "Nom", "Prénom")]
            for idx, cells in rows[skip + 1 :]:
                expected.append((exam, file_id, idx, idx - skip - 1, *[cells[p] for p in pos]))
        df = rosters.roster_rows_manual_offset(spark, sf001, skip=skip)
        assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))


def test_roster_file_status(spark, sf001):
    from copiste.operators.headers import LIST_HEADER
    from copiste.sources.xlsx import UnreadableWorkbook, read_first_sheet

    uploads = spark.read.parquet(f"{sf001}/roster_files.parquet").collect()
    latest = {}
    for u in uploads:
        key = (u.exam_id, u.file_name)
        if key not in latest or (u.uploaded_at, u.file_id) > (latest[key].uploaded_at, latest[key].file_id):
            latest[key] = u
    current = {u.file_id for u in latest.values()}
    expected = {}
    for u in uploads:
        if u.file_id not in current:
            expected[u.file_id] = ("superseded", 0, 0)
            continue
        if u.content is None or len(u.content) == 0:
            expected[u.file_id] = ("no_content", 0, 0)
            continue
        try:
            rows = read_first_sheet(bytes(u.content))
        except UnreadableWorkbook:
            expected[u.file_id] = ("unreadable", 0, 0)
            continue
        h = next((i for i, (cells, _) in enumerate(rows) if all(n in cells for n in LIST_HEADER)), None)
        if h is None:
            expected[u.file_id] = ("no_header", len(rows), 0)
        else:
            body = len(rows) - h - 1
            expected[u.file_id] = ("ok" if body > 0 else "no_students", len(rows), body)
    got = {r.file_id: (r.status, r.n_rows, r.n_body_rows) for r in rosters.roster_file_status(spark, sf001).collect()}
    assert got == expected


def test_row_counts_and_attendance(spark, sf001, data):
    roster = Counter(r.exam_id for r in data["roster"])
    listing = Counter(r.exam_id for r in rosters.roster_list_export(spark, sf001).collect())
    papers = Counter(p.exam_id for p in data["cleaned"])
    clean = Counter(p.exam_id for p in data["clean"])
    unid = Counter(p.exam_id for p in data["cleaned"] if p.reason == "unidentified")
    merged = Counter(r.exam_id for r in reports.merged_gradebook(spark, sf001).collect())
    expected = [(e, roster[e], listing[e], papers[e], clean[e], unid[e]) for e in data["exams"]]
    df = reports.row_counts(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))
    expected = [
        (e, roster[e], merged[e], clean[e], unid[e], roster[e] - clean[e] - unid[e], merged[e] - clean[e] - unid[e], merged[e] - clean[e])
        for e in data["exams"]
    ]
    df = reports.attendance_summary(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))


def test_readiness_and_empty_inputs(spark, sf001, data):
    roster_status = rosters.roster_file_status(spark, sf001).collect()
    result_status = results.result_file_status(spark, sf001).collect()
    listing = {r.exam_id for r in rosters.roster_list_export(spark, sf001).collect()}
    expected_ready, expected_empty = [], []
    for e in data["exams"]:
        rs = [r for r in roster_status if r.exam_id == e and r.status != "superseded"]
        ss = [r for r in result_status if r.exam_id == e and r.status != "superseded"]
        clean = sum(1 for p in data["clean"] if p.exam_id == e)
        if not any(r.status == "ok" for r in rs):
            status = "no_roster"
        elif not any(r.status == "ok" for r in ss):
            status = "no_results"
        elif clean == 0:
            status = "no_clean_papers"
        elif not any(r.status == "ok" and r.transfer_ready for r in rs):
            status = "no_transfer_header"
        else:
            status = "ok"
        expected_ready.append((e, status, sum(r.status != "ok" for r in rs), sum(r.status != "ok" for r in ss)))
        expected_empty.append(
            (
                e,
                not any(r.exam_id == e for r in data["roster"]),
                e not in listing,
                not any(p.exam_id == e for p in data["cleaned"]),
                clean == 0,
            )
        )
    df = reports.exam_readiness_report(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected_ready, key=repr))
    df = reports.empty_inputs(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected_empty, key=repr))


def test_missing_columns_and_header_names(spark, sf001):
    grid = defaultdict(list)
    for r in rosters.roster_sheet_grid(spark, sf001).collect():
        grid[(r.exam_id, r.file_id)].append((r.row_idx, list(r.cells), list(r.kinds)))
    expected = []
    for (exam, file_id), rows in grid.items():
        rows.sort()
        header = rows[0][1]
        missing = [n for n in ("Nom", "Prénom", "Code") if n not in header]
        expected.append((exam, file_id, ", ".join(missing) or None, not missing))
    df = rosters.missing_columns(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))
    names = []
    for h in rosters.find_header_trimmed(spark, sf001).collect():
        rows = sorted(grid[(h.exam_id, h.file_id)])
        _, cells, kinds = rows[h.header_idx]
        for j, (c, k) in enumerate(zip(cells, kinds)):
            names.append((h.exam_id, h.file_id, j, c.strip(WHITESPACE) if k == "text" else f"Unnamed_{j}"))
    df = rosters.clean_header_names(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(names, key=repr))


def test_merged_gradebook_with_preamble(spark, sf001, data):
    papers = defaultdict(list)
    for p in data["cleaned"]:
        if p.code is not None:
            papers[(p.exam_id, p.code)].append(p)
    expected = []
    for r in data["roster"]:
        base = (r.exam_id, r.file_id, "body", r.row_idx, r.code, r.last_name, r.first_name)
        matches = papers.get((r.exam_id, r.code), []) if r.code is not None else []
        expected += [(*base, p.file_id, p.line_no, p.grade) for p in matches] or [(*base, None, None, None)]
    grid = {(r.file_id, r.row_idx): list(r.cells) for r in rosters.roster_sheet_grid(spark, sf001).collect()}
    for h in data["headers"]:
        pos = [h.header.index(n) for n in ("Code", "Nom", "Prénom")]
        for idx in range(h.header_idx):
            cells = grid[(h.file_id, idx)]
            expected.append((h.exam_id, h.file_id, "preamble", idx, *[cells[p] for p in pos], None, None, None))
    df = reports.merged_gradebook_with_preamble(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))


def test_staff_upload_activity(spark, sf001):
    from copiste.plans import analytics

    uploads = rosters.current_uploads(spark, sf001).filter("kind = 'results'").collect()
    late = {r.file_id: r.late for r in rosters.late_result_uploads(spark, sf001).collect()}
    staff = {r.file_id: r.uploaded_by or "unknown" for r in spark.read.parquet(f"{sf001}/result_files.parquet").collect()}
    replacing = {u.superseded_by for u in uploads if u.superseded_by is not None}
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for u in uploads:
        c = counts[staff[u.file_id]]
        c[0] += 1
        c[1] += u.file_id in replacing
        c[2] += not u.is_current
        c[3] += bool(late.get(u.file_id))
    got = {r.uploaded_by: [r.uploads, r.re_exports, r.replaced, r.late] for r in analytics.staff_upload_activity(spark, sf001).collect()}
    assert got == dict(counts)
