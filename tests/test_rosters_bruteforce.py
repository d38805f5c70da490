"""Roster jobs at sf0.01 against a plain Python reading of the same decoded sheets."""

from __future__ import annotations

from collections import defaultdict

import pytest

from conftest import assert_same_rows, rows_of_spark
from copiste.functions.text import WHITESPACE
from copiste.operators.headers import LIST_HEADER, ROSTER_FIELDS, TEMPLATE_HEADER
from copiste.plans import reports, results, rosters


def norm(code):
    if code is None:
        return None
    s = code.strip(WHITESPACE).upper()
    return s or None


@pytest.fixture(scope="module")
def sheets(spark, sf001):
    by_file = defaultdict(list)
    for r in rosters.roster_sheet_grid(spark, sf001).collect():
        by_file[(r.exam_id, r.file_id)].append((r.row_idx, list(r.cells), list(r.kinds)))
    return {k: sorted(v) for k, v in by_file.items()}


def first_header(rows, test):
    return next((idx for idx, cells, _ in rows if test(cells)), None)


def test_grid_rows_are_contiguous_and_rectangular(sheets):
    for rows in sheets.values():
        assert [r[0] for r in rows] == list(range(len(rows)))
        assert len({len(r[1]) for r in rows}) == 1


def test_roster_rows_match_python(spark, sf001, sheets):
    expected = []
    for (exam, file_id), rows in sheets.items():
        h = first_header(rows, lambda cells: all(x in cells for x in LIST_HEADER))
        if h is None:
            continue
        header = rows[h][1]
        pos = {name: header.index(name) if name in header else None for _, name in ROSTER_FIELDS}
        for idx, cells, _ in rows[h + 1 :]:
            expected.append(
                (exam, file_id, idx, idx - h - 1, *[cells[pos[name]] if pos[name] is not None else None for _, name in ROSTER_FIELDS])
            )
    df = rosters.roster_rows(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))


def test_transfer_matches_python(spark, sf001, sheets):
    lookup = {(r.exam_id, r.code_key): r.grade for r in results.grade_lookup(spark, sf001).collect()}
    expected = []
    for (exam, file_id), rows in sheets.items():
        def qualifies(cells):
            stripped = [c.strip(WHITESPACE) for c in cells if c is not None]
            return all(x in stripped for x in TEMPLATE_HEADER)

        h = first_header(rows, qualifies)
        if h is None:
            continue
        _, header, kinds = rows[h]
        names = [c.strip(WHITESPACE) if k == "text" else f"Unnamed_{j}" for j, (c, k) in enumerate(zip(header, kinds))]
        cpos = names.index("Code")
        for idx, cells, _ in rows[h + 1 :]:
            code = norm(cells[cpos])
            expected.append((exam, file_id, idx, code, lookup.get((exam, code)) if code else None))
    df = reports.transfer_grades(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), sorted(expected, key=repr))


def test_roster_list_matches_python(spark, sf001):
    rows = rosters.roster_rows(spark, sf001).collect()
    firsts = {}
    for r in rows:
        if r.code is None or r.last_name is None or r.first_name is None:
            continue
        key = (r.exam_id, r.file_id, r.code, f"{r.code} {r.last_name} {r.first_name}")
        firsts[key] = min(firsts.get(key, r.row_idx), r.row_idx)
    expected = sorted(((*k, v) for k, v in firsts.items()), key=repr)
    df = rosters.roster_list_export(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), expected)


def test_identity_clusters_match_python(spark, sf001):
    rows = rosters.roster_rows(spark, sf001).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        code = norm(r.code)
        if code is None:
            continue
        parent.setdefault(("c", code), ("c", code))
        nid = norm(r.national_id)
        if nid is not None:
            parent.setdefault(("n", nid), ("n", nid))
            union(("c", code), ("n", nid))
    members = defaultdict(list)
    for node in parent:
        if node[0] == "c":
            members[find(node)].append(node[1])
    expected = []
    for codes in members.values():
        for c in codes:
            expected.append((c, min(codes), len(codes)))
    df = rosters.student_identity_clusters(spark, sf001)
    assert_same_rows(rows_of_spark(df, ["code", "cluster_id", "n_codes"]), sorted(expected, key=repr))


def test_cross_exam_conflicts_match_python(spark, sf001):
    pairs, exams = defaultdict(set), defaultdict(set)
    for r in rosters.roster_rows(spark, sf001).collect():
        code = norm(r.code)
        if code is None or r.last_name is None or r.first_name is None:
            continue
        pairs[code].add((r.last_name, r.first_name))
        exams[code].add(r.exam_id)
    expected = [
        (c, len(p), len(exams[c]), tuple(sorted({f"{a} {b}" for a, b in p})))
        for c, p in pairs.items()
        if len(p) > 1
    ]
    df = rosters.cross_exam_name_conflicts(spark, sf001)
    assert_same_rows(rows_of_spark(df, ["code", "n_names", "n_exams", "names"]), sorted(expected, key=repr))


def test_identity_clusters_on_a_long_chain(spark):
    from copiste.operators.identity import identity_clusters

    # Made-up chain: code i shares a national id with code i + 1, so all 40 codes are one person.
    rows = [(f"C{i:03d}", f"N{i:03d}") for i in range(40)] + [(f"C{i + 1:03d}", f"N{i:03d}") for i in range(39)]
    rows.append(("Z999", None))
    links = spark.createDataFrame(rows, "code string, national_id string")
    got = {r.code: (r.cluster_id, r.n_codes) for r in identity_clusters(links).collect()}
    assert all(got[f"C{i:03d}"] == ("C000", 40) for i in range(40))
    assert got["Z999"] == ("Z999", 1)
