"""Raw exports read in many splits against a plain reader that goes through each file byte by byte."""

from __future__ import annotations

import random

import pytest

from copiste.session import conf_override
from copiste.sources.raw_exports import numbered_lines, raw_export_status, read_raw_exports, records

EXAM = r"exam_([0-9]+)\.csv$"
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1"}


def plain(content: bytes) -> tuple[list[tuple[int, list[str]]], str, int | None]:
    """Records as (first line, fields as read), the file's status and its bad line."""
    try:
        content.decode()
        invalid = None
    except UnicodeDecodeError as problem:
        invalid = content[: problem.start].count(b"\n")
    text = content.decode("utf-8", "replace").removeprefix("﻿")
    found, at, line, unclosed = [], 0, 0, None
    while at < len(text):
        start, cells, end = line, [], at
        while True:
            cell = ""
            if text[end : end + 1] == '"':
                end += 1
                while end < len(text) and (text[end] != '"' or text[end + 1 : end + 2] == '"'):
                    step = 2 if text[end] == '"' else 1
                    cell, end = cell + text[end], end + step
                if end >= len(text):
                    unclosed = start
                    break
                end += 1
            while end < len(text) and text[end] not in ";\n":
                cell, end = cell + text[end], end + 1
            cells.append(cell)
            if text[end : end + 1] != ";":
                break
            end += 1
        if unclosed is not None:
            break
        raw, at = text[at:end], end + 1
        line += raw.count("\n") + 1
        if raw not in ("", "\r"):
            found.append((start, [*cells[:-1], cells[-1].removesuffix("\r")]))
    wide = [start for start, cells in found if len(cells) > len(found[0][1])]
    bad = min([*wide, *([unclosed] if unclosed is not None else [])], default=None)
    status = "not_utf8" if invalid is not None else "malformed" if bad is not None else "ok" if found else "empty"
    return found, status, invalid if invalid is not None else bad


@pytest.fixture(scope="module")
def made_up(tmp_path_factory) -> tuple[str, dict[int, bytes]]:
    """Made-up exports with quotes, separators and line breaks anywhere, some of them damaged on purpose."""
    folder, r, files = tmp_path_factory.mktemp("raw"), random.Random(4), {}
    for i in range(24):
        cells = lambda: [r.choice(["", "1", "a\"b", "é" * r.randrange(9), '"x;y"', '"one\ntwo"', '"say ""no""\n\n;"', '"q"z']) for _ in range(4)]
        rows = [";".join(cells()) + r.choice(["", "", "\r"]) for _ in range(r.randrange(2, 40))] + [""] * (i % 3)
        files[i] = ("﻿" * (i % 2) + "\n".join(rows)).encode()
    files |= {100: b"", 101: b"\n\r\n", 102: b'a;b\n1;"2\n' + b"3;4\n" * 60, 103: b"a;b\n1;2;3\n1;2\n", 104: b"a;b\n\n1;\xe9\n", 105: b'"a\n' * 50}
    for i, content in files.items():
        (folder / f"exam_{i}.csv").write_bytes(content)
    return str(folder), files


def test_status_of_every_file(spark, made_up):
    folder, files = made_up
    with conf_override(spark, SMALL_SPLITS):
        got = {r.exam_id: (r.status, r.bad_line) for r in raw_export_status(spark, folder, EXAM).collect()}
    assert got == {i: plain(content)[1:] for i, content in files.items()}
    assert {status for status, _ in got.values()} == {"ok", "empty", "malformed", "not_utf8"}


def test_records_start_where_a_plain_reader_finds_them(spark, made_up):
    folder, files = made_up
    with conf_override(spark, SMALL_SPLITS):
        lines, ends = numbered_lines(spark, folder)
        starts = records(lines, ends).groupBy("file_id").agg({"record_no": "max", "start_line": "sum", "*": "count"})
        got = sorted(tuple(r)[1:] for r in starts.collect())
        assert lines.select("file_id", "line_no").distinct().count() == lines.count()
    expected = [[start for start, _ in plain(content)[0]] for content in files.values()]
    by_name = dict(zip(starts.columns[1:], zip(*got)))
    assert sorted(by_name["count(1)"]) == sorted(len(e) for e in expected if e)
    assert sum(by_name["sum(start_line)"]) == sum(map(sum, expected))
    assert sorted(by_name["max(record_no)"]) == sorted(len(e) - 1 for e in expected if e)


def test_typed_rows_keep_line_breaks(spark, tmp_path):
    # A made-up export whose names hold line breaks, read in splits shorter than one record.
    rows = [(str(i), f"Name {i}\nFirst\n\"x\"", i / 2) for i in range(200)]
    text = "Nom;Note;Q01;A:Code;Code\n" + "".join(f'"{n.replace(chr(34), chr(34) * 2)}";{g};;"{c}";\n' for c, n, g in rows)
    (tmp_path / "exam_9.csv").write_text(text, encoding="utf-8")
    (tmp_path / "exam_10.csv").write_text("Nom;Note\nx;1\n", encoding="utf-8")
    with conf_override(spark, SMALL_SPLITS):
        got = read_raw_exports(spark, str(tmp_path), EXAM).orderBy("record_no").collect()
    assert [(r.exam_id, r.record_no, r.start_line, r.read_code, r.code, r.name, r.grade) for r in got] == [
        (9, i + 1, 1 + 3 * i, c, None, n, g) for i, (c, n, g) in enumerate(rows)
    ]
