"""XLSX workbooks as Spark rows.

Uploaded workbooks arrive as binary cells of a table. ``decode_workbooks`` turns every
workbook into positioned grid rows on the executors (``mapInArrow``), one workbook per
call of the decoder, so thousands of workbooks decode in parallel and a bad workbook
yields a status row instead of failing the job. ``workbook_bytes`` is the inverse, used by
the writers to hand back updated sheets.

Only the parts of the format that carry values are read: the first sheet in workbook
order (through the workbook relationships), shared and inline strings, numbers, booleans
and sparse cells. Styles and formatting are not kept.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections import deque
from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree as ET
from xml.parsers import expat
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copiste.session import land, ship_by_value

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
OFFICE_DOCUMENT = DOC_REL_NS + "/officeDocument"

_M = "{" + MAIN_NS + "}"
_ROW, _CELL, _VALUE, _INLINE, _TEXT, _PHONETIC = (f"{MAIN_NS} {name}" for name in ("row", "c", "v", "is", "t", "rPh"))
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_OOXML_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_SPECIAL_TEXT = re.compile(r"[&<>\x00-\x08\x0b-\x1f]|_x")  # what may need escaping


def _plain_cell(letters: str, row: str, text: str, kind: str) -> str:
    """Pattern of a cell as programs usually write it: an inline string, a value, or nothing."""
    return (
        rf'<c r="{letters}{row}"(?: s="[0-9]++")?'
        rf'(?: t="{kind.format("inlineStr")}"><is><t(?: xml:space="preserve")?>{text}</t></is></c>'
        rf'|(?: t="{kind.format("n|s|str|b|e")}")?(?:/>|><v>{text}</v></c>))'
    )


_PLAIN_TEXT = r"[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]*+"
_PLAIN_CELLS = re.compile(_plain_cell("([A-Z]++)", "[0-9]++", f"({_PLAIN_TEXT})", "({})"))
# A row of such cells, all of them numbered like the row.
_PLAIN_ROW = re.compile(
    r'<row r="([1-9][0-9]*+)"((?: [A-Za-z0-9:]++="[^"<&]*+")*+)>'
    rf'((?:{_plain_cell("[A-Z]++", chr(92) + "1", _PLAIN_TEXT, "(?:{})")})*+)</row>'
)
# Start of a sheet part in UTF-8 whose unprefixed elements are the format's own.
_PLAIN_START = re.compile(
    rb'(?:\xef\xbb\xbf)?(?:<\?xml version="1\.0"(?: encoding="(?i:utf-8)")?(?: standalone="(?:yes|no)")?\?>\s*)?'
    rb'<worksheet(?: xmlns:[A-Za-z0-9]+="[^"<&]*")* xmlns="' + re.escape(MAIN_NS.encode()) + rb'"[^<>]*>'
)
# Attribute that stands for the cells of a row already read.
_READ = "cells-read"
SHEET_BLOCK_BYTES = 1024 * 1024
# Workbook bytes decoded by one task, so that starting it costs little beside its work. Where that
# leaves cores idle, tasks are smaller, but not below the second figure.
TASK_BYTES = 2 * 1024 * 1024
LEAST_TASK_BYTES = 64 * 1024

GRID_SCHEMA = (
    "file_id bigint, exam_id bigint, row_idx bigint, cells array<string>, kinds array<string>, "
    "status string, detail string, n_rows bigint"
)

_ARROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("exam_id", pa.int64()),
        ("row_idx", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("kinds", pa.list_(pa.string())),
        ("status", pa.string()),
        ("detail", pa.string()),
        ("n_rows", pa.int64()),
    ]
)


class UnreadableWorkbook(Exception):
    """The bytes are not an XLSX workbook this reader understands."""


def number_text(value: str) -> str:
    """Shortest exact decimal text of a stored number, whole values without '.0'."""
    if len(value) < 16 and value.isascii() and value.isdigit() and value[0] != "0":
        return value
    f = float(value)
    if math.isnan(f) or math.isinf(f):
        return value
    if f == 0:
        return "0"
    text = repr(f)
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    if text.endswith(".0"):
        text = text[:-2]
    return text


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    out = ""
    n = index + 1
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def _unescape(text: str) -> str:
    """Text with ``_xHHHH_`` escapes resolved; half a surrogate pair is an error."""
    if "_x" not in text:
        return text
    units = _OOXML_ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)
    return units.encode("utf-16", "surrogatepass").decode("utf-16")


def _string_item(elem: ET.Element) -> str:
    """Text of a shared-string item or inline string: plain text or rich-text runs."""
    direct = elem.find(_M + "t")
    if direct is not None:
        return _unescape(direct.text or "")
    return _unescape("".join(t.text or "" for r in elem.findall(_M + "r") for t in r.findall(_M + "t")))


def _relationships(zf: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", name + ".rels")
    if rels_path not in zf.namelist():
        return {}
    root = ET.fromstring(zf.read(rels_path))
    out = {}
    for rel in root.iter("{" + PKG_REL_NS + "}Relationship"):
        target = rel.get("Target", "")
        if target.startswith("/"):
            resolved = target.lstrip("/")
        else:
            resolved = posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id", "")] = (rel.get("Type", ""), resolved)
    return out


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, list[str]]:
    root_rels = _relationships(zf, "")
    workbook = next((p for t, p in root_rels.values() if t == OFFICE_DOCUMENT), "xl/workbook.xml")
    if workbook not in zf.namelist():
        raise UnreadableWorkbook("no workbook part")
    wb = ET.fromstring(zf.read(workbook))
    sheets = wb.find(_M + "sheets")
    first = sheets.find(_M + "sheet") if sheets is not None else None
    if first is None:
        raise UnreadableWorkbook("workbook has no sheet")
    rels = _relationships(zf, workbook)
    rel_id = first.get("{" + DOC_REL_NS + "}id")
    if rel_id not in rels:
        raise UnreadableWorkbook("first sheet has no relationship")
    sheet_path = rels[rel_id][1]
    if sheet_path not in zf.namelist():
        raise UnreadableWorkbook("first sheet part is missing")
    shared: list[str] = []
    for rel_type, path in rels.values():
        if rel_type.endswith("/sharedStrings") and path in zf.namelist():
            sst = ET.fromstring(zf.read(path))
            shared = [_string_item(si) for si in sst.findall(_M + "si")]
    return sheet_path, shared


Cells = list[str | None]


def _put(texts: Cells, kinds: Cells, column: int, text: str, kind: str) -> None:
    if column >= len(texts):
        gap = [None] * (column + 1 - len(texts))
        texts += gap
        kinds += gap
    texts[column], kinds[column] = text, kind


class _SheetCells:
    """Cells of a sheet part, gathered while expat reads it.

    Expat calls back for every element, which takes most of the time of decoding. Rows in the
    usual form are therefore split by a pattern and reach expat as empty ones, in their place.
    """

    def __init__(self, shared: list[str]):
        self.shared = shared
        self.cells: dict[int, tuple[Cells, Cells]] = {}  # texts and kinds by row, up to its last cell
        self.columns: dict[str, int] = {}
        self.row = self.column = -1
        self.kind = ""
        self.text: list[str] = []
        self.held = False  # the cell has a value or an inline string
        self.phonetic = False
        self.split: deque[tuple[Cells, Cells]] = deque()  # cells of rows that expat is yet to reach
        self.parser = expat.ParserCreate(namespace_separator=" ")
        self.parser.buffer_text = True
        self.parser.StartElementHandler = self.start
        self.parser.EndElementHandler = self.end

    def read(self, part: IO[bytes]) -> None:
        """Read the part in blocks that end with a row."""
        rest, plain, seen = b"", True, 0
        while data := part.read(SHEET_BLOCK_BYTES):
            rows, end, rest = (rest + data).rpartition(b"</row>")
            block = rows + end
            if block and plain:
                if not seen:
                    start = _PLAIN_START.match(block)
                    plain, seen = start is not None, start.end() if start else 0
                    body = block[seen:]
                else:
                    body = block
                # Comments, CDATA, instructions and other namespaces may hide what looks like rows.
                plain = plain and not any(mark in body for mark in (b"<!", b"<?", b"xmlns"))
            self.parser.Parse(self.split_rows(block) if plain else block, False)
        self.parser.Parse(rest, True)

    def split_rows(self, block: bytes) -> bytes:
        try:
            return _PLAIN_ROW.sub(self.split_row, block.decode()).encode()
        except UnicodeDecodeError:
            return block  # expat tells what is wrong

    def split_row(self, row: re.Match[str]) -> str:
        texts: Cells = []
        kinds: Cells = []
        for letters, inline, text, kind, value in _PLAIN_CELLS.findall(row[3]):
            if inline:
                text, kind = _unescape(text) if "_x" in text else text, "text"
            elif value:
                text, kind = self.value(kind or "n", value)
            else:
                continue
            if letters not in self.columns:
                self.columns[letters] = column_index(letters)
            if self.columns[letters] == len(texts):
                texts.append(text)
                kinds.append(kind)
            else:
                _put(texts, kinds, self.columns[letters], text, kind)
        self.split.append((texts, kinds))
        return f'<row r="{row[1]}"{row[2]} {_READ}=""/>'

    def start(self, name: str, attributes: dict[str, str]) -> None:
        if name == _CELL:
            ref = attributes.get("r")
            if ref is None:
                self.column += 1
            else:
                m = _CELL_REF.match(ref)
                if m is None:
                    raise UnreadableWorkbook(f"bad cell reference {ref!r}")
                letters = m.group(1)
                if letters not in self.columns:
                    self.columns[letters] = column_index(letters)
                self.column, self.row = self.columns[letters], int(m.group(2)) - 1
            self.kind, self.text, self.held = attributes.get("t", "n"), [], False
        elif name == _VALUE or name == _TEXT and self.kind == "inlineStr" and not self.phonetic:
            self.parser.CharacterDataHandler = self.text.append
        elif name == _INLINE:
            self.held = True
        elif name == _PHONETIC:
            self.phonetic = True
        elif name == _ROW:
            r = attributes.get("r")
            self.row, self.column = int(r) - 1 if r else self.row + 1, -1
            if _READ in attributes:
                self.add_row(*self.split.popleft())

    def end(self, name: str) -> None:
        if name == _VALUE or name == _TEXT:
            self.parser.CharacterDataHandler = None
        elif name == _PHONETIC:
            self.phonetic = False
        elif name == _CELL:
            text = "".join(self.text)
            if text or self.held and self.kind == "inlineStr":
                _put(*self.cells.setdefault(self.row, ([], [])), self.column, *self.value(self.kind, text))

    def add_row(self, texts: Cells, kinds: Cells) -> None:
        if self.row in self.cells:
            for column, text in enumerate(texts):
                if text is not None:
                    _put(*self.cells[self.row], column, text, kinds[column])
        elif texts:
            self.cells[self.row] = texts, kinds

    def value(self, kind: str, text: str) -> tuple[str, str]:
        if kind == "s":
            return self.shared[int(text)], "text"
        if kind == "b":
            return "TRUE" if text.strip() in ("1", "true") else "FALSE", "bool"
        if kind in ("inlineStr", "str", "e", "d"):
            return _unescape(text), "text"
        return number_text(text), "number"


def _grid(cells: dict[int, tuple[Cells, Cells]]) -> list[tuple[Cells, Cells]]:
    """Every row from the top, all as wide as the widest."""
    width = max((len(texts) for texts, _ in cells.values()), default=0)
    rows = []
    for r in range(max(cells, default=-1) + 1):
        texts, kinds = cells.get(r, ([], []))
        gap = [None] * (width - len(texts))
        rows.append((texts + gap, kinds + gap) if gap else (texts, kinds))
    return rows


def read_first_sheet(content: bytes) -> list[tuple[Cells, Cells]]:
    """Rows of the first sheet, from row 1 to the last row holding a cell.

    Every row has one entry per column from A to the last column used in the sheet; an
    absent cell is None with kind None.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            sheet_path, shared = _first_sheet(zf)
            sheet = _SheetCells(shared)
            try:
                with zf.open(sheet_path) as part:
                    sheet.read(part)
            except expat.ExpatError:  # read again as it stands, for the right position in the message
                sheet = _SheetCells(shared)
                with zf.open(sheet_path) as part:
                    sheet.parser.ParseFile(part)
    except (UnreadableWorkbook, MemoryError):
        raise
    except Exception as exc:  # whatever is wrong with one workbook concerns that workbook only
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc
    return _grid(sheet.cells)


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        for file_id, exam_id, content in zip(cols["file_id"], cols["exam_id"], cols["content"]):
            out = {name: [] for name in _ARROW_SCHEMA.names}

            def summary(status: str, detail: str | None, n_rows: int) -> None:
                for name, value in (
                    ("file_id", file_id),
                    ("exam_id", exam_id),
                    ("row_idx", None),
                    ("cells", None),
                    ("kinds", None),
                    ("status", status),
                    ("detail", detail),
                    ("n_rows", n_rows),
                ):
                    out[name].append(value)

            if content is None or len(content) == 0:
                summary("no_content", None, 0)
            else:
                try:
                    rows = read_first_sheet(content)
                except UnreadableWorkbook as exc:
                    summary("unreadable", str(exc), 0)
                else:
                    n = len(rows)
                    out["file_id"] = [file_id] * n
                    out["exam_id"] = [exam_id] * n
                    out["row_idx"] = list(range(n))
                    out["cells"] = [texts for texts, _ in rows]
                    out["kinds"] = [kinds for _, kinds in rows]
                    for name in ("status", "detail", "n_rows"):
                        out[name] = [None] * n
                    summary("ok", None, len(rows))
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def decode_workbooks(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decode the ``content`` of every row of ``files`` (file_id, exam_id, content).

    Returns grid rows (``row_idx`` set) and one summary row per workbook (``row_idx`` null,
    ``status`` 'ok', 'no_content' or 'unreadable'). Decoding is CPU work, so the workbooks are
    first dealt out to one task per ``TASK_BYTES`` of them, or to two per core if those are more.
    """
    ship_by_value(__name__)
    files = files.select("file_id", "exam_id", "content")
    if partitions is None:
        size = files.agg(F.sum(F.octet_length("content"))).first()[0] or 0
        cores = files.sparkSession.sparkContext.defaultParallelism
        partitions = max(1, -(-size // TASK_BYTES), min(2 * cores, -(-size // LEAST_TASK_BYTES)))
    return files.repartition(partitions, "file_id").mapInArrow(_decode_batches, GRID_SCHEMA)


def land_decoded(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decode once and land the result, so every later plan reads the grid as a table."""
    return land(
        decode_workbooks(files, partitions),
        "roster_grid",
        # One workbook can be megabytes: keep Arrow batches of raw content small.
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"},
    )


def land_decoded_in_place(files: DataFrame) -> DataFrame:
    """The same for workbooks read from a folder, a few to a task: they are decoded there, without a shuffle."""
    ship_by_value(__name__)
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.files.openCostInBytes": str(TASK_BYTES // 16),
    }
    decoded = files.select("file_id", "exam_id", "content").mapInArrow(_decode_batches, GRID_SCHEMA)
    return land(decoded, "roster_grid", settings)


def _xml_text(text: str) -> str:
    if not _SPECIAL_TEXT.search(text):
        return text
    text = re.sub(r"_(?=x[0-9A-Fa-f]{4}_)", "_x005F_", text)  # text that looks like an escape
    text = re.sub(r"[\x00-\x08\x0b-\x1f]", lambda m: f"_x{ord(m.group(0)):04X}_", text)
    return escape(text)


def _cell_xml(ref: str, text: str | None, kind: str | None) -> str:
    if text is None:
        return ""
    if kind == "number":
        return f'<c r="{ref}"><v>{_xml_text(text)}</v></c>'
    if kind == "bool":
        return f'<c r="{ref}" t="b"><v>{1 if text == "TRUE" else 0}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_xml_text(text)}</t></is></c>'


_FIRST_COLUMNS = [column_letters(c) for c in range(256)]


def row_xml(index: int, texts: list | None, kinds: list | None) -> str:
    """A sheet row (0-based ``index``) with its cells; empty when it has none."""
    cells = "".join([
        _cell_xml(
            f"{_FIRST_COLUMNS[c] if c < 256 else column_letters(c)}{index + 1}", text, kinds[c] if kinds is not None else "text"
        )
        for c, text in enumerate(texts or []) if text is not None
    ])
    return f'<row r="{index + 1}">{cells}</row>' if cells else ""


def workbook_bytes(rows: Iterable[tuple[list, list]], sheet_name: str = "Feuille1") -> bytes:
    """A one-sheet XLSX workbook holding ``rows`` of (cell texts, cell kinds) from row 1."""
    return package([row_xml(r, texts, kinds) for r, (texts, kinds) in enumerate(rows)], sheet_name)


def package(parts: Iterable[str], sheet_name: str) -> bytes:
    """The workbook around the XML of its rows."""
    workbook = WorkbookBuilder(sheet_name)
    for part in parts:
        workbook.add(part)
    return workbook.finish()


_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_CONTENT_TYPES = (
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)


def _relationship(kind: str, target: str) -> str:
    return f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" Type="{kind}" Target="{target}"/></Relationships>'


class WorkbookBuilder:
    """A one-sheet XLSX workbook that compresses its rows as they come, so only compressed bytes are held."""

    def __init__(self, sheet_name: str):
        name = escape(sheet_name, {'"': "&quot;"})
        workbook = (
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{DOC_REL_NS}"><sheets>'
            f'<sheet name="{name}" sheetId="1" r:id="rId1"/></sheets></workbook>'
        )
        self.buffer = io.BytesIO()
        self.archive = zipfile.ZipFile(self.buffer, "w", zipfile.ZIP_DEFLATED)
        for part, xml in {
            "[Content_Types].xml": _CONTENT_TYPES,
            "_rels/.rels": _relationship(OFFICE_DOCUMENT, "xl/workbook.xml"),
            "xl/workbook.xml": workbook,
            "xl/_rels/workbook.xml.rels": _relationship(f"{DOC_REL_NS}/worksheet", "worksheets/sheet1.xml"),
        }.items():
            self.archive.writestr(part, _DECLARATION + xml)
        self.sheet = self.archive.open("xl/worksheets/sheet1.xml", "w")
        self.add(f'{_DECLARATION}<worksheet xmlns="{MAIN_NS}"><sheetData>')

    def add(self, xml: str) -> None:
        self.sheet.write(xml.encode())

    def finish(self) -> bytes:
        self.add("</sheetData></worksheet>")
        self.sheet.close()
        self.archive.close()
        return self.buffer.getvalue()
