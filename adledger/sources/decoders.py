"""Per-file decoding of report exports, run inside Spark tasks.

A report export has a title record, a header record and data records. These helpers turn the
bytes of one file into that layout; Spark distributes the files over tasks (see ``landing``).
They use only the standard library, so executors need nothing beyond Python.
"""

from __future__ import annotations

import codecs
import csv
import io
import posixpath
import re
import zipfile
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from xml.etree import ElementTree

EMPTY = "EMPTY_REPORT_FILE"
PARSE_ERROR = "FILE_PARSE_ERROR"

# Encodings tried in order on a whole CSV file; the first that decodes wins.
CSV_ENCODINGS = ("utf-8-sig", "euc-kr", "cp949")


@dataclass
class Decoded:
    """The layout of one file, title, header and number of kept data rows, or an error.

    A large file is read once to learn this and again, record by record, for ``records``, so that no more
    than a few of its rows are held at a time. The rows of a small one are kept.
    """

    error_type: str | None = None
    title: list[str] = field(default_factory=list)
    header: list[str] = field(default_factory=list)
    row_count: int = 0
    records: Callable[[], Iterator[list[str]]] = lambda: iter(())
    member: str | None = None

    @property
    def rows(self) -> list[list[str]]:
        return list(self.records())


def kept_records(records: Iterator[list[str]], width: int, strict_long: bool) -> Iterator[list[str]]:
    """Data records of a header's width: short ones filled up, long and all-blank ones left out.

    Without ``strict_long``, a record is long only if it has text beyond the header.
    """
    for record in records:
        if len(record) > width and (strict_long or any(record[width:])):
            continue
        record = record[:width] + [""] * (width - len(record))
        if any(record):
            yield record


def _describe(read: Callable[[], Iterator[list[str]]], strict_long: bool, size: int) -> Decoded:
    """The layout of a file whose records ``read`` goes through from the start."""
    records = read()
    title, header = next(records, None), next(records, None)
    if header is None:
        return Decoded(error_type=EMPTY)
    if size <= SMALL_FILE:
        rows = list(kept_records(records, len(header), strict_long))
        return Decoded(None, title, header, len(rows), lambda: iter(rows))
    count = sum(1 for _ in kept_records(records, len(header), strict_long))
    return Decoded(None, title, header, count, lambda: kept_records(islice(read(), 2, None), len(header), strict_long))


# Exports of up to this size, unpacked, are read at once, which is several times faster than row by row.
SMALL_FILE = 1 << 20

# Cells of exports may be longer than the reader's default limit of 131,072 characters.
csv.field_size_limit(2**31 - 1)
_CHUNK = 1 << 20


def _is_encoded(data: bytes, encoding: str) -> bool:
    decoder = codecs.getincrementaldecoder(encoding)()
    try:
        for start in range(0, len(data), _CHUNK):
            decoder.decode(data[start : start + _CHUNK])
        decoder.decode(b"", final=True)
        return True
    except UnicodeDecodeError:
        return False


def csv_encoding(data: bytes) -> str | None:
    """The first encoding that all of ``data`` fits."""
    return next((encoding for encoding in CSV_ENCODINGS if _is_encoded(data, encoding)), None)


def decode_csv(data: bytes) -> Decoded:
    """RFC 4180 records of a CSV in UTF-8 (BOM dropped), EUC-KR or CP949."""
    if len(data) == 0:
        return Decoded(error_type=EMPTY)
    encoding = csv_encoding(data)
    if encoding is None:
        return Decoded(error_type=PARSE_ERROR)
    try:
        return _describe(lambda: csv.reader(io.TextIOWrapper(io.BytesIO(data), encoding, newline=""), strict=True), True, len(data))
    except csv.Error:
        return Decoded(error_type=PARSE_ERROR)


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_CELL, _VALUE, _INLINE, _TEXT, _RUN = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "v", "is", "t", "r"))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    """Text of an inline or shared string item: plain text or rich-text runs, no phonetics."""
    parts = []
    for child in node:
        if child.tag == _TEXT:
            parts.append(child.text or "")
        elif child.tag == _RUN:
            t = child.find(_TEXT)
            parts.append((t.text or "") if t is not None else "")
    return "".join(parts)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise ValueError("workbook has no sheet")
    rid = sheet.get(f"{{{_REL_NS}}}id")
    target = None
    try:
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall(f"{{{_PKG_REL_NS}}}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
    except KeyError:
        target = None
    if not target:
        return "xl/worksheets/sheet1.xml"
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def _elements(zf: zipfile.ZipFile, member: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements named ``tag`` of an XML member one by one; in a large one, each is gone when the next is asked for."""
    with zf.open(member) as file:
        if zf.getinfo(member).file_size <= SMALL_FILE:
            yield from ElementTree.parse(file).iter(f"{{{_NS['m']}}}{tag}")
        else:
            yield from _streamed(file, tag)


def _streamed(file, tag: str) -> Iterator[ElementTree.Element]:
    around: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(file, ("start", "end")):
        if event == "start":
            around.append(element)
            continue
        around.pop()
        if element.tag == f"{{{_NS['m']}}}{tag}":
            yield element
            around[-1].clear()


class _Strings:
    """The shared strings of a workbook, end to end in one buffer."""

    def __init__(self) -> None:
        self.text, self.ends = bytearray(), array("Q", [0])

    def append(self, value: str) -> None:
        self.text += value.encode("utf-8", "surrogatepass")
        self.ends.append(len(self.text))

    def __getitem__(self, place: int) -> str:
        if not 0 <= place < len(self.ends) - 1:
            raise IndexError(place)
        return self.text[self.ends[place] : self.ends[place + 1]].decode("utf-8", "surrogatepass")


def _sheet_cells(row: ElementTree.Element, shared: _Strings) -> list[str]:
    """Stored text of a row's cells up to the last one with text, gaps as ''."""
    cells: list[str] = []
    next_col = 1
    for c in row.findall(_CELL):
        m = _CELL_REF.match(c.get("r") or "")
        col = _column_index(m.group(1)) if m else next_col
        next_col = col + 1
        if c.get("t") == "inlineStr":
            node = c.find(_INLINE)
            value = _text_of(node) if node is not None else ""
        else:
            v = c.find(_VALUE)
            value = v.text or "" if v is not None else ""
            if c.get("t") == "s" and value != "":
                value = shared[int(value)]
        if value:
            cells += [""] * (col - len(cells))
            cells[col - 1] = value
    return cells


def _sheet_records(data: bytes, shared: _Strings) -> Iterator[list[str]]:
    """Rows of the first worksheet. Of missing rows, only those before the data count, as blank records."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        next_row = 1
        for row in _elements(zf, _first_sheet_path(zf), "row"):
            number = int(row.get("r") or next_row)
            if number < next_row:
                raise ValueError(f"row {number} comes after row {next_row - 1}")
            yield from ([] for _ in range(next_row, min(number, 3)))
            yield _sheet_cells(row, shared)
            next_row = number + 1


def decode_xlsx(data: bytes) -> Decoded:
    """First worksheet: row 1 title, row 2 header (width = its last non-empty cell), data."""
    if len(data) == 0:
        return Decoded(error_type=EMPTY)
    shared = _Strings()
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            if "xl/sharedStrings.xml" in zf.namelist():
                for item in _elements(zf, "xl/sharedStrings.xml", "si"):
                    shared.append(_text_of(item))
            size = sum(member.file_size for member in zf.infolist())
        return _describe(lambda: _sheet_records(data, shared), False, size)
    except Exception:
        return Decoded(error_type=PARSE_ERROR)


def decode_zip(data: bytes) -> Decoded:
    """The first member, in archive order, whose name ends in .csv or .xlsx."""
    if len(data) == 0:
        return Decoded(error_type=EMPTY)
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            member = next((n for n in zf.namelist() if n.lower().endswith((".csv", ".xlsx"))), None)
            if member is None:
                return Decoded(error_type=PARSE_ERROR)
            inner = zf.read(member)
    except Exception:
        return Decoded(error_type=PARSE_ERROR)
    out = decode_csv(inner) if member.lower().endswith(".csv") else decode_xlsx(inner)
    out.member = member
    return out


def extension_of(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""


def decode_file(path: str, data: bytes | None) -> Decoded:
    """Decode one landed file by its lower-cased extension."""
    data = data or b""
    if len(data) == 0:
        return Decoded(error_type=EMPTY)
    ext = extension_of(path)
    if ext == "csv":
        return decode_csv(data)
    if ext == "xlsx":
        return decode_xlsx(data)
    if ext == "zip":
        return decode_zip(data)
    return Decoded(error_type=PARSE_ERROR)
