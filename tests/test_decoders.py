"""Decoding of report exports: encodings, layouts, broken files, XLSX and ZIP members.

All file contents here are made up for the tests, including the deliberately broken ones.
"""

import io
import tracemalloc
import zipfile
from collections import deque

from adledger.sources.decoders import EMPTY, PARSE_ERROR, decode_file

TITLE = "데일리SA_RAW(2026.05.20.~2026.05.20.),1000001"


def csv_bytes(lines, encoding="utf-8"):
    return ("\r\n".join(lines) + "\r\n").encode(encoding)


def test_utf8_with_and_without_bom():
    plain = decode_file("a.csv", csv_bytes([TITLE, "일별,캠페인,수입", "2026.05.20.,A,100"]))
    bom = decode_file("a.csv", "﻿".encode() + csv_bytes([TITLE, "일별,캠페인,수입", "2026.05.20.,A,100"]))
    for d in (plain, bom):
        assert d.error_type is None
        assert d.header == ["일별", "캠페인", "수입"]
        assert d.rows == [["2026.05.20.", "A", "100"]]
        assert d.title[0].startswith("데일리SA_RAW(")


def test_cp949_only_character():
    d = decode_file("a.csv", csv_bytes([TITLE, "일별,캠페인", "2026.05.20.,똠방"], encoding="cp949"))
    assert d.error_type is None and d.rows == [["2026.05.20.", "똠방"]]


def test_euc_kr():
    d = decode_file("a.csv", csv_bytes([TITLE, "일별,캠페인", "2026.05.20.,가나"], encoding="euc-kr"))
    assert d.rows == [["2026.05.20.", "가나"]]


def test_empty_and_broken_files():
    assert decode_file("a.csv", b"").error_type == EMPTY
    assert decode_file("a.csv", csv_bytes([TITLE])).error_type == EMPTY
    assert decode_file("a.csv", b"\xff\xfe\x00\xd8bad\x81\x00").error_type == PARSE_ERROR
    assert decode_file("a.txt", csv_bytes([TITLE, "h"])).error_type == PARSE_ERROR
    assert decode_file("a.xls", b"\xd0\xcf\x11\xe0" + b"\x00" * 64).error_type == PARSE_ERROR
    assert decode_file("a.zip", b"PK\x03\x04corrupt").error_type == PARSE_ERROR
    header_only = decode_file("a.CSV", csv_bytes([TITLE, "일별,캠페인"]))
    assert header_only.error_type is None and header_only.rows == []


def test_short_long_blank_and_quoted_rows():
    d = decode_file(
        "a.csv",
        csv_bytes([TITLE, "일별,캠페인,수입", "2026.05.20.,A", "2026.05.20.,A,1,extra", ",,", '2026.05.20.,"쉼표, 있는\n캠페인",3']),
    )
    assert d.rows == [["2026.05.20.", "A", ""], ["2026.05.20.", "쉼표, 있는\n캠페인", "3"]]


def _xlsx(rows):
    """A minimal workbook: shared strings for text, inline numbers for digits."""
    strings, sheet_rows = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if v.isdigit():
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_xlsx_first_sheet():
    data = _xlsx([[TITLE], ["일별", "캠페인", "수입"], ["2026.05.20.", "A", "100"], [None, None, None], ["2026.05.21.", "B"], ["x", "y", "1", "overflow"]])
    d = decode_file("a.XLSX", data)
    assert d.error_type is None
    assert d.header == ["일별", "캠페인", "수입"]
    assert d.rows == [["2026.05.20.", "A", "100"], ["2026.05.21.", "B", ""]]


def test_zip_members():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("readme.txt", "not a report")
        z.writestr("report.csv", csv_bytes([TITLE, "일별,캠페인", "2026.05.20.,A"]))
        z.writestr("second.csv", csv_bytes([TITLE, "x", "y"]))
    d = decode_file("a.zip", buf.getvalue())
    assert d.member == "report.csv" and d.rows == [["2026.05.20.", "A"]]
    empty = io.BytesIO()
    with zipfile.ZipFile(empty, "w") as z:
        z.writestr("readme.txt", "nothing")
    assert decode_file("a.zip", empty.getvalue()).error_type == PARSE_ERROR


def test_long_csv_cell_keeps_its_file():
    from adledger.sources.decoders import decode_csv

    cell = "x" * 200_000
    assert decode_csv(f"title,1\r\na,b\r\n{cell},2\r\n".encode()).rows[0][0] == cell


def test_large_sheet_is_read_row_by_row():
    rows = [[TITLE], ["일별", "캠페인", "수입"], *([f"2026.05.{i % 28 + 1:02d}.", f"캠페인 {i}", str(i)] for i in range(30_000))]
    data = _xlsx(rows)
    tracemalloc.start()
    try:
        decoded = decode_file("a.xlsx", data)
        last = deque(decoded.records(), maxlen=1)[0]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert decoded.row_count == 30_000 and last == rows[-1]
    assert peak < 4 << 20  # the sheet's cells take over 10 MB as text objects


def test_missing_rows_of_a_sheet():
    with_gap = _xlsx([[TITLE], ["일별", "캠페인"], ["2026.05.20.", "A"]])
    source = zipfile.ZipFile(io.BytesIO(with_gap))
    moved = io.BytesIO()
    with zipfile.ZipFile(moved, "w") as out:
        for name in source.namelist():
            text = source.read(name)
            out.writestr(name, text.replace(b'r="3"', b'r="900000"').replace(b"A3", b"A900000").replace(b"B3", b"B900000"))
    decoded = decode_file("a.xlsx", moved.getvalue())
    assert decoded.rows == [["2026.05.20.", "A"]] and decoded.header == ["일별", "캠페인"]
