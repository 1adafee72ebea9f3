"""Cell-level cleaning rules: key normalization, dates, calendar labels, VAT, header norms."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adledger.functions.text import (
    has_visible_cell,
    normalize_key_values,
    norm_control,
    norm_log,
    norm_report,
    parse_report_date,
    remove_vat_cell,
    week_label,
    month_label,
    year_label,
)


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2026. 5. 1.", "2026-05-01"),
        ("2026/05/01", "2026-05-01"),
        ("Sale 2026-05-01", "2026-05-01"),
        ("2026.05.18.(월)주", "2026-05-18"),
        ("2026.02.30.", "2026-02-30"),
        ("22,210.0", "22210"),
        ("1.40", "1.4"),
        ("007", "7"),
        ("100", "100"),
        ("+5", "+5"),
        (".5", ".5"),
        ("-0.50", "-0.5"),
        ("Ａ  b", "A b"),
        ("﻿ 캠페인　A ", "캠페인 A"),
        ("", ""),
    ],
)
def test_key_cell_normalization(raw, expected):
    assert normalize_key_values(pa.array([raw, None])).to_pylist() == [expected, ""]


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2026.05.20.", dt.date(2026, 5, 20)),
        ("2026. 5. 1.", dt.date(2026, 5, 1)),
        ("2026.02.30.", None),
        ("0000-01-01", None),
        ("abc", None),
        ("", None),
        (None, None),
    ],
)
def test_report_date(spark, raw, expected):
    assert _one(spark, parse_report_date, raw) == expected


@pytest.mark.parametrize(
    "day, labels",
    [
        (dt.date(2026, 5, 20), ("2026", "05월", "05월 3주")),
        (dt.date(2026, 5, 1), ("2026", "05월", "04월 5주")),
        (dt.date(2026, 6, 29), ("2026", "06월", "07월 1주")),
        (dt.date(2025, 12, 29), ("2025", "12월", "01월 1주")),
        (None, ("", "", "")),
    ],
)
def test_calendar_labels(spark, day, labels):
    df = spark.createDataFrame([(day,)], "d date")
    row = df.select(year_label("d").alias("y"), month_label("d").alias("m"), week_label("d").alias("w")).first()
    assert (row.y, row.m, row.w) == labels


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1,100", "1000"),
        ("1100.0", "1000"),
        ("-22210", "-20191"),
        ("22210", "20191"),
        ("11000", "10000"),
        ("2200", "2000"),
        ("5500", "5000"),
        ("6", "5"),
        ("1000.5", "1000.5"),
        ("abc", "abc"),
        ("", ""),
    ],
)
def test_remove_vat(spark, raw, expected):
    assert _one(spark, remove_vat_cell, raw) == expected


def test_remove_vat_matches_integer_rule(spark):
    values = [str(n) for n in range(-3000, 3001, 7)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.o for r in df.select("v", remove_vat_cell(F.col("v")).alias("o")).collect()}
    for v in values:
        n = int(v)
        assert got[v] == str((20 * n + 11) // 22)


def test_header_profiles(spark):
    df = spark.createDataFrame([(" SA_구분 ",), ("﻿총비용",)], "h string")
    rows = df.select("h", norm_report("h").alias("r"), norm_log("h").alias("l"), norm_control("h").alias("c")).collect()
    by = {r.h: r for r in rows}
    assert by[" SA_구분 "].r == "sa구분"
    assert by[" SA_구분 "].c == "SA_구분"
    assert by["﻿총비용"].r == "총비용"
    assert by["﻿총비용"].l == "총비용"


def test_visible_cell_matches_trimming_each_cell(spark):
    """A row is non-blank when any cell is non-blank after Unicode trimming, as Python sees it."""
    rows = [
        ([],), (None,), ([None],), (["", " "],), (["\u3000", "\x1f", "\xa0\u2003"],), ([" a "],),
        (["", None, "x"],), (["\ufeff"],), (["\t\n", "0"],),
    ]
    df = spark.createDataFrame(rows, "c array<string>")
    got = [bool(r.v) for r in df.select(has_visible_cell("c").alias("v")).collect()]
    expected = [any((c or "").strip() for c in (cells or [])) for (cells,) in rows]
    assert got == expected


@pytest.mark.parametrize("cell, net", [("1,100", "1000"), ("1100.0", "1000"), ("1100.0000001", "1100.0000001"), ("1100.5", "1100.5"), ("-", "-"), ("", "")])
def test_vat_is_taken_from_whole_numbers_only(spark, cell, net):
    from adledger.functions.text import remove_vat_cell

    assert _one(spark, remove_vat_cell, cell) == net


@pytest.mark.parametrize("text, order", [("2.0", 2.0), (" 1e1 ", 10.0), ("5d", 999.0), ("0x1p3", 999.0), ("NaN", 999.0), ("", 999.0), ("-.5", -0.5)])
def test_run_order_takes_plain_numbers_only(spark, text, order):
    from adledger.operators import accounts

    assert _one(spark, accounts.run_order_value, text) == order


def test_column_letters(spark):
    from adledger.operators.incremental import column_letter

    cases = {1: "A", 26: "Z", 27: "AA", 52: "AZ", 53: "BA", 702: "ZZ", 703: "AAA", 728: "AAZ", 729: "ABA", 18278: "ZZZ"}
    rows = spark.createDataFrame([(n,) for n in cases], "n int").select("n", column_letter(F.col("n")).alias("letters")).collect()
    assert {r.n: r.letters for r in rows} == cases
