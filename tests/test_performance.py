"""Questions to stored figures and to the run log, with results worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from deployment import DAILY, MINIMAL_HEADER, account, build, csv_file

from adledger.operators import performance
from adledger.plans import catalog

WEEKLY, CONVERSION = "위클리키워드SA_RAW", "데일리전환SA_RAW"


def test_keywords_that_cost_without_converting(spark, data_dir):
    header = ["주별", "캠페인", "광고그룹", "키워드", "클릭수", "총비용", "총 전환수"]
    rows = [
        ["2026.05.04.(월)주", "C", "G", "shoe", "1", "1,000", "0"],
        ["2026.05.11.(월)주", "C", "G", "shoe", "1", "500", "2"],
        ["2026-05-18", "Ｃ", "G", "shoe", "3", "200", "0"],
        ["2026.05.18.", "C", "G", "shoe", "", "50.0", ""],
        ["2026.05.25.", "C", "", "hat", "1", "70", "0"],
        ["2026.05.25.", "C", "G", "sock", "1", "0", "0"],
        ["", "C", "G", "hat", "1", "70", "0"],
    ]
    base = build(data_dir, [account(2, "1", "b")], [(1, "b", WEEKLY, header)], [(1, n, r) for n, r in enumerate(rows, 2)], [])
    found = {tuple(r) for r in catalog.wasted_keywords(spark, base).collect()}
    assert found == {("b", "C", "G", "shoe", dt.date(2026, 5, 11), 1, 3, Decimal(250)), ("b", "C", None, "hat", None, 1, 1, Decimal(70))}


def test_reports_that_disagree(spark):
    day = lambda n: dt.date(2026, 5, n)
    schema = "book_id string, report_date date, campaign string, ad_group string, conversions bigint, revenue decimal(20,2)"
    table = lambda rows: spark.createDataFrame([(*r[:-1], None if r[-1] is None else Decimal(r[-1])) for r in rows], schema)
    daily = [
        ("b", day(1), "C", "G", 9, 1), ("b", day(2), "C", "G", 1, 100), ("b", day(2), "C", "G", 1, 100), ("b", day(3), "C", None, 1, 100),
        ("b", day(4), "C", "H", 2, None), ("only", day(2), "C", "G", 1, 1), ("b", None, "C", "G", 5, 5),
    ]
    detail = [("b", day(2), "C", "G", 2, 201), ("b", day(3), "C", None, 1, 102), ("b", day(4), "C", "I", 1, 0), ("b", day(4), "C", "H", 2, 0)]
    found = performance.reconcile_conversions(table(daily), table(detail)).collect()
    assert {tuple(r) for r in found} == {("b", day(3), "C", None, 1, 1, 100, 102), ("b", day(4), "C", "I", 0, 1, 0, 0)}


def test_what_became_of_logged_reports(spark, data_dir):
    new, old = ["2026.05.23.", "B", "1"], ["2026.05.22.", "A", "1"]
    file = lambda account_id, time, rows: (f"{account_id}_{DAILY}_20260524_{time}.csv", csv_file(DAILY, account_id, MINIMAL_HEADER, rows), None)
    base = build(
        data_dir,
        [account(i, str(i), f"book-{i}") for i in (1, 2)],
        [(i, f"book-{i}", DAILY, MINIMAL_HEADER) for i in (1, 2)],
        [(i, 2, old) for i in (1, 2)],
        [file("1", "090000", [old, new]), file("1", "100000", [new]), file("2", "090000", [old]), (f"3_{DAILY}_20260524_090000.csv", b"", None)],
    )
    sample = pd.read_parquet(f"{data_dir}/sf0.001/run_outcomes.parquet").iloc[:1]
    log = [("1", "20260524_1_all", True, True), ("1", "20260524_1_all", False, False), (" 2 ", "20260524_1_all", True, False), ("3", "20260524_1_all", False, False),
           ("4", "20260524_1_all", True, True), ("5", "20260524_1_all", None, False), ("5", "20260524_1_dryrun", True, False), ("6", "x", True, False)]
    rows = pd.concat([sample] * len(log), ignore_index=True).assign(outcome_id=range(len(log)), report_name=DAILY, tab=DAILY)
    rows[["account_id", "run_id", "success", "file_deleted"]] = log
    rows.to_parquet(f"{base}/run_outcomes.parquet")
    found = {r.account_id: (r.logged_ok, r.files, r.delivered_keys, r.missing_keys, r.finding) for r in catalog.verify_recorded_loads(spark, base).collect()}
    assert found == {
        "1": (True, 2, 2, 1, "rows_missing"), "2": (True, 1, 1, 0, "complete"), "3": (False, 1, 0, 0, "unusable"),
        "4": (True, 0, 0, 0, "deleted"), "5": (False, 0, 0, 0, "no_file"),
    }
