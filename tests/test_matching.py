"""Routing, header matching and the steps of a load, with results worked out by hand. All files are made up for the tests."""

import datetime as dt

import pytest
from deployment import DAILY, account, build, csv_file

from adledger.plans import catalog
from adledger.plans.load import LoadJob
from adledger.sources.tables import Tables

TAB = ["일자", "구분", "캠페인", "노출", "Year", "메모"]
FILE = ["일별", "캠페인유형", "캠페인", "노출수"]
LATE, ODD, BARE, NEW = (f"/landing/{name}.csv" for name in (
    f"1000001_{DAILY}_20260524_090000", f"1000001_{DAILY}_20260524_090100", f"1000001_{DAILY}_20260524_090200", f"1000002_{DAILY}_20260524_090300",
))
DAYS = {day: dt.date(2026, 5, day) for day in range(20, 25)}


@pytest.fixture(scope="module")
def base(data_dir):
    rows = [  # stored, too old, undated, new, new but older, repeated in the file
        ["2026.05.22.", "P", "Ａ", "5"], ["2026.05.21.", "P", "B", "5"], ["", "P", "C", "5"], ["2026.05.24.", "P", "D", "1,100"],
        ["2026.05.23.", "P", "D", "5"], ["2026-05-24", "P", "D", "7"],
    ]
    file = lambda path, account_id, header, rows: (path.rpartition("/")[2], csv_file(DAILY, account_id, header, [[f'"{c}"' for c in r] for r in rows]), None)
    return build(
        data_dir,
        [account(2, "1000001", "book-1"), account(3, "1000002", "book-2")],
        [(1, "book-1", DAILY, TAB)],
        [(1, 2, ["2026.05.22.", "P", "A", "1", "2026", ""]), (1, 5, ["2026.05.20.", "P", "A", "1"])],
        [
            file(LATE, "1000001", FILE, rows),
            file(ODD, "1000001", [*FILE, "새 열"], [["2026.05.24.", "P", "E", "1", "?"]]),
            file(BARE, "1000001", [*FILE, "새 열"], []),
            file(NEW, "1000002", FILE, [["2026.05.24.", "P", "A", "1"]]),
            (f"9_{DAILY}_20260524_090000.csv", csv_file(DAILY, "9", FILE, []), None),
        ],
    )


@pytest.fixture()
def rows_of(spark, base, job, monkeypatch):
    """Rows of a catalog job as tuples; all jobs share one load, so files are read once."""
    monkeypatch.setattr(catalog, "_job", lambda spark, base: job)
    return lambda name: sorted((tuple(r) for r in getattr(catalog, name)(spark, base).collect()), key=repr)


@pytest.fixture(scope="module")
def job(spark, base):
    return LoadJob(Tables(spark, base))


def of(path, rows):
    return [row[1:] for row in rows if row[0] == path]


def test_routes(rows_of):
    found = rows_of("resolve_destinations")
    assert of(LATE, found) == [(2, "book-1", DAILY, 1, False, "")] and of(NEW, found) == [(3, "book-2", DAILY, None, True, "")]
    assert [row[-1] for row in found if "/9_" in row[0]] == ["ACCOUNT_NOT_FOUND"]


def test_headers_and_keys(rows_of):
    found = of(LATE, rows_of("resolve_headers"))
    assert [(r[2], r[4]) for r in found] == [("일자", "일별"), ("구분", "캠페인유형"), ("캠페인", "캠페인"), ("노출", "노출수"), ("Year", None), ("메모", None)]
    assert of(LATE, rows_of("classify_key_columns")) == [(1, 1, "일자", "date"), (1, 2, "구분", "campaign_type"), (1, 3, "캠페인", "campaign")]


def test_columns_without_place(rows_of):
    assert rows_of("audit_column_coverage") == [(ODD, "uncovered", 5, "새 열"), (BARE, "uncovered", 5, "새 열")]
    outcomes = {r[0]: r[1:4] for r in rows_of("dry_run_report_files")}
    assert outcomes[ODD] == (1, "FAILED", "REPORT_WRITE_FAILED") and outcomes[BARE] == (1, "NO_DATA_SUCCESS", None)
    assert outcomes[LATE] == (1, "DRY_RUN_SUCCESS", None) and outcomes[NEW] == (None, "DRY_RUN_SUCCESS", None)


def test_conformed_rows_and_window(rows_of):
    assert of(LATE, rows_of("conform_rows"))[3] == (4, 1, ["2026.05.24.", "P", "D", "1,100", "2026", ""])
    assert of(LATE, rows_of("project_write_window"))[3] == (4, 1, 1, 4, ["2026.05.24.", "P", "D", "1,100"])
    assert len(of(ODD, rows_of("project_write_window"))) == 0


def test_verdicts_step_by_step(rows_of):
    numbers = lambda name, place=0: [row[place] for row in of(LATE, rows_of(name))]
    assert [row[-1] for row in of(LATE, rows_of("classify_rows"))] == ["duplicate", "stale", "append", "append", "append", "queued_duplicate"]
    assert numbers("drop_known_keys") == [2, 3, 4, 5, 6] and numbers("guard_stale_dates") == [3, 4, 5, 6]
    assert [row[3] for row in rows_of("first_per_key") if row[2] == LATE] == [2, 1, 5, 4, 3]
    key = next(row[2] for row in of(LATE, rows_of("classify_rows")) if row[0] == 4)
    assert key.split("\u001f") == ["date=2026-05-24", "campaign_type=P", "campaign=D"]


def test_order_place_and_stamp(rows_of):
    by_row = lambda name: {row[2]: row[3:] for row in rows_of(name) if row[1] == LATE}
    assert by_row("order_new_rows") == {5: (1,), 4: (2,), 3: (3,)}
    # Two rows are free behind the latest date, too few for three; so they go to the end.
    assert by_row("place_rows") == {5: (6,), 4: (7,), 3: (8,)}
    stamps = by_row("stamp_load_date")
    assert stamps == {5: (DAYS[24], "E"), 4: (None, None), 3: (None, None)}


def test_figures_of_files(rows_of):
    found = of(LATE, rows_of("append_stats"))
    assert found == [(1, 6, 1, 1, 1, 3, DAYS[22], ["date", "campaign_type", "campaign"])]
    assert of(BARE, rows_of("append_stats"))[0][1:6] == (0, 0, 0, 0, 0) and not of(ODD, rows_of("append_stats"))
    assert rows_of("high_water_marks") == [(1, DAYS[22])]
