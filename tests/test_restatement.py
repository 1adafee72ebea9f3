"""Corrected figures and tabs that a backlog creates. All rows are made up for the tests."""

from decimal import Decimal

from deployment import DAILY, account, build, csv_file

from adledger.plans import catalog

HEADER = ["날짜", "캠페인", "노출수", "총비용"]


def _file(second, header, rows):
    return f"1000001_{DAILY}_20260524_0900{second:02d}.csv", csv_file(DAILY, "1000001", header, rows), None


def test_latest_delivery_is_compared_with_the_stored_figures(spark, data_dir):
    stored = [["2026.05.22.", "A", "1,000.0", "50"], ["2026.05.22.", "B", "7", ""]]
    files = [
        _file(1, HEADER, [["2026-05-22", "A", "999", "50"], ["2026-05-22", "B", "7", "n/a"]]),
        _file(2, HEADER, [["2026-05-22", "A", "1000", "60.5"], ["2026-05-23", "C", "1", "1"]]),
    ]
    base = build(data_dir, [account(1, "1000001", "book-1")], [(1, "book-1", DAILY, HEADER)], [(1, n, r) for n, r in enumerate(stored, 2)], files)
    found = catalog.restated_figures(spark, base).collect()
    assert [(r.measure, r.stored_row_no, r.row_no, r.stored_value, r.delivered_value) for r in found] == [
        ("cost", 2, 1, Decimal("50.00"), Decimal("60.50"))
    ]
    assert found[0].path.endswith("02.csv")


def test_a_created_tab_keeps_the_header_of_its_first_file(spark, data_dir):
    files = [
        _file(1, HEADER, [["2026.05.22.", "A", "1", "1"]]),
        _file(2, ["캠페인", "날짜", "노출수"], [["A", "2026.05.22.", "1"], ["B", "2026.05.23.", "1"]]),
        _file(3, [*HEADER, "광고그룹"], [["2026.05.24.", "A", "1", "1", "x"]]),
    ]
    base = build(data_dir, [account(1, "1000001", "book-1")], [(9, "book-9", DAILY, HEADER)], [(9, 2, ["2026.05.22.", "A", "1", "1"])], files)
    found = catalog.replay_backlog(spark, base).collect()
    # The third file has a column that the new tab can't take.
    assert sorted((r.path[-6:-4], r.row_no, r.verdict) for r in found) == [("01", 1, "append"), ("02", 1, "duplicate"), ("02", 2, "append")]
