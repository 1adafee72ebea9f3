"""Loads into the history store: repeated and later batches, logs and snapshots. All rows are made up for the tests."""

from deployment import DAILY, MINIMAL_HEADER, account, build, csv_file
from pyspark.sql import functions as F

from adledger.plans import catalog, run
from adledger.sinks.store import HistoryStore, scratch_store_path
from adledger.sources.landing import Landing
from adledger.sources.tables import Tables


def _folder(data_dir):
    rows = [["2026.05.23.", "A", "1"], ["2026.05.23.", "B", "2"]]
    return build(
        data_dir,
        [account(2, "1000001", "book-1")],
        [(1, "book-1", DAILY, MINIMAL_HEADER)],
        [(1, 2, ["2026.05.22.", "A", "1"])],
        [(f"1000001_{DAILY}_20260524_090000.csv", csv_file(DAILY, "1000001", MINIMAL_HEADER, rows), None)],
    )


def _load(tables, store, batch_id):
    run.Load(tables, store, [batch_id], catalog.clock(tables)).commit()
    return sorted((r.target_id, r.row_no, tuple(r.cells), r.batch_id) for r in store.rows().collect())


def test_a_repeated_batch_keeps_its_rows_and_a_later_one_adds_none(spark, data_dir):
    tables, store = Tables(spark, _folder(data_dir)), HistoryStore(spark, scratch_store_path(spark, "test"))
    first = _load(tables, store, "a")
    assert [(row[1], row[2][1]) for row in first] == [(3, "A"), (4, "B")]
    assert _load(tables, store, "a") == first
    assert _load(tables, store, "b") == first


def test_history_after_a_retry(spark, data_dir):
    rows = catalog.load_batch_retry(spark, _folder(data_dir)).collect()
    assert sorted((r.row_no, r.batch_id or "") for r in rows) == [(2, ""), (3, "retry-1"), (4, "retry-1")]


def test_appended_rows_hold_their_write_window(spark, data_dir):
    found = catalog.append_rows(spark, _folder(data_dir)).orderBy("row_no").collect()
    assert [len(r.cells) for r in found] == [3, 3]


def test_summary_is_one_row(spark, data_dir):
    assert catalog.run_summary(spark, f"{data_dir}/sf0.001").count() == 1


def test_every_stored_row_has_a_key(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    keys = catalog.build_row_keys(spark, base).where(F.col("origin") == "history")
    tables = Tables(spark, base)
    assert keys.count() == tables.sheet_rows.join(tables.sheet_tabs.select("target_id"), "target_id", "left_semi").count()


def _two_deliveries(data_dir):
    """Two account rows share an id, so the day's file serves both; another file is a day older."""
    rows = [["2026.05.23.", "A", "1"], ["2026.05.23.", "B", "2"]]
    return build(
        data_dir,
        [account(2, "1000001", "book-1", last_result="실패"), account(3, "1000001", "book-1"), account(4, "1000002", "book-2", last_result="성공")],
        [(1, "book-1", DAILY, MINIMAL_HEADER)],
        [(1, 2, ["2026.05.21.", "A", "1"])],
        [
            (f"1000001_{DAILY}_20260524_090000.csv", csv_file(DAILY, "1000001", MINIMAL_HEADER, rows), None),
            (f"1000001_{DAILY}_20260523_090000.csv", csv_file(DAILY, "1000001", MINIMAL_HEADER, [["2026.05.22.", "A", "1"]]), None),
        ],
    )


def test_daily_run_loads_claimed_files_once(spark, data_dir):
    tables, store = Tables(spark, _two_deliveries(data_dir)), HistoryStore(spark, scratch_store_path(spark, "test"))
    day = catalog.report_day(Landing(tables.landing_files))
    items = run.run_accounts(tables, store, day, catalog.clock(tables)).collect()
    loaded = [(r.account_row, r.status, r.rows_written) for r in items if r.path]
    assert sorted(loaded) == [(2, "ACTUAL_WRITE_SUCCESS", 2), (3, "NO_DATA_SUCCESS", 0)]
    assert sorted(r.cells[1] for r in store.rows().collect()) == ["A", "B"]


def test_run_of_chosen_accounts(spark, data_dir):
    base = _two_deliveries(data_dir)
    failed = catalog.run_selected_accounts(spark, base).collect()
    assert {r.account_id for r in failed} == {"1000001"}
    ids = spark.createDataFrame([("1000002",), ("9",)], "account_id string")
    chosen = catalog.run_selected_accounts(spark, base, ids, dry_run=True).collect()
    assert {(r.kind, r.account_id, r.rows_written) for r in chosen} == {("job", "1000002", 0), ("unknown", "9", 0)}


def test_weekly_figures(spark, data_dir):
    header = ["날짜", "캠페인유형", "노출수", "클릭수", "총비용"]
    rows = [["2026.05.18.", "P", "100", "10", "1,000"], ["2026-05-24", "P", "100", "", "500"], ["2026.05.25.", "P", "0", "5", "3000"], ["", "P", "7", "7", "7"]]
    base = build(data_dir, [account(2, "1000001", "book-1")], [(1, "book-1", DAILY, header)], [(1, n, r) for n, r in enumerate(rows, 2)], [])
    found = catalog.weekly_performance(spark, base).orderBy("week_start").collect()
    assert [(str(r.week_start), r.week_label, r.impressions, r.clicks, float(r.cost)) for r in found] == [
        ("2026-05-18", "05월 3주", 200, 10, 1500.0), ("2026-05-25", "05월 4주", 0, 5, 3000.0)
    ]
    assert [(r.ctr, r.cpc, r.roas, r.cost_change) for r in found] == [(0.05, 150.0, 0.0, None), (None, 600.0, 0.0, 1.0)]


def test_missing_days_and_files_that_could_fill_them(spark, data_dir):
    stored = [["2026.05.18.", "A", "1"], ["2026.05.21.", "A", "1"]]
    name = f"1000001_{DAILY}_20260524_090000.csv"
    delivered = [["2026.05.20.", "A", "1"], ["2026.05.20.", "B", "1"], ["2026.05.21.", "A", "1"]]
    base = build(
        data_dir,
        [account(2, "1000001", "book-1")],
        [(1, "book-1", DAILY, MINIMAL_HEADER)],
        [(1, n, r) for n, r in enumerate(stored, 2)],
        [(name, csv_file(DAILY, "1000001", MINIMAL_HEADER, delivered), None)],
    )
    found = catalog.plan_backfill(spark, base).orderBy("period_start").collect()
    assert [(str(r.period_start), r.available_rows, r.files, r.backfill) for r in found] == [
        ("2026-05-19", 0, [], False), ("2026-05-20", 2, [f"/landing/{name}"], False)
    ]
    filled = catalog.fill_missing_periods(spark, base).orderBy("key").collect()
    assert [(str(r.period_start), r.row_no, r.cells[1]) for r in filled] == [("2026-05-20", 1, "A"), ("2026-05-20", 2, "B")]
