"""Versions of the history store: overlapping, repeated and split loads. All rows are made up for the tests."""

import datetime as dt

import pytest
from deployment import DAILY, MINIMAL_HEADER, account, build, csv_file
from pyspark.sql import functions as F

from adledger.functions.text import KEY_SEPARATOR
from adledger.operators.incremental import days_of_keys
from adledger.operators.row_index import date_marks
from adledger.plans import catalog, run
from adledger.sinks.keys import BEFORE_STORE, known_keys
from adledger.sinks.store import HistoryStore, OverlappingLoad, scratch_store_path
from adledger.sources.tables import Tables
from adledger.streaming.ingest import ingest_table_as_stream, stage_arrivals

ROWS = (
    "target_id bigint, row_no bigint, cells array<string>, key string, key_parts map<string,string>, report_date date, "
    "loaded_on date, start_col int, width int, batch_id string, stored_date date"
)
TABS = "target_id bigint, book_id string, tab string, headers array<string>, batch_id string"
DAY = dt.date(2026, 5, 20)


def _write(store, batch, target, day, version, new_tab=False):
    """One row dated ``day`` days after the first, by a load that has read ``target`` at ``version``."""
    date = DAY + dt.timedelta(days=day)
    rows = store.spark.createDataFrame([(target, 2, [str(date)], None, None, date, None, 1, 1, batch, date)], ROWS)
    tabs = store.spark.createDataFrame([(target, "b", "t", ["d"], batch)] if new_tab else [], TABS)
    return store.write_batches([batch], rows, tabs, rows.select("target_id"), version)


def _marks(store):
    return {r.target_id: (r.mark - DAY).days for r in date_marks(store.index()).collect()}


def test_second_of_two_loads_sees_a_change_of_its_tabs(spark):
    store = HistoryStore(spark, scratch_store_path(spark, "test"))
    _write(store, "a", 1, 0, version=0)
    _write(store, "b", 2, 1, version=0)  # another tab: takes the next version
    assert store.latest_version() == 2
    with pytest.raises(OverlappingLoad):
        _write(store, "c", 1, 2, version=0)
    assert _marks(store) == {1: 0, 2: 1}  # nothing of the load that came too late
    _write(store, "c", 1, 2, version=2)
    assert _marks(store) == {1: 2, 2: 1}
    _write(store, "d", 7, 0, version=3, new_tab=True)
    with pytest.raises(OverlappingLoad):
        _write(store, "e", 8, 0, version=3, new_tab=True)


def test_repeated_batch_keeps_its_place(spark):
    store = HistoryStore(spark, scratch_store_path(spark, "test"))
    _write(store, "a", 1, 5, version=0)
    _write(store, "b", 1, 7, version=1)
    assert store.before("a").rows().count() == 0  # as when it was first loaded
    _write(store, "a", 1, 6, version=2)
    assert store.before("b").rows().count() == 1 and store.before("c").rows().count() == 2
    assert _marks(store.before("b")) == {1: 6}
    assert HistoryStore(spark, store.root, version=2).rows().agg(F.min("report_date")).first()[0] == DAY + dt.timedelta(days=5)
    scanned = store.rows().groupBy("target_id").agg(F.max("report_date").alias("mark")).first()
    assert _marks(store) == {scanned.target_id: (scanned.mark - DAY).days}


def test_files_do_not_grow_in_number_with_the_tabs(spark):
    store = HistoryStore(spark, scratch_store_path(spark, "test"))
    rows = spark.range(1, 201).selectExpr(
        "id as target_id", "2L as row_no", "array('a') as cells", "string(null) as key", "map('', '') as key_parts", "date(null) as report_date",
        "date(null) as loaded_on", "1 as start_col", "1 as width", "'a' as batch_id", "date(null) as stored_date",
    )
    store.write_batches(["a"], rows, spark.createDataFrame([], TABS), rows.select("target_id"), 0)
    assert store.rows().select("target_id").distinct().count() == 200
    assert len(store.rows().inputFiles()) < 50


def test_stored_rows_are_keyed_once(spark):
    store = HistoryStore(spark, scratch_store_path(spark, "test"))
    _write(store, "a", 1, 0, version=0)
    before = spark.createDataFrame([(1, ["2026.05.01."], BEFORE_STORE), (2, ["x"], BEFORE_STORE)], "target_id bigint, cells array<string>, attempt string")
    rows = before.unionByName(store.rows().select("target_id", "cells", "attempt"))
    lists = spark.createDataFrame([(1, [(1, "date")], ["date"])], "target_id bigint, role_pos array<struct<pos:int,role:string>>, key_roles array<string>")
    expected = ["date=2026-05-01", "date=2026-05-20"]
    assert sorted(r.key for r in known_keys(store, rows, lists, 10).collect()) == expected
    # With the cells gone, the keys can only come from the store.
    assert sorted(r.key for r in known_keys(store, rows.withColumn("cells", F.array(F.lit("?"))), lists, 10).collect()) == expected


def test_only_rows_of_the_dates_of_a_load_are_keyed(spark):
    store = HistoryStore(spark, scratch_store_path(spark, "test"))
    cells = ["2026.05.01.", "2026. 5. 2.", "２０２６-05-03", "2026-05-04"]
    rows = spark.createDataFrame([(1, [cell], BEFORE_STORE) for cell in cells], "target_id bigint, cells array<string>, attempt string")
    lists = spark.createDataFrame([(1, [(1, "date")], ["date"])], "target_id bigint, role_pos array<struct<pos:int,role:string>>, key_roles array<string>")
    days = lambda *dates: days_of_keys(spark.createDataFrame([(f"campaign=A{KEY_SEPARATOR}date={date}",) for date in dates], "key string"))
    found = lambda *dates: {r.key[-2:] for r in known_keys(store, rows, lists, 10, days(*dates)).collect()}
    # A date in full-width digits is only known once the cell is normalized, so that row is always keyed.
    assert found("2026-05-02") == {"02", "03"}
    assert found("2026-05-04", "2026-05-02") == {"02", "03", "04"}
    assert found("2026-05-04") == {"02", "03", "04"}


def test_a_listing_in_one_part_is_staged_by_all_tasks(spark, three_days):
    folder = scratch_store_path(spark, "arrivals")
    stage_arrivals(Tables(spark, three_days).landing_files.repartition(4), folder)
    staged = spark.read.parquet(folder)
    assert staged.count() == 5 and len(staged.inputFiles()) > 1


@pytest.fixture(scope="module")
def three_days(data_dir):
    """Deliveries of three days to a stored tab and to one that does not exist yet, with rows that come again."""
    rows = lambda *names: [[f"2026.05.{day}.", name, "1"] for day, name in names]
    file = lambda account_id, day, *names: (
        f"{account_id}_{DAILY}_202605{day}_090000.csv", csv_file(DAILY, account_id, MINIMAL_HEADER, rows(*names)), dt.datetime(2026, 5, day, 9)
    )
    return build(
        data_dir,
        [account(2, "1000001", "book-1"), account(3, "1000002", "book-2")],
        [(1, "book-1", DAILY, MINIMAL_HEADER)],
        [(1, 2, ["2026.05.20.", "A", "1"])],
        [
            file("1000001", 22, (20, "A"), (21, "A"), (21, "B")),
            file("1000001", 23, (21, "B"), (21, "C"), (22, "A")),
            file("1000001", 24, (23, "A"), (22, "Z")),
            file("1000002", 22, (21, "A")),
            file("1000002", 24, (21, "A"), (23, "B")),
        ],
    )


STORED = [(1, 3, "21", "A"), (1, 4, "21", "B"), (1, 5, "22", "A"), (1, 6, "23", "A"), (2, 2, "21", "A"), (2, 3, "23", "B")]


def _stored(rows):
    return sorted((r.target_id, r.row_no, r.cells[0][8:10], r.cells[1]) for r in rows.collect())


def test_missed_days_in_one_or_more_runs(spark, three_days):
    tables = Tables(spark, three_days)
    days = lambda *numbers: spark.createDataFrame([(dt.date(2026, 5, n),) for n in numbers], "day date")
    found = {}
    for name, parts in {"whole": [(21, 22, 23)], "split": [(21,), (22, 23), (22, 23)]}.items():
        store = HistoryStore(spark, scratch_store_path(spark, name))
        runs = [run.catch_up(tables, store, days(*part), catalog.clock(tables)).collect() for part in parts]
        found[name] = {tuple(r) for rows in runs for r in rows}
        assert _stored(store.rows()) == STORED
        assert {r.batch_id for r in store.rows().collect()} == {"day-2026-05-21", "day-2026-05-22", "day-2026-05-23"}
    assert found["whole"] == found["split"]
    assert sorted((r[0].day, r[7]) for r in found["whole"] if r[5]) == [(21, 1), (21, 2), (22, 1), (23, 1), (23, 1)]


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_in_any_split_equals_the_backlog(spark, three_days, parts):
    root = scratch_store_path(spark, "stream")
    assert _stored(ingest_table_as_stream(spark, three_days, root, parts)) == STORED
    if parts > 1:  # a restart finds nothing to load
        assert _stored(ingest_table_as_stream(spark, three_days, root, parts)) == STORED


def test_overlapping_loads_end_as_one_after_the_other(spark, three_days):
    outcomes = catalog.overlapping_loads(spark, three_days)
    assert len(set(outcomes.columns)) == len(outcomes.columns)
    found = outcomes.collect()
    rows = lambda name: [r for r in found if r.batch_id == name]
    alone = {r.path: r.rows_written for r in catalog.load_report_files(spark, three_days).collect()}
    assert {r.path: r.rows_written for r in rows("first")} == alone and sum(alone.values()) > 0
    assert all(r.rows_written == 0 and r.duplicate_rows + r.stale_rows == r.candidates for r in rows("second"))
