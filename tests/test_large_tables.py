"""What keeps jobs within bounds on large tables: less work for stored rows, and little in each task. All rows are made up for the tests."""

import pytest
from deployment import DAILY, MINIMAL_HEADER, account, build, csv_file

from adledger.plans import catalog
from adledger.plans.load import LoadJob
from adledger.session import constant_rows
from adledger.sources import history
from adledger.sources.tables import Tables


@pytest.fixture(scope="module")
def two_tabs(data_dir):
    """Two accounts with the same stored rows, of which each gets a file for another day."""
    days = ["2026.05.20.", "2026.05.21.", "2026.05.22."]
    files = [
        (f"100000{n}_{DAILY}_20260524_090000.csv", csv_file(DAILY, f"100000{n}", MINIMAL_HEADER, [[days[n], "A", "1"], ["2026.05.23.", "A", "1"]]), None)
        for n in (1, 2)
    ]
    return build(
        data_dir, [account(n, f"100000{n}", f"book-{n}") for n in (1, 2)], [(n, f"book-{n}", DAILY, MINIMAL_HEADER) for n in (1, 2)],
        [(n, row, [day, "A", "1"]) for n in (1, 2) for row, day in enumerate([*days, days[0]], 2)], files,
    )


def test_stored_rows_are_keyed_for_the_dates_of_their_own_tab(spark, two_tabs):
    job = LoadJob(Tables(spark, two_tabs))
    assert sorted((r.target_id, r.cells[0]) for r in job.history_keyed.collect()) == [(1, "2026.05.21."), (2, "2026.05.22.")]
    assert sorted((r.target_id, r.row_no, r.verdict) for r in job.verdicts.collect()) == [(t, n, v) for t in (1, 2) for n, v in ((1, "duplicate"), (2, "append"))]


def test_latest_dates_need_no_row_index(spark, two_tabs):
    job = LoadJob(Tables(spark, two_tabs))
    marks = lambda job: sorted((r.target_id, str(r.mark)) for r in job.marks.collect())
    assert marks(job) == marks(LoadJob(Tables(spark, two_tabs), indexed=True)) == [(1, "2026-05-22"), (2, "2026-05-22")]
    assert "row_index" not in vars(job)


def test_repeated_keys_are_counted_in_tasks_of_bounded_size(spark, two_tabs, monkeypatch):
    monkeypatch.setattr(history, "KEYS_OF_A_TASK", 0.5)
    found = catalog.history_key_duplicates(spark, two_tabs)
    assert found.rdd.getNumPartitions() == 16
    assert sorted((r.target_id, r.copies, r.first_row_no, r.last_row_no) for r in found.collect()) == [(1, 2, 2, 5), (2, 2, 2, 5)]


def test_constant_rows(spark):
    found = constant_rows(spark, [("a", 1), (None, 2)], "name string, n bigint")
    assert [tuple(row) for row in found.collect()] == [("a", 1), (None, 2)] and found.dtypes == [("name", "string"), ("n", "bigint")]


def test_stored_rows_are_normalized_once(spark, two_tabs):
    job = LoadJob(Tables(spark, two_tabs))
    incoming = job.incoming.select("target_id", "key")
    matched = job.known_keys.join(incoming, ["target_id", "key"], "left_semi")
    assert matched._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(row.target_id for row in matched.collect()) == [1, 2]


def test_history_is_not_shuffled_for_many_tabs(spark, two_tabs):
    job = LoadJob(Tables(spark, two_tabs))
    job.tab_count = job.file_count = 500_000
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert sorted((r.target_id, r.cells[0]) for r in job.history_keyed.collect()) == [(1, "2026.05.21."), (2, "2026.05.22.")]
        assert "BroadcastHashJoin [target_id" in job.history_keyed._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.target_id, r.row_no, r.verdict) for r in job.verdicts.collect()) == [(t, n, v) for t in (1, 2) for n, v in ((1, "duplicate"), (2, "append"))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
