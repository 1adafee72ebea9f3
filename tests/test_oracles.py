"""Jobs whose result SQL can state: the Spark job and the DuckDB reference SQL must agree."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from adledger.operators import accounts, monitoring, reports
from adledger.plans import catalog
from adledger.sources import history, landing

CASES = [
    (catalog.triage_accounts, accounts.TRIAGE_ACCOUNTS_SQL),
    (catalog.status_kpis, accounts.STATUS_KPIS_SQL),
    (catalog.mask_target_ids, accounts.MASK_TARGET_IDS_SQL),
    (catalog.selectable_accounts, accounts.SELECTABLE_ACCOUNTS_SQL),
    (catalog.account_universe, accounts.ACCOUNT_UNIVERSE_SQL),
    (catalog.order_accounts, accounts.ORDER_ACCOUNTS_SQL),
    (catalog.unknown_account_ids, accounts.UNKNOWN_ACCOUNT_IDS_SQL),
    (catalog.select_accounts, accounts.SELECT_ACCOUNTS_SQL),
    (catalog.account_run_status, monitoring.ACCOUNT_RUN_STATUS_SQL),
    (catalog.explain_errors, monitoring.EXPLAIN_ERRORS_SQL),
    (catalog.failure_streaks, monitoring.FAILURE_STREAKS_SQL),
    (catalog.read_history, history.READ_HISTORY_SQL),
    (catalog.rectangularize_grids, history.RECTANGULARIZE_GRIDS_SQL),
    (catalog.scan_report_files, landing.SCAN_REPORT_FILES_SQL),
    (catalog.configured_report_names, reports.CONFIGURED_REPORT_NAMES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(base, sql):
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    base = os.path.join(data_dir, folder)
    df = job(spark, base)
    cols, expected = _duck(base, sql)
    got = df.select(*cols).collect()
    assert sorted(map(lambda r: tuple(_norm(x) for x in r), got), key=repr) == sorted(
        map(lambda r: tuple(_norm(x) for x in r), expected), key=repr
    )
