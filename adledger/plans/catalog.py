"""Ready-to-run jobs over a deployment folder: each takes (spark, base) and returns a DataFrame.

``base`` is a folder holding the input tables as ``<name>.parquet``. Run parameters that a
scheduler would pass (the report day, the run being recorded, the clock) are derived here from
the tables themselves, as one-row DataFrames joined into the plans, so that nothing is
collected to the Spark driver:

  report day  the day before the latest download in the landing listing
  run         the latest run id in the run outcomes
  clock       the latest landing-file modification time
  requests    the account ids found in the run outcomes
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as acc
from ..operators import backfill
from ..operators import incremental as inc
from ..operators import monitoring as mon
from ..operators import performance
from ..operators import reports as rep
from ..operators import restatement
from ..operators import routing as rt
from ..operators import schema as sch
from ..session import broadcast_within
from ..sinks.store import HistoryStore, append_only_write, scratch_store_path, window_of_stored
from ..sources import history as hist
from ..sources import landing as land
from ..sources.tables import Tables
from .load import LoadJob, header_catalogue
from . import run as runplan


def _tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _written(spark: SparkSession, name: str, rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """Write ``rows`` as a new table of this run and return it as read back."""
    path = f"{scratch_store_path(spark, name)}/{name}"
    append_only_write(rows, path, partition_by)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _job(spark: SparkSession, base: str) -> LoadJob:
    return LoadJob(_tables(spark, base))


# ---- parameters derived from the tables --------------------------------------------------------

def report_day(landing: land.Landing) -> DataFrame:
    """The day reported by the latest delivery: one day before the latest download time."""
    return landing.scan.agg(F.date_sub(F.to_date(F.max("downloaded_at")), 1).alias("day"))


def report_days(landing: land.Landing) -> DataFrame:
    """Every day from the earliest to the latest reported day of the landing listing."""
    span = landing.scan.agg(
        F.date_sub(F.to_date(F.min("downloaded_at")), 1).alias("a"), F.date_sub(F.to_date(F.max("downloaded_at")), 1).alias("b")
    )
    return span.select(F.explode(F.sequence("a", "b")).alias("day"))


def requested_ids(t: Tables) -> DataFrame:
    return t.run_outcomes.select("account_id")


def clock(t: Tables) -> DataFrame:
    return t.landing_files.agg(F.max("modification_time").alias("as_of"))


# ---- accounts ---------------------------------------------------------------------------------

def conform_control_table(spark, base):
    return acc.conform_control_table(_tables(spark, base).accounts)


def triage_accounts(spark, base):
    return acc.triage_accounts(_tables(spark, base).accounts).select(*acc.TRIAGE_COLUMNS)


def select_accounts(spark, base):
    t = _tables(spark, base)
    return acc.select_accounts(t.accounts, requested_ids(t))


def unknown_account_ids(spark, base):
    t = _tables(spark, base)
    return acc.unknown_account_ids(t.accounts, requested_ids(t))


def account_universe(spark, base):
    return acc.account_universe(_tables(spark, base).accounts)


def order_accounts(spark, base):
    return acc.order_accounts(_tables(spark, base).accounts)


def selectable_accounts(spark, base):
    return acc.selectable_accounts(_tables(spark, base).accounts)


def mask_target_ids(spark, base):
    return acc.mask_target_ids(_tables(spark, base).accounts)


def status_kpis(spark, base):
    return acc.status_kpis(_tables(spark, base).accounts)


def retry_worklist(spark, base):
    t = _tables(spark, base)
    return acc.retry_worklist(t.accounts, t.error_hints)


def recent_runs(spark, base):
    t = _tables(spark, base)
    return acc.recent_runs(t.accounts, t.error_hints)


# ---- report definitions and deliveries ----------------------------------------------------

def load_report_config(spark, base):
    return rep.load_report_config(_tables(spark, base).report_defs)


def standardize_report_names(spark, base):
    t = _tables(spark, base)
    return rep.standardize_report_names(rep.report_reference_pairs(t.report_defs, t.sheet_tabs, t.run_outcomes))


def configured_report_names(spark, base):
    return rep.configured_report_names(_tables(spark, base).report_defs)


def due_reports(spark, base):
    t = _tables(spark, base)
    days = report_days(land.Landing(t.landing_files))
    return rep.due_reports(rep.load_report_config(t.report_defs), days).select("day", "sheet_row", "report_name", "tab", "account_flag")


def expected_deliveries(spark, base):
    t = _tables(spark, base)
    day = report_day(land.Landing(t.landing_files))
    return rep.expected_deliveries(t.accounts, rep.load_report_config(t.report_defs), day).select(
        "day", "account_row", "account_id", "report_row", "report_name", "tab"
    )


def delivery_counts(spark, base):
    t = _tables(spark, base)
    day = report_day(land.Landing(t.landing_files))
    return rep.delivery_counts(t.accounts, rep.load_report_config(t.report_defs), day)


# ---- monitoring -------------------------------------------------------------------------------

def account_run_status(spark, base):
    return mon.account_run_status(_tables(spark, base).run_outcomes)


def run_summary(spark, base):
    t = _tables(spark, base)
    return mon.run_summary(t.accounts, t.run_outcomes, mon.latest_run(t.run_outcomes))


def failure_digest(spark, base):
    t = _tables(spark, base)
    return mon.failure_digest(t.accounts, t.run_outcomes, mon.latest_run(t.run_outcomes))


def failure_streaks(spark, base):
    return mon.failure_streaks(_tables(spark, base).run_outcomes)


def explain_errors(spark, base):
    t = _tables(spark, base)
    return mon.explain_errors(t.run_outcomes, t.error_hints)


def conform_log_rows(spark, base):
    return mon.conform_log_rows(_tables(spark, base).run_outcomes)


def write_run_logs(spark, base):
    t = _tables(spark, base)
    run = mon.latest_run(t.run_outcomes).join(
        t.run_outcomes.groupBy("run_id").agg(F.max("run_at").alias("run_at")), "run_id"
    )
    rejected = mon.rejected_accounts(t.accounts).crossJoin(F.broadcast(run.select(F.col("run_id").alias("_rid"), F.col("run_at").alias("_rat"))))
    return _written(spark, "logs", mon.log_items(t.run_outcomes, rejected, F.col("_rid"), F.col("_rat")), ["log"])


def upsert_account_status(spark, base):
    t = _tables(spark, base)
    return _written(spark, "accounts", runplan.account_snapshot(t.accounts, t.run_outcomes, mon.latest_run(t.run_outcomes), clock(t)), [])


def audit_control_tables(spark, base):
    t = _tables(spark, base)
    return runplan.audit_control_tables(spark, {"ad_accounts": t.accounts, "report_defs": t.report_defs})


# ---- files ---------------------------------------------------------------------------------

def scan_report_files(spark, base):
    return land.scan_report_files(_tables(spark, base).landing_files)


def read_report_csv(spark, base):
    return land.read_report_csv(_tables(spark, base).landing_files)


def read_report_xlsx(spark, base):
    return land.read_report_xlsx(_tables(spark, base).landing_files)


def read_report_zip(spark, base):
    return land.read_report_zip(_tables(spark, base).landing_files)


def file_manifest(spark, base):
    return land.file_manifest(land.Landing(_tables(spark, base).landing_files))


def decode_landing_folder(spark, base):
    landing = land.Landing(_tables(spark, base).landing_files)
    land.write_manifest(landing, scratch_store_path(spark, "decoded"))
    return land.decode_landing_folder(landing)


# ---- history -----------------------------------------------------------------------------------

def read_history(spark, base):
    t = _tables(spark, base)
    return hist.read_history(t.sheet_tabs, t.sheet_rows)


def rectangularize_grids(spark, base):
    t = _tables(spark, base)
    return hist.rectangularize_grids(t.sheet_tabs, t.sheet_rows)


def high_water_marks(spark, base):
    job = _job(spark, base)
    return inc.high_water_marks(job.history, job.tab_roles, job.tab_count)


def history_key_duplicates(spark, base):
    t = _tables(spark, base)
    return hist.history_key_duplicates(t.sheet_tabs, t.sheet_rows, t.header_vocab)


def typed_report_rows(spark, base):
    t = _tables(spark, base)
    return hist.typed_report_rows(t.sheet_tabs, t.sheet_rows, t.header_vocab)


def weekly_performance(spark, base):
    t = _tables(spark, base)
    return hist.weekly_performance(t.sheet_tabs, t.sheet_rows, t.header_vocab)


def wasted_keywords(spark, base):
    t = _tables(spark, base)
    return performance.wasted_keywords(hist.typed_rows_of(rep.WEEKLY, t.sheet_tabs, t.sheet_rows, t.header_vocab))


def reconcile_conversions(spark, base):
    t = _tables(spark, base)
    sides = (hist.typed_rows_of(report, t.sheet_tabs, t.sheet_rows, t.header_vocab) for report in (rep.DAILY, rep.CONVERSION))
    return performance.reconcile_conversions(*sides)


# ---- routing and schema matching ------------------------------------------------------------

def resolve_destinations(spark, base):
    return _job(spark, base).routes.select(*rt.ROUTE_COLUMNS)


def resolve_target_policy(spark, base):
    t = _tables(spark, base)
    return rt.resolve_target_policy(t.sheet_tabs, t.accounts, t.sheet_policy)


def normalize_headers(spark, base):
    return header_catalogue(_job(spark, base))


def resolve_headers(spark, base):
    f = _job(spark, base).files
    return f.select("path", "target_id", F.explode("tmap").alias("m")).select(
        "path",
        "target_id",
        F.col("m.t_pos").alias("target_pos"),
        F.col("m.t_header").alias("target_header"),
        F.col("m.s_pos").alias("source_pos"),
        F.col("m.s_header").alias("source_header"),
    )


def audit_column_coverage(spark, base):
    f = _job(spark, base).files
    unc = f.select("path", F.explode("uncovered").alias("u")).select(
        "path", F.lit("uncovered").alias("kind"), F.col("u.s_pos").alias("source_pos"), F.col("u.s_header").alias("source_header")
    )
    dropped = f.select("path", F.explode("dropped").alias("d")).select(
        "path", F.lit("dropped").alias("kind"), F.lit(None).cast("int").alias("source_pos"), F.col("d.s_header").alias("source_header")
    )
    return unc.unionByName(dropped)


def classify_key_columns(spark, base):
    f = _job(spark, base).files
    return f.select("path", "target_id", F.explode("key_cols").alias("k")).select(
        "path", "target_id", F.col("k.t_pos").alias("target_pos"), F.col("k.t_header").alias("target_header"), F.col("k.role").alias("role")
    )


def conform_rows(spark, base):
    return _job(spark, base).incoming.select("path", "row_no", "target_id", "cells")


def project_write_window(spark, base):
    job = _job(spark, base)
    rows = job.incoming.where(F.col("width") > 0)  # a file with rows but no column to write them to is rejected
    return rows.select("path", "row_no", "target_id", "start_col", "width", F.slice("cells", F.col("start_col"), F.col("width")).alias("cells"))


def add_calendar_labels(spark, base):
    from ..functions.text import month_label, week_label, year_label

    job = _job(spark, base)
    rows = job.landing.rows.join(job.landing.manifest.filter("ok").select("path", "headers"), "path")
    label_src = F.filter(F.array(*[F.array_position("headers", h).cast("int") for h in sch.LABEL_DATE_SOURCES]), lambda p: p > 0)
    d = inc.report_date_of(F.col("cells"), label_src)
    rows = rows.withColumn("_d", d)
    return rows.select("path", "row_no", year_label("_d").alias("year"), month_label("_d").alias("month"), week_label("_d").alias("week"))


def build_row_keys(spark, base):
    job = _job(spark, base)
    incoming = job.incoming.select(
        "target_id", F.lit("incoming").alias("origin"), F.concat("path", F.lit("#"), F.col("row_no").cast("string")).alias("row_ref"), "key"
    )
    first_lists = job.accepted.filter(F.col("target_id").isNotNull() & F.col("has_history")).groupBy("target_id").agg(
        F.min_by(F.struct("role_pos", "key_roles"), "file_seq").alias("k")
    ).select("target_id", "k.role_pos", "k.key_roles")
    # Tabs without an incoming file are keyed by all key headers of their own.
    own_lists = job.tab_roles.join(first_lists, "target_id", "left").select(
        "target_id",
        F.coalesce("role_pos", "role_pos_all").alias("role_pos"),
        F.coalesce("key_roles", F.array_distinct(F.transform("role_pos_all", lambda x: x["role"]))).alias("key_roles"),
    )
    h = job.t.sheet_rows.select(F.col("target_id").cast("bigint").alias("target_id"), "row_no", "cells").join(
        broadcast_within(own_lists, job.tab_count), "target_id"
    )
    h = inc.with_key_pairs(h, "cells", "role_pos")
    stored = h.select("target_id", F.lit("history").alias("origin"), F.col("row_no").cast("string").alias("row_ref"), inc.key_of(F.col("_kpairs"), F.col("key_roles")).alias("key"))
    return incoming.unionByName(stored)


def extract_report_dates(spark, base):
    job = _job(spark, base)
    incoming = job.incoming.select(
        "target_id", F.lit("incoming").alias("origin"), F.concat("path", F.lit("#"), F.col("row_no").cast("string")).alias("row_ref"), "report_date"
    )
    h = job.t.sheet_rows.select(F.col("target_id").cast("bigint").alias("target_id"), "row_no", "cells").join(
        broadcast_within(job.tab_roles.select("target_id", "date_pos"), job.tab_count), "target_id"
    )
    stored = h.select(
        "target_id", F.lit("history").alias("origin"), F.col("row_no").cast("string").alias("row_ref"), inc.report_date_of(F.col("cells"), F.col("date_pos")).alias("report_date")
    )
    return incoming.unionByName(stored)


# ---- verdicts ------------------------------------------------------------------------------

def classify_rows(spark, base):
    return _job(spark, base).verdicts.select("path", "row_no", "target_id", "key", "report_date", "verdict")


def plan_backfill(spark, base):
    job = LoadJob(_tables(spark, base), indexed=True)
    steps = backfill.period_steps(job.t.sheet_tabs)
    policy = rt.resolve_target_policy(job.t.sheet_tabs, job.t.accounts, job.t.sheet_policy)
    return backfill.plan_backfill(backfill.missing_periods(job.row_index, steps), job.verdicts, steps, policy)


def fill_missing_periods(spark, base):
    """Load the delivered rows of days or weeks that stored history lacks, as a batch of their own."""
    t = _tables(spark, base)
    steps = backfill.period_steps(t.sheet_tabs)
    fills = lambda job: backfill.rows_that_fill(job.verdicts, backfill.missing_periods(job.row_index, steps), steps)
    load = runplan.Load(t, HistoryStore(spark, scratch_store_path(spark, "fill")), ["fill"], clock(t), choose=fills)
    load.commit()
    return backfill.with_periods(load.rows, steps).select(
        "target_id", "key", "period_start", "report_date", "path", F.col("source_row").alias("row_no"), window_of_stored().alias("cells")
    )


def restated_figures(spark, base):
    job = _job(spark, base)
    known = job.verdicts.filter(F.col("verdict") == inc.DUPLICATE)
    latest = restatement.latest_deliveries(known)
    cells = job.window_cells(job.incoming.drop("key", "report_date").join(latest, ["target_id", "path", "row_no"]))
    positions = job.tabs.select("target_id", "headers").join(hist.measure_positions(job.tabs), "headers").drop("headers")
    delivered = cells.select("target_id", "key", "report_date", "path", "row_no", "start_col", "width", "window_cells")
    return restatement.restated_figures(delivered, job.history_keyed, broadcast_within(positions, job.tab_count), list(hist.MEASURE_HEADERS))


def drop_known_keys(spark, base):
    v = _job(spark, base).verdicts
    known = v.filter(F.col("verdict") == inc.DUPLICATE).select("path", "row_no", "dest")
    return v.join(known, ["path", "row_no", "dest"], "left_anti").select("path", "row_no", "target_id", "key")


def guard_stale_dates(spark, base):
    job = _job(spark, base)
    rows = job.incoming.join(job.marks, "target_id", "left")
    stale = ~F.col("backfill") & F.col("report_date").isNotNull() & F.col("mark").isNotNull() & (F.col("report_date") <= F.col("mark"))
    return rows.filter(~stale).select("path", "row_no", "target_id", "report_date")


def first_per_key(spark, base):
    rows = _job(spark, base).incoming
    best = rows.groupBy("dest", "key").agg(F.min_by(F.struct("path", "row_no", "target_id"), F.struct("file_seq", "row_no")).alias("b"))
    return best.select(F.col("b.target_id").alias("target_id"), "key", F.col("b.path").alias("path"), F.col("b.row_no").alias("row_no"))


def verdict_counts_per_target(spark, base):
    v = _job(spark, base).verdicts
    c = inc.verdict_counts(v, ["dest"])
    ids = v.groupBy("dest").agg(F.min("target_id").alias("target_id"), F.min("account_id").alias("account_id"))
    return c.join(ids, "dest").select("target_id", "account_id", "candidates", "append", "duplicate", "stale", "queued_duplicate")


def append_stats(spark, base):
    job = _job(spark, base)
    c = inc.verdict_counts(job.verdicts, ["path"])
    f = job.accepted.select("path", "target_id", F.array_distinct("key_roles").alias("key_columns"))
    m = f.join(job.marks, "target_id", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return m.join(c, "path", "left").select(
        "path",
        "target_id",
        count("candidates").alias("candidates"),
        count("duplicate").alias("duplicate_rows"),
        count("stale").alias("stale_rows"),
        count("queued_duplicate").alias("queued_duplicate_rows"),
        count("append").alias("new_rows"),
        F.col("mark").alias("previous_mark"),
        "key_columns",
    )


def order_new_rows(spark, base):
    job = _job(spark, base)
    return job.appended(job.verdicts).select("target_id", "path", "row_no", "seq")


def place_rows(spark, base):
    job = LoadJob(_tables(spark, base), indexed=True)
    return job.placed(job.appended(job.verdicts)).select("target_id", "path", "row_no", "new_row_no")


def remove_vat(spark, base):
    job = _job(spark, base)
    w = job.window_cells(job.appended(job.verdicts))
    return w.select("target_id", "path", "row_no", F.col("window_cells").alias("cells"))


def stamp_load_date(spark, base):
    job = _job(spark, base)
    a = job.appended(job.verdicts).crossJoin(F.broadcast(clock(job.t)))
    return job.stamped(a, F.to_date("as_of")).select("target_id", "path", "row_no", "loaded_on", "stamp_column")


def replay_backlog(spark, base):
    return _job(spark, base).in_order().replayed.select("path", "row_no", "target_id", "key", "report_date", "verdict")


def dry_run_report_files(spark, base):
    job = _job(spark, base)
    return job.outcomes(job.verdicts, dry_run=True)


def _load(t: Tables, store: HistoryStore, batch_id: str) -> runplan.Load:
    return runplan.Load(t, store, [batch_id], clock(t))


def load_report_files(spark, base):
    load = _load(_tables(spark, base), HistoryStore(spark, scratch_store_path(spark, "load")), "load")
    land.write_manifest(load.landing, load.store.root)
    return load.commit()


def append_rows(spark, base):
    store = HistoryStore(spark, scratch_store_path(spark, "append"))
    _load(_tables(spark, base), store, "append").commit()
    return store.batch("append").select("target_id", "row_no", window_of_stored().alias("cells"), "report_date", "loaded_on", "batch_id")


def load_batch_retry(spark, base):
    """Load all files twice under one batch id, and return the history as it is then."""
    t, batch_id = _tables(spark, base), "retry-1"
    store = HistoryStore(spark, scratch_store_path(spark, "retry"))
    for _ in range(2):
        _load(t, store, batch_id).commit()
    added = store.batch(batch_id).select("target_id", "row_no", window_of_stored().alias("cells"), "batch_id")
    stored = t.sheet_rows.select(F.col("target_id").cast("bigint").alias("target_id"), "row_no", "cells", F.lit(None).cast("string").alias("batch_id"))
    tabs = t.sheet_tabs.select(F.col("target_id").cast("bigint").alias("target_id"), "book_id", "tab", F.lit(False).alias("is_new")).unionByName(
        store.targets().select("target_id", "book_id", "tab", F.lit(True).alias("is_new"))
    )
    return stored.unionByName(added).join(tabs, "target_id", "left").select(
        F.when(~F.coalesce("is_new", F.lit(False)), F.col("target_id")).alias("target_id"), "book_id", "tab", "row_no", "cells", "batch_id"
    )


def overlapping_loads(spark, base):
    """Two loads of all files that both read history before either commits, and the outcome of each file in both."""
    t, store = _tables(spark, base), HistoryStore(spark, scratch_store_path(spark, "overlap"))
    loads = {name: _load(t, store, name) for name in ("first", "second")}
    for load in loads.values():
        load.judge()
    outcomes = [load.commit().withColumn("batch_id", F.lit(name)) for name, load in loads.items()]
    found = outcomes[0].unionByName(outcomes[1])
    return found.select("batch_id", *(c for c in found.columns if c not in ("batch_id", "target_id")))


def classify_outcomes(spark, base):
    job = _job(spark, base)
    return runplan.classify_outcomes(job, report_day(job.landing), dry_run=False)


def verify_recorded_loads(spark, base):
    job = _job(spark, base)
    return mon.verify_recorded_loads(job.t.run_outcomes, job.landing.scan, job.verdicts, job.outcomes(job.verdicts, dry_run=True))


def reconcile_deliveries(spark, base):
    job = _job(spark, base)
    return runplan.reconcile_deliveries(job, report_day(job.landing))


def run_all_accounts(spark, base):
    t = _tables(spark, base)
    store = HistoryStore(spark, scratch_store_path(spark, "run"))
    items = runplan.run_accounts(t, store, report_day(land.Landing(t.landing_files)), clock(t))
    return items.where("kind = 'job'").select(*runplan.OUTCOME_COLUMNS)


def catch_up_runs(spark, base, days: DataFrame | None = None):
    """Run the deliveries of ``days`` (column day), by default of all days that files have landed for."""
    t = _tables(spark, base)
    store = HistoryStore(spark, scratch_store_path(spark, "catch-up"))
    return runplan.catch_up(t, store, report_days(land.Landing(t.landing_files)) if days is None else days, clock(t))


def run_selected_accounts(spark, base, ids: DataFrame | None = None, dry_run: bool = False):
    """Run the day's reports of the accounts in ``ids`` (column account_id), by default of those whose last run failed."""
    t = _tables(spark, base)
    if ids is None:
        ids = acc.retry_worklist(t.accounts, t.error_hints).where("account_id != ''").select("account_id").distinct()
        if ids.isEmpty():  # an empty request would mean all accounts
            return spark.createDataFrame([], runplan.ITEM_SCHEMA)
    store = HistoryStore(spark, scratch_store_path(spark, "selected"))
    items = runplan.run_accounts(t, store, report_day(land.Landing(t.landing_files)), clock(t), ids, dry_run)
    return items.select(*(field.split(" ")[0] for field in runplan.ITEM_SCHEMA.split(", ")))


def ingest_stream(spark, base):
    from ..streaming.ingest import ingest_table_as_stream

    return ingest_table_as_stream(spark, base, scratch_store_path(spark, "stream"))


