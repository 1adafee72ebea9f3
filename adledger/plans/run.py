"""The daily run: expected deliveries, file matching, loading, statuses, logs and snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sequence import global_row_number
from ..functions.text import KEY_SEPARATOR, control_text
from ..operators import incremental as inc
from ..operators import monitoring as mon
from ..operators.accounts import ACCOUNT_COLUMNS, order_accounts, select_accounts, triage_accounts, unknown_account_ids
from ..operators.reports import REPORT_COLUMNS, expected_deliveries, standardized_pair
from ..session import materialize
from ..sinks.keys import keep_keys
from ..sinks.store import HistoryStore, OverlappingLoad, append_only_write
from ..sources.landing import Landing
from ..sources.tables import Tables
from .load import ACTUAL, DRY, FAILED, NO_DATA, LoadJob

PENDING = "PENDING"
DOWNLOAD_FAILED = "DOWNLOAD_FAILED"
ACTION_PREFIX = "조치필요: "
ITEM_SCHEMA = (
    "kind string, account_row bigint, report_row bigint, account_id string, report_name string, path string, status string, "
    "rows_written bigint, error_code string"
)
OUTCOME_COLUMNS = ["seq", "account_row", "account_id", "report_name", "tab", "path", "status", "success", "rows_written", "error_code"]


def audit_control_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Expected control-sheet columns that are missing, and sheets without any column."""
    expected = {"ad_accounts": ACCOUNT_COLUMNS, "report_defs": REPORT_COLUMNS}
    exp = spark.createDataFrame(
        [(name, col) for name, cols in expected.items() for col in cols], "table_name string, column string"
    )
    actual = spark.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column string"
    )
    missing = exp.join(actual, ["table_name", "column"], "left_anti").select(
        "table_name", F.lit("missing_column").alias("finding"), "column"
    )
    empty = spark.createDataFrame(
        [(name, "no_header", "") for name, df in tables.items() if len(df.columns) == 0],
        "table_name string, finding string, column string",
    )
    return missing.unionByName(empty)


def account_snapshot(accounts: DataFrame, run_outcomes: DataFrame, runs: DataFrame, clock: DataFrame) -> DataFrame:
    """The account sheet after a run: last-run time, result, path and error replaced.

    Rows match the run's statuses by trimmed account id. A rejected row gets 실패 and
    '조치필요: <reason>' and keeps its path. Other rows are unchanged.
    """
    o = mon.distinct_outcomes(run_outcomes).join(runs.select("run_id"), "run_id", "left_semi")
    status = mon.account_run_status(o).select(
        F.col("account_id").alias("_sid"),
        F.col("result").alias("_result"),
        F.col("last_path").alias("_path"),
        F.col("error_text").alias("_error"),
    )
    tri = triage_accounts(accounts).select(F.col("sheet_row").alias("_row"), "report_failure", F.col("reason").alias("_reason"))
    a = accounts.withColumn("_id", control_text("account_id"))
    a = a.join(status, a._id == status._sid, "left").join(tri, a.sheet_row == tri._row, "left").crossJoin(
        F.broadcast(clock.select(F.date_format("as_of", "yyyy-MM-dd HH:mm:ss").alias("_now")))
    )
    rejected = F.coalesce(F.col("report_failure"), F.lit(False))
    matched = F.col("_sid").isNotNull()
    out = a.select(
        *[c for c in ACCOUNT_COLUMNS if c not in ("last_run_at", "last_result", "last_path", "error_text")],
        F.when(rejected | matched, F.col("_now")).otherwise(F.col("last_run_at")).alias("last_run_at"),
        F.when(rejected, F.lit(mon.RESULT_FAILED)).when(matched, F.col("_result")).otherwise(F.col("last_result")).alias("last_result"),
        F.when(rejected, F.col("last_path")).when(matched & (F.col("_path") != ""), F.col("_path")).otherwise(F.col("last_path")).alias("last_path"),
        F.when(rejected, F.concat(F.lit(ACTION_PREFIX), F.col("_reason"))).when(matched, F.col("_error")).otherwise(F.col("error_text")).alias("error_text"),
    )
    return out.select(*ACCOUNT_COLUMNS)


def _new_tabs(job: LoadJob, appended: DataFrame, store: HistoryStore, batches: list[str]) -> DataFrame:
    """Tabs that this load registers: dest, new_target_id, book_id, tab, headers, batch_id.

    Ids go on from the largest in use, in order of workbook and tab. A tab that an earlier attempt of
    these batches registered keeps its id, since later batches may have stored rows under it.
    """
    new = appended.filter(F.col("target_id").isNull()).groupBy("dest").agg(F.min_by("batch_id", "file_seq").alias("batch_id"))
    heads = job.accepted.filter(F.col("target_id").isNull() & (F.col("width") > 0) & (F.col("row_count") > 0)).groupBy("dest").agg(
        F.min_by(F.struct("book_id", "tab", "src_headers"), "file_seq").alias("h")
    )
    new = new.join(heads, "dest").select("dest", "batch_id", "h.book_id", "h.tab", F.col("h.src_headers").alias("headers"))
    registered = HistoryStore(store.spark, store.root).targets()
    own = registered.where(F.col("batch_id").isin(*batches)).groupBy("book_id", "tab").agg(F.min("target_id").alias("own_id"))
    new = materialize(new.join(own, ["book_id", "tab"], "left"))
    used = job.tabs.select("target_id").unionByName(registered.select("target_id"))
    top = used.agg(F.coalesce(F.max("target_id"), F.lit(0)).alias("_top"))
    numbered = global_row_number(new.where(F.col("own_id").isNull()), [F.col("book_id").asc(), F.col("tab").asc()], "_n").crossJoin(F.broadcast(top))
    columns = ["book_id", "tab", "headers", "batch_id"]
    return numbered.select("dest", (F.col("_top") + F.col("_n")).alias("new_target_id"), *columns).unionByName(
        new.where(F.col("own_id").isNotNull()).select("dest", F.col("own_id").alias("new_target_id"), *columns)
    )


def history_rows(job: LoadJob, verdicts: DataFrame, as_of_date, store: HistoryStore, batches: list[str], batch_of: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows a load appends and the destination tabs it registers.

    Rows have the full width of their tab, with the cells of the write window (VAT removed where opted
    in) and '' elsewhere. ``batch_of`` (path, batch_id) names the batch of each file if there are several.
    """
    appended = job.appended(verdicts)
    # Placement, new tabs and the rows themselves all read these.
    appended = materialize(appended.withColumn("batch_id", F.lit(batches[0])) if batch_of is None else appended.join(batch_of, "path"))
    stamped = job.stamped(job.window_cells(job.placed(appended)), as_of_date)
    tabs = materialize(_new_tabs(job, appended, store, batches))
    in_window = lambda i: (i >= F.col("start_col")) & (i < F.col("start_col") + F.col("width"))
    columns = F.sequence(F.lit(1), F.greatest(F.size("tgt_headers"), F.col("start_col") + F.col("width") - 1))
    cells = F.transform(columns, lambda i: F.when(in_window(i), F.get("window_cells", i - F.col("start_col"))).otherwise(F.lit("")))
    key_parts = F.map_from_entries(
        F.transform(
            F.split("key", KEY_SEPARATOR),
            lambda p: F.struct(F.regexp_extract(p, "^([^=]*)=", 1).alias("k"), F.regexp_extract(p, "^[^=]*=(.*)$", 1).alias("v")),
        )
    )
    rows = stamped.join(tabs.select("dest", "new_target_id"), "dest", "left").withColumn("cells", cells)
    rows = rows.select(
        F.coalesce("target_id", "new_target_id").alias("target_id"),
        F.col("new_row_no").alias("row_no"),
        "cells",
        "key",
        F.when(F.col("key") != "", key_parts).alias("key_parts"),
        "report_date",
        "loaded_on",
        "start_col",
        "width",
        "batch_id",
        "path",
        "dest",
        F.col("row_no").alias("source_row"),
        inc.report_date_of(F.col("cells"), F.col("date_pos")).alias("stored_date"),
        "klist",
        F.forall("role_pos", lambda p: in_window(p["pos"])).alias("whole_key"),
    )
    return rows, tabs.select(F.col("new_target_id").alias("target_id"), "book_id", "tab", "headers", "batch_id")


class Load:
    """One load of landed files into a store, safe to run beside others.

    ``judge`` reads the store and decides what to append; ``commit`` makes it visible at once. If another
    load has changed the same tabs in between, the files are judged again by what is stored then, so
    loads that overlap end as if one had followed the other.
    """

    def __init__(
        self, tables: Tables, store: HistoryStore, batches: list[str], as_of: DataFrame, files: DataFrame | None = None,
        file_order: DataFrame | None = None, sequential: bool = False, batch_of: DataFrame | None = None,
        choose: Callable[[LoadJob], DataFrame] | None = None,
    ):
        """Files are judged against history as it stood before the load or, with ``sequential``, as if
        loaded one after another; ``choose`` gives other verdicts. ``as_of`` has the time of the load; rows
        are stamped with its date."""
        self.choose = choose or (lambda job: job.replayed if sequential else job.verdicts)
        self.tables, self.store, self.batches, self.batch_of, self.sequential = tables, store, batches, batch_of, sequential
        self.as_of_date = F.lit(as_of.select(F.to_date("as_of")).first()[0])
        self.landing = Landing(files if files is not None else tables.landing_files, file_order)
        self.judged = False

    def judge(self) -> None:
        seen = self.store.before(*self.batches)
        job = LoadJob(self.tables, store=seen, landing=self.landing)
        self.job = job.in_order() if self.sequential else job
        self.verdicts = materialize(self.choose(self.job))
        rows, tabs = history_rows(self.job, self.verdicts, self.as_of_date, self.store, self.batches, self.batch_of)
        self.rows, self.new_tabs, self.version, self.judged = materialize(rows), tabs, seen.version, True

    def commit(self) -> DataFrame:
        """Commit the load and return the outcome of each file."""
        while True:
            if not self.judged:
                self.judge()
            read = self.job.files.select("target_id").distinct()
            try:
                attempt = self.store.write_batches(self.batches, self.rows, self.new_tabs, read, self.version)
                break
            except OverlappingLoad:
                self.judged = False
        keep_keys(self.store, attempt, self.rows)
        outcomes = self.job.outcomes(self.verdicts, dry_run=False)
        new_ids = self.rows.filter(F.col("dest").startswith("new:")).select("path", F.col("target_id").alias("_new_id")).distinct()
        return outcomes.join(new_ids, "path", "left").select(
            "path", F.coalesce("target_id", "_new_id").alias("target_id"), *[c for c in outcomes.columns if c not in ("path", "target_id")]
        )


def jobs_of_days(job: LoadJob, days: DataFrame) -> DataFrame:
    """Expected deliveries of each day, numbered by day and then in run order (account priority, report row)."""
    d = expected_deliveries(job.t.accounts, job.reports, days)
    pr = order_accounts(job.t.accounts).select(F.col("sheet_row").alias("account_row"), "priority")
    d = d.join(pr, "account_row", "left").withColumn("account_id", control_text("account_id"))
    return global_row_number(d, [F.col("day"), F.col("priority").asc_nulls_last(), F.col("account_row").asc(), F.col("report_row").asc()], "seq")


def files_of_days(job: LoadJob, days: DataFrame) -> DataFrame:
    """Landed files downloaded the day after one of ``days``, with that day, account and standardized report."""
    std, _ = standardized_pair(control_text("report_name"), F.lit(""))
    s = job.landing.scan.withColumn("day", F.date_sub(F.to_date("downloaded_at"), 1)).join(F.broadcast(days.select("day")), "day")
    return s.select("day", "path", control_text("account_id").alias("account_id"), std.alias("report_name"), "downloaded_at")


def deliveries_of_days(job: LoadJob, days: DataFrame) -> DataFrame:
    """The jobs of each day, each with the latest file that landed for it (``path``, NULL without one)."""
    keys = ["day", "account_id", "report_name"]
    latest = files_of_days(job, days).groupBy(*keys).agg(F.max_by("path", F.struct("downloaded_at", "path")).alias("path"))
    return jobs_of_days(job, days).join(latest, keys, "left")


def delivery_outcomes(deliveries: DataFrame, file_outcomes: DataFrame, dry_run: bool) -> DataFrame:
    """``deliveries`` with status, success, rows_written and error_code from their files' outcomes."""
    outcome = file_outcomes.select(
        "path", F.col("status").alias("_st"), F.col("error_code").alias("_err"), F.col("rows_written").alias("_rows")
    )
    j = deliveries.join(outcome, "path", "left")
    status = F.when(F.col("path").isNull(), F.lit(PENDING)).otherwise(F.col("_st"))
    error = F.when(F.col("path").isNull(), F.lit(DOWNLOAD_FAILED)).otherwise(F.col("_err"))
    ok = status.isin(ACTUAL, DRY, NO_DATA)
    rows = F.when(ok & ~F.lit(dry_run), F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return j.select(*deliveries.columns, status.alias("status"), ok.alias("success"), rows.alias("rows_written"), error.alias("error_code"))


def written_once(outcomes: DataFrame, order: DataFrame) -> DataFrame:
    """``outcomes`` where a file that serves several deliveries adds its rows for the first of them only."""
    again = (F.col("seq") > F.col("file_seq")) & (F.col("status") == ACTUAL)
    return outcomes.join(order.select("path", "file_seq"), "path", "left").withColumns({
        "status": F.when(again, F.lit(NO_DATA)).otherwise(F.col("status")),
        "rows_written": F.when(again, F.lit(0).cast("bigint")).otherwise(F.col("rows_written")),
    })


def files_in_order(deliveries: DataFrame) -> DataFrame:
    """The files that deliveries claim, in the order of the first delivery of each: path, file_seq, day."""
    claimed = deliveries.where(F.col("path").isNotNull())
    return materialize(claimed.groupBy("path").agg(F.min("seq").cast("bigint").alias("file_seq"), F.min("day").alias("day")))


def classify_outcomes(job: LoadJob, day: DataFrame, dry_run: bool) -> DataFrame:
    """Status and error code of every delivery job of the day; failure always wins."""
    found = delivery_outcomes(deliveries_of_days(job, day), job.outcomes(job.verdicts, dry_run=dry_run), dry_run)
    return found.select(*OUTCOME_COLUMNS)


def reconcile_deliveries(job: LoadJob, day: DataFrame) -> DataFrame:
    """Expected reports present or missing among the day's files, and unexpected arrivals."""
    exp = expected_deliveries(job.t.accounts, job.reports, day).select(
        control_text("account_id").alias("account_id"), "report_name"
    ).distinct().withColumn("_exp", F.lit(True))
    landed = files_of_days(job, day).groupBy("account_id", "report_name").agg(F.count(F.lit(1)).alias("files"))
    j = exp.join(landed, ["account_id", "report_name"], "full_outer")
    status = F.when(F.col("_exp").isNotNull() & F.col("files").isNotNull(), F.lit("present")).when(
        F.col("_exp").isNotNull(), F.lit("missing")
    ).otherwise(F.lit("unexpected"))
    return j.select("account_id", "report_name", status.alias("status"), F.coalesce("files", F.lit(0)).cast("bigint").alias("files"))


def run_accounts(
    tables: Tables, store: HistoryStore, day: DataFrame, clock: DataFrame, ids: DataFrame | None = None, dry_run: bool = False
) -> DataFrame:
    """Run the day's deliveries of all accounts, or of those whose ``account_id`` is in ``ids``.

    Only files that a delivery claims are loaded, one after another in run order, so a file that
    serves two deliveries adds nothing for the second. Writes the history batch, the download and
    error logs (append-only, partitioned by log) and a new account-sheet snapshot under the store
    root; a dry run writes nothing and judges every file against the stored rows.

    Returns one row per item: ``kind`` is ``job`` for a delivery, ``rejected`` for an account row that
    can't run, and ``unknown`` for a requested id without account row. An empty request means all.
    """
    accounts, unknown = tables.accounts, None
    deliveries = deliveries_of_days(LoadJob(tables), day)
    if ids is not None:
        chosen = materialize(select_accounts(accounts, ids).select(F.col("sheet_row").alias("account_row")))
        deliveries = deliveries.join(chosen, "account_row", "left_semi")
        accounts = accounts.join(chosen, F.col("sheet_row") == F.col("account_row"), "left_semi")
        unknown = unknown_account_ids(tables.accounts, ids)
    deliveries = materialize(deliveries)
    order = files_in_order(deliveries)
    files = tables.landing_files.join(order, "path", "left_semi")
    run = clock.select(F.concat(F.date_format("as_of", "yyyyMMdd_HHmmss"), F.lit("_all" if ids is None else "_selected")).alias("run_id"), F.col("as_of").alias("run_at"))
    batch = run.first()
    if dry_run:
        job = LoadJob(tables, files, store.before(batch["run_id"]), order)
        outcomes = delivery_outcomes(deliveries, job.outcomes(job.verdicts, dry_run=True), dry_run)
    else:
        loaded = Load(tables, store, [batch["run_id"]], clock, files, order, sequential=True).commit()
        outcomes = written_once(delivery_outcomes(deliveries, loaded, dry_run), order)
    outcomes = materialize(outcomes.select("report_row", *OUTCOME_COLUMNS))
    rejected = mon.rejected_accounts(accounts)
    if unknown is not None:
        rejected = rejected.unionByName(unknown, allowMissingColumns=True)
    if not dry_run:
        _record_run(tables, store, accounts, outcomes, rejected, run, clock)
    refused = rejected.select(
        F.when(F.col("sheet_row").isNull(), F.lit("unknown")).otherwise(F.lit("rejected")).alias("kind"),
        F.col("sheet_row").alias("account_row"),
        "account_id",
        F.lit(FAILED).alias("status"),
        F.lit(False).alias("success"),
        F.lit(0).cast("bigint").alias("rows_written"),
        F.col("reason").alias("error_code"),
    )
    return outcomes.withColumn("kind", F.lit("job")).unionByName(refused, allowMissingColumns=True)


def _record_run(
    tables: Tables, store: HistoryStore, accounts: DataFrame, outcomes: DataFrame, rejected: DataFrame, run: DataFrame, clock: DataFrame
) -> None:
    """Write the logs of a run and the account sheet after it; rows outside ``accounts`` stay as they are."""
    batch = run.first()
    records = run_records(outcomes.crossJoin(F.broadcast(run)))
    append_only_write(mon.log_items(records, rejected, F.lit(batch["run_id"]), F.lit(batch["run_at"])), f"{store.root}/logs", ["log"])
    others = tables.accounts.join(accounts.select("sheet_row"), "sheet_row", "left_anti").select(*ACCOUNT_COLUMNS)
    snapshot = account_snapshot(accounts, records, run.select("run_id"), clock).unionByName(others)
    snapshot.write.mode("append").parquet(f"{store.root}/accounts/run_id={batch['run_id']}")


def run_records(outcomes: DataFrame) -> DataFrame:
    """Delivery outcomes, with run_id and run_at, in the form of recorded run outcomes."""
    return outcomes.select(
        F.col("seq").alias("outcome_id"),
        "run_id",
        "run_at",
        "seq",
        "account_id",
        F.lit("").alias("client_name"),
        F.lit("").alias("report_kind"),
        "report_name",
        "tab",
        F.lit("").alias("period_label"),
        "success",
        F.col("status").alias("write_status"),
        "rows_written",
        F.coalesce("path", F.lit("")).alias("file_path"),
        F.lit(False).alias("file_deleted"),
        F.coalesce("error_code", F.lit("")).alias("error_code"),
        F.coalesce("error_code", F.lit("")).alias("error_message"),
    )


def catch_up(tables: Tables, store: HistoryStore, days: DataFrame, clock: DataFrame) -> DataFrame:
    """Run the deliveries of several missed days, each day reading what earlier days stored.

    All days are judged in one plan, as if their files were loaded one after another, and committed
    together, each day as a batch of its own. Repeating days replaces their batches; running a range in
    several parts gives the same rows. Each day gets its entries in the download and error logs. One row
    per day and delivery is returned, with or without a file.
    """
    days = materialize(days.select("day").distinct())
    batch = F.concat(F.lit("day-"), F.col("day").cast("string")).alias("batch_id")
    names = [row[0] for row in days.select(batch).orderBy("batch_id").collect()]
    deliveries = materialize(deliveries_of_days(LoadJob(tables), days))
    order = files_in_order(deliveries)
    files = tables.landing_files.join(order, "path", "left_semi")
    load = Load(tables, store, names, clock, files, order.select("path", "file_seq"), sequential=True, batch_of=order.select("path", batch))
    outcomes = materialize(written_once(delivery_outcomes(deliveries, load.commit(), dry_run=False), order))
    runs = days.crossJoin(F.broadcast(clock)).select(
        "day", F.concat(F.date_format("day", "yyyyMMdd"), F.lit("_catchup")).alias("run_id"), F.col("as_of").alias("run_at")
    )
    rejected = mon.rejected_accounts(tables.accounts).crossJoin(F.broadcast(runs.withColumnsRenamed({"run_id": "_rid", "run_at": "_rat"})))
    logs = mon.log_items(run_records(outcomes.join(F.broadcast(runs), "day")), rejected, F.col("_rid"), F.col("_rat"))
    append_only_write(logs, f"{store.root}/logs", ["log"])
    return outcomes.select("day", "account_row", "report_row", "account_id", "report_name", "path", "status", "rows_written", "error_code")

