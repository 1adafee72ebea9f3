"""The load job: landed exports of all tenants to their destination tabs in one Spark plan.

Stages (each a DataFrame, built lazily and shared):

  files      decode every landed file once (manifest + rows), number files by download time
  routes     route each readable file to an account, a report definition and a destination tab
  jobs       per file: destination, stored or source header, policy, layout
  layouts    per distinct layout: header mapping, coverage, key roles, write window
  incoming   rows of routed, accepted files conformed to the destination's columns, keyed, dated
  history    stored rows of the routed destinations, keyed with the same roles
  verdicts   duplicate / stale / queued_duplicate / append per incoming row

The keyed incoming rows are checkpointed: they feed verdicts, statistics, placement and the
writes, and must not be decoded or normalized twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import KEY_SEPARATOR, control_text, month_label, norm_report, remove_vat_cell, week_label, year_label
from ..operators import incremental as inc
from ..operators.placement import place_batches
from ..operators.reports import DAILY, load_report_config
from ..operators.routing import book_policy, file_requests, resolve_destinations
from ..operators.row_index import INDEX_SCHEMA, date_marks, index_rows
from ..operators.schema import ZERO_WIDTH, header_catalog, normalize_headers, resolve_layouts, target_roles
from ..session import NARROW_ROW_LIMIT, broadcast_within, constant_rows, materialize
from ..sinks.keys import BEFORE_STORE, known_keys
from ..sinks.store import HistoryStore
from ..sources.landing import Landing
from ..sources.tables import Tables

LAYOUT_COLUMNS = ["src_headers", "tgt_headers", "tab", "offset_layout", "width_cap"]
LOAD_OUTCOME_COLUMNS = [
    "path", "target_id", "status", "error_code", "candidates", "rows_written",
    "duplicate_rows", "stale_rows", "queued_duplicate_rows",
]

ACTUAL = "ACTUAL_WRITE_SUCCESS"
DRY = "DRY_RUN_SUCCESS"
NO_DATA = "NO_DATA_SUCCESS"
FAILED = "FAILED"

# Headers holding VAT-inclusive money: cost and conversion revenue, compared by report norm.
COST_HEADERS = ["총비용", "총비용(VAT포함,원)", "비용(VAT-)"]
REVENUE_WORD = "전환매출액"
STAMP_HEADER = "입력일"


class LoadJob:
    """Everything the load of one landing listing needs, computed once per job."""

    def __init__(
        self,
        tables: Tables,
        files: DataFrame | None = None,
        store: HistoryStore | None = None,
        file_order: DataFrame | None = None,
        landing: Landing | None = None,
        indexed: bool = False,
    ):
        """With a ``store``, tabs and rows that earlier loads have added to it count like stored ones.
        ``file_order`` (path, file_seq) replaces the order of download, and ``landing`` both it
        and ``files``, when they are decoded already. ``indexed`` tells that the job needs a row index
        anyway, as all with a store do; the latest stored dates then come from it."""
        self.t = tables
        self.spark = tables.spark
        self.landing = landing or Landing(files if files is not None else tables.landing_files, file_order)
        self.store = store
        self.indexed = indexed or store is not None

    def in_order(self) -> LoadJob:
        """The job as its files meet the tabs when loaded one after another.

        The first file with rows gives a tab without header its header, and later files are
        matched to that. Nothing is stored there before, so that file always appends a row.
        """
        writes = F.col("reject").isNull() & (F.col("width") > 0) & (F.col("row_count") > 0)
        first = self.files.filter(writes & ~F.col("has_history")).groupBy("dest").agg(
            F.min("file_seq").alias("_seq"), F.min_by("src_headers", "file_seq").alias("_headers")
        )
        later = (F.col("file_seq") > F.col("_seq")) & (F.col("tgt_headers") != F.col("_headers"))
        files = self.jobs.join(first, "dest", "left")
        if files.filter(later).isEmpty():
            return self
        job = LoadJob(self.t, store=self.store, landing=self.landing, indexed=self.indexed)
        job.routes, job.tabs = self.routes, self.tabs
        if self.indexed:
            job.row_index = self.row_index
        job.jobs = materialize(files.withColumn("tgt_headers", F.when(later, F.col("_headers")).otherwise(F.col("tgt_headers"))).drop("_seq", "_headers"))
        return job

    # ---- control tables -------------------------------------------------------------------
    @cached_property
    def reports(self) -> DataFrame:
        return load_report_config(self.t.report_defs)

    @cached_property
    def tabs(self) -> DataFrame:
        t = self.t.sheet_tabs.select(
            F.col("target_id").cast("bigint").alias("target_id"),
            F.col("book_id"),
            F.col("tab"),
            F.coalesce("headers", F.array().cast("array<string>")).alias("headers"),
        )
        return t if self.store is None else t.unionByName(self.store.targets().select("target_id", "book_id", "tab", "headers"))

    @cached_property
    def history(self) -> DataFrame:
        """Stored rows of every destination tab, with the ``attempt`` that stored them."""
        before = F.lit(BEFORE_STORE).alias("attempt")
        h = self.t.sheet_rows.select(F.col("target_id").cast("bigint").alias("target_id"), F.col("row_no").cast("bigint").alias("row_no"), "cells", before)
        return h if self.store is None else h.unionByName(self.store.rows().select("target_id", "row_no", "cells", "attempt"))

    @cached_property
    def file_count(self) -> int:
        """Number of routed files: the row bound of every per-file table."""
        return self.files.count()

    @cached_property
    def tab_count(self) -> int:
        """Number of destination tabs: the row bound of every per-tab table."""
        return self.tabs.count()

    @cached_property
    def vocab(self) -> DataFrame:
        return self.t.header_vocab

    # ---- routing and layouts ------------------------------------------------------------------
    @cached_property
    def routes(self) -> DataFrame:
        req = file_requests(self.landing.manifest, self.landing.scan)
        return resolve_destinations(req, self.t.accounts, self.reports, self.tabs, self.t.sheet_policy)

    @cached_property
    def jobs(self) -> DataFrame:
        """Routed readable files with destination, headers, policy and routed account.

        One row per file, checkpointed: every later stage reads it several times."""
        m = self.landing.manifest.filter("ok").select("path", F.col("headers").alias("src_headers"), "no_data", "row_count")
        r = self.routes.filter(F.col("reason") == "")
        acct = self.t.accounts.select(F.col("sheet_row").cast("bigint").alias("account_row"), control_text("account_id").alias("account_id"))
        books = r.select("book_id").unionByName(self.tabs.select(control_text("book_id").alias("book_id")))
        pol = book_policy(books, self.t.accounts, self.t.sheet_policy)
        j = (
            r.join(m, "path")
            .join(self.tabs.select("target_id", F.col("headers").alias("stored_headers")), "target_id", "left")
            .join(acct, "account_row", "left")
            .join(pol, "book_id", "left")
            .join(self.landing.file_seq, "path")
        )
        stored = F.coalesce(F.col("stored_headers"), F.array().cast("array<string>"))
        return materialize(j.select(
            "path",
            "file_seq",
            "account_id",
            "account_row",
            "book_id",
            "tab",
            "target_id",
            "is_new",
            F.coalesce(F.col("target_id").cast("string"), F.concat(F.lit("new:"), "book_id", F.lit(KEY_SEPARATOR), "tab")).alias("dest"),
            "src_headers",
            F.when(F.size(stored) > 0, stored).otherwise(F.col("src_headers")).alias("tgt_headers"),
            (F.size(stored) > 0).alias("has_history"),
            "no_data",
            "row_count",
            F.coalesce("offset_layout", F.lit(False)).alias("offset_layout"),
            F.coalesce("remove_vat", F.lit(False)).alias("remove_vat"),
            F.coalesce("backfill", F.lit(False)).alias("backfill"),
            F.coalesce("stamp", F.lit("default")).alias("stamp"),
            F.coalesce("width_cap", F.lit(11)).alias("width_cap"),
        ))

    @cached_property
    def layouts(self) -> DataFrame:
        distinct = self.jobs.select(*LAYOUT_COLUMNS).distinct()
        return materialize(resolve_layouts(distinct, self.vocab))

    @cached_property
    def files(self) -> DataFrame:
        """Per routed file: job fields plus its resolved layout (checkpointed; one row per file).

        A file without data rows is never rejected for its headers.
        """
        lay = self.layouts.drop("layout_id")
        return materialize(self.jobs.join(lay, LAYOUT_COLUMNS).withColumn("reject", F.when(F.col("row_count") > 0, F.col("reject"))))

    @cached_property
    def accepted(self) -> DataFrame:
        return self.files.filter(F.col("reject").isNull())

    # ---- rows ----------------------------------------------------------------------------------
    @cached_property
    def incoming(self) -> DataFrame:
        """Decoded rows of accepted files, conformed, keyed and dated (checkpointed)."""
        only_mapped = (F.size("mapping") == F.size("tgt_headers")) & F.forall("derive", lambda label: label.isNull())
        f = self.accepted.withColumn("klist", inc.key_list_id(F.col("role_pos"), F.col("key_roles"))).select(
            only_mapped.alias("only_mapped"), "klist", "path", "file_seq", "dest", "target_id", "account_id", "backfill", "mapping", "derive", "label_src",
            "role_pos", "key_roles", "date_pos", "tgt_headers", "start_col", "width", "tab", "remove_vat", "stamp",
            "has_history",
        )
        # One row per accepted file: broadcast within the bound, so the decoded rows keep their
        # partitions and the per-row keying below runs on all of them.
        rows = self.landing.rows.join(broadcast_within(f, self.file_count), "path")
        rows = rows.withColumn("_ld", inc.report_date_of(F.col("cells"), F.col("label_src")))
        idx = F.sequence(F.lit(1), F.size("tgt_headers"))

        def cell_at(i):
            src = F.get(F.col("mapping"), i - 1)
            der = F.get(F.col("derive"), i - 1)
            return (
                F.when(src.isNotNull(), F.coalesce(F.get(F.col("cells"), src - 1), F.lit("")))
                .when(der == "Year", year_label(F.col("_ld")))
                .when(der == "Month", month_label(F.col("_ld")))
                .when(der == "Week", week_label(F.col("_ld")))
                .otherwise(F.lit(""))
            )

        # Few files lack a calendar label; the cells of all others are only put in order, which takes a fraction of the time.
        in_order = F.transform("mapping", lambda src: F.coalesce(F.get("cells", src - 1), F.lit("")))
        cells = F.when(F.col("only_mapped"), in_order).when(F.size("tgt_headers") > 0, F.transform(idx, cell_at))
        rows = rows.withColumn("conformed", cells.otherwise(F.array().cast("array<string>")))
        rows = rows.withColumnRenamed("cells", "source_cells").withColumnRenamed("conformed", "cells")
        rows = inc.with_key_pairs(rows, "cells", "role_pos")
        rows = rows.withColumn("key", inc.key_of(F.col("_kpairs"), F.col("key_roles")))
        rows = rows.withColumn("report_date", inc.report_date_of(F.col("cells"), F.col("date_pos")))
        rows = rows.withColumn("label_date", F.col("_ld"))
        rows = rows.drop("_kpairs", "_ld", "source_cells", "mapping", "derive", "label_src", "has_history", "only_mapped")
        return materialize(rows)

    @cached_property
    def key_lists(self) -> DataFrame:
        """(target_id, role_pos, key_roles) used by files routed to stored tabs with a header."""
        return self.accepted.filter(F.col("target_id").isNotNull() & F.col("has_history")).select("target_id", "role_pos", "key_roles").distinct()

    @cached_property
    def history_keyed(self) -> DataFrame:
        """Stored rows of routed tabs that can have keys of incoming rows, keyed under each key list the files use."""
        h = inc.with_key_pairs(inc.rows_of_lists(self.history, self.dated_lists, self.file_count), "cells", "role_pos")
        return h.withColumn("key", inc.key_of(F.col("_kpairs"), F.col("key_roles"))).drop("_kpairs", "key_date_pos", "days")

    @cached_property
    def dated_lists(self) -> DataFrame:
        """The key lists with the dates in the keys of their tab's incoming rows (checkpointed)."""
        return materialize(inc.with_days_of_tabs(self.key_lists, self.incoming))

    @cached_property
    def known_keys(self) -> DataFrame:
        """Keys of the stored rows that incoming rows can meet; a store keeps them for later loads."""
        if self.store is None:
            return self.history_keyed.select("target_id", "key")
        return known_keys(self.store, self.history, self.dated_lists, self.file_count)

    @cached_property
    def tab_roles(self) -> DataFrame:
        roles = target_roles(self.tabs.select("headers"), self.vocab)
        return self.tabs.join(roles, "headers").select("target_id", "headers", "role_pos_all", "date_pos")

    @cached_property
    def row_index(self) -> DataFrame:
        """Index of all stored rows, from one pass over those that a deployment had before its store.

        Batches of the store bring their own index, and the store keeps that of the rows before it.
        """
        def build() -> DataFrame:
            dates = broadcast_within(self.tab_roles.select("target_id", "date_pos"), self.tab_count, NARROW_ROW_LIMIT)
            dated = self.history.where(F.col("attempt") == BEFORE_STORE).join(dates, "target_id")
            return index_rows(dated.withColumn("report_date", inc.report_date_of(F.col("cells"), F.col("date_pos"))))

        if self.store is None:
            return materialize(build())
        return self.store.kept("index_before", INDEX_SCHEMA, build).unionByName(self.store.index().drop("batch_id", "attempt"))

    @cached_property
    def marks(self) -> DataFrame:
        """Latest stored date of every tab, NULL without one."""
        if self.indexed:
            dated = date_marks(self.row_index)
        else:
            dated = materialize(inc.latest_dates(self.history, self.tab_roles, self.tab_count)).where(F.col("mark").isNotNull())
        return self.tabs.select("target_id").join(dated, "target_id", "left")

    @cached_property
    def verdicts(self) -> DataFrame:
        rows = self.incoming.select("path", "row_no", "file_seq", "dest", "target_id", "account_id", "key", "report_date", "backfill")
        return inc.classify(rows, self.known_keys, broadcast_within(self.marks, self.tab_count, NARROW_ROW_LIMIT))

    @cached_property
    def replayed(self) -> DataFrame:
        """Verdicts of all files loaded one after another in download order (exact)."""
        klist = inc.key_list_id(F.col("role_pos"), F.col("key_roles"))
        src = self.incoming
        rows = src.select(
            "path", "row_no", "file_seq", "dest", "target_id", "account_id", "key", "report_date", "backfill",
            (F.col("width") > 0).alias("writes"), inc.tagged_key(F.col("klist"), F.col("key")).alias("tkey"),
        )
        lists = self.accepted.select("dest", klist.alias("klist"), "role_pos", "key_roles").distinct()
        writing = src.filter(F.col("width") > 0).select(
            "path", "row_no", "dest", "file_seq", "cells", "start_col", "width", "date_pos", "role_pos", "klist", "key"
        )
        forms = inc.stored_forms(writing, lists)
        return inc.replay(rows, self.known_keys, broadcast_within(self.marks, self.tab_count, NARROW_ROW_LIMIT), forms).drop("tkey")

    # ---- per-file results ------------------------------------------------------------------
    def file_stats(self, verdicts: DataFrame) -> DataFrame:
        return inc.verdict_counts(verdicts, ["path"])

    def outcomes(self, verdicts: DataFrame, dry_run: bool) -> DataFrame:
        """One outcome per landing file: status, error code (NULL unless it failed) and verdict counts (0 if it failed)."""
        man = self.landing.manifest.select("path", "ok", "error_type", "no_data")
        routes = self.routes.select("path", "reason")
        files = self.files.select("path", "target_id", "reject", "width")
        stats = self.file_stats(verdicts)
        j = man.join(routes, "path", "left").join(files, "path", "left").join(stats, "path", "left")

        appends = F.coalesce("append", F.lit(0))
        zero_width = F.col("reject").isNull() & (F.col("width") == 0) & (appends > 0)
        error = (
            F.when(~F.col("ok"), F.col("error_type"))
            .when(F.coalesce(F.col("reason"), F.lit("")) != "", F.col("reason"))
            .when(F.col("reject").isNotNull(), F.col("reject"))
            .when(zero_width, F.lit(ZERO_WIDTH))
        )
        status = (
            F.when(error.isNotNull(), F.lit(FAILED))
            .when(F.col("no_data") | (appends == 0), F.lit(NO_DATA))
            .otherwise(F.lit(DRY if dry_run else ACTUAL))
        )
        counts = {
            "candidates": "candidates", "rows_written": "append", "duplicate_rows": "duplicate", "stale_rows": "stale", "queued_duplicate_rows": "queued_duplicate",
        }
        return j.select(
            "path",
            "target_id",
            status.alias("status"),
            error.alias("error_code"),
            *(F.when(error.isNull(), F.coalesce(verdict, F.lit(0))).otherwise(0).cast("bigint").alias(name) for name, verdict in counts.items()),
        )

    def appended(self, verdicts: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
        """Appended rows of files that do not fail, in stable per-file order with ``seq``."""
        ok_files = self.files.filter(F.col("reject").isNull() & (F.col("width") > 0)).select("path")
        a = verdicts.filter(F.col("verdict") == inc.APPEND).select("path", "row_no", "dest")
        a = a.join(ok_files, "path", "left_semi")
        rows = self.incoming.select(
            "path", "row_no", "dest", "target_id", "file_seq", "cells", "report_date", "start_col", "width", "tab",
            "remove_vat", "stamp", "tgt_headers", "account_id", "label_date", "key", "klist", "role_pos", "date_pos",
        )
        return inc.order_new_rows(rows.join(a, ["path", "row_no", "dest"]))

    def placed(self, appended: DataFrame) -> DataFrame:
        """Appended rows with their new sheet row number."""
        targets = self.accepted.select("dest", "target_id").distinct()
        starts = place_batches(appended, targets, self.row_index, self.marks, self.file_count)
        return appended.join(starts, ["dest", "path"]).withColumn("new_row_no", (F.col("start_row") + F.col("seq") - 1).cast("bigint"))

    def window_cells(self, appended: DataFrame) -> DataFrame:
        """Cells inside the write window, with VAT removed from money columns where opted in."""
        money = self.money_positions()
        a = appended.join(money, "tgt_headers", "left")
        idx = F.sequence(F.col("start_col"), F.col("start_col") + F.col("width") - 1)

        def cell(i):
            v = F.coalesce(F.get(F.col("cells"), i - 1), F.lit(""))
            is_money = F.array_contains(F.coalesce(F.col("money_pos"), F.array().cast("array<int>")), i)
            return F.when(F.col("remove_vat") & is_money, remove_vat_cell(v)).otherwise(v)

        return a.withColumn("window_cells", F.when(F.col("width") > 0, F.transform(idx, cell)).otherwise(F.array().cast("array<string>")))

    def money_positions(self) -> DataFrame:
        """Positions of cost and revenue headers in each target header list."""
        heads = self.accepted.select("tgt_headers").distinct()
        ex = heads.select("tgt_headers", F.posexplode("tgt_headers").alias("idx", "header"))
        cat = header_catalog(ex.select("header"), self.vocab).select("header", "norm")
        cost = constant_rows(self.spark, [(h,) for h in COST_HEADERS], "h string").select(norm_report("h").alias("norm")).withColumn("_cost", F.lit(True))
        ex = ex.join(cat, "header").join(F.broadcast(cost), "norm", "left")
        money = F.col("_cost").isNotNull() | F.col("norm").contains(REVENUE_WORD)
        return ex.filter(money).groupBy("tgt_headers").agg(F.collect_list((F.col("idx") + 1).cast("int")).alias("money_pos"))

    def stamped(self, appended: DataFrame, as_of_date) -> DataFrame:
        """Load-date stamp on the first appended row of each daily-performance batch."""
        stamp_pos = F.array_position("tgt_headers", STAMP_HEADER).cast("int")
        column = (
            F.when(F.col("stamp") == "Q", F.lit("Q"))
            .when(F.col("stamp") == "P", F.lit("P"))
            .when(stamp_pos > 0, inc.column_letter(stamp_pos))
            .otherwise(inc.column_letter(F.col("start_col") + F.col("width")))
        )
        on = (F.col("tab") == DAILY) & (F.col("stamp") != "skip") & (F.col("seq") == 1)
        return appended.withColumn("loaded_on", F.when(on, F.lit(as_of_date).cast("date"))).withColumn(
            "stamp_column", F.when(on, column)
        )


def header_catalogue(job: LoadJob) -> DataFrame:
    """Every distinct header text of destination tabs and readable files."""
    tabs = job.tabs.select(F.explode("headers").alias("header"))
    files = job.landing.manifest.filter("ok").select(F.explode("headers").alias("header"))
    return normalize_headers(tabs.unionByName(files))
