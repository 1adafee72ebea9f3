"""Routing of delivered files to destination tabs, and per-destination policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import control_text, truth_switch
from .reports import STANDARD_NAMES, standardized_pair

DEFAULT_WIDTH_CAP = 11

ACCOUNT_NOT_FOUND = "ACCOUNT_NOT_FOUND"
REPORT_NOT_FOUND = "REPORT_NOT_FOUND"
TAB_NOT_ALLOWED = "TAB_NOT_ALLOWED"
MISSING_BOOK = "MISSING_TARGET_SPREADSHEET_ID"


def _rules(policy: DataFrame) -> DataFrame:
    return policy.select(
        control_text("setting").alias("setting"),
        control_text("scope_id").alias("scope"),
        control_text("value").alias("value"),
        truth_switch("value").alias("on"),
    )


def global_switches(policy: DataFrame) -> DataFrame:
    """One row of the settings that '*' rules switch for every destination."""
    r = _rules(policy).filter(F.col("scope") == "*")
    return r.agg(
        F.coalesce(F.bool_or(F.when(F.col("setting") == "offset_layout", F.col("on"))), F.lit(False)).alias("all_offset"),
        F.coalesce(F.bool_or(F.when(F.col("setting") == "remove_vat", F.col("on"))), F.lit(False)).alias("all_vat"),
        F.coalesce(F.bool_or(F.when(F.col("setting") == "tab_allow_list", F.col("on"))), F.lit(True)).alias("tab_allow_list"),
    )


def book_policy(books: DataFrame, accounts: DataFrame, policy: DataFrame) -> DataFrame:
    """Settings per workbook id: a rule applies by book id or by the id of an account using it.

    ``books`` has a column ``book_id`` (trimmed). Stamp precedence is skip, then column Q,
    then column P. The width cap is the smallest integer cap that applies, else 11.
    """
    rules = _rules(policy).filter(F.col("scope") != "*")
    acct = accounts.select(control_text("account_id").alias("scope"), control_text("book_id").alias("book_id")).filter(
        (F.col("scope") != "") & (F.col("book_id") != "")
    ).distinct()
    by_book = rules.join(books.select("book_id").distinct(), rules.scope == F.col("book_id")).select("book_id", "setting", "on", "value")
    by_account = rules.join(acct, "scope").select("book_id", "setting", "on", "value")
    applied = by_book.unionByName(by_account)
    whole = F.when(F.col("value").rlike("^[+-]?[0-9]+$"), F.col("value")).try_cast("decimal(38,0)")
    cap_value = F.greatest(F.least(whole, F.lit(2**31 - 1)), F.lit(-(2**31))).cast("int")

    def switch(name):
        return F.coalesce(F.bool_or(F.when(F.col("setting") == name, F.col("on"))), F.lit(False))

    per_book = applied.groupBy("book_id").agg(
        switch("offset_layout").alias("_offset"),
        switch("remove_vat").alias("_vat"),
        switch("backfill").alias("backfill"),
        switch("stamp_skip").alias("_skip"),
        switch("stamp_column_q").alias("_q"),
        switch("stamp_column_p").alias("_p"),
        F.min(F.when(F.col("setting") == "width_cap", cap_value)).alias("_cap"),
    )
    g = global_switches(policy)
    out = books.select("book_id").distinct().join(per_book, "book_id", "left").crossJoin(F.broadcast(g))
    return out.select(
        "book_id",
        (F.coalesce("_offset", F.lit(False)) | F.col("all_offset")).alias("offset_layout"),
        (F.coalesce("_vat", F.lit(False)) | F.col("all_vat")).alias("remove_vat"),
        F.coalesce("backfill", F.lit(False)).alias("backfill"),
        F.when(F.coalesce("_skip", F.lit(False)), F.lit("skip"))
        .when(F.coalesce("_q", F.lit(False)), F.lit("Q"))
        .when(F.coalesce("_p", F.lit(False)), F.lit("P"))
        .otherwise(F.lit("default"))
        .alias("stamp"),
        F.coalesce("_cap", F.lit(DEFAULT_WIDTH_CAP)).cast("int").alias("width_cap"),
        "tab_allow_list",
    )


def resolve_target_policy(sheet_tabs: DataFrame, accounts: DataFrame, policy: DataFrame) -> DataFrame:
    """Layout, VAT, stamp, backfill and width settings of every destination tab."""
    tabs = sheet_tabs.select(F.col("target_id").cast("bigint").alias("target_id"), control_text("book_id").alias("book_id"))
    bp = book_policy(tabs.select("book_id"), accounts, policy)
    return tabs.join(bp, "book_id", "left").select("target_id", "offset_layout", "remove_vat", "backfill", "stamp", "width_cap")


def file_requests(manifest: DataFrame, scan: DataFrame) -> DataFrame:
    """Routing requests of readable files: account id and report from the name, else the title."""
    title_account = control_text(F.regexp_extract(F.coalesce("title", F.lit("")), ",([^,]*)$", 1))
    m = manifest.filter("ok").select("path", F.col("report_name").alias("title_report"), title_account.alias("title_account"))
    s = scan.select("path", "account_id", "report_name")
    j = m.join(s, "path", "left")
    account_id = F.when(control_text("account_id") != "", control_text("account_id")).otherwise(F.col("title_account"))
    report = F.when(control_text("report_name") != "", control_text("report_name")).otherwise(control_text("title_report"))
    return j.select("path", account_id.alias("req_account_id"), F.lit(None).cast("string").alias("req_client_name"), report.alias("req_report"))


def resolve_destinations(
    requests: DataFrame, accounts: DataFrame, reports: DataFrame, sheet_tabs: DataFrame, policy: DataFrame
) -> DataFrame:
    """Route each request to one destination tab, or give the reason it cannot be routed.

    Account: rows with the trimmed id, those with the same client name first, then the first
    sheet row; without an id, the first exact client-name match. Report: the first definition
    (by sheet row) whose standardized name or tab equals the standardized request. The tab
    must be a standard tab while the allow-list is on. The target is the stored tab of that
    book and tab name, else a new one.
    """
    acct = accounts.select(
        F.col("sheet_row").cast("bigint").alias("account_row"),
        control_text("account_id").alias("a_id"),
        F.coalesce("client_name", F.lit("")).alias("a_client"),
        control_text("book_id").alias("a_book"),
    )
    req = requests.select("path", "req_account_id", "req_client_name", "req_report")
    by_id = req.filter(control_text("req_account_id") != "").join(acct, F.col("req_account_id") == F.col("a_id"))
    by_name = req.filter(control_text("req_account_id") == "").join(acct, F.col("req_client_name") == F.col("a_client"))
    matches = by_id.unionByName(by_name).withColumn(
        "_pref", F.when(F.col("req_client_name").isNotNull() & (F.col("req_client_name") == F.col("a_client")), 0).otherwise(1)
    )
    best_acct = matches.groupBy("path").agg(F.min_by(F.struct("account_row", "a_book"), F.struct("_pref", "account_row")).alias("acc"))

    std_req, _ = standardized_pair(control_text("req_report"), F.lit(""))
    cfg = reports.select(F.col("sheet_row").alias("report_row"), F.col("report_name").alias("r_name"), F.col("tab").alias("r_tab"))
    rq = req.select("path", std_req.alias("std_req"))
    rep_hits = rq.join(F.broadcast(cfg), (F.col("std_req") == F.col("r_name")) | (F.col("std_req") == F.col("r_tab")))
    best_rep = rep_hits.groupBy("path").agg(F.min_by(F.struct("report_row", "r_tab"), F.col("report_row")).alias("rep"))

    g = global_switches(policy)
    tabs = sheet_tabs.select(
        control_text("book_id").alias("t_book"), F.col("tab").alias("t_tab"), F.col("target_id").cast("bigint").alias("t_id")
    ).groupBy("t_book", "t_tab").agg(F.min("t_id").alias("t_id"))

    r = req.select("path").join(best_acct, "path", "left").join(best_rep, "path", "left").crossJoin(F.broadcast(g))
    r = r.select(
        "path",
        F.col("acc.account_row").alias("account_row"),
        F.col("acc.a_book").alias("book_id"),
        F.col("rep.r_tab").alias("tab"),
        F.col("rep.report_row").alias("report_row"),
        "tab_allow_list",
    )
    allowed = ~F.col("tab_allow_list") | F.col("tab").isin(*STANDARD_NAMES)
    reason = (
        F.when(F.col("account_row").isNull(), F.lit(ACCOUNT_NOT_FOUND))
        .when(F.col("report_row").isNull(), F.lit(REPORT_NOT_FOUND))
        .when(~allowed, F.lit(TAB_NOT_ALLOWED))
        .when(F.col("book_id") == "", F.lit(MISSING_BOOK))
        .otherwise(F.lit(""))
    )
    r = r.withColumn("reason", reason)
    r = r.join(tabs, (F.col("book_id") == F.col("t_book")) & (F.col("tab") == F.col("t_tab")) & (F.col("reason") == ""), "left")
    return r.select(
        "path",
        "account_row",
        "book_id",
        "tab",
        F.col("t_id").alias("target_id"),
        ((F.col("reason") == "") & F.col("t_id").isNull()).alias("is_new"),
        "reason",
        "report_row",
    )


ROUTE_COLUMNS = ["path", "account_row", "book_id", "tab", "target_id", "is_new", "reason"]
