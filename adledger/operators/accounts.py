"""Account control sheet jobs: conforming, triage, selection, ordering and dashboard views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import global_row_number
from ..functions.text import (
    control_text,
    redact,
    truth_dashboard,
    truth_strict,
)

OPERATING = "운영중"

# The account sheet's logical columns, as the table stores them.
ACCOUNT_COLUMNS = [
    "sheet_row", "enabled", "operating_state", "run_order", "client_name", "account_name",
    "account_id", "book_id", "book_name", "wants_conversion", "wants_keyword", "wants_daily",
    "owner", "memo", "last_run_at", "last_result", "last_path", "error_text",
]

# Report flag column named by a report definition -> account flag column.
FLAG_COLUMNS = {
    "데일리성과다운로드": "wants_daily",
    "위클리키워드다운로드": "wants_keyword",
    "데일리전환다운로드": "wants_conversion",
}

INVALID_BOOK = "MISSING_TARGET_SPREADSHEET_ID"
INVALID_ACCOUNT = "MISSING_NAVER_ACCOUNT_ID"
INVALID_OTHER = "UNKNOWN_INVALID"
NOT_IN_CONFIG = "ACCOUNT_ID_NOT_FOUND_IN_CONFIG"


def text_or_blank(df: DataFrame, name: str) -> Column:
    """A column as control text, or '' when the sheet lacks it."""
    return control_text(F.col(name)) if name in df.columns else F.lit("")


def raw_or_blank(df: DataFrame, name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")) if name in df.columns else F.lit("")


def run_order_value(c: Column) -> Column:
    """Run order as a finite number; blank, text, NaN and infinities count as 999."""
    text = control_text(c)
    # The cast alone would also take type suffixes and hexadecimal numbers.
    v = F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text).try_cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v).otherwise(F.lit(999.0))


def conform_control_table(accounts: DataFrame) -> DataFrame:
    """The account sheet with trimmed text, typed truth flags, numeric run order and time."""
    def t(n):
        return text_or_blank(accounts, n)

    return accounts.select(
        F.col("sheet_row").cast("bigint").alias("sheet_row"),
        truth_strict(t("enabled")).alias("enabled"),
        t("operating_state").alias("operating_state"),
        run_order_value(t("run_order")).alias("run_order"),
        t("client_name").alias("client_name"),
        t("account_name").alias("account_name"),
        t("account_id").alias("account_id"),
        t("book_id").alias("book_id"),
        truth_strict(t("wants_conversion")).alias("wants_conversion"),
        truth_strict(t("wants_keyword")).alias("wants_keyword"),
        truth_strict(t("wants_daily")).alias("wants_daily"),
        F.try_to_timestamp(t("last_run_at"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("last_run_at"),
        t("last_result").alias("last_result"),
    )


def triage_accounts(accounts: DataFrame) -> DataFrame:
    """Label every account row invalid, active or skipped, with reason and report flags.

    Invalid: client name, account id or book id blank (or the column absent); the reason names
    the book id first, then the account id. Active: valid, enabled and operating. Only invalid
    rows that are also enabled and operating are reported as failures.
    """
    def t(n):
        return text_or_blank(accounts, n)

    enabled = truth_strict(t("enabled"))
    operating = t("operating_state") == OPERATING
    invalid = (t("client_name") == "") | (t("account_id") == "") | (t("book_id") == "")
    state = F.when(invalid, F.lit("invalid")).when(enabled & operating, F.lit("active")).otherwise(F.lit("skipped"))
    reason = (
        F.when(~invalid, F.lit(""))
        .when(t("book_id") == "", F.lit(INVALID_BOOK))
        .when(t("account_id") == "", F.lit(INVALID_ACCOUNT))
        .otherwise(F.lit(INVALID_OTHER))
    )
    return accounts.select(
        F.col("sheet_row").cast("bigint").alias("sheet_row"),
        t("account_id").alias("account_id"),
        state.alias("state"),
        reason.alias("reason"),
        (invalid & enabled & operating).alias("report_failure"),
        truth_strict(t("wants_daily")).alias("wants_daily"),
        truth_strict(t("wants_keyword")).alias("wants_keyword"),
        truth_strict(t("wants_conversion")).alias("wants_conversion"),
        t("client_name").alias("client_name"),
        t("account_name").alias("account_name"),
        t("book_id").alias("book_id"),
        run_order_value(t("run_order")).alias("run_order"),
    )


TRIAGE_COLUMNS = [
    "sheet_row", "account_id", "state", "reason", "report_failure",
    "wants_daily", "wants_keyword", "wants_conversion",
]


def _requested_ids(spark, ids) -> DataFrame:
    """A request given as a Python list or as a DataFrame with an ``account_id`` column."""
    if isinstance(ids, DataFrame):
        req = ids.select(F.col("account_id").cast("string").alias("account_id"))
    else:
        req = spark.createDataFrame([(str(i),) for i in (ids or [])], "account_id string")
    return req.select(control_text("account_id").alias("requested")).filter(F.col("requested") != "")


def select_accounts(accounts: DataFrame, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Account rows whose trimmed id is requested; an empty or all-blank request selects all."""
    req = _requested_ids(accounts.sparkSession, ids).distinct()
    n_req = req.agg(F.count(F.lit(1)).alias("_n_req"))
    rows = accounts.select(F.col("sheet_row").cast("bigint").alias("sheet_row"), text_or_blank(accounts, "account_id").alias("account_id"))
    matched = rows.join(req.withColumn("_hit", F.lit(True)), rows.account_id == req.requested, "left")
    return (
        matched.crossJoin(F.broadcast(n_req))
        .filter((F.col("_n_req") == 0) | F.col("_hit").isNotNull())
        .select("sheet_row", "account_id")
    )


def unknown_account_ids(accounts: DataFrame, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Requested ids that no account row carries, tagged for the error log, sorted by id."""
    req = _requested_ids(accounts.sparkSession, ids).distinct()
    known = accounts.select(text_or_blank(accounts, "account_id").alias("requested"))
    return (
        req.subtract(known)
        .select(F.col("requested").alias("account_id"), F.lit(NOT_IN_CONFIG).alias("reason"))
        .orderBy("account_id")
    )


def account_universe(accounts: DataFrame) -> DataFrame:
    """Active, skipped and invalid rows, projected and de-duplicated: the base for run counts."""
    tri = triage_accounts(accounts)
    return tri.select("client_name", "account_name", "account_id", "book_id", "state").distinct()


def order_accounts(accounts: DataFrame) -> DataFrame:
    """Run order of active rows: numeric run order (non-numeric as 999), ties by sheet row."""
    active = triage_accounts(accounts).filter(F.col("state") == "active")
    active = active.select("sheet_row", F.col("run_order").alias("sort_value"))
    return global_row_number(active, [F.col("sort_value").asc(), F.col("sheet_row").asc()], "priority")


def selectable_accounts(accounts: DataFrame) -> DataFrame:
    """Rows offered for a manual run: loosely enabled, operating, with a non-blank id."""
    needed = {"enabled", "operating_state", "account_id"}
    if not needed.issubset(accounts.columns):
        return accounts.sparkSession.createDataFrame([], "sheet_row bigint, account_id string, client_name string")
    def t(n):
        return text_or_blank(accounts, n)

    return accounts.filter(
        truth_dashboard("enabled", trim=True) & (t("operating_state") == OPERATING) & (t("account_id") != "")
    ).select(F.col("sheet_row").cast("bigint").alias("sheet_row"), t("account_id").alias("account_id"), t("client_name").alias("client_name"))


def mask_target_ids(accounts: DataFrame) -> DataFrame:
    """Workbook ids redacted for display."""
    return accounts.select(F.col("sheet_row").cast("bigint").alias("sheet_row"), redact(raw_or_blank(accounts, "book_id")).alias("masked"))


def status_kpis(accounts: DataFrame) -> DataFrame:
    """Total, enabled (untrimmed loose truth), succeeded and needs-action account counts."""
    result = raw_or_blank(accounts, "last_result")
    return accounts.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(truth_dashboard(raw_or_blank(accounts, "enabled"), trim=False)).cast("bigint").alias("enabled"),
        F.count_if(result == "성공").cast("bigint").alias("succeeded"),
        F.count_if(result.isin("실패", "일부실패")).cast("bigint").alias("needs_action"),
    )


def retry_worklist(accounts: DataFrame, hints: DataFrame) -> DataFrame:
    """Rows whose last result is failed or partly failed, with raw and explained error."""
    from .monitoring import explain_column

    rows = accounts.filter(raw_or_blank(accounts, "last_result").isin("실패", "일부실패")).select(
        F.col("sheet_row").cast("bigint").alias("sheet_row"),
        text_or_blank(accounts, "account_id").alias("account_id"),
        raw_or_blank(accounts, "last_result").alias("last_result"),
        raw_or_blank(accounts, "error_text").alias("error_text"),
    )
    return explain_column(rows, "error_text", hints, "explanation")


def recent_runs(accounts: DataFrame, hints: DataFrame) -> DataFrame:
    """Rows enabled or ever run, newest last-run text first, blank last, ties by sheet row."""
    from .monitoring import explain_column

    last = raw_or_blank(accounts, "last_run_at")
    rows = accounts.filter(truth_dashboard(raw_or_blank(accounts, "enabled"), trim=False) | (control_text(last) != "")).select(
        F.col("sheet_row").cast("bigint").alias("sheet_row"),
        text_or_blank(accounts, "client_name").alias("client_name"),
        last.alias("last_run_at"),
        raw_or_blank(accounts, "last_result").alias("last_result"),
        raw_or_blank(accounts, "error_text").alias("error_text"),
    )
    rows = explain_column(rows, "error_text", hints, "_explained")
    rows = rows.withColumn(
        "explanation", F.when(control_text("error_text") == "", F.lit("정상 처리됨")).otherwise(F.col("_explained"))
    ).withColumn("_blank", control_text("last_run_at") == "")
    ranked = global_row_number(
        rows, [F.col("_blank").asc(), F.col("last_run_at").desc(), F.col("sheet_row").asc()], "rank"
    )
    return ranked.select("rank", "sheet_row", "client_name", "last_run_at", "last_result", "explanation")


# Reference SQL (DuckDB, tables as views) for the account jobs, used by the tests.

TRIAGE_ACCOUNTS_SQL = """
WITH a AS (
  SELECT sheet_row,
         trim(coalesce(client_name, '')) AS c, trim(coalesce(account_id, '')) AS i, trim(coalesce(book_id, '')) AS b,
         upper(trim(coalesce(enabled, ''))) = 'TRUE' AS en, trim(coalesce(operating_state, '')) = '운영중' AS op,
         upper(trim(coalesce(wants_daily, ''))) = 'TRUE' AS wd, upper(trim(coalesce(wants_keyword, ''))) = 'TRUE' AS wk,
         upper(trim(coalesce(wants_conversion, ''))) = 'TRUE' AS wc
  FROM ad_accounts)
SELECT sheet_row, i AS account_id,
       CASE WHEN c = '' OR i = '' OR b = '' THEN 'invalid' WHEN en AND op THEN 'active' ELSE 'skipped' END AS state,
       CASE WHEN NOT (c = '' OR i = '' OR b = '') THEN '' WHEN b = '' THEN 'MISSING_TARGET_SPREADSHEET_ID'
            WHEN i = '' THEN 'MISSING_NAVER_ACCOUNT_ID' ELSE 'UNKNOWN_INVALID' END AS reason,
       (c = '' OR i = '' OR b = '') AND en AND op AS report_failure,
       wd AS wants_daily, wk AS wants_keyword, wc AS wants_conversion
FROM a
"""

STATUS_KPIS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE upper(coalesce(enabled, '')) IN ('TRUE', 'YES', '1')) AS BIGINT) AS enabled,
       CAST(count(*) FILTER (WHERE last_result = '성공') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE last_result IN ('실패', '일부실패')) AS BIGINT) AS needs_action
FROM ad_accounts
"""

MASK_TARGET_IDS_SQL = """
SELECT sheet_row,
       CASE WHEN length(trim(coalesce(book_id, ''))) > 8
            THEN left(trim(book_id), 4) || '...' || right(trim(book_id), 4) ELSE '****' END AS masked
FROM ad_accounts
"""

SELECTABLE_ACCOUNTS_SQL = """
SELECT sheet_row, trim(account_id) AS account_id, trim(client_name) AS client_name
FROM ad_accounts
WHERE upper(trim(coalesce(enabled, ''))) IN ('TRUE', 'YES', '1')
  AND trim(coalesce(operating_state, '')) = '운영중' AND trim(coalesce(account_id, '')) <> ''
"""

ACCOUNT_UNIVERSE_SQL = """
SELECT DISTINCT trim(coalesce(client_name, '')) AS client_name, trim(coalesce(account_name, '')) AS account_name,
       t.account_id, trim(coalesce(book_id, '')) AS book_id, t.state
FROM ad_accounts a JOIN (""" + TRIAGE_ACCOUNTS_SQL + """) t USING (sheet_row)
"""

ORDER_ACCOUNTS_SQL = """
WITH t AS (""" + TRIAGE_ACCOUNTS_SQL + """),
v AS (SELECT a.sheet_row, try_cast(trim(coalesce(a.run_order, '')) AS DOUBLE) AS x
      FROM ad_accounts a JOIN t USING (sheet_row) WHERE t.state = 'active'),
s AS (SELECT sheet_row, CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN 999.0 ELSE x END AS sort_value FROM v)
SELECT sheet_row, sort_value, row_number() OVER (ORDER BY sort_value, sheet_row) AS priority FROM s
"""

UNKNOWN_ACCOUNT_IDS_SQL = """
SELECT account_id, 'ACCOUNT_ID_NOT_FOUND_IN_CONFIG' AS reason FROM (
  SELECT DISTINCT trim(account_id) AS account_id FROM run_outcomes WHERE trim(coalesce(account_id, '')) <> ''
  EXCEPT SELECT trim(coalesce(account_id, '')) FROM ad_accounts)
"""

SELECT_ACCOUNTS_SQL = """
WITH req AS (SELECT DISTINCT trim(account_id) AS r FROM run_outcomes WHERE trim(coalesce(account_id, '')) <> '')
SELECT sheet_row, trim(coalesce(account_id, '')) AS account_id FROM ad_accounts
WHERE (SELECT count(*) FROM req) = 0 OR trim(coalesce(account_id, '')) IN (SELECT r FROM req)
"""
