"""Run monitoring: outcome roll-ups, summaries, digests, log rows and error explanations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import control_text, norm_log, truth_strict
from .accounts import OPERATING, account_universe, triage_accounts
from .reports import standardized_pair

NO_MATCH_PREFIX = "관리자 확인이 필요합니다: "
DELETED_PREFIX = "자동삭제됨: "
RESULT_OK = "성공"
RESULT_PARTIAL = "일부실패"
RESULT_FAILED = "실패"


def hint_table(hints: DataFrame) -> DataFrame:
    """The ordered hint rules folded into one row holding a sorted array.

    The hint sheet is a short, hand-maintained control table; one row of it is safe to
    broadcast and lets every text be matched with a higher-order filter, without a shuffle.
    """
    return hints.agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("rule_no").cast("bigint").alias("rule_no"), F.col("pattern").alias("pattern"), F.col("message").alias("message")))
        ).alias("_hints")
    )


def explanation_of(text: Column, hints_col: Column) -> Column:
    """Message of the lowest-numbered rule whose pattern occurs in the trimmed text."""
    t = control_text(text)
    hit = F.get(F.filter(hints_col, lambda h: (h["pattern"] != "") & F.contains(t, h["pattern"])), 0)
    fallback = F.concat(F.lit(NO_MATCH_PREFIX), F.substring(t, 1, 200))
    return F.when(t == "", F.lit("")).when(hit.isNotNull(), hit["message"]).otherwise(fallback)


def explain_column(df: DataFrame, text_col: str, hints: DataFrame, out: str) -> DataFrame:
    """``df`` with an explanation of ``text_col`` by the hint rules."""
    joined = df.crossJoin(F.broadcast(hint_table(hints)))
    return joined.withColumn(out, explanation_of(F.col(text_col), F.col("_hints"))).drop("_hints")


def explain_errors(run_outcomes: DataFrame, hints: DataFrame) -> DataFrame:
    """One explanation per distinct recorded error text."""
    texts = run_outcomes.select(F.coalesce("error_message", F.lit("")).alias("error_text")).distinct()
    return explain_column(texts, "error_text", hints, "explanation")


def distinct_outcomes(run_outcomes: DataFrame) -> DataFrame:
    """Outcomes with logged copies removed; rows sharing an outcome_id are copies."""
    return run_outcomes.dropDuplicates(["outcome_id"])


def account_run_status(run_outcomes: DataFrame) -> DataFrame:
    """Per run and account: 성공, 일부실패 or 실패, the last successful path and the errors.

    Errors are '<report>: <code> - <message>' in run order joined by ' | '. The path is the
    file name of the succeeded job with the greatest seq, prefixed when the file was deleted.
    """
    o = distinct_outcomes(run_outcomes).select(
        "run_id",
        control_text("account_id").alias("account_id"),
        F.col("seq").cast("bigint").alias("seq"),
        F.coalesce("success", F.lit(False)).alias("ok"),
        F.coalesce("report_name", F.lit("")).alias("report_name"),
        F.coalesce("error_code", F.lit("")).alias("error_code"),
        F.coalesce("error_message", F.lit("")).alias("error_message"),
        F.coalesce("file_path", F.lit("")).alias("file_path"),
        F.coalesce("file_deleted", F.lit(False)).alias("file_deleted"),
    ).filter(F.col("account_id") != "")
    name = F.regexp_extract("file_path", "([^/]*)$", 1)
    shown = F.when(F.col("file_deleted"), F.concat(F.lit(DELETED_PREFIX), name)).otherwise(name)
    err = F.concat_ws("", "report_name", F.lit(": "), "error_code", F.lit(" - "), "error_message")
    g = o.groupBy("run_id", "account_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if("ok").alias("ok_jobs"),
        F.max_by(F.when(F.col("ok") & (F.col("file_path") != ""), shown), F.when(F.col("ok") & (F.col("file_path") != ""), F.col("seq"))).alias("last_path"),
        F.array_sort(F.collect_list(F.when(~F.col("ok"), F.struct("seq", err.alias("e"))))).alias("errs"),
    )
    result = (
        F.when(F.col("ok_jobs") == F.col("jobs"), F.lit(RESULT_OK))
        .when(F.col("ok_jobs") > 0, F.lit(RESULT_PARTIAL))
        .otherwise(F.lit(RESULT_FAILED))
    )
    return g.select(
        "run_id",
        "account_id",
        result.alias("result"),
        F.coalesce("last_path", F.lit("")).alias("last_path"),
        F.array_join(F.transform("errs", lambda x: x["e"]), " | ").alias("error_text"),
    )


def latest_run(run_outcomes: DataFrame) -> DataFrame:
    """A one-row table naming the most recent run id (run ids sort by their time stamp)."""
    return run_outcomes.agg(F.max("run_id").alias("run_id"))


def run_summary(accounts: DataFrame, run_outcomes: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """One line of figures per run; ``runs`` (column run_id) restricts the runs reported."""
    o = distinct_outcomes(run_outcomes)
    if runs is not None:
        o = o.join(runs.select("run_id").distinct(), "run_id", "left_semi")
    per_run = o.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("reports_run"),
        F.count_if(F.coalesce("success", F.lit(False))).alias("reports_ok"),
    )
    status = account_run_status(o).groupBy("run_id").agg(
        F.count_if(F.col("result") == RESULT_OK).alias("full_success"),
        F.count_if(F.col("result") != RESULT_OK).alias("needs_action"),
    )
    universe = account_universe(accounts)
    running = triage_accounts(accounts.filter(truth_strict("enabled") & (control_text("operating_state") == OPERATING)))
    targeted = running.select(*universe.columns).distinct().agg(F.count(F.lit(1)).alias("targeted"))
    configured = universe.agg(F.count(F.lit(1)).alias("configured"))
    rejected = triage_accounts(accounts).agg(F.count_if("report_failure").alias("rejected"))
    s = (
        per_run.join(status, "run_id", "left")
        .crossJoin(F.broadcast(configured))
        .crossJoin(F.broadcast(targeted))
        .crossJoin(F.broadcast(rejected))
    )
    def b(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return s.select(
        "run_id",
        b("configured").alias("configured"),
        b("targeted").alias("targeted"),
        F.greatest(b("configured") - b("targeted"), F.lit(0).cast("bigint")).alias("excluded"),
        b("full_success").alias("full_success"),
        b("needs_action").alias("needs_action"),
        b("reports_run").alias("reports_run"),
        b("reports_ok").alias("reports_ok"),
        (b("reports_run") - b("reports_ok")).alias("reports_failed"),
        b("rejected").alias("rejected"),
        (b("reports_run") - b("reports_ok") + b("rejected")).alias("total_failures"),
    )


def failure_digest(accounts: DataFrame, run_outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Accounts needing action in the given run: error codes in run order, or rejection reason."""
    o = distinct_outcomes(run_outcomes).join(runs.select("run_id"), "run_id", "left_semi")
    status = account_run_status(o).filter(F.col("result") != RESULT_OK).select("run_id", "account_id")
    failed = o.select(
        "run_id",
        control_text("account_id").alias("account_id"),
        F.col("seq").cast("bigint").alias("seq"),
        F.when(control_text("error_code") == "", F.lit("UNKNOWN")).otherwise(F.col("error_code")).alias("code"),
    ).filter(~F.coalesce(o.success, F.lit(False)))
    codes = failed.join(status, ["run_id", "account_id"], "left_semi").groupBy("account_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("run_id", "seq", "code"))), lambda x: x["code"]), ", ").alias("codes")
    )
    from_run = codes.select("account_id", F.lit("run").alias("source"), "codes")
    rejected = (
        triage_accounts(accounts)
        .filter("report_failure")
        .groupBy("account_id")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("sheet_row", "reason"))), lambda x: x["reason"]), ", ").alias("codes"))
        .select("account_id", F.lit("rejected").alias("source"), "codes")
    )
    return from_run.unionByName(rejected)


def failure_streaks(run_outcomes: DataFrame) -> DataFrame:
    """Account and report pairs whose latest run failed: how many runs in a row, since when, with what error.

    A run succeeds for a pair if all its outcomes do. Runs are ordered by run id, since late rows
    carry wrong times. Dry runs and outcomes without account id are left out.
    """
    name, _ = standardized_pair(control_text("report_name"), control_text("tab"))
    ok = F.coalesce("success", F.lit(False))
    code = F.when(control_text("error_code") == "", F.lit("UNKNOWN")).otherwise(control_text("error_code"))
    pair = ["account_id", "report_name"]
    runs = (
        distinct_outcomes(run_outcomes)
        .select("run_id", control_text("account_id").alias("account_id"), name.alias("report_name"), ok.alias("ok"), code.alias("code"),
                F.struct(F.col("seq").cast("bigint").alias("seq"), F.col("outcome_id").cast("bigint").alias("outcome_id")).alias("place"))
        .where((F.col("account_id") != "") & F.col("run_id").isNotNull() & ~F.col("run_id").endswith("_dryrun"))
        .groupBy(*pair, "run_id")
        .agg(F.bool_and("ok").alias("ok"), F.max_by("code", F.when(~F.col("ok"), F.col("place"))).alias("code"))
    )
    last_ok = F.max(F.when(F.col("ok"), F.col("run_id"))).over(Window.partitionBy(*pair))
    return (
        runs.withColumn("last_ok_run", last_ok)
        .where(F.col("last_ok_run").isNull() | (F.col("run_id") > F.col("last_ok_run")))
        .groupBy(*pair)
        .agg(
            F.count(F.lit(1)).alias("failed_runs"),
            F.min("run_id").alias("first_failed_run"),
            F.max("last_ok_run").alias("last_ok_run"),
            F.max_by("code", "run_id").alias("error_code"),
        )
    )


def rejected_accounts(accounts: DataFrame) -> DataFrame:
    """Account rows that a run reports as failures, with their reason."""
    return triage_accounts(accounts).filter("report_failure").select("sheet_row", "account_id", "client_name", "reason")


def log_items(run_outcomes: DataFrame, rejected: DataFrame, run_id: Column, run_at: Column) -> DataFrame:
    """Log rows: successes to the download log, failures and rejected accounts to the error log.

    Dry runs (run ids ending ``_dryrun``) and SKIPPED_ statuses are not logged. ``run_id`` and
    ``run_at`` label the rejected accounts, which belong to the run being recorded.
    """
    o = distinct_outcomes(run_outcomes).filter(
        ~F.coalesce(F.col("run_id"), F.lit("")).endswith("_dryrun")
        & ~F.coalesce(F.col("write_status"), F.lit("")).startswith("SKIPPED_")
    )
    ok = F.coalesce("success", F.lit(False))
    jobs = o.select(
        F.when(ok, F.lit("download")).otherwise(F.lit("error")).alias("log"),
        F.coalesce("run_id", F.lit("")).alias("run_id"),
        F.col("run_at").alias("run_at"),
        F.when(ok, F.lit("")).otherwise(F.lit("load")).alias("stage"),
        control_text("account_id").alias("account_id"),
        F.coalesce("report_name", F.lit("")).alias("report_name"),
        F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
        F.when(ok, F.lit("")).otherwise(F.coalesce("error_code", F.lit(""))).alias("error_type"),
        F.when(ok, F.lit("")).otherwise(F.coalesce("error_message", F.lit(""))).alias("error_text"),
        (~ok).alias("needs_action"),
    )
    rej = rejected.select(
        F.lit("error").alias("log"),
        run_id.alias("run_id"),
        run_at.alias("run_at"),
        F.lit("config").alias("stage"),
        "account_id",
        F.lit("").alias("report_name"),
        F.lit(0).cast("bigint").alias("rows_written"),
        F.col("reason").alias("error_type"),
        F.col("reason").alias("error_text"),
        F.lit(True).alias("needs_action"),
    )
    return jobs.unionByName(rej)


def verify_recorded_loads(run_outcomes: DataFrame, scan: DataFrame, verdicts: DataFrame, file_outcomes: DataFrame) -> DataFrame:
    """What became of each logged report: one row per account, standard report name and day of the run.

    ``scan``: the landed files by name. ``verdicts``: their rows judged against stored history.
    ``file_outcomes``: whether each file can be loaded. ``finding`` is ``deleted`` or ``no_file`` without a
    file of that day, ``unusable`` if none can be loaded, ``rows_missing`` if delivered keys are not in
    their tab, else ``complete``. Dry runs, blank accounts and runs without a day are left out.
    """
    name = lambda tab: standardized_pair(control_text("report_name"), tab)[0].alias("report_name")
    keys = ["account_id", "report_name", "run_day"]
    run_id = F.coalesce("run_id", F.lit(""))
    day = F.when(run_id.rlike("^[0-9]{8}"), F.try_to_date(F.substring(run_id, 1, 8), "yyyyMMdd"))
    logged = distinct_outcomes(run_outcomes).where(~run_id.endswith("_dryrun")).select(
        control_text("account_id").alias("account_id"), name(control_text("tab")), day.alias("run_day"), "success", "file_deleted"
    )
    logged = logged.where((F.col("account_id") != "") & F.col("run_day").isNotNull()).groupBy(*keys).agg(
        F.coalesce(F.bool_or("success"), F.lit(False)).alias("logged_ok"), F.coalesce(F.bool_or("file_deleted"), F.lit(False)).alias("deleted")
    )
    landed = scan.select("path", control_text("account_id").alias("account_id"), name(F.lit("")), F.to_date("downloaded_at").alias("run_day"))
    usable = file_outcomes.select("path", (F.col("status") != "FAILED").alias("usable"))
    files = landed.join(usable, "path", "left").groupBy(*keys).agg(F.count(F.lit(1)).alias("files"), F.max("usable").alias("usable"))
    delivered = verdicts.select("path", "dest", "key", "verdict").join(landed, "path").select(*keys, "dest", "key", (F.col("verdict") != "duplicate").alias("missing")).distinct()
    delivered = delivered.groupBy(*keys).agg(F.count(F.lit(1)).alias("delivered_keys"), F.count_if("missing").alias("missing_keys"))
    found = logged.join(files, keys, "left").join(delivered, keys, "left")
    count = lambda column: F.coalesce(column, F.lit(0)).cast("bigint")
    finding = (
        F.when(F.col("files").isNull(), F.when(F.col("deleted"), "deleted").otherwise("no_file"))
        .when(~F.col("usable"), "unusable")
        .when(F.col("missing_keys") > 0, "rows_missing")
        .otherwise("complete")
    )
    return found.select(*keys, "logged_ok", *(count(name).alias(name) for name in ("files", "delivered_keys", "missing_keys")), finding.alias("finding"))


# The download log's standard header, in sheet order.
DOWNLOAD_LOG_HEADERS = [
    "run_id", "실행일시", "고객사명", "네이버광고계정명", "네이버광고계정ID", "보고서구분", "네이버보고서명",
    "저장탭명", "통계기간", "다운로드파일명", "저장행수", "결과", "오류내용",
]

# The error log's standard header, in sheet order.
ERROR_LOG_HEADERS = [
    "run_id", "실행일시", "단계", "고객사명", "네이버광고계정ID", "보고서구분", "오류유형", "오류내용",
    "조치필요여부", "담당자확인",
]

# Log fields and the header spellings that take them, compared under the log profile. The
# standard header names are included, so every standard column is filled.
LOG_FIELD_ALIASES = {
    "run_id": ["run_id", "runid"],
    "timestamp": ["실행일시", "다운로드일시", "저장일시", "오류일시", "일시", "timestamp", "createdat"],
    "client_name": ["고객사명", "고객명", "광고주명"],
    "account_name": ["네이버광고계정명", "계정명", "accountname", "account"],
    "account_id": ["네이버계정id", "네이버광고계정id", "광고계정id", "accountid"],
    "report_kind": ["보고서구분", "reportkind"],
    "report_name": ["네이버보고서명", "보고서명", "리포트명", "reportname"],
    "tab_name": ["저장탭명", "저장탭", "대상탭", "시트명", "tabname", "sheetname"],
    "period": ["통계기간", "기간", "조회기간", "period"],
    "file_name": ["다운로드파일명", "파일명", "filename"],
    "file_path": ["파일경로", "다운로드파일경로", "저장파일경로", "최근다운로드파일경로", "filepath", "downloadpath"],
    "rows_written": ["저장행수", "rowswritten"],
    "status": ["결과", "상태", "실행결과", "저장결과", "status"],
    "error_code": ["오류코드", "에러코드", "errorcode", "오류유형"],
    "error_message": ["오류내용", "오류메시지", "에러내용", "errormessage"],
    "stage": ["단계", "stage"],
    "needs_action": ["조치필요여부", "needsaction"],
}


def log_header_fields(spark, headers: list[str]) -> DataFrame:
    """For each position of a log header, the field its spelling takes ('' if unknown)."""
    aliases = spark.createDataFrame(
        [(field, a) for field, names in LOG_FIELD_ALIASES.items() for a in names], "field string, alias string"
    ).select("field", norm_log("alias").alias("norm")).groupBy("norm").agg(F.min("field").alias("field"))
    pos = spark.createDataFrame([(i, h) for i, h in enumerate(headers, start=1)], "pos int, header string")
    return pos.withColumn("norm", norm_log("header")).join(F.broadcast(aliases), "norm", "left").select("pos", "header", F.coalesce("field", F.lit("")).alias("field"))


def conform_log_rows(run_outcomes: DataFrame, headers: list[str] | None = None) -> DataFrame:
    """Job outcomes fitted to a log header (the standard download log by default)."""
    spark = run_outcomes.sparkSession
    headers = headers or DOWNLOAD_LOG_HEADERS
    fields = log_header_fields(spark, headers).agg(F.array_sort(F.collect_list(F.struct("pos", "field"))).alias("_fields"))
    o = distinct_outcomes(run_outcomes)
    ok = F.coalesce("success", F.lit(False))
    values = F.create_map(
        F.lit("run_id"), F.coalesce("run_id", F.lit("")),
        F.lit("timestamp"), F.coalesce(F.date_format("run_at", "yyyy-MM-dd HH:mm:ss"), F.lit("")),
        F.lit("client_name"), F.coalesce("client_name", F.lit("")),
        F.lit("account_name"), F.lit(""),
        F.lit("account_id"), F.coalesce("account_id", F.lit("")),
        F.lit("report_kind"), F.coalesce("report_kind", F.lit("")),
        F.lit("report_name"), F.coalesce("report_name", F.lit("")),
        F.lit("tab_name"), F.coalesce("tab", F.lit("")),
        F.lit("period"), F.coalesce("period_label", F.lit("")),
        F.lit("file_name"), F.regexp_extract(F.coalesce("file_path", F.lit("")), "([^/]*)$", 1),
        F.lit("file_path"), F.coalesce("file_path", F.lit("")),
        F.lit("rows_written"), F.coalesce("rows_written", F.lit(0)).cast("string"),
        F.lit("status"), F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("FAILED")),
        F.lit("error_code"), F.coalesce("error_code", F.lit("")),
        F.lit("error_message"), F.coalesce("error_message", F.lit("")),
        F.lit("stage"), F.when(ok, F.lit("")).otherwise(F.lit("load")),
        F.lit("needs_action"), F.when(ok, F.lit("")).otherwise(F.lit("TRUE")),
    )
    joined = o.select(F.col("outcome_id").cast("bigint").alias("outcome_id"), values.alias("_v")).crossJoin(F.broadcast(fields))
    cells = F.transform("_fields", lambda f: F.coalesce(F.try_element_at(F.col("_v"), f["field"]), F.lit("")))
    return joined.select("outcome_id", cells.alias("cells"))


# Reference SQL (DuckDB, tables as views) for the monitoring jobs, used by the tests.

ACCOUNT_RUN_STATUS_SQL = """
WITH o AS (SELECT * FROM run_outcomes QUALIFY row_number() OVER (PARTITION BY outcome_id ORDER BY run_id) = 1),
x AS (SELECT run_id, trim(account_id) AS account_id, seq, coalesce(success, false) AS ok,
             coalesce(report_name, '') || ': ' || coalesce(error_code, '') || ' - ' || coalesce(error_message, '') AS err,
             coalesce(file_path, '') AS fp, coalesce(file_deleted, false) AS del
      FROM o WHERE trim(coalesce(account_id, '')) <> '')
SELECT run_id, account_id,
       CASE WHEN count(*) FILTER (WHERE ok) = count(*) THEN '성공'
            WHEN count(*) FILTER (WHERE ok) > 0 THEN '일부실패' ELSE '실패' END AS result,
       coalesce(arg_max(CASE WHEN del THEN '자동삭제됨: ' ELSE '' END || regexp_extract(fp, '([^/]*)$', 1), seq)
                FILTER (WHERE ok AND fp <> ''), '') AS last_path,
       coalesce(string_agg(err, ' | ' ORDER BY seq) FILTER (WHERE NOT ok), '') AS error_text
FROM x GROUP BY run_id, account_id
"""

EXPLAIN_ERRORS_SQL = """
WITH t AS (SELECT DISTINCT coalesce(error_message, '') AS error_text FROM run_outcomes),
m AS (SELECT t.error_text, arg_min(h.message, h.rule_no) AS msg
      FROM t JOIN error_hints h ON h.pattern <> '' AND contains(trim(t.error_text), h.pattern)
      GROUP BY t.error_text)
SELECT t.error_text,
       CASE WHEN trim(t.error_text) = '' THEN '' WHEN m.msg IS NOT NULL THEN m.msg
            ELSE '관리자 확인이 필요합니다: ' || left(trim(t.error_text), 200) END AS explanation
FROM t LEFT JOIN m USING (error_text)
"""

FAILURE_STREAKS_SQL = """
WITH o AS (SELECT * FROM run_outcomes QUALIFY row_number() OVER (PARTITION BY outcome_id ORDER BY run_id) = 1),
x AS (SELECT run_id, trim(account_id) AS account_id, seq, outcome_id, coalesce(success, false) AS ok,
             CASE trim(coalesce(report_name, '')) WHEN '데일리_구형' THEN '데일리SA_RAW' WHEN '위클리키워드_구형' THEN '위클리키워드SA_RAW'
                  WHEN '데일리전환_구형' THEN '데일리전환SA_RAW' ELSE trim(coalesce(report_name, '')) END AS report_name,
             coalesce(nullif(trim(error_code), ''), 'UNKNOWN') AS code
      FROM o WHERE trim(coalesce(account_id, '')) <> '' AND NOT ends_with(run_id, '_dryrun')),
r AS (SELECT account_id, report_name, run_id, bool_and(ok) AS ok,
             last(code ORDER BY seq, outcome_id) FILTER (WHERE NOT ok) AS code
      FROM x GROUP BY ALL),
s AS (SELECT *, max(run_id) FILTER (WHERE ok) OVER (PARTITION BY account_id, report_name) AS last_ok_run FROM r)
SELECT account_id, report_name, count(*) AS failed_runs, min(run_id) AS first_failed_run, max(last_ok_run) AS last_ok_run,
       arg_max(code, run_id) AS error_code
FROM s WHERE last_ok_run IS NULL OR run_id > last_ok_run GROUP BY account_id, report_name
"""
