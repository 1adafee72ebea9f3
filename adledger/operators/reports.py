"""Report definition jobs: loading, name standardization, due dates and expected deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import global_row_number
from ..functions.text import control_text, truth_strict
from ..session import constant_rows
from .accounts import FLAG_COLUMNS, triage_accounts

DAILY = "데일리SA_RAW"
WEEKLY = "위클리키워드SA_RAW"
CONVERSION = "데일리전환SA_RAW"

# The three standard report names (which are also their tab names), in daily, weekly,
# conversion order.
STANDARD_NAMES = [DAILY, WEEKLY, CONVERSION]

# Legacy report names and the standard names they stand for.
LEGACY_NAMES = {
    "데일리_구형": DAILY,
    "위클리키워드_구형": WEEKLY,
    "데일리전환_구형": CONVERSION,
}

CADENCE_DAILY = "매일"
CADENCE_WEEKDAYS = "매주월요일"

REPORT_COLUMNS = [
    "sheet_row", "enabled", "report_kind", "report_name", "tab",
    "period_label", "cadence", "account_flag", "description",
]

# The definitions used when the definition sheet has no rows.
DEFAULT_REPORTS = [
    (2, "TRUE", "데일리성과", DAILY, DAILY, "전일", CADENCE_DAILY, "데일리성과다운로드", "기본 데일리 SA 보고서"),
    (3, "TRUE", "위클리키워드", WEEKLY, WEEKLY, "최근 7일", CADENCE_WEEKDAYS, "위클리키워드다운로드", "기본 위클리 키워드 SA 보고서"),
    (4, "TRUE", "데일리전환", CONVERSION, CONVERSION, "전일", CADENCE_DAILY, "데일리전환다운로드", "기본 데일리 전환 SA 보고서"),
]


def standard_of(c: Column) -> Column:
    """The standard name a report name or tab stands for, or NULL."""
    expr = F.when(c.isin(*STANDARD_NAMES), c)
    for legacy, std in LEGACY_NAMES.items():
        expr = expr.when(c == legacy, F.lit(std))
    return expr


def standardized_pair(name: Column, tab: Column) -> tuple[Column, Column]:
    """Standardize a (report name, tab) pair of trimmed texts.

    A known report name sets both name and tab. Otherwise a known tab sets the tab and fills a
    blank name. Anything else stays as it is.
    """
    by_name = standard_of(name)
    by_tab = standard_of(tab)
    std_name = F.when(by_name.isNotNull(), by_name).when(by_tab.isNotNull() & (name == ""), by_tab).otherwise(name)
    std_tab = F.coalesce(by_name, by_tab, tab)
    return std_name, std_tab


def load_report_config(report_defs: DataFrame) -> DataFrame:
    """Report definitions trimmed, typed and standardized; the defaults only if there are none."""
    spark = report_defs.sparkSession

    def t(n):
        return control_text(F.col(n)) if n in report_defs.columns else F.lit("")

    rows = report_defs.select(
        F.col("sheet_row").cast("bigint").alias("sheet_row"),
        t("enabled").alias("enabled"),
        *[t(n).alias(n) for n in REPORT_COLUMNS[2:]],
    )
    defaults = constant_rows(spark, DEFAULT_REPORTS, ", ".join(f"{c} {'bigint' if c == 'sheet_row' else 'string'}" for c in REPORT_COLUMNS))
    n_rows = report_defs.agg(F.count(F.lit(1)).alias("_n"))
    fallback = defaults.crossJoin(F.broadcast(n_rows)).filter(F.col("_n") == 0).drop("_n")
    allrows = rows.unionByName(fallback)
    std_name, std_tab = standardized_pair(F.col("report_name"), F.col("tab"))
    return allrows.select(
        "sheet_row",
        truth_strict(F.col("enabled")).alias("enabled"),
        "report_kind",
        std_name.alias("report_name"),
        std_tab.alias("tab"),
        "period_label",
        "cadence",
        "account_flag",
        "description",
    )


def standardize_report_names(pairs: DataFrame) -> DataFrame:
    """Standardized name and tab for every distinct (report_name, tab) pair, trimmed."""
    p = pairs.select(control_text("report_name").alias("report_name"), control_text("tab").alias("tab")).distinct()
    std_name, std_tab = standardized_pair(F.col("report_name"), F.col("tab"))
    return p.select("report_name", "tab", std_name.alias("std_name"), std_tab.alias("std_tab"))


def report_reference_pairs(report_defs: DataFrame, sheet_tabs: DataFrame, run_outcomes: DataFrame) -> DataFrame:
    """All (report_name, tab) references found in definitions, destination tabs and outcomes."""
    return (
        report_defs.select("report_name", "tab")
        .unionByName(sheet_tabs.select(F.lit("").alias("report_name"), "tab"))
        .unionByName(run_outcomes.select("report_name", "tab"))
    )


def configured_report_names(report_defs: DataFrame) -> DataFrame:
    """Distinct non-blank report names in first-seen order; the standard names if none."""
    spark = report_defs.sparkSession
    names = (
        report_defs.select(control_text("report_name").alias("report_name"), F.col("sheet_row").cast("bigint").alias("sheet_row"))
        .filter(F.col("report_name") != "")
        .groupBy("report_name")
        .agg(F.min("sheet_row").alias("first_row"))
    )
    defaults = constant_rows(spark, [(n, i) for i, n in enumerate(STANDARD_NAMES, start=1)], "report_name string, first_row bigint")
    n_names = names.agg(F.count(F.lit(1)).alias("_n"))
    fallback = defaults.crossJoin(F.broadcast(n_names)).filter(F.col("_n") == 0).drop("_n")
    ranked = global_row_number(names.unionByName(fallback), [F.col("first_row").asc(), F.col("report_name").asc()], "position")
    return ranked.select(F.col("position").cast("int").alias("position"), "report_name")


def date_range(spark, start, end) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive (dates or ISO strings)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))).alias("day")
    )


def due_reports(reports: DataFrame, days: DataFrame) -> DataFrame:
    """Enabled definitions due on each day: 매일 every day, 매주월요일 Monday to Friday.

    ``reports`` is the output of load_report_config. ``days`` has a DATE column ``day``; the
    definition sheet is a small control table, so the product with the days stays small.
    """
    enabled = reports.filter(F.col("enabled")).select("sheet_row", "report_name", "tab", "account_flag", "cadence", "report_kind")
    pairs = days.select("day").crossJoin(F.broadcast(enabled))
    due = (F.col("cadence") == CADENCE_DAILY) | ((F.col("cadence") == CADENCE_WEEKDAYS) & (F.weekday("day") < 5))
    return pairs.filter(due).select("day", "sheet_row", "report_name", "tab", "account_flag", "report_kind")


def account_flags(accounts: DataFrame) -> DataFrame:
    """Active account rows unpivoted to (flag name, value), one row per true flag."""
    tri = triage_accounts(accounts).filter(F.col("state") == "active")
    stack = F.explode(
        F.array(*[F.struct(F.lit(name).alias("flag"), F.col(col).alias("on")) for name, col in FLAG_COLUMNS.items()])
    ).alias("f")
    return (
        tri.select("sheet_row", "account_id", "client_name", "book_id", "account_name", stack)
        .filter(F.col("f.on"))
        .select("sheet_row", "account_id", "client_name", "book_id", "account_name", F.col("f.flag").alias("flag"))
    )


def expected_deliveries(accounts: DataFrame, reports: DataFrame, days: DataFrame) -> DataFrame:
    """Every active account row paired with each due report whose named flag is true.

    The nested loop of accounts and reports becomes an equi-join on the flag name after the
    account flags are unpivoted. Rows sharing an account id each get their own deliveries.
    """
    due = due_reports(reports, days)
    flags = account_flags(accounts)
    joined = flags.join(due, flags.flag == due.account_flag)
    return joined.select(
        "day",
        flags.sheet_row.alias("account_row"),
        "account_id",
        due.sheet_row.alias("report_row"),
        "report_name",
        "tab",
        "client_name",
        "report_kind",
    )


def delivery_counts(accounts: DataFrame, reports: DataFrame, days: DataFrame) -> DataFrame:
    """Accounts per triage state, distinct client names due, jobs in total and per report kind."""
    tri = triage_accounts(accounts)
    states = tri.groupBy("state").agg(F.count(F.lit(1)).alias("value"))
    all_states = tri.sparkSession.createDataFrame([("active",), ("skipped",), ("invalid",)], "state string")
    states = all_states.join(states, "state", "left").select(
        F.concat(F.lit("state_"), F.col("state")).alias("measure"), F.coalesce("value", F.lit(0)).cast("bigint").alias("value")
    )
    jobs = expected_deliveries(accounts, reports, days)
    totals = jobs.agg(
        F.count_distinct("client_name").cast("bigint").alias("clients_due"),
        F.count(F.lit(1)).cast("bigint").alias("jobs_total"),
    )
    totals = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("clients_due").alias("measure"), F.col("clients_due").alias("value")),
                F.struct(F.lit("jobs_total").alias("measure"), F.col("jobs_total").alias("value")),
            )
        ).alias("m")
    ).select("m.measure", "m.value")
    kinds = jobs.groupBy("report_kind").agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
        F.concat(F.lit("jobs:"), F.col("report_kind")).alias("measure"), "value"
    )
    return states.unionByName(totals).unionByName(kinds)


# Reference SQL (DuckDB, tables as views) for the definition jobs, used by the tests.

CONFIGURED_REPORT_NAMES_SQL = """
WITH n AS (SELECT trim(report_name) AS report_name, min(sheet_row) AS first_row FROM report_defs
           WHERE trim(coalesce(report_name, '')) <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY first_row, report_name) AS INTEGER) AS position, report_name FROM n
"""
