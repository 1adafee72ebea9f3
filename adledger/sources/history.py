"""Stored destination tabs: headers, rows, grids, key audits and typed views."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import FRACTION_RE, control_text, has_visible_cell, norm_report, week_label, ws_trim
from ..operators import incremental as inc
from ..operators.reports import DAILY, standardized_pair
from ..operators.schema import target_roles
from ..session import broadcast_within, constant_rows

# Measure columns of the typed view and the header spellings (compared by report norm) that
# carry them, including the aliases destination tabs use.
MEASURE_HEADERS = {
    "impressions": ["노출수", "노출"],
    "clicks": ["클릭수", "클릭"],
    "cost": ["총비용", "총비용(VAT포함,원)", "비용(VAT-)"],
    "conversions": ["총 전환수", "전환수"],
    "revenue": [
        "총 전환매출액(원)", "전환매출액(원)", "전환매출액", "총 전환매출액", "구매완료 전환매출액(원)", "구매완료 전환매출액",
    ],
}
# Keys that one task counts.
KEYS_OF_A_TASK = 500_000
DIMENSION_ROLES = ["campaign_type", "campaign", "ad_group", "media", "keyword", "conversion_type"]


def _tabs(sheet_tabs: DataFrame) -> DataFrame:
    return sheet_tabs.select(
        F.col("target_id").cast("bigint").alias("target_id"),
        "book_id",
        "tab",
        F.coalesce("headers", F.array().cast("array<string>")).alias("headers"),
    )


def read_history(sheet_tabs: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Stored header and row counts of every destination tab; a headerless tab is flagged."""
    counts = sheet_rows.groupBy(F.col("target_id").cast("bigint").alias("target_id")).agg(
        F.count(F.lit(1)).alias("row_count"), F.max("row_no").alias("last_row_no")
    )
    t = _tabs(sheet_tabs)
    return t.join(counts, "target_id", "left").select(
        "target_id",
        "book_id",
        "tab",
        "headers",
        (F.size("headers") == 0).alias("header_missing"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.col("last_row_no").cast("bigint").alias("last_row_no"),
    )


def rectangularize_grids(sheet_tabs: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Stored rows padded or cut to their header's width; all-blank rows dropped."""
    t = _tabs(sheet_tabs).filter(F.size("headers") > 0).select("target_id", F.size("headers").alias("w"))
    r = sheet_rows.select(F.col("target_id").cast("bigint").alias("target_id"), "row_no", "cells")
    r = r.join(broadcast_within(t, sheet_tabs.count()), "target_id")
    cells = F.transform(F.sequence(F.lit(1), F.col("w")), lambda i: F.coalesce(F.get(F.col("cells"), i - 1), F.lit("")))
    r = r.withColumn("cells", cells)
    return r.filter(F.array_join("cells", "") != "").select("target_id", "row_no", "cells")


def _own_keys(sheet_tabs: DataFrame, sheet_rows: DataFrame, vocab: DataFrame, by_header: DataFrame | None = None) -> DataFrame:
    """Stored rows keyed with their own tab's key roles (every header with a role).

    ``by_header`` has further columns for each header list (``headers``)."""
    t = _tabs(sheet_tabs).filter(F.size("headers") > 0)
    roles = target_roles(t.select("headers"), vocab)
    t = t.join(roles, "headers").select(
        "target_id",
        F.col("role_pos_all").alias("role_pos"),
        F.array_distinct(F.transform("role_pos_all", lambda x: x["role"])).alias("key_roles"),
        "date_pos",
        "headers",
    )
    if by_header is not None:
        t = t.join(by_header, "headers", "left")
    rows = sheet_rows.select(F.col("target_id").cast("bigint").alias("target_id"), "row_no", "cells")
    r = rows.join(broadcast_within(t.drop("headers"), sheet_tabs.count()), "target_id")
    r = inc.with_key_pairs(r, "cells", "role_pos")
    return r.withColumn("key", inc.key_of(F.col("_kpairs"), F.col("key_roles")))


def history_key_duplicates(sheet_tabs: DataFrame, sheet_rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Business keys stored more than once in a tab, with their first and last row."""
    r = _own_keys(sheet_tabs, sheet_rows.filter(has_visible_cell("cells")), vocab).select("target_id", "key", "row_no")
    # Nearly every key is stored once, so a task holds as many keys as rows: their number is kept within bounds.
    tasks = max(int(r.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(sheet_rows.count() / KEYS_OF_A_TASK))
    g = r.repartition(tasks, "target_id", "key").groupBy("target_id", "key").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.min("row_no").cast("bigint").alias("first_row_no"),
        F.max("row_no").cast("bigint").alias("last_row_no"),
    )
    return g.filter(F.col("copies") >= 2)


def measure_positions(sheet_tabs: DataFrame) -> DataFrame:
    """For each header list, the first position of each measure's headers."""
    t = _tabs(sheet_tabs).select("headers").distinct()
    ex = t.select("headers", F.posexplode("headers").alias("idx", "header")).withColumn("norm", norm_report("header"))
    spark = sheet_tabs.sparkSession
    names = constant_rows(
        spark, [(m, h) for m, hs in MEASURE_HEADERS.items() for h in hs], "measure string, h string"
    ).select("measure", norm_report("h").alias("norm")).distinct()
    j = ex.join(F.broadcast(names), "norm")
    g = j.groupBy("headers").pivot("measure", list(MEASURE_HEADERS)).agg(F.min(F.col("idx") + 1))
    return g


def _number(cell, kind: str):
    text = ws_trim(F.regexp_replace(F.coalesce(cell, F.lit("")), ",", ""))
    dec = text.try_cast("decimal(38,6)")
    if kind == "bigint":
        return F.when(dec.isNotNull() & (dec == F.floor(dec)) & ~text.rlike(FRACTION_RE), dec.cast("bigint"))
    return dec.cast("decimal(20,2)")


def typed_report_rows(sheet_tabs: DataFrame, sheet_rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Stored rows with report date, normalized dimensions and numeric measures."""
    r = _own_keys(sheet_tabs, sheet_rows, vocab, measure_positions(sheet_tabs))
    r = r.withColumn("report_date", inc.report_date_of(F.col("cells"), F.col("date_pos")))
    def dim(role):
        return F.get(F.filter("_kpairs", lambda p: (p["role"] == role) & (p["value"] != "")), 0)["value"].alias(role)

    dims = [dim(role) for role in DIMENSION_ROLES]
    kinds = {"impressions": "bigint", "clicks": "bigint", "cost": "dec", "conversions": "bigint", "revenue": "dec"}
    measures = [_number(F.get(F.col("cells"), F.col(m) - 1), kinds[m]).alias(m) for m in MEASURE_HEADERS]
    return r.select("target_id", "row_no", "report_date", *dims, *measures).select(
        "target_id", "row_no", "report_date", *DIMENSION_ROLES, "impressions", "clicks", "cost", "conversions", "revenue"
    )


def typed_rows_of(report: str, sheet_tabs: DataFrame, sheet_rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Typed rows of the tabs that hold one standard report, with the ``book_id`` of their workbook."""
    _, tab = standardized_pair(F.lit(""), control_text("tab"))
    tabs = sheet_tabs.where(tab == report)
    books = tabs.select(F.col("target_id").cast("bigint").alias("target_id"), "book_id")
    return typed_report_rows(tabs, sheet_rows, vocab).join(broadcast_within(books, sheet_tabs.count()), "target_id")


def weekly_performance(sheet_tabs: DataFrame, sheet_rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Daily-performance figures per workbook, week (its Monday) and campaign type.

    Ratios are NULL if their divisor is 0 or missing. ``cost_change`` compares the cost with that
    of the calendar week before.
    """
    _, tab = standardized_pair(F.lit(""), control_text("tab"))
    daily = sheet_tabs.where(tab == DAILY)
    rows = typed_report_rows(daily, sheet_rows, vocab).where(F.col("report_date").isNotNull())
    books = daily.select(F.col("target_id").cast("bigint").alias("target_id"), "book_id")
    monday = F.date_sub("report_date", F.weekday("report_date"))
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    weeks = (
        rows.groupBy("target_id", monday.alias("week_start"), "campaign_type")
        .agg(*(F.sum(name).alias(name) for name in MEASURE_HEADERS))
        .join(books, "target_id")
        .groupBy("book_id", "week_start", "campaign_type")
        .agg(
            total("impressions", "bigint"), total("clicks", "bigint"), total("cost", "decimal(30,2)"),
            total("conversions", "bigint"), total("revenue", "decimal(30,2)"),
        )
    )
    before = F.lag(F.struct("week_start", "cost")).over(Window.partitionBy("book_id", "campaign_type").orderBy("week_start"))
    last_cost = F.when(before["week_start"] == F.date_sub("week_start", 7), before["cost"])
    ratio = lambda a, b: F.try_divide(a.cast("double"), b.cast("double"))
    return weeks.select(
        "book_id", "week_start", "campaign_type", week_label("week_start").alias("week_label"),
        "impressions", "clicks", "cost", "conversions", "revenue",
        ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        ratio(F.col("cost"), F.col("clicks")).alias("cpc"),
        ratio(F.col("revenue"), F.col("cost")).alias("roas"),
        (ratio(F.col("cost"), last_cost) - 1).alias("cost_change"),
    )


# Reference SQL (DuckDB, tables as views) for the stored-tab jobs, used by the tests.

READ_HISTORY_SQL = """
SELECT t.target_id, t.book_id, t.tab, coalesce(t.headers, []::VARCHAR[]) AS headers,
       len(coalesce(t.headers, []::VARCHAR[])) = 0 AS header_missing,
       CAST(coalesce(c.n, 0) AS BIGINT) AS row_count, c.last_row_no
FROM sheet_tabs t
LEFT JOIN (SELECT target_id, count(*) AS n, max(row_no) AS last_row_no FROM sheet_rows GROUP BY target_id) c USING (target_id)
"""

RECTANGULARIZE_GRIDS_SQL = """
WITH g AS (
  SELECT r.target_id, r.row_no,
         list_transform(range(1, len(t.headers) + 1), lambda i: coalesce(r.cells[i], '')) AS cells
  FROM sheet_rows r JOIN sheet_tabs t USING (target_id) WHERE len(t.headers) > 0)
SELECT target_id, row_no, cells FROM g WHERE list_bool_or(list_transform(cells, lambda c: c <> ''))
"""
