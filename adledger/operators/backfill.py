"""Days missing inside stored history, and the landed files that could fill them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import control_text
from .incremental import APPEND, STALE
from .reports import WEEKLY, standardized_pair


def period_steps(sheet_tabs: DataFrame) -> DataFrame:
    """Length in days of the periods of each tab: a week in weekly keyword tabs, else a day."""
    _, tab = standardized_pair(F.lit(""), control_text("tab"))
    return sheet_tabs.select(F.col("target_id").cast("bigint").alias("target_id"), F.when(tab == WEEKLY, 7).otherwise(1).alias("step"))


def _period_start() -> Column:
    return F.when(F.col("step") == 7, F.date_sub("report_date", F.weekday("report_date"))).otherwise(F.col("report_date"))


def missing_periods(stored_dates: DataFrame, steps: DataFrame) -> DataFrame:
    """Periods without stored row between a tab's first and last stored date: target_id, period_start.

    ``stored_dates``: target_id, report_date of stored rows.
    """
    # A tab has at most one row per calendar period here, however many rows it stores.
    days = stored_dates.where(F.col("report_date").isNotNull()).distinct()
    periods = days.join(steps, "target_id").select("target_id", "step", _period_start().alias("period_start")).distinct()
    before = F.lag("period_start").over(Window.partitionBy("target_id").orderBy("period_start"))
    between = (F.datediff("period_start", "before") / F.col("step")).cast("int") - 1
    return (
        periods.withColumn("before", before)
        .withColumn("between", between)
        .where("between > 0")
        .select("target_id", F.explode(F.transform(F.sequence(F.lit(1), "between"), lambda i: F.date_add("before", i * F.col("step")))).alias("period_start"))
    )


def rows_that_fill(verdicts: DataFrame, missing: DataFrame, steps: DataFrame) -> DataFrame:
    """``verdicts`` with those delivered rows to append that fill a missing period; all others count as stale.

    Of rows with the same tab and key, the first in order of files and rows is taken, so copies of a file add nothing.
    """
    late = verdicts.where(F.col("verdict").isin(STALE, APPEND)).join(steps, "target_id").withColumn("period_start", _period_start())
    fits = late.join(missing, ["target_id", "period_start"], "left_semi")
    first = fits.groupBy("target_id", "key").agg(F.min_by(F.struct("path", "row_no"), F.struct("file_seq", "row_no")).alias("first"))
    chosen = first.select("first.path", "first.row_no", F.lit(True).alias("_fills"))
    verdict = F.when(F.col("_fills"), F.lit(APPEND)).when(F.col("verdict") == APPEND, F.lit(STALE)).otherwise(F.col("verdict"))
    return verdicts.join(chosen, ["path", "row_no"], "left").withColumn("verdict", verdict).drop("_fills")


def with_periods(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """``rows`` with the start of the period that their report date lies in."""
    return rows.join(steps, "target_id").withColumn("period_start", _period_start()).drop("step")


def plan_backfill(missing: DataFrame, verdicts: DataFrame, steps: DataFrame, policy: DataFrame) -> DataFrame:
    """Missing periods with what could fill them, one row each.

    ``verdicts``: path, target_id, key, report_date, verdict of delivered rows. ``policy``: target_id,
    backfill. ``available_rows`` counts distinct keys that loading with backfill could add, and
    ``files`` names where they are.
    """
    offered = (
        verdicts.where(F.col("verdict").isin(STALE, APPEND) & F.col("report_date").isNotNull())
        .join(steps, "target_id")
        .groupBy("target_id", _period_start().alias("period_start"))
        .agg(F.count_distinct("key").alias("available_rows"), F.array_sort(F.collect_set("path")).alias("files"))
    )
    return (
        missing.join(offered, ["target_id", "period_start"], "left")
        .join(policy.select("target_id", "backfill"), "target_id", "left")
        .select(
            "target_id",
            "period_start",
            F.coalesce("available_rows", F.lit(0)).cast("bigint").alias("available_rows"),
            F.coalesce("files", F.array().cast("array<string>")).alias("files"),
            F.coalesce("backfill", F.lit(False)).alias("backfill"),
        )
    )
