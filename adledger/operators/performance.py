"""Questions to stored advertising figures: wasted spending, and reports that contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYWORD = ["book_id", "campaign", "ad_group", "keyword"]
GROUP = ["book_id", "report_date", "campaign", "ad_group"]
MONEY = "decimal(30,2)"


def _total(name: str, kind: str):
    return F.coalesce(F.sum(name), F.lit(0)).cast(kind)


def wasted_keywords(rows: DataFrame) -> DataFrame:
    """Keywords that have cost money since their last conversion, or ever if they had none.

    ``rows``: typed weekly keyword rows with ``book_id``. A keyword counts over all media and tabs of a
    workbook. Only whole weeks after the latest one with conversions count. Rows without date or keyword
    are left out; rows without campaign or ad group form groups of their own.
    """
    dated = rows.where(F.col("report_date").isNotNull() & F.col("keyword").isNotNull())
    weeks = dated.groupBy(*KEYWORD, F.date_sub("report_date", F.weekday("report_date")).alias("week")).agg(
        _total("conversions", "bigint").alias("conversions"), _total("clicks", "bigint").alias("clicks"), _total("cost", MONEY).alias("cost")
    )
    last = F.max(F.when(F.col("conversions") > 0, F.col("week"))).over(Window.partitionBy(*KEYWORD))
    since = weeks.withColumn("last_converted", last).where(F.col("last_converted").isNull() | (F.col("week") > F.col("last_converted")))
    found = since.groupBy(*KEYWORD, "last_converted").agg(
        F.count(F.lit(1)).alias("weeks"), _total("clicks", "bigint").alias("clicks"), _total("cost", MONEY).alias("cost")
    )
    return found.where("cost > 0")


def reconcile_conversions(daily: DataFrame, detail: DataFrame) -> DataFrame:
    """Days and ad groups whose conversions or revenue differ between two reports of a workbook.

    ``daily`` and ``detail``: typed rows with ``book_id`` of the daily performance and of the conversion
    report. Only days count that lie in the dates of both. Revenue may differ by half a unit for each row
    summed, since taking out VAT rounds every row.
    """
    measures = [*GROUP, "conversions", "revenue"]
    sides = {"daily": daily, "detail": detail}
    both = [rows.where(F.col("report_date").isNotNull()).select(*measures, F.lit(side).alias("side")) for side, rows in sides.items()]
    of = lambda side, name: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(name))), F.lit(0))
    groups = both[0].unionByName(both[1]).groupBy(*GROUP).agg(
        *(of(side, "conversions").cast("bigint").alias(f"{side}_conversions") for side in sides),
        *(of(side, "revenue").cast(MONEY).alias(f"{side}_revenue") for side in sides),
        F.count(F.lit(1)).alias("rows"),
        *(F.max(F.col("side") == side).alias(f"has_{side}") for side in sides),
    )
    ends = groups.groupBy("book_id").agg(
        *(end(F.when(F.col(f"has_{side}"), F.col("report_date"))).alias(f"{name}_{side}") for side in sides for name, end in (("first", F.min), ("last", F.max)))
    ).dropna()
    shared = groups.join(ends, "book_id").where(
        F.col("report_date").between(F.greatest("first_daily", "first_detail"), F.least("last_daily", "last_detail"))
    )
    differs = (F.col("daily_conversions") != F.col("detail_conversions")) | (2 * F.abs(F.col("daily_revenue") - F.col("detail_revenue")) > F.col("rows"))
    return shared.where(differs).select(*GROUP, "daily_conversions", "detail_conversions", "daily_revenue", "detail_revenue")
