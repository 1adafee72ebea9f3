"""Figures that the source corrected after they were stored.

Loading drops delivered rows whose key is stored, whatever their measures. This job compares the
measures of the latest delivery of each key with the stored ones and lists those that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ws_trim


def amount(cell: Column) -> Column:
    """A measure cell as a number with two decimals; NULL if it is blank or no number."""
    return ws_trim(F.regexp_replace(cell, ",", "")).try_cast("decimal(38,6)").cast("decimal(20,2)")


def latest_deliveries(verdict_rows: DataFrame) -> DataFrame:
    """The last row of each stored key in file order: (target_id, key, report_date, path, row_no)."""
    last = F.max_by(F.struct("report_date", "path", "row_no"), F.struct("file_seq", "row_no"))
    return verdict_rows.groupBy("target_id", "key").agg(last.alias("last")).select("target_id", "key", "last.*")


def restated_figures(delivered: DataFrame, stored: DataFrame, positions: DataFrame, measures: list[str]) -> DataFrame:
    """One row for each measure whose latest delivery differs from the stored figure.

    ``delivered``: target_id, key, report_date, path, row_no, start_col, width and window_cells, one
    row per key. ``stored``: keyed rows (target_id, key, row_no, cells), of which the last one of a
    key counts. ``positions``: target_id and the column of each of ``measures``, NULL where the tab
    has none. Columns outside the write window are not compared.
    """
    kept = (
        stored.join(delivered.select("target_id", "key"), ["target_id", "key"], "left_semi")
        .groupBy("target_id", "key")
        .agg(F.max(F.struct("row_no", "cells")).alias("stored"))
    )

    def figures(measure: str) -> Column:
        place = F.col(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            ((place >= F.col("start_col")) & (place < F.col("start_col") + F.col("width"))).alias("compared"),
            amount(F.get(F.col("stored.cells"), place - 1)).alias("stored_value"),
            amount(F.get(F.col("window_cells"), place - F.col("start_col"))).alias("delivered_value"),
        )

    pairs = delivered.join(kept, ["target_id", "key"]).join(positions, "target_id")
    return (
        pairs.withColumn("figure", F.explode(F.array(*map(figures, measures))))
        .where(F.col("figure.compared") & ~F.col("figure.stored_value").eqNullSafe(F.col("figure.delivered_value")))
        .select(
            "target_id", "key", "figure.measure", "report_date", F.col("stored.row_no").alias("stored_row_no"), "path", "row_no",
            "figure.stored_value", "figure.delivered_value",
        )
    )
