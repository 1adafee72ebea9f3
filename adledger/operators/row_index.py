"""An index of stored rows: which rows of a tab are filled, in which columns, and for which date.

Up to 32 neighbouring rows with the same date and the same filled columns share one entry. One pass over
the rows builds the index, and it then answers for any write window which rows are occupied. Indexes of
different rows are put together by a union, so every batch of new rows brings its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_visible

ROWS_PER_ENTRY = 32
INDEX_SCHEMA = "target_id bigint, report_date date, filled string, entry bigint, rows bigint"


def filled_columns(cells) -> Column:
    """A '1' for each cell with visible text and a '0' for any other, up to the last filled one."""
    return F.rtrim(F.array_join(F.transform(cells, lambda c: F.when(is_visible(c), "1").otherwise("0")), ""), F.lit("0"))


def is_filled(filled, start_col, width) -> Column:
    """Whether any column of a window is filled."""
    return F.contains(F.substring(filled, start_col, F.greatest(width, F.lit(0))), F.lit("1"))


def index_rows(rows: DataFrame, *also: str) -> DataFrame:
    """Index of ``rows``: target_id, row_no, cells, report_date, and any columns ``also`` to tell apart."""
    bit = F.expr(f"shiftleft(1L, cast(row_no % {ROWS_PER_ENTRY} as int))")
    entry = F.floor(F.col("row_no") / ROWS_PER_ENTRY).alias("entry")
    return rows.groupBy(*also, "target_id", "report_date", filled_columns("cells").alias("filled"), entry).agg(F.bit_or(bit).alias("rows"))


def date_marks(index: DataFrame) -> DataFrame:
    """The latest date of each tab that has a dated row."""
    return index.groupBy("target_id").agg(F.max("report_date").alias("mark")).where(F.col("mark").isNotNull())


def last_row(rows) -> Column:
    """Number of the last row in an entry; null if ``rows`` has none."""
    return F.col("entry") * ROWS_PER_ENTRY + F.floor(F.log2(F.nullif(rows, F.lit(0)))).cast("bigint")


def row_numbers() -> Column:
    """The numbers of an entry's rows, one after another."""
    inside = F.filter(F.sequence(F.lit(0), F.lit(ROWS_PER_ENTRY - 1)), lambda i: F.getbit("rows", i) == 1)
    return F.explode(F.transform(inside, lambda i: F.col("entry") * ROWS_PER_ENTRY + i))


def runs_of(rows: DataFrame, keys: list[str], number: str) -> DataFrame:
    """Runs of consecutive ``number`` values per ``keys``: first and last."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(number))
    numbered = rows.withColumn("_run", F.col(number) - place)
    return numbered.groupBy(*keys, "_run").agg(F.min(number).alias("first"), F.max(number).alias("last")).drop("_run")
