"""Placement of appended batches in their destination tab's row sequence.

A batch goes right after the last occupied row that bears the tab's latest date, if it fits in the gap
there or nothing follows; otherwise after the last occupied row. A row is occupied for a file if it has
visible text inside the file's write window. Several files of one tab are placed one after another,
each seeing the rows placed before it.

What a tab stores comes from its row index, which serves the windows of all files. Only the ends of each
window's rows, the runs behind its latest date and a few numbers for each file meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_within
from .row_index import ROWS_PER_ENTRY, filled_columns, is_filled, last_row, row_numbers, runs_of

WINDOW = ["start_col", "width"]


class _View:
    """Occupied rows of a tab as seen through one write window."""

    def __init__(self, last: int | None, mark_row: int | None, runs: list):
        self.last, self.mark_row = last or 1, mark_row
        self.runs = [(run["first"], run["last"]) for run in runs or []]

    def start_for(self, count: int) -> int:
        if self.mark_row is None:
            return self.last + 1
        behind = self.mark_row + 1
        following = min((max(first, behind) for first, last in self.runs if last >= behind), default=None)
        return behind if following is None or following - behind >= count else self.last + 1


def place_in_order(mark, views: list, batches: list) -> list[dict]:
    """The first row of each batch of one tab, placed in file order."""
    seen_through = {(view["start_col"], view["width"]): _View(view["last"], view["mark_row"], view["runs"]) for view in views}
    placed = []
    for batch in sorted(batches, key=lambda batch: batch["file_seq"]):
        start = seen_through[batch["start_col"], batch["width"]].start_for(batch["n"])
        placed.append({"path": batch["path"], "start_row": start})
        top = batch["max_date"]
        if top is not None and (mark is None or top > mark):
            mark = top
            for view in seen_through.values():
                view.mark_row = None
        for part in batch["views"]:
            view = seen_through[part["start_col"], part["width"]]
            runs = [(start - 1 + run["first"], start - 1 + run["last"]) for run in part["runs"]]
            view.runs += runs
            view.last = max(view.last, *(last for _, last in runs))
            if part["last_dated"] is not None and top == mark:
                view.mark_row = max(view.mark_row or 0, start - 1 + part["last_dated"])
    return placed


def stored_views(index: DataFrame, windows: DataFrame, marks: DataFrame, tab_count: int) -> DataFrame:
    """For each window of each destination: last occupied row, last one with the latest date, runs behind.

    ``windows``: dest, target_id, start_col, width. ``marks``: target_id, mark.
    """
    known = windows.where(F.col("target_id").isNotNull()).join(marks, "target_id", "left")
    seen = index.join(broadcast_within(known, tab_count), "target_id").where(is_filled("filled", "start_col", "width"))
    seen = seen.groupBy("dest", *WINDOW, "entry").agg(
        F.bit_or("rows").alias("rows"), F.bit_or(F.when(F.col("report_date") == F.col("mark"), F.col("rows"))).alias("marked")
    )
    ends = seen.groupBy("dest", *WINDOW).agg(F.max(last_row("rows")).alias("last"), F.max(last_row("marked")).alias("mark_row"))
    ends = windows.select("dest", *WINDOW).join(ends, ["dest", *WINDOW], "left")
    # A file placed through one window may leave its latest row anywhere behind the first of these.
    since = ends.groupBy("dest").agg(F.min(F.coalesce("mark_row", "last", F.lit(1))).alias("since"))
    behind = seen.join(since, "dest").where((F.col("entry") + 1) * ROWS_PER_ENTRY > F.col("since"))
    behind = behind.select("dest", *WINDOW, "since", row_numbers().alias("row_no")).where(F.col("row_no") > F.col("since"))
    runs = runs_of(behind, ["dest", *WINDOW], "row_no").groupBy("dest", *WINDOW).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return ends.join(runs, ["dest", *WINDOW], "left").groupBy("dest").agg(F.collect_list(F.struct(*WINDOW, "last", "mark_row", "runs")).alias("views"))


def batch_views(appended: DataFrame, windows: DataFrame, tab_count: int) -> DataFrame:
    """For each file: number of rows, latest date, and how its rows look through each window of the tab.

    ``appended``: dest, path, file_seq, seq, cells, report_date, start_col, width. Only cells inside
    the file's own window are stored.
    """
    size = appended.groupBy("dest", "path", "file_seq", *WINDOW).agg(F.count(F.lit(1)).alias("n"), F.max("report_date").alias("max_date"))
    own = F.concat(F.repeat(F.lit("0"), F.col("start_col") - 1), filled_columns(F.slice("cells", F.col("start_col"), F.col("width"))))
    through = windows.select("dest", *(F.col(name).alias(f"_{name}") for name in WINDOW))
    rows = appended.select("dest", "path", "seq", "report_date", own.alias("filled")).join(broadcast_within(through, tab_count), "dest")
    rows = rows.where(is_filled("filled", "_start_col", "_width"))
    keys = ["dest", "path", "_start_col", "_width"]
    dated = rows.join(size.select("dest", "path", "max_date"), ["dest", "path"]).groupBy(*keys).agg(
        F.max(F.when(F.col("report_date") == F.col("max_date"), F.col("seq"))).alias("last_dated")
    )
    runs = runs_of(rows, keys, "seq").groupBy(*keys).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    view = F.struct(F.col("_start_col").alias("start_col"), F.col("_width").alias("width"), "last_dated", "runs")
    views = runs.join(dated, keys).groupBy("dest", "path").agg(F.collect_list(view).alias("views"))
    return size.join(views, ["dest", "path"], "left").withColumn("views", F.coalesce("views", F.array()))


def place_batches(appended: DataFrame, targets: DataFrame, index: DataFrame, marks: DataFrame, tab_count: int) -> DataFrame:
    """First row of each file's batch: dest, path, start_row.

    ``targets``: dest and target_id, NULL for a tab that does not exist yet. ``index``: row index of
    the stored rows. See ``batch_views`` for ``appended`` and ``stored_views`` for ``marks``.
    """
    windows = appended.select("dest", *WINDOW).distinct().join(targets, "dest")
    files = batch_views(appended, windows, tab_count)
    batches = files.groupBy("dest").agg(F.collect_list(F.struct("path", "file_seq", *WINDOW, "n", "max_date", "views")).alias("batches"))
    tabs = batches.join(stored_views(index, windows, marks, tab_count), "dest").join(targets, "dest").join(marks, "target_id", "left")
    place = F.udf(place_in_order, "array<struct<path:string,start_row:bigint>>", useArrow=False)
    return tabs.select("dest", F.explode(place("mark", "views", "batches")).alias("placed")).select("dest", "placed.*")
