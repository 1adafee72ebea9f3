"""Placement of appended rows, compared with a plain loop over the rows of each tab."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adledger.operators import row_index
from adledger.operators.placement import place_batches

DAY = dt.date(2026, 5, 1)
STORED = "target_id bigint, row_no bigint, cells array<string>, report_date date"
APPENDED = "dest string, path string, file_seq bigint, seq bigint, cells array<string>, report_date date, start_col int, width int"


def first_rows(stored, batches):
    """Start row of each batch: read the tab, find the gap behind its latest date, write, and go on."""
    sheet, starts = list(stored), {}
    for path, start_col, width, rows in batches:
        inside = range(start_col - 1, start_col - 1 + width)
        visible = lambda cells: any(i in inside and (c or "").strip() for i, c in enumerate(cells))
        occupied = sorted({row for row, cells, _ in sheet if visible(cells)})
        mark = max((date for *_, date in sheet if date), default=None)
        latest = max((row for row, cells, date in sheet if mark and date == mark and visible(cells)), default=None)
        start = (occupied[-1] if occupied else 1) + 1
        if latest:
            following = [row for row in occupied if row > latest]
            if not following or following[0] - latest - 1 >= len(rows):
                start = latest + 1
        starts[path] = start
        # Only what lies inside the window is written.
        sheet += [(row, [c if i in inside else "" for i, c in enumerate(cells)], date) for row, (cells, date) in enumerate(rows, start)]
    return starts


def made_up_tab(draw, windows):
    columns = 5
    cells = lambda chance: [draw.choice(["x", "y"]) if draw.random() < chance else draw.choice(["", " ", None]) for _ in range(columns)]
    day = lambda: draw.choice([None, *(DAY + dt.timedelta(days=d) for d in range(6))])
    rows = sorted(draw.sample(range(2, 90), draw.choice([0, 3, 20, 60])))
    stored = [(row, cells(draw.choice([0.1, 0.9])), day()) for row in rows]
    batches = []
    for i in range(draw.randint(1, 4)):
        start, width = draw.choice(windows)
        new = sorted([(["k"] * columns, day()) for _ in range(draw.choice([1, 2, 9]))], key=lambda r: (r[1] is None, r[1] or DAY))
        batches.append((f"f{i}", start, width, new))
    return stored, batches


@pytest.mark.parametrize("windows", [[(1, 5)], [(1, 3), (1, 5)], [(3, 2), (1, 2)]])
def test_batches_go_where_a_plain_loop_puts_them(spark, windows):
    draw = random.Random(len(windows))
    tabs = {target: made_up_tab(draw, windows) for target in range(60)}
    stored = [(target, *row) for target, (rows, _) in tabs.items() for row in rows]
    appended = [
        (f"t{target}", f"{target}/{path}", seq, place, cells, date, start, width)
        for target, (_, batches) in tabs.items()
        for seq, (path, start, width, rows) in enumerate(batches)
        for place, (cells, date) in enumerate(rows, 1)
    ]
    index = row_index.index_rows(spark.createDataFrame(stored, STORED))
    targets = spark.createDataFrame([(f"t{t}", t if rows else None) for t, (rows, _) in tabs.items()], "dest string, target_id bigint")
    marks = row_index.date_marks(index)
    found = place_batches(spark.createDataFrame(appended, APPENDED), targets, index, marks, 100).collect()
    expected = {f"{t}/{path}": start for t, (rows, batches) in tabs.items() for path, start in first_rows(rows, batches).items()}
    assert {r.path: r.start_row for r in found} == expected


def test_index_tells_rows_and_columns(spark):
    rows = [(1, n, ["a", None, "b", " "], DAY) for n in range(2, 70)] + [(1, 70, [], None), (2, 3, [" ", "　"], DAY)]
    index = row_index.index_rows(spark.createDataFrame(rows, STORED))
    assert index.where("filled = '101'").select(F.sum(F.bit_count("rows"))).first()[0] == 68
    numbers = index.where("target_id = 1").select(row_index.row_numbers().alias("n")).orderBy("n")
    assert [r.n for r in numbers.collect()] == list(range(2, 71))
    assert {tuple(r) for r in row_index.date_marks(index).collect()} == {(1, DAY), (2, DAY)}
