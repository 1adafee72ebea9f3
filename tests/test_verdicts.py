"""Row verdicts end to end: landed CSV files against stored history, checked case by case
and against a brute-force model of the rules."""

import random

import pytest

from adledger.plans import catalog

from deployment import DAILY, MINIMAL_HEADER, account, build, csv_file

BOOK = "book-1"


def _deploy(data_dir, stored_rows, incoming_files, policy=None):
    accounts = [account(1, "1000001", BOOK)]
    tabs = [(1, BOOK, DAILY, MINIMAL_HEADER)]
    stored = [(1, i + 2, cells) for i, cells in enumerate(stored_rows)]
    files = [
        (f"1000001_{DAILY}_20260524_0900{i:02d}.csv", csv_file(DAILY, "1000001", MINIMAL_HEADER, rows), None)
        for i, rows in enumerate(incoming_files)
    ]
    return build(data_dir, accounts, tabs, stored, files, policy=policy)


def _verdicts(spark, base):
    rows = catalog.classify_rows(spark, base).collect()
    return [r.verdict for r in sorted(rows, key=lambda r: (r.path, r.row_no))]


def test_only_new_rows_and_repeats(spark, data_dir):
    base = _deploy(data_dir, [["2026.05.22.", "A", "1"], ["2026.05.22.", "A", "1"]], [[["2026.05.22.", "A", "5"], ["2026.05.23.", "B", "1"], ["2026.05.23.", "B", "2"]]])
    assert _verdicts(spark, base) == ["duplicate", "append", "queued_duplicate"]


def test_stale_and_backfill(spark, data_dir):
    base = _deploy(data_dir, [["2026.05.22.", "A", "1"]], [[["2026.05.22.", "B", "1"]]])
    assert _verdicts(spark, base) == ["stale"]
    base = _deploy(data_dir, [["2026.05.22.", "A", "1"]], [[["2026.05.22.", "B", "1"]]], policy=[(1, "backfill", BOOK, "Y")])
    assert _verdicts(spark, base) == ["append"]


def test_equivalent_key_spellings_are_duplicates(spark, data_dir):
    base = _deploy(
        data_dir,
        [["2026-05-21", "Ａ", "22,210.0"], ["2026.05.30.", "x", "1"]],
        [[["2026.05.21.", "A", "22210"], ["2026. 5. 21.", "A", "0"]]],
        policy=[(1, "backfill", BOOK, "TRUE")],
    )
    assert _verdicts(spark, base) == ["duplicate", "duplicate"]


def test_invalid_date_is_never_stale(spark, data_dir):
    base = _deploy(data_dir, [["2026.05.22.", "A", "1"]], [[["2026.02.30.", "C", "1"]]])
    assert _verdicts(spark, base) == ["append"]


def plain_key(cell):
    """Key rule for the cells these tests use: a date counts by its three numbers, a number by its value."""
    import re
    import unicodedata

    text = " ".join(unicodedata.normalize("NFKC", cell).split())
    numbers = [int(n) for n in re.findall("[0-9]+", text)]
    return tuple(numbers) if len(numbers) == 3 else numbers[0] if text.isdigit() else text


def _model(stored, incoming, backfill):
    """Brute force: the rules applied row by row to one file."""
    import datetime as dt
    import re

    def key(cells):
        return (plain_key(cells[0]), plain_key(cells[1]))

    def date(cell):
        m = re.search(r"(\d{4})[.\-/]\s*(\d{1,2})[.\-/]\s*(\d{1,2})", cell)
        if not m:
            return None
        try:
            return dt.date(*(int(g) for g in m.groups()))
        except ValueError:
            return None

    known = {key(c) for c in stored}
    dates = [d for d in (date(c[0]) for c in stored) if d]
    mark = max(dates) if dates else None
    queued, out = set(), []
    for c in incoming:
        k, d = key(c), date(c[0])
        if k in known:
            out.append("duplicate")
        elif not backfill and mark and d and d <= mark:
            out.append("stale")
        elif k in queued:
            out.append("queued_duplicate")
        else:
            out.append("append")
            queued.add(k)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_random_rows_match_brute_force(spark, data_dir, seed):
    rnd = random.Random(seed)
    days = ["2026.05.20.", "2026-05-21", "2026. 5. 22.", "2026/05/23", "2026.02.30.", "", "n/a"]
    names = ["A", "Ａ", "B", " B ", "007", "7", "C  D", "C D"]

    def row():
        return [rnd.choice(days), rnd.choice(names), str(rnd.randint(0, 9))]

    stored = [row() for _ in range(25)]
    incoming = [row() for _ in range(40)]
    base = _deploy(data_dir, stored, [incoming])
    assert _verdicts(spark, base) == _model(stored, incoming, backfill=False)


def _replay_model(stored, files):
    out, history = [], list(stored)
    for rows in files:
        verdicts = _model(history, rows, backfill=False)
        out += verdicts
        history += [r for r, v in zip(rows, verdicts) if v == "append"]
    return out


def test_backlog_replay_matches_loading_files_in_order(spark, data_dir):
    rnd = random.Random(7)
    days = ["2026.05.20.", "2026.05.21.", "2026.05.22.", "2026.05.23.", "2026.05.24."]
    names = ["A", "B", "C", "D"]

    def row(day):
        name = rnd.choice(names)
        return [day, name, str(rnd.randint(0, 9))]

    stored = [row("2026.05.21.") for _ in range(5)]
    files = [[row(rnd.choice(days)) for _ in range(12)] for _ in range(4)]
    base = _deploy(data_dir, stored, files)
    rows = catalog.replay_backlog(spark, base).collect()
    got = [r.verdict for r in sorted(rows, key=lambda r: (r.path, r.row_no))]
    # Keys here are (date, campaign), so a key fixes its date: the running-maximum form is exact.
    assert got == _replay_model(stored, files)


TARGET = ["날짜", "캠페인", "광고그룹", "수입"]
KEY_HEADERS = {"날짜", "캠페인", "광고그룹"}


def _sequential_model(stored, files, backfill=False):
    """Brute force: load each file in turn, keeping appended rows as they are written.

    A file is keyed by the key headers it maps; a written row keeps only its write window
    (the mapped target columns up to the first unmapped one), the rest reads blank.
    """
    import datetime as dt

    def date(cell):
        try:
            y, m, d = cell.rstrip(".").split(".")
            return dt.date(int(y), int(m), int(d))
        except ValueError:
            return None

    history, out = [list(c) for c in stored], []
    for header, rows in files:
        mapped = [header.index(h) if h in header else None for h in TARGET]
        width = next((i for i, m in enumerate(mapped) if m is None), len(TARGET))
        key_idx = [i for i, h in enumerate(TARGET) if h in header and h in KEY_HEADERS]

        def key(cells):
            return tuple(plain_key(cells[i] if i < len(cells) else "") for i in key_idx)

        known = {key(c) for c in history}
        dates = [d for d in (date(c[0]) for c in history if c) if d]
        mark = max(dates) if dates else None
        queued = set()
        for r in rows:
            cells = [r[m] if m is not None else "" for m in mapped]
            k, d = key(cells), date(cells[0])
            if k in known:
                out.append("duplicate")
            elif not backfill and mark and d and d <= mark:
                out.append("stale")
            elif k in queued:
                out.append("queued_duplicate")
            else:
                out.append("append")
                queued.add(k)
                if width:
                    history.append([c if i < width else "" for i, c in enumerate(cells)])
    return out


@pytest.mark.parametrize("seed,backfill", [(3, False), (11, False), (5, True)])
def test_backlog_replay_with_mixed_key_lists_matches_loading_files_in_order(spark, data_dir, seed, backfill):
    rnd = random.Random(seed)
    days = ["2026.05.20.", "2026.05.21.", "2026.05.22.", "2026.05.23.", "2026.05.24."]
    headers = [TARGET, ["날짜", "캠페인", "수입"], ["날짜", "광고그룹", "수입"]]

    def row(header):
        vals = {"날짜": rnd.choice(days), "캠페인": rnd.choice("AB"), "광고그룹": rnd.choice(["x", "y", ""]), "수입": str(rnd.randint(0, 9))}
        return [vals[h] for h in header]

    stored = [row(TARGET) for _ in range(4)]
    for cells in stored:
        cells[0] = "2026.05.21."
    files = []
    for i in range(6):
        h = headers[rnd.randrange(3)] if i else headers[1]
        files.append((h, [row(h) for _ in range(10)]))
    tabs = [(1, BOOK, DAILY, TARGET)]
    names = [
        (f"1000001_{DAILY}_20260524_0900{i:02d}.csv", csv_file(DAILY, "1000001", h, rows), None)
        for i, (h, rows) in enumerate(files)
    ]
    policy = [(0, "tab_allow_list", "*", "Y")] + ([(1, "backfill", BOOK, "Y")] if backfill else [])
    base = build(data_dir, [account(1, "1000001", BOOK)], tabs, [(1, i + 2, c) for i, c in enumerate(stored)], names, policy=policy)
    got = catalog.replay_backlog(spark, base).collect()
    verdicts = [r.verdict for r in sorted(got, key=lambda r: (r.path, r.row_no))]
    assert verdicts == _sequential_model(stored, files, backfill)
