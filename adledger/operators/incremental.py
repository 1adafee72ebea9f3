"""Business keys, report dates, high-water marks and row verdicts.

A row's key is built from its key-role cells after normalization; its report date is the first
real calendar date among its date and period cells. Incoming rows are judged against the stored
history of their destination tab: known key, too old, repeated within the file, or new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import KEY_SEPARATOR, key_date, normalize_key_cells, parse_report_date
from ..session import BROADCAST_ROW_LIMIT, NAMED_VALUES, NARROW_ROW_LIMIT, broadcast_within
from .schema import DATE_ROLES

DUPLICATE = "duplicate"
STALE = "stale"
QUEUED = "queued_duplicate"
APPEND = "append"


def with_key_pairs(df: DataFrame, cells: str, role_pos: str, out: str = "_kpairs") -> DataFrame:
    """Add ``out``: (role, normalized value) for every key-role cell of the row, in header order.

    Only the key-role cells cross into Python, once per row in Arrow batches: NFKC has no
    Spark built-in, and the rest of the normalization rides along in the same pass.
    """
    raw = F.transform(role_pos, lambda x: F.coalesce(F.get(F.col(cells), x["pos"] - 1), F.lit("")))
    df = df.withColumn("_kraw", normalize_key_cells(raw))
    pairs = F.zip_with(role_pos, "_kraw", lambda x, v: F.struct(x["role"].alias("role"), v.alias("value")))
    return df.withColumn(out, pairs).drop("_kraw")


def key_of(pairs: Column, key_roles: Column) -> Column:
    """'role=value' for each key role (first non-empty value of that role), joined by U+001F."""
    def part(r):
        first = F.get(F.filter(pairs, lambda p: (p["role"] == r) & (p["value"] != "")), 0)
        return F.concat(r, F.lit("="), F.coalesce(first["value"], F.lit("")))

    # Most key lists have one column for each role, in the same order; then no values are searched for.
    plain = F.transform(pairs, lambda p: F.concat(p["role"], F.lit("="), p["value"]))
    parts = F.when(pairs["role"] == key_roles, plain).otherwise(F.transform(key_roles, part))
    return F.array_join(parts, KEY_SEPARATOR)


def _key_days(keys: DataFrame, *by: str) -> DataFrame:
    """The distinct dates that the column ``key`` holds for each ``by``, as days since 1970 (``day``)."""
    dates = F.regexp_extract_all("key", F.lit(f"=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?={KEY_SEPARATOR}|$)"), F.lit(1))
    days = keys.select(*by, F.explode(dates).alias("date")).distinct().select(*by, F.unix_date(F.col("date").try_cast("date")).alias("day"))
    return days.where(F.col("day").isNotNull()).distinct()


def days_of_keys(keys: DataFrame) -> list[int] | None:
    """The dates that the column ``key`` holds, as days since 1970; None if they are too many to name."""
    found = _key_days(keys).limit(NAMED_VALUES + 1).collect()
    return None if len(found) > NAMED_VALUES else sorted(row[0] for row in found)


def with_days_of_tabs(lists: DataFrame, keys: DataFrame) -> DataFrame:
    """Key lists with the dates in the ``keys`` (target_id, key) of their tab: ``days``, NULL if they are too many to name."""
    days = _key_days(keys, "target_id").groupBy("target_id").agg(F.sort_array(F.collect_set("day")).alias("days"))
    none = F.array().cast("array<int>")
    return lists.join(days, "target_id", "left").withColumn("days", F.when(F.coalesce(F.size("days"), F.lit(0)) <= NAMED_VALUES, F.coalesce("days", none)))


def with_date_column(lists: DataFrame) -> DataFrame:
    """Key lists with the position of the first date cell of their keys (``key_date_pos``)."""
    return lists.withColumn("key_date_pos", F.get(F.filter("role_pos", lambda x: x["role"].isin(*DATE_ROLES)), 0)["pos"])


def may_match() -> Column:
    """Whether a stored row can have the key of a row of one of the ``days`` of its tab; NULL stands for all days.

    Loads bring a few days to each tab and history has years of them, so most stored rows need no key. Rows
    whose date can't be told from the cell as it is are kept.
    """
    day = F.unix_date(key_date(F.get("cells", F.col("key_date_pos") - 1)))
    return F.coalesce(F.array_contains("days", day), F.lit(True))


def rows_of_lists(rows: DataFrame, lists: DataFrame, bound: int, *also: str) -> DataFrame:
    """Stored rows that can have keys of incoming rows, with each key list of their tab.

    ``rows`` and ``lists``, at most ``bound`` of them, meet on target_id and the columns ``also``. Lists that are too
    many for every task are joined by a shuffle; the rows of other dates are left out before.
    """
    on, lists = ["target_id", *also], with_date_column(lists)
    if bound > BROADCAST_ROW_LIMIT:
        dates = broadcast_within(lists.select(*on, "key_date_pos", "days").distinct(), bound, NARROW_ROW_LIMIT)
        rows = rows.join(dates, [*(rows[name] == dates[name] for name in on), may_match()], "left_semi")
    return rows.join(broadcast_within(lists, bound), on).where(may_match())


def report_date_of(cells: Column, date_pos: Column) -> Column:
    """First real calendar date among the date/period cells, in header order."""
    date_at = lambda p: parse_report_date(F.get(cells, p - 1))
    # Nearly always it is in the first of these cells, and then no others are looked at.
    others = F.get(F.filter(F.transform(date_pos, date_at), lambda d: d.isNotNull()), 0)
    return F.coalesce(date_at(F.get(date_pos, F.lit(0))), F.when(F.size(date_pos) > 1, others))


def latest_dates(sheet_rows: DataFrame, tab_roles: DataFrame, tab_count: int) -> DataFrame:
    """Latest parseable report date (``mark``) of the targets that have stored rows and a header.

    ``tab_roles`` has (target_id, date_pos), one row per tab; ``tab_count`` bounds its rows. The
    date is computed map-side and reduced with a partial max, so history is never shuffled row
    by row while the tab table can be broadcast.
    """
    roles = broadcast_within(tab_roles.select("target_id", "date_pos"), tab_count, NARROW_ROW_LIMIT)
    dated = sheet_rows.select("target_id", "cells").join(roles, "target_id")
    per = dated.select("target_id", report_date_of(F.col("cells"), F.col("date_pos")).alias("report_date"))
    return per.groupBy("target_id").agg(F.max("report_date").alias("mark"))


def high_water_marks(sheet_rows: DataFrame, tab_roles: DataFrame, tab_count: int) -> DataFrame:
    """Latest parseable report date stored per target; NULL without dated rows or header. See ``latest_dates``."""
    marks = latest_dates(sheet_rows, tab_roles, tab_count)
    return tab_roles.select("target_id").join(marks, "target_id", "left").select("target_id", "mark")


def classify(rows: DataFrame, known: DataFrame, marks: DataFrame) -> DataFrame:
    """Verdict of each incoming row of a file judged alone against stored history.

    ``rows``: path, row_no, dest, target_id, key, report_date, backfill. ``known``: (target_id,
    key) stored in history. First rule that matches: duplicate (key stored), stale (backfill
    off, both dates known, date <= mark), queued_duplicate (an earlier row of the same file and
    destination with the same key passed both), append.
    """
    inc_keys = rows.select("target_id", "key").filter(F.col("target_id").isNotNull()).distinct()
    hits = known.join(inc_keys, ["target_id", "key"], "left_semi").distinct().withColumn("_dup", F.lit(True))
    v = rows.join(hits, ["target_id", "key"], "left").join(marks.select("target_id", "mark"), "target_id", "left")
    dup = F.coalesce(F.col("_dup"), F.lit(False))
    stale = ~F.col("backfill") & F.col("report_date").isNotNull() & F.col("mark").isNotNull() & (F.col("report_date") <= F.col("mark"))
    v = v.withColumn("_dupf", dup).withColumn("_stale", ~dup & stale)
    first_ok = F.min(F.when(~F.col("_dupf") & ~F.col("_stale"), F.col("row_no"))).over(Window.partitionBy("path", "dest", "key"))
    verdict = (
        F.when(F.col("_dupf"), F.lit(DUPLICATE))
        .when(F.col("_stale"), F.lit(STALE))
        .when(F.col("row_no") == first_ok, F.lit(APPEND))
        .otherwise(F.lit(QUEUED))
    )
    return v.withColumn("verdict", verdict).drop("_dup", "_dupf", "_stale")


def key_list_id(role_pos: Column, key_roles: Column) -> Column:
    """Identity of a key list (role positions and roles), so keys of different lists never meet."""
    return F.xxhash64(F.to_json(F.struct(role_pos.alias("p"), key_roles.alias("r"))))


def tagged_key(klist: Column, key: Column) -> Column:
    return F.concat(klist.cast("string"), F.lit(KEY_SEPARATOR), key)


def stored_forms(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """Key under every key list of its destination, and report date, of each row as stored.

    A written row holds only the cells of its file's write window; the others read blank. A
    later file of the destination judges it under its own key list, so each row of a writing
    file is keyed under every list its destination's files use. The row's own key is reused
    when the list is its own and every key cell lies in the window; only the other pairs cross
    into the normalization UDF.

    ``rows``: path, row_no, dest, file_seq, cells, start_col, width, date_pos, role_pos, klist,
    key (rows of writing files). ``lists``: dest, klist, role_pos, key_roles.
    Returns path, row_no, dest, file_seq, tkey, stored_date.
    """
    def in_window(p):
        return (p >= F.col("start_col")) & (p < F.col("start_col") + F.col("width"))

    stored = F.transform("cells", lambda c, i: F.when(in_window(i + 1), c).otherwise(F.lit("")))
    r = rows.withColumn("_scells", stored).withColumn("stored_date", report_date_of(F.col("_scells"), F.col("date_pos")))
    lists = lists.select("dest", F.col("klist").alias("_lk"), F.col("role_pos").alias("_lpos"), F.col("key_roles").alias("_lroles"))
    x = r.join(lists, "dest")
    intact = (F.col("klist") == F.col("_lk")) & F.forall("role_pos", lambda p: in_window(p["pos"]))
    out = ["path", "row_no", "dest", "file_seq", "tkey", "stored_date"]
    fast = x.filter(intact).withColumn("tkey", tagged_key(F.col("_lk"), F.col("key"))).select(*out)
    slow = with_key_pairs(x.filter(~intact), "_scells", "_lpos")
    slow = slow.withColumn("tkey", tagged_key(F.col("_lk"), key_of(F.col("_kpairs"), F.col("_lroles")))).select(*out)
    return fast.unionByName(slow)


def _history_hits(rows: DataFrame, known: DataFrame, marks: DataFrame) -> DataFrame:
    inc_keys = rows.select("target_id", "key").filter(F.col("target_id").isNotNull()).distinct()
    hits = known.join(inc_keys, ["target_id", "key"], "left_semi").distinct().withColumn("_dup", F.lit(True))
    v = rows.join(hits, ["target_id", "key"], "left").join(marks.select("target_id", "mark"), "target_id", "left")
    return v.withColumn("_hdup", F.coalesce(F.col("_dup"), F.lit(False))).drop("_dup")


def _running_max_guess(v: DataFrame) -> DataFrame:
    """First guess of the replay: exact when a destination's files share one key list and the
    key fixes the date. Marks follow from running maxima of earlier writing files' dates, and
    a key is appended by the first writing file holding it."""
    files = v.groupBy("dest", "path", "file_seq", "writes").agg(F.max(F.when(~F.col("_hdup"), F.col("report_date"))).alias("_fmax"))
    earlier = Window.partitionBy("dest").orderBy("file_seq").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_prior", F.max(F.when(F.col("writes"), F.col("_fmax"))).over(earlier)).select("path", "dest", "_prior")
    v = v.join(files, ["path", "dest"])
    v = v.withColumn("_fmark", F.greatest("mark", "_prior"))
    by_key = Window.partitionBy("dest", "key")
    v = v.withColumn("_first_file", F.min(F.when(F.col("writes") & ~F.col("_hdup"), F.col("file_seq"))).over(by_key))
    mark_first = F.min(F.when(F.col("file_seq") == F.col("_first_file"), F.col("_fmark"))).over(by_key)
    own_first = F.col("writes") & (F.col("file_seq") == F.col("_first_file"))
    v = v.withColumn("_judge_mark", F.when(F.col("writes"), mark_first).otherwise(F.col("_fmark")))
    stale = ~F.col("backfill") & F.col("report_date").isNotNull() & F.col("_judge_mark").isNotNull() & (F.col("report_date") <= F.col("_judge_mark"))
    v = v.withColumn("_stale", ~F.col("_hdup") & stale)
    earlier_writer = F.col("_first_file").isNotNull() & (F.col("_first_file") < F.col("file_seq"))
    candidate = ~F.col("_hdup") & ~F.col("_stale") & (own_first | ~F.col("writes"))
    first_ok = F.min(F.when(candidate, F.col("row_no"))).over(Window.partitionBy("dest", "path", "key"))
    appended = ~F.col("_hdup") & ~F.col("_stale") & ~earlier_writer & (F.col("row_no") == first_ok) & F.col("writes")
    return v.withColumn("_app", F.coalesce(appended, F.lit(False))).drop("_stale", "_fmark", "_first_file", "_judge_mark", "_prior")


def _replay_pass(state: DataFrame, forms: DataFrame) -> DataFrame:
    """Verdicts of every file given the rows (``_app``) that earlier files appended.

    A file's mark is the greatest of the stored mark and the stored dates of rows appended by
    earlier files; a key is known if stored or held, under the file's key list, by a row an
    earlier file appended. Adds ``verdict`` and ``_app_new`` (rows this pass appends).
    """
    app = state.filter("_app").select("path", "row_no")
    added = forms.join(app, ["path", "row_no"], "left_semi")
    file_dates = added.groupBy("dest", "file_seq").agg(F.max("stored_date").alias("_amax"))
    files = state.groupBy("dest", "file_seq").agg(F.max("mark").alias("mark")).join(file_dates, ["dest", "file_seq"], "left")
    earlier = Window.partitionBy("dest").orderBy("file_seq").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_fmark", F.greatest("mark", F.max("_amax").over(earlier))).select("dest", "file_seq", "_fmark")
    first_add = added.groupBy("dest", "tkey").agg(F.min("file_seq").alias("_kfirst"))
    v = state.join(files, ["dest", "file_seq"]).join(first_add, ["dest", "tkey"], "left")
    dup = F.col("_hdup") | F.coalesce(F.col("_kfirst") < F.col("file_seq"), F.lit(False))
    stale = ~dup & ~F.col("backfill") & F.col("report_date").isNotNull() & F.col("_fmark").isNotNull() & (F.col("report_date") <= F.col("_fmark"))
    v = v.withColumn("_d", dup).withColumn("_s", stale)
    first_ok = F.min(F.when(~F.col("_d") & ~F.col("_s"), F.col("row_no"))).over(Window.partitionBy("dest", "path", "key"))
    verdict = (
        F.when(F.col("_d"), F.lit(DUPLICATE))
        .when(F.col("_s"), F.lit(STALE))
        .when(F.col("row_no") == first_ok, F.lit(APPEND))
        .otherwise(F.lit(QUEUED))
    )
    v = v.withColumn("verdict", verdict)
    return v.withColumn("_app_new", F.col("writes") & (F.col("verdict") == APPEND)).drop("_d", "_s", "_fmark", "_kfirst")


def replay(rows: DataFrame, known: DataFrame, marks: DataFrame, forms: DataFrame) -> DataFrame:
    """Verdicts of many files per destination loaded one after another in file order.

    Loading file after file makes each file's verdicts depend on the rows earlier files
    appended: they raise the mark and become known keys. Instead of one Spark job per file,
    the whole backlog is judged at once from a guess of which rows are appended (the running
    maximum form, exact when a destination's files share one key list and the key fixes the
    date), and re-judged from its own result until nothing changes. The guess is always right
    up to the first file of a destination whose appended rows change, and right on that file
    after the pass, so every pass settles at least one more file per destination; destinations
    that do not change are final and leave the loop. Usually one pass confirms the guess.

    ``rows``: path, row_no, file_seq, dest, target_id, key, tkey (key tagged with its key
    list), report_date, backfill, writes (false for a file whose write window is empty: it
    appends nothing), plus any columns to carry. ``known``: stored (target_id, key).
    ``marks``: stored (target_id, mark). ``forms``: ``stored_forms`` of the rows of writing files.
    """
    from ..session import materialize

    carry = rows.columns
    state = materialize(_running_max_guess(_history_hits(rows, known, marks)))
    forms = materialize(forms)
    final = []
    while True:
        judged = materialize(_replay_pass(state, forms))
        moved = judged.filter(F.col("_app_new") != F.col("_app")).select("dest").distinct()
        moved = materialize(moved)
        if moved.isEmpty():
            final.append(judged)
            break
        final.append(judged.join(moved, "dest", "left_anti"))
        state = materialize(
            judged.join(moved, "dest", "left_semi").withColumn("_app", F.col("_app_new")).drop("verdict", "_app_new")
        )
        forms = materialize(forms.join(moved, "dest", "left_semi"))
    out = final[0]
    for part in final[1:]:
        out = out.unionByName(part)
    return out.select(*carry, "verdict")


def verdict_counts(verdicts: DataFrame, by: list[str]) -> DataFrame:
    """Counts of each verdict per group; the four counts add up to the candidates."""
    v = F.col("verdict")
    return verdicts.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates"),
        F.count_if(v == APPEND).cast("bigint").alias("append"),
        F.count_if(v == DUPLICATE).cast("bigint").alias("duplicate"),
        F.count_if(v == STALE).cast("bigint").alias("stale"),
        F.count_if(v == QUEUED).cast("bigint").alias("queued_duplicate"),
    )


def order_new_rows(appended: DataFrame) -> DataFrame:
    """Stable order of each file's appended rows: date ascending, undated last, then row."""
    w = Window.partitionBy("dest", "path").orderBy(F.col("report_date").asc_nulls_last(), F.col("row_no").asc())
    return appended.withColumn("seq", F.row_number().over(w).cast("bigint"))


def column_letter(n: Column) -> Column:
    """Spreadsheet column letters of a 1-based index (A..Z, AA..ZZ, AAA..ZZZ)."""
    def letter(place):
        return F.char(F.lit(65) + F.pmod(F.floor(place), F.lit(26)).cast("int"))

    return F.concat(
        F.when(n > 702, letter((n - 703) / 676)).otherwise(F.lit("")),
        F.when(n > 26, letter((n - 27) / 26)).otherwise(F.lit("")),
        letter(n - 1),
    )
