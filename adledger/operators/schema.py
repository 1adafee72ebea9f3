"""Matching source columns to destination headers, once per distinct pair of header lists.

Headers are data, so every tenant's layout is resolved in the same plan. The work happens on the
distinct (source header, target header) layouts, which are few even when files are many, and the
per-layout results are joined back to files and rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import norm_control, norm_log, norm_report
from ..session import materialize
from .reports import CONVERSION, DAILY, WEEKLY

# Write window caps per standard tab: (standard layout, offset layout).
WINDOW_CAPS = {DAILY: (11, 10), WEEKLY: (12, 11), CONVERSION: (8, 8)}
OFFSET_START = 6
# Column exempt from the coverage check under the offset layout, per tab.
OFFSET_EXEMPT = {DAILY: "평균노출순위", WEEKLY: "평균노출순위"}
# Target headers derived from the report date when no source feeds them.
DERIVED_HEADERS = ["Year", "Month", "Week"]
# Source columns that carry the date for calendar labels, in priority order.
LABEL_DATE_SOURCES = ["일별", "주별", "날짜", "기간"]
DATE_ROLES = ["date", "period"]

HEADER_MISMATCH = "REPORT_WRITE_FAILED"
NO_KEY_COLUMNS = "NO_KEY_COLUMNS"
ZERO_WIDTH = "ZERO_WIDTH"


def header_catalog(headers: DataFrame, vocab: DataFrame) -> DataFrame:
    """Norm and key role of every distinct header text (column ``header``).

    A header whose norm equals a non-key entry's norm has no role. Otherwise its role is the
    key-role entry with the same norm (first by entry id), else 'column:<norm>'.
    """
    h = headers.select("header").distinct().withColumn("norm", norm_report("header"))
    non_key = vocab.filter(F.col("kind") == "non_key").select(norm_report("header").alias("norm")).distinct().withColumn("_nk", F.lit(True))
    roles = (
        vocab.filter(F.col("kind") == "key_role")
        .select(norm_report("header").alias("norm"), F.col("entry_id"), F.col("value").alias("role"))
        .groupBy("norm")
        .agg(F.min_by("role", "entry_id").alias("vocab_role"))
    )
    c = h.join(F.broadcast(non_key), "norm", "left").join(F.broadcast(roles), "norm", "left")
    role = F.when(F.col("_nk").isNotNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("vocab_role"), F.concat(F.lit("column:"), F.col("norm")))
    )
    return c.select("header", "norm", role.alias("role"))


def alias_lists(targets: DataFrame, vocab: DataFrame) -> DataFrame:
    """Alias sources of each target header text: (header, alias, alias_norm, rank).

    The list of the vocabulary header equal to the target header is used; failing that, the
    list of the first vocabulary header (by entry id) with the same norm.
    """
    al = vocab.filter(F.col("kind") == "alias").select(
        F.col("header").alias("v_header"), F.col("value").alias("alias"), F.col("rank").cast("int").alias("rank"), "entry_id"
    )
    heads = al.groupBy("v_header").agg(F.min("entry_id").alias("first_entry")).withColumn("v_norm", norm_report("v_header"))
    t = targets.select("header").distinct().withColumn("t_norm", norm_report("header"))
    exact = t.join(F.broadcast(heads), t.header == heads.v_header).select("header", "v_header")
    by_norm = (
        t.join(exact.select("header").withColumn("_has", F.lit(True)), "header", "left")
        .filter(F.col("_has").isNull())
        .join(F.broadcast(heads), F.col("t_norm") == F.col("v_norm"))
        .groupBy("header")
        .agg(F.min_by("v_header", "first_entry").alias("v_header"))
    )
    chosen = exact.unionByName(by_norm)
    return chosen.join(F.broadcast(al), "v_header").select("header", "alias", norm_report("alias").alias("alias_norm"), "rank")


def window_cap(tab: Column, offset: Column, width_cap: Column) -> Column:
    expr = None
    for name, (std, off) in WINDOW_CAPS.items():
        val = F.when(offset, F.lit(off)).otherwise(F.lit(std))
        expr = F.when(tab == name, val) if expr is None else expr.when(tab == name, val)
    return expr.otherwise(width_cap)


def resolve_layouts(layouts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Resolve each distinct layout: header mapping, coverage, key roles and write window.

    ``layouts`` holds distinct rows of (src_headers, tgt_headers, tab, offset_layout, width_cap).
    The result adds, per layout:
      mapping      source position (1-based) feeding each target position, NULL if none
      src_of_t     (t_pos, t_header, s_pos, s_header) rows as an array
      uncovered    source columns no target header can take
      key_cols     (t_pos, t_header, role) of mapped key headers, in header order
      key_roles    distinct roles of key_cols, in order
      role_pos     (pos, role) of every target header with a key role
      date_pos     positions of target headers whose role is date or period
      derive       per target position, 'Year'/'Month'/'Week' when derived, else NULL
      label_src    source positions of the calendar-label date columns, in priority order
      start_col, width, dropped
    """
    lay = materialize(layouts.withColumn("layout_id", F.xxhash64("src_headers", "tgt_headers", "tab", "offset_layout", "width_cap")))
    src = lay.select("layout_id", F.posexplode("src_headers").alias("s_idx", "s_header")).select(
        "layout_id", (F.col("s_idx") + 1).cast("int").alias("s_pos"), "s_header"
    )
    tgt = lay.select("layout_id", F.posexplode("tgt_headers").alias("t_idx", "t_header")).select(
        "layout_id", (F.col("t_idx") + 1).cast("int").alias("t_pos"), "t_header"
    )
    all_headers = src.select(F.col("s_header").alias("header")).unionByName(tgt.select(F.col("t_header").alias("header")))
    # The header catalogue and the exploded headers are small and read by every branch below:
    # cut their lineage so the norm UDF runs once per distinct header text.
    cat = materialize(header_catalog(all_headers, vocab))
    src = materialize(src.join(cat.select(F.col("header").alias("s_header"), F.col("norm").alias("s_norm")), "s_header"))
    tgt = materialize(tgt.join(cat.select(F.col("header").alias("t_header"), F.col("norm").alias("t_norm"), F.col("role")), "t_header"))
    aliases = materialize(alias_lists(tgt.select(F.col("t_header").alias("header")), vocab).withColumnRenamed("header", "t_header"))

    # Candidate sources for every target header, ranked (tier, alias rank, exact-before-norm, position).
    exact = tgt.join(src, ["layout_id"]).filter(F.col("s_header") == F.col("t_header")).select(
        "layout_id", "t_pos", "s_pos", "s_header", F.struct(F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("c"), "s_pos").alias("rk")
    )
    normed = tgt.join(src, ["layout_id"]).filter(F.col("s_norm") == F.col("t_norm")).select(
        "layout_id", "t_pos", "s_pos", "s_header", F.struct(F.lit(1).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("c"), "s_pos").alias("rk")
    )
    ta = tgt.join(aliases, "t_header")
    via_alias = ta.join(src, ["layout_id"]).filter((F.col("s_header") == F.col("alias")) | (F.col("s_norm") == F.col("alias_norm"))).select(
        "layout_id",
        "t_pos",
        "s_pos",
        "s_header",
        F.struct(
            F.lit(2).alias("a"), F.col("rank").alias("b"), F.when(F.col("s_header") == F.col("alias"), 0).otherwise(1).alias("c"), "s_pos"
        ).alias("rk"),
    )
    cands = exact.unionByName(normed).unionByName(via_alias)
    best = cands.groupBy("layout_id", "t_pos").agg(F.min_by(F.struct("s_pos", "s_header"), "rk").alias("best"))
    tmap = tgt.join(best, ["layout_id", "t_pos"], "left").select(
        "layout_id", "t_pos", "t_header", "role", F.col("best.s_pos").alias("s_pos"), F.col("best.s_header").alias("s_header")
    )

    # A source column is covered if any target header could take it, alone.
    covered = cands.select("layout_id", "s_pos").distinct().withColumn("_cov", F.lit(True))
    unc = src.join(covered, ["layout_id", "s_pos"], "left").filter(F.col("_cov").isNull())
    unc = unc.join(lay.select("layout_id", "tab", "offset_layout"), "layout_id")
    exempt = None
    for tab_name, header in OFFSET_EXEMPT.items():
        cond = (F.col("tab") == tab_name) & (F.col("s_norm") == norm_report(F.lit(header)))
        exempt = cond if exempt is None else (exempt | cond)
    unc = unc.filter(~(F.col("offset_layout") & exempt))
    unc_agg = unc.groupBy("layout_id").agg(F.array_sort(F.collect_list(F.struct("s_pos", "s_header"))).alias("uncovered"))

    summary = tmap.groupBy("layout_id").agg(
        F.array_sort(F.collect_list(F.struct("t_pos", "t_header", "s_pos", "s_header", "role"))).alias("tmap")
    )
    out = lay.join(summary, "layout_id", "left").join(unc_agg, "layout_id", "left")
    out = out.withColumn("tmap", F.coalesce("tmap", F.array().cast("array<struct<t_pos:int,t_header:string,s_pos:int,s_header:string,role:string>>")))
    out = out.withColumn("uncovered", F.coalesce("uncovered", F.array().cast("array<struct<s_pos:int,s_header:string>>")))
    out = out.withColumn("mapping", F.transform("tmap", lambda x: x["s_pos"]))
    key_cols = F.filter("tmap", lambda x: x["s_pos"].isNotNull() & x["role"].isNotNull())
    out = out.withColumn("key_cols", F.transform(key_cols, lambda x: F.struct(x["t_pos"].alias("t_pos"), x["t_header"].alias("t_header"), x["role"].alias("role"))))
    out = out.withColumn("key_roles", F.array_distinct(F.transform("key_cols", lambda x: x["role"])))
    out = out.withColumn(
        "role_pos",
        F.transform(
            F.filter("tmap", lambda x: F.array_contains(F.col("key_roles"), x["role"])),
            lambda x: F.struct(x["t_pos"].alias("pos"), x["role"].alias("role")),
        ),
    )
    out = out.withColumn("date_pos", F.transform(F.filter("tmap", lambda x: x["role"].isin(*DATE_ROLES)), lambda x: x["t_pos"]))
    out = out.withColumn(
        "derive", F.transform("tmap", lambda x: F.when(x["s_pos"].isNull() & x["t_header"].isin(*DERIVED_HEADERS), x["t_header"]))
    )
    label_src = F.filter(
        F.array(*[F.array_position("src_headers", h).cast("int") for h in LABEL_DATE_SOURCES]), lambda p: p > 0
    )
    out = out.withColumn("label_src", label_src)
    start = F.when(F.col("offset_layout"), F.lit(OFFSET_START)).otherwise(F.lit(1))
    cap = window_cap(F.col("tab"), F.col("offset_layout"), F.col("width_cap"))
    n = F.size("tgt_headers")
    first_gap = F.array_min(F.transform(F.filter("tmap", lambda x: (x["t_pos"] >= start) & x["s_pos"].isNull()), lambda x: x["t_pos"]))
    run = F.coalesce(first_gap, n + 1) - start
    out = out.withColumn("start_col", start.cast("int")).withColumn("width", F.greatest(F.least(run, cap), F.lit(0)).cast("int"))
    inside = F.filter("tmap", lambda x: x["s_pos"].isNotNull() & (x["t_pos"] >= F.col("start_col")) & (x["t_pos"] < F.col("start_col") + F.col("width")))
    outside = F.filter("tmap", lambda x: x["s_pos"].isNotNull() & ((x["t_pos"] < F.col("start_col")) | (x["t_pos"] >= F.col("start_col") + F.col("width"))))
    out = out.withColumn(
        "dropped",
        F.array_distinct(
            F.transform(
                F.filter(outside, lambda o: ~F.exists(inside, lambda i: i["s_pos"] == o["s_pos"])),
                lambda o: F.struct(o["s_pos"].alias("s_pos"), o["s_header"].alias("s_header")),
            )
        ),
    )
    reject = F.when(F.size("uncovered") > 0, F.lit(HEADER_MISMATCH)).when(F.size("key_cols") == 0, F.lit(NO_KEY_COLUMNS))
    return out.withColumn("reject", reject)


def target_roles(targets: DataFrame, vocab: DataFrame) -> DataFrame:
    """Key-role and date positions of stored header lists (column ``headers``).

    Returns per distinct header list: role_pos_all (pos, role) of every header with a key role,
    and date_pos of those whose role is date or period.
    """
    t = targets.select("headers").distinct().withColumn("hid", F.xxhash64("headers"))
    ex = t.select("hid", F.posexplode("headers").alias("idx", "header")).withColumn("pos", (F.col("idx") + 1).cast("int"))
    cat = header_catalog(ex.select("header"), vocab)
    ex = ex.join(cat, "header")
    agg = ex.groupBy("hid").agg(
        F.array_sort(F.collect_list(F.when(F.col("role").isNotNull(), F.struct("pos", "role")))).alias("role_pos_all"),
        F.array_sort(F.collect_list(F.when(F.col("role").isin(*DATE_ROLES), F.col("pos")))).alias("date_pos"),
    )
    return t.join(agg, "hid", "left").select(
        "headers",
        F.coalesce("role_pos_all", F.array().cast("array<struct<pos:int,role:string>>")).alias("role_pos_all"),
        F.coalesce("date_pos", F.array().cast("array<int>")).alias("date_pos"),
    )


def normalize_headers(headers: DataFrame) -> DataFrame:
    """Every distinct header text under the report, log and control profiles."""
    h = headers.select("header").distinct()
    return (
        h.select("header", F.lit("report").alias("profile"), norm_report("header").alias("norm"))
        .unionByName(h.select("header", F.lit("log").alias("profile"), norm_log("header").alias("norm")))
        .unionByName(h.select("header", F.lit("control").alias("profile"), norm_control("header").alias("norm")))
    )
