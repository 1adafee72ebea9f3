"""Large CSV exports, decoded in parallel by ranges of bytes.

A file is cut behind line breaks. Whether a cut lies between two records or inside a quoted cell depends
on everything before it, so each range is first scanned for both cases. Following these answers from the
first range on tells which is true. A range then decodes the records that start in it; the end of its
last record, if that runs on, comes from the ranges behind.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .decoders import CSV_ENCODINGS, EMPTY, PARSE_ERROR, csv_encoding, kept_records

RANGE_BYTES = 32 << 20
ROWS_AT_ONCE = 20_000

_RANGES = "path string, part int, encoding string, title array<string>, headers array<string>, error_type string, data binary"
_SCANNED = f"{_RANGES}, opens boolean, stays_open boolean, first_record int"
_ROWS = "path string, part int, place bigint, cells array<string>, failed boolean"
# Whole cells with the sign behind them, and what remains of a quoted cell. Line breaks and quotes are single bytes in all encodings.
_END_OF_CELL = rb'(?:[^"]++|"")*+"[^,\r\n]*+'
_CELL = rb'(?:"' + _END_OF_CELL + rb'|(?!")[^,\r\n]*+)'
_CELLS = re.compile(rb"(?:" + _CELL + rb"[,\r\n])*+")
_REST_OF_CELL = re.compile(_END_OF_CELL)
_REST_OF_RECORD = re.compile(rb"(?:," + _CELL + rb")*+(?:\r\n|\r|\n|\Z)")
_TWO_RECORDS = re.compile(rb"(?:" + _CELL + _REST_OF_RECORD.pattern + rb"){2}")


def cut(data: bytes, size: int) -> Iterator[bytes]:
    """Ranges of about ``size`` bytes, each ending with a line break."""
    start = 0
    while start < len(data):
        end = data.find(b"\n", start + size - 1) + 1 or len(data)
        yield data[start:end]
        start = end


def ends_in_cell(data: bytes, in_cell: bool) -> tuple[bool, int]:
    """Whether a range ends inside a quoted cell, and where its first record starts.

    ``in_cell`` tells whether it starts inside one. Without any start of a record, the place is the range's length.
    """
    start = 0
    if in_cell:
        cell = _REST_OF_CELL.match(data)
        record = _REST_OF_RECORD.match(data, cell.end()) if cell else None
        if record is None:
            return True, len(data)
        start = record.end()
    return data[_CELLS.match(data, start).end() :].startswith(b'"'), start


def _first_records(data: bytes, encoding: str) -> tuple[list[str] | None, list[str] | None]:
    records = csv.reader(io.TextIOWrapper(io.BytesIO(data), encoding, newline=""), strict=True)
    return next(records, None), next(records, None)


def _cut_files(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split(" ")[0] for field in _RANGES.split(", ")]
        for path, data in ((path, data) for files in batches for path, data in zip(files["path"], files["content"])):
            encoding, title, header, error = csv_encoding(data), None, None, None
            if encoding == CSV_ENCODINGS[0]:
                data, encoding = data.removeprefix(codecs.BOM_UTF8), "utf-8"
            try:
                title, header = _first_records(data, encoding) if encoding else (None, None)
                error = PARSE_ERROR if encoding is None else EMPTY if header is None else None
            except csv.Error:
                error = PARSE_ERROR
            start = _TWO_RECORDS.match(data).end() if error is None else len(data)
            for part, piece in enumerate(cut(data[start:], size) if start < len(data) else [b""]):
                yield pd.DataFrame([(path, part, encoding, title, header, error, piece)], columns=names)

    return run


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ranges in batches:
        outside, inside = ([ends_in_cell(data, start) for data in ranges["data"]] for start in (False, True))
        yield ranges.assign(opens=[end for end, _ in outside], stays_open=[end for end, _ in inside], first_record=[start for _, start in inside])


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split(" ")[0] for field in _ROWS.split(", ")]
    for r in (r for ranges in batches for r in ranges.itertuples()):
        records = csv.reader(io.TextIOWrapper(io.BytesIO(r.data), r.encoding, newline=""), strict=True)
        rows = enumerate(kept_records(records, len(r.headers), strict_long=True), start=1)
        try:
            while some := [(r.path, r.part, place, cells, False) for place, cells in islice(rows, ROWS_AT_ONCE)]:
                yield pd.DataFrame(some, columns=names)
        except csv.Error:
            yield pd.DataFrame([(r.path, r.part, 0, None, True)], columns=names)


def decode_by_ranges(files: DataFrame, size: int = RANGE_BYTES) -> DataFrame:
    """Layout and rows of CSV files (path, content): path, kind, error_type, title, headers, row_count, row_no, cells.

    The result is that of decoding each file in one go. Rows of a file that turns out to be broken are left out.
    """
    ranges = files.select("path", "content").mapInPandas(_cut_files(size), _RANGES).repartition("path", "part")
    ranges = materialize(ranges.mapInPandas(_scan, _SCANNED))
    # A range starts inside a cell if the one before it ends there. Each file has few ranges.
    ends = ranges.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("part", "opens", "stays_open"))).alias("ends"))
    follow = lambda starts, end: F.concat(starts, F.array(F.when(F.element_at(starts, -1), end["stays_open"]).otherwise(end["opens"])))
    starts = ends.select("path", F.posexplode(F.aggregate("ends", F.array(F.lit(False)), follow)).alias("part", "in_cell"))
    known = ranges.join(starts, ["path", "part"]).withColumn("own", F.when(F.col("in_cell"), F.col("first_record")).otherwise(0))
    # What precedes the first record of a range belongs to the last range before it that starts one.
    has_record = (F.col("own") < F.octet_length("data")) | (F.col("part") == 0)
    owner = F.last(F.when(has_record, F.col("part")), ignorenulls=True).over(
        Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    )
    places = known.select("path", "part", owner.alias("owner"))
    rests = known.where("own > 0").join(places, ["path", "part"]).groupBy("path", F.col("owner").alias("part")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("part").alias("place"), F.expr("substring(data, 1, own)").alias("rest")))).alias("rests")
    )
    whole = known.where(has_record & F.col("error_type").isNull()).join(rests, ["path", "part"], "left")
    own = F.expr("substring(data, own + 1)")
    joined = F.aggregate(F.coalesce("rests", F.array()), own, lambda data, one: F.concat(data, one["rest"]))
    rows = materialize(whole.select("path", "part", "encoding", "headers", joined.alias("data")).mapInPandas(_decode, _ROWS))

    counts = rows.groupBy("path", "part").agg(F.max("place").alias("n"), F.max("failed").alias("failed"))
    by_path = Window.partitionBy("path")
    before = F.coalesce(F.sum("n").over(by_path.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = materialize(counts.select("path", "part", before.alias("before"), F.sum("n").over(by_path).alias("row_count"), F.max("failed").over(by_path).alias("failed")))
    layout = ranges.where("part = 0").join(counts.select("path", "row_count", "failed").distinct(), "path", "left")
    error = F.when(F.coalesce("failed", F.lit(False)), F.lit(PARSE_ERROR)).otherwise(F.col("error_type"))
    good = lambda value: F.when(error.isNull(), value)
    described = layout.select(
        "path", F.lit("file").alias("kind"), error.alias("error_type"), good(F.col("title")).alias("title"), good(F.col("headers")).alias("headers"),
        good(F.coalesce("row_count", F.lit(0))).alias("row_count"),
    )
    numbered = rows.join(counts.where("not failed"), ["path", "part"]).select(
        "path", F.lit("row").alias("kind"), (F.col("before") + F.col("place")).alias("row_no"), "cells"
    )
    return described.unionByName(numbered, allowMissingColumns=True)
