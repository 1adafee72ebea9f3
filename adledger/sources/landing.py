"""The landing area: inventory, decoding and profiling of delivered export files.

Files arrive as a binary-file listing (``path, modification_time, length, content``), either from
the landing table or from ``spark.read.format("binaryFile")`` over a folder. Decoding runs in a
single ``mapInArrow`` stage on the executors; its output is checkpointed once, and the manifest
(one row per file) and the data rows (one row per record) are both cut from that copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sequence import global_row_number
from ..functions.text import seoul_time, ws_trim
from ..session import materialize, ship_package
from .decoders import decode_file
from .ranges import RANGE_BYTES, decode_by_ranges

DECODED_SCHEMA = (
    "path string, kind string, error_type string, title array<string>, headers array<string>, "
    "member string, row_count bigint, row_no bigint, cells array<string>"
)

# Header words that mark a date column candidate (matched case-insensitively, as substrings).
DATE_COLUMN_WORDS = ["일별", "날짜", "기간", "date", "week", "주별", "월별"]

STEM_RE = "^([^_]+)_(.+)_([0-9]{8}_[0-9]{6})$"


def read_landing_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """A landing folder as a binary-file listing with the landing table's column names."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
    return df.select("path", seoul_time("modificationTime").alias("modification_time"), "length", "content")


def scan_report_files(files: DataFrame) -> DataFrame:
    """Format, account, report name and download time of every file, parsed from its name.

    The stem must be ``<account>_<report>_<yyyyMMdd>_<HHmmss>`` from end to end; report names may
    contain '_'. A stem that does not match, or a time that is not a real calendar time, leaves
    account, report and time NULL.
    """
    file_name = F.regexp_extract("path", "([^/]*)$", 1)
    ext = F.when(file_name.contains("."), F.lower(F.regexp_extract(file_name, "\\.([^.]*)$", 1))).otherwise(F.lit(""))
    stem = F.when(file_name.contains("."), F.regexp_extract(file_name, "^(.*)\\.[^.]*$", 1)).otherwise(file_name)
    df = files.select("path", file_name.alias("file_name"), ext.alias("ext"), stem.alias("_stem"), F.col("length").cast("bigint").alias("length"))
    stamp = F.regexp_extract("_stem", STEM_RE, 3)
    valid = F.col("_stem").rlike(STEM_RE) & F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss")).isNotNull()
    return df.select(
        "path",
        "file_name",
        "ext",
        F.when(valid, F.regexp_extract("_stem", STEM_RE, 1)).alias("account_id"),
        F.when(valid, F.regexp_extract("_stem", STEM_RE, 2)).alias("report_name"),
        F.when(valid, F.to_timestamp_ntz(stamp, F.lit("yyyyMMdd_HHmmss"))).alias("downloaded_at"),
        "length",
    )


# CSV files from this size on are decoded by ranges.
LARGE_BYTES = 2 * RANGE_BYTES
# Content of the files that one task decodes, which bounds what its Python worker holds.
TASK_BYTES = 8 << 20
# Records that a Python worker hands over at a time. More are no faster, and a worker keeps the memory that they took.
RECORDS_AT_ONCE = 2_000
_ARROW = {"string": pa.string(), "bigint": pa.int64(), "array<string>": pa.list_(pa.string())}
_FIELDS = {name: _ARROW[kind] for name, kind in (field.split(" ") for field in DECODED_SCHEMA.split(", "))}


def _decoded_records(path: str, content: bytes) -> Iterator[tuple]:
    """One 'file' record with the layout of a file, then a 'row' record for each data row that is kept, in columns of ``DECODED_SCHEMA``."""
    d = decode_file(path, content)
    if d.error_type is not None:
        yield path, "file", d.error_type, None, None, d.member, None, None, None
        return
    yield path, "file", None, d.title, d.header, d.member, d.row_count, None, None
    for number, cells in enumerate(d.records(), start=1):
        yield path, "row", None, None, None, None, None, number, cells


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: the records of all files, a bounded number at a time."""
    for files in batches:
        contents = ((path.as_py(), content.as_py()) for path, content in zip(files["path"], files["content"]))
        records = (record for path, content in contents for record in _decoded_records(path, content))
        while part := list(islice(records, RECORDS_AT_ONCE)):
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part), _FIELDS.values())], names=list(_FIELDS))


def decode_files(files: DataFrame) -> DataFrame:
    """Decode every file on the executors; the result is checkpointed and reused.

    Files are spread over as many tasks as there are cores, or more if a task would get over
    ``TASK_BYTES``. Large CSV files are cut into ranges that are decoded in parallel.
    """
    ship_package(files.sparkSession)
    src = files.select("path", "content")
    length = F.col("length") if "length" in files.columns else F.octet_length("content")
    size = files.agg(F.coalesce(F.sum(length), F.lit(0))).first()[0]
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    if src.rdd.getNumPartitions() < tasks:
        src = src.repartition(tasks, "path")
    large = files.where(F.lower("path").endswith(".csv") & (length > LARGE_BYTES))
    if large.isEmpty():
        return materialize(src.mapInArrow(_decode_batches, DECODED_SCHEMA))
    small = src.join(large.select("path"), "path", "left_anti").mapInArrow(_decode_batches, DECODED_SCHEMA)
    return materialize(small.unionByName(decode_by_ranges(large), allowMissingColumns=True))


def manifest_from(decoded: DataFrame) -> DataFrame:
    """One profile row per file from the decoded table."""
    f = decoded.filter(F.col("kind") == "file")
    ok = F.col("error_type").isNull()
    title_cell = F.coalesce(F.get(F.col("title"), 0), F.lit(""))
    report_name = ws_trim(F.substring_index(title_cell, "(", 1))
    words = "|".join(DATE_COLUMN_WORDS)
    date_columns = F.filter("headers", lambda h: F.lower(h).rlike(words))
    return f.select(
        "path",
        ok.alias("ok"),
        "error_type",
        F.when(ok, report_name).alias("report_name"),
        F.when(ok, F.col("headers")).alias("headers"),
        F.when(ok, F.col("row_count")).alias("row_count"),
        F.when(ok, F.size("headers").cast("bigint")).alias("column_count"),
        F.when(ok, date_columns).alias("date_columns"),
        (ok & (F.col("row_count") == 0)).alias("no_data"),
        F.when(ok, F.array_join("title", ",")).alias("title"),
        "member",
    )


MANIFEST_COLUMNS = ["path", "ok", "error_type", "report_name", "headers", "row_count", "column_count", "date_columns", "no_data"]


def rows_from(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("kind") == "row").select("path", "row_no", "cells")


class Landing:
    """Decoded view of one landing listing, decoded once and shared by every job on it."""

    def __init__(self, files: DataFrame, file_order: DataFrame | None = None):
        """``file_order`` (path, file_seq) replaces the order of download."""
        self.files = files
        self._decoded = None
        self._manifest = None
        self._scan = None
        self._seq = file_order

    @property
    def decoded(self) -> DataFrame:
        if self._decoded is None:
            self._decoded = decode_files(self.files)
        return self._decoded

    @property
    def scan(self) -> DataFrame:
        if self._scan is None:
            self._scan = scan_report_files(self.files)
        return self._scan

    @property
    def manifest(self) -> DataFrame:
        """Profile of every file, kept apart so that its readers don't go through all rows."""
        if self._manifest is None:
            self._manifest = materialize(manifest_from(self.decoded))
        return self._manifest

    @property
    def rows(self) -> DataFrame:
        return rows_from(self.decoded)

    @property
    def file_seq(self) -> DataFrame:
        """file_seq numbers all files by download time (NULL last), then path, from 1."""
        if self._seq is None:
            s = self.scan.select("path", "downloaded_at")
            self._seq = global_row_number(s, [F.col("downloaded_at").asc_nulls_last(), F.col("path").asc()], "file_seq").select("path", "file_seq")
        return self._seq


def of_format(files: DataFrame, ext: str) -> Landing:
    """The files with one extension, in any case; no others are decoded."""
    return Landing(files.where(F.lower("path").endswith(f".{ext}")))


def read_report_csv(files: DataFrame) -> DataFrame:
    return of_format(files, "csv").rows


def read_report_xlsx(files: DataFrame) -> DataFrame:
    return of_format(files, "xlsx").rows


def read_report_zip(files: DataFrame) -> DataFrame:
    landing = of_format(files, "zip")
    return landing.rows.join(landing.manifest.select("path", "member"), "path").select("path", "member", "row_no", "cells")


def file_manifest(landing: Landing) -> DataFrame:
    return landing.manifest.select(*MANIFEST_COLUMNS)


def decode_landing_folder(landing: Landing) -> DataFrame:
    """All kept data rows of readable files, labelled with name fields and download order."""
    m = landing.manifest.filter("ok").select("path", "report_name", "headers")
    scan = landing.scan.select("path", "account_id")
    return (
        landing.rows.join(m, "path")
        .join(scan, "path")
        .join(landing.file_seq, "path")
        .select("path", "file_seq", "account_id", "report_name", "headers", "row_no", "cells")
    )


def write_manifest(landing: Landing, out_path: str) -> None:
    """Write the manifest of all files, and the unreadable ones to a quarantine listing."""
    m = landing.manifest
    m.select(*MANIFEST_COLUMNS).write.mode("overwrite").parquet(f"{out_path}/manifest")
    bad = m.filter(~F.col("ok")).select("path", "error_type").join(landing.files, "path")
    bad.write.mode("overwrite").parquet(f"{out_path}/quarantine")


# Reference SQL (DuckDB, tables as views) for the file inventory, used by the tests.

SCAN_REPORT_FILES_SQL = """
WITH f AS (SELECT path, length, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landing_files),
g AS (SELECT *, CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END AS ext,
             CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1) ELSE file_name END AS stem
      FROM f),
h AS (SELECT *, regexp_matches(stem, '^([^_]+)_(.+)_([0-9]{8}_[0-9]{6})$')
                AND try_strptime(regexp_extract(stem, '([0-9]{8}_[0-9]{6})$', 1), '%Y%m%d_%H%M%S') IS NOT NULL AS ok
      FROM g)
SELECT path, file_name, ext,
       CASE WHEN ok THEN regexp_extract(stem, '^([^_]+)_(.+)_([0-9]{8}_[0-9]{6})$', 1) END AS account_id,
       CASE WHEN ok THEN regexp_extract(stem, '^([^_]+)_(.+)_([0-9]{8}_[0-9]{6})$', 2) END AS report_name,
       CASE WHEN ok THEN try_strptime(regexp_extract(stem, '([0-9]{8}_[0-9]{6})$', 1), '%Y%m%d_%H%M%S') END AS downloaded_at,
       length
FROM h
"""
