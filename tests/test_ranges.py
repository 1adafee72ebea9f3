"""Large CSV files decoded by ranges, compared with decoding them in one go. All contents are made up for the tests."""

import random

import pyarrow as pa
import pytest
from deployment import DAILY, MINIMAL_HEADER, csv_file

from adledger.sources.decoders import decode_csv
from adledger.sources.landing import decode_files
from adledger.sources import landing, ranges


def made_up_file(draw, encoding):
    cell = lambda: draw.choice(["", "a", "가나", 'x"y', "1,5", '"q, ""w""\r\nnext, line\n"', '"\n\n\n"', '"a ""b"""', '"",""', "끝"])
    end = draw.choice(["\n", "\r\n"])
    lines = ["제목(1~2),9", "h1,h2,h3", *(",".join(cell() for _ in range(draw.choice([2, 3, 3, 3, 4]))) for _ in range(draw.randint(0, 40)))]
    return (end.join(lines) + draw.choice(["", end])).encode(encoding)


@pytest.mark.parametrize("size", [1, 40])
def test_ranges_decode_as_one_pass(spark, size):
    draw = random.Random(size)
    files = {f"{i}.csv": made_up_file(draw, draw.choice(["utf-8", "utf-8-sig", "euc-kr"])) for i in range(40)}
    # Broken or empty on purpose: bad bytes, a title alone, text behind a closing quote, an open quote.
    files |= {"bytes.csv": b"t\nh\n\xff\xff\xff", "title.csv": b"t\n", "behind.csv": b't\nh\n1\n"a"b\n2\n', "open.csv": b't\nh\n1\n"a\nb\n'}
    table = spark.createDataFrame([(path, bytearray(data)) for path, data in files.items()], "path string, content binary")
    found = ranges.decode_by_ranges(table, size).collect()
    rows = {path: [] for path in files}
    for r in sorted((r for r in found if r.kind == "row"), key=lambda r: r.row_no):
        rows[r.path].append((r.row_no, r.cells))
    layouts = {r.path: r for r in found if r.kind == "file"}
    for path, data in files.items():
        one, many = decode_csv(data), layouts[path]
        assert (many.error_type, many.title or [], many.headers or [], many.row_count or 0) == (one.error_type, one.title, one.header, one.row_count), data
        assert rows[path] == list(enumerate(one.rows, 1)), data


def test_large_files_of_a_listing(spark, monkeypatch):
    monkeypatch.setattr(landing, "LARGE_BYTES", 20)
    files = {"/a/1.CSV": b't\nh\n"long\ncell"\n2\n', "/a/2.csv": b"t\nh\n3\n", "/a/3.csv": None}
    table = spark.createDataFrame([(path, data and bytearray(data)) for path, data in files.items()], "path string, content binary")
    rows = decode_files(table).where("kind = 'row'").select("path", "row_no", "cells").collect()
    assert sorted(map(tuple, rows)) == [("/a/1.CSV", 1, ["long\ncell"]), ("/a/1.CSV", 2, ["2"]), ("/a/2.csv", 1, ["3"])]


def test_a_task_decodes_a_bounded_number_of_bytes(spark, monkeypatch):
    monkeypatch.setattr(landing, "TASK_BYTES", 20)
    table = spark.createDataFrame([(f"/a/{i}.csv", bytearray(b"t\nh\n%d\n" % i)) for i in range(100)], "path string, content binary")
    decoded = decode_files(table.repartition(spark.sparkContext.defaultParallelism))
    assert decoded.rdd.getNumPartitions() >= 30
    assert decoded.where("kind = 'row'").count() == 100


def test_decoded_records_are_handed_over_in_small_parts():
    rows = [["2026.05.20.", str(n), "1"] for n in range(5000)]
    files = pa.record_batch({"path": ["a.csv", "b.txt"], "content": [csv_file(DAILY, "1", MINIMAL_HEADER, rows), b"?"]})
    parts = list(landing._decode_batches(iter([files])))
    records = [record for part in parts for record in part.to_pylist()]
    assert max(part.num_rows for part in parts) <= 2000
    assert [record["cells"] for record in records if record["kind"] == "row"] == rows
    assert [(r["path"], r["error_type"], r["headers"], r["row_count"]) for r in records if r["kind"] == "file"] == [
        ("a.csv", None, MINIMAL_HEADER, 5000), ("b.txt", "FILE_PARSE_ERROR", None, None)
    ]
