"""Operators that relate rows to each other: near-duplicate groups and rules for addresses."""

import random
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adledger.llm import near_duplicates, url_filter

DOCS = "doc_id bigint, text string"
MASK = (1 << 64) - 1


def plain_simhash(text, size):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [words[i : i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_plain_count():
    draw = random.Random(1)
    texts = [None, "", " ", "One", "one two", *(" ".join(draw.choices(["a", "É", "C", "dd"], k=k)) for k in (3, 4, 5, 254, 258, 259, 700))]
    found = near_duplicates.simhash_texts([t and t.encode() for t in texts], 4)
    assert found.tolist() == [plain_simhash(t, 4) for t in texts]


def components(values, max_bits):
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits:
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {frozenset(v for v in values if top(v) == r) for r in set(map(top, values))}


@pytest.mark.parametrize("bucket_rows", [20_000, 10])
def test_groups_equal_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", bucket_rows)
    draw = random.Random(bucket_rows)
    flip = lambda v, most: v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, most)))
    values = {draw.getrandbits(64) for _ in range(150)} | {0, MASK}
    values |= {flip(v, 6) for v in list(values) for _ in range(2)}
    hub = draw.getrandbits(64)
    values |= {flip(hub, 3) for _ in range(150)}  # a dense group
    for _ in range(25):  # a chain
        values.add(hub := flip(hub, 4))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    table = spark.createDataFrame([(i, signed(v)) for i, v in enumerate(sorted(values))], "id bigint, fingerprint bigint")
    found = {}
    for row in near_duplicates.group_fingerprints(table).collect():
        found.setdefault(row.component_id, set()).add(row.fingerprint & MASK)
        assert row.component_id <= row.id
    assert set(map(frozenset, found.values())) == components(values, 4)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = [(5, text), (2, text), (2, text), (9, text + " end"), (3, None), (4, ""), (None, "alone here"), (7, "another text entirely")]
    table = spark.createDataFrame(docs, DOCS).withColumn("id", F.lit("x"))
    kept = near_duplicates.keep_one_per_group(table)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "alone here"), (2, text), (3, None), (7, "another text entirely")]
    assert near_duplicates.keep_one_per_group(table.limit(0)).count() == 0


def test_gray_index_links_whole_nodes():
    prints = np.arange(16, dtype=np.uint64)
    a, b = near_duplicates._spanning_links(prints, np.zeros(16, np.int64), 4)
    assert len(a) == 15 and set(b.tolist()) == {0}


def test_unrelated_fingerprints_are_compared_in_small_steps(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FRONTIER", 1 << 14)
    prints = np.random.default_rng(1).integers(0, 1 << 63, 3000, np.uint64)
    tracemalloc.start()
    try:
        near_duplicates._spanning_links(np.sort(prints), np.zeros(len(prints), np.int64), 4)
        assert tracemalloc.get_traced_memory()[1] < 100 * near_duplicates._FRONTIER * 2
    finally:
        tracemalloc.stop()


RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("block", "shop.org/sa")]


def test_longest_address_rule_wins(spark):
    expected = {
        "http://a.NET/": ("a.net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "https://m.example.net/en/1?x#y": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "https://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://x.org/fr/#top": ("x.org", "/fr/", "org/fr/", "allow"),
        "https://shop.org/sale": ("shop.org", "/sale", "shop.org/sa", "block"),
        "https://best-casino.org/": ("best-casino.org", "/", None, "block"),
        "https://casinoville.org/": ("casinoville.org", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://u?a://b.net/": ("u", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url,) for url in [*expected, "http://a.NET/"]], "url string").withColumn("rule", F.lit(1))
    found = url_filter.judge_urls(pages, url_filter.rule_table(spark, RULES)).collect()
    assert len(found) == len(expected) + 1
    assert {r.url: tuple(r.judged)[:4] for r in found} == expected


def test_rules_are_filed_under_their_rarest_token(spark):
    addresses = spark.createDataFrame([("example.net/",), ("example.org/",), ("a.net/",), ("b.net/",)], "address string")
    index = url_filter.index_rules(url_filter.rule_table(spark, [("block", "example.net/")], []), addresses)
    assert index.first().token == "example"
