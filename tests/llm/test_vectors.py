"""Searches over vectors, compared with plain loops over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adledger.llm import hard_negatives, nearest, vectors

ROWS = "id bigint, label int, vector array<float>, score string, part string"


def made_up_rows(seed, count=120, width=6):
    """Vectors with ties, copies, repeated rows, odd lengths and unusable components."""
    draw = random.Random(seed)
    rows = [(i, draw.randint(0, 2), [draw.choice([-0.5, 0.0, 0.25, draw.uniform(-1, 1)]) for _ in range(width)]) for i in range(count)]
    rows += [(count + i, 1, rows[3][2]) for i in range(40)] + rows[:5]
    rows += [(900, None, [1.0] * width), (901, 1, None), (902, 1, [None] * width), (903, 1, [math.nan] * width), (904, 2, [math.inf] * width)]
    rows += [(None, 1, [1.0] * width), (905, 0, []), (906, 1, [1.0, -1.0]), (910, 2, [0.0] * width)]
    return [(*row, "x", "y") for row in rows]


def usable(rows, scale, labelled):
    found = {}
    for id_, label, vector, *_ in rows:
        if id_ is None or vector is None or any(x is None or not math.isfinite(x) for x in vector) or labelled and label is None:
            continue
        found[id_] = (label, [math.floor(float(np.float32(x)) * scale) for x in vector])
    return found


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("parts", [1, 2, 3])
def test_search_equals_brute_force(spark, monkeypatch, parts):
    if parts == 2:
        monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 40)
    rows = made_up_rows(parts)
    known = usable(rows, 1024, labelled=False)
    expected = []
    for query in (i for i in known if i % 10 == 0):
        scores = sorted((-dot(known[query][1], v), i) for i, (_, v) in known.items() if i != query)[:10]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    table = spark.createDataFrame(rows, ROWS)
    found = nearest.search(table, F.col("id") % 10 == 0, parts=parts)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_of_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0], "", ""), (1, 1, [2.0], "", "")], ROWS)
    search = lambda rows: [tuple(r) for r in nearest.search(rows, F.col("id") % 2 == 0).collect()]
    assert search(table) == [(0, 1, 1, 1024 * 2048)]
    assert search(table.limit(1)) == search(table.limit(0)) == []


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 200)
    rows = made_up_rows(7)
    known = usable(rows, 256, labelled=True)
    expected = []
    for anchor in (i for i in known if i % 10 == 0):
        label, vector = known[anchor]
        ranked = sorted((-dot(vector, v), i) for i, (_, v) in known.items() if i != anchor)
        for top, positive in [(-s, i) for s, i in ranked if known[i][0] == label][:5]:
            inside = [(-s, i) for s, i in ranked if known[i][0] != label and 30 * top <= -100 * s <= 90 * top][:10]
            expected += [(anchor, positive, rank, i, top, score) for rank, (score, i) in enumerate(inside, 1)]
    table = spark.createDataFrame(rows, ROWS)
    found = hard_negatives.mine(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected) != []
    assert hard_negatives.mine(table.limit(0), F.col("id") % 10 == 0).count() == 0


@pytest.mark.parametrize("largest, width", [(1, 3), (300, 64), (1 << 20, 130), (1 << 27, 200)])
def test_residues_give_exact_scores(largest, width):
    draw = np.random.default_rng(largest)
    a, b = draw.integers(-largest, largest + 1, (7, width)), draw.integers(-largest, largest + 1, (50, width))
    a[0], b[0], b[1] = largest, largest, -largest
    assert (hard_negatives.ResidueProducts(a, b)(slice(2, 7)) == a[2:] @ b.T).all()
    assert (hard_negatives.ResidueProducts(a, b)(slice(0, 2)) == a[:2] @ b.T).all()
