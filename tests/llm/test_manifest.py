"""Manifests, compared with digests computed in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from adledger.llm import manifest

FIELDS = ["id", "kind", "text"]
ROWS = "id bigint, kind string, text string, tree int, rank int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def grow(digests):
    """The root of ``digests``, and for each the digests beside its path, lowest first."""
    beside = [[] for _ in digests]
    members = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 8, len(digests))) for i in range(0, len(digests), 8)]
        for run in runs:
            for node in run:
                for i in members[node]:
                    beside[i] += [digests[other] for other in run if other != node]
        members = [[i for node in run for i in members[node]] for run in runs]
        digests = [sha(*(digests[node] for node in run)) for run in runs]
    return (digests[0] if digests else None), beside


def expected(rows):
    kinds = sorted({r[1] for r in rows}, key=lambda k: (k is not None, (k or "").encode()))
    groups = [sorted((r for r in rows if r[1] == kind), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for kind in kinds]
    grown = [grow([leaf_of(r) for r in group]) for group in groups]
    root, above = grow([subroot for subroot, _ in grown])
    return sorted(
        (leaf_of(row), subroot, root, sha(*beside, *above[place]))
        for place, (group, (subroot, paths)) in enumerate(zip(groups, grown)) for row, beside in zip(group, paths)
    )


def table(spark, sizes):
    rows = [(i * 3, kind, None if i % 11 == 5 else f"Über {i}", 7, 7) for kind, size in sizes.items() for i in range(size)]
    return rows, spark.createDataFrame(rows, ROWS)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "": 8, "é": 65, "z": 2}, {f"k{i}": i % 3 + 1 for i in range(20)}])
@pytest.mark.parametrize("limit", [100_000, 0])
def test_proofs_equal_plain_digests(spark, monkeypatch, sizes, limit):
    monkeypatch.setattr(manifest, "broadcast_within", lambda small, bound: F.broadcast(small) if bound <= limit else small)
    rows, df = table(spark, sizes)
    proven = manifest.Manifest(df.withColumn("leaf", manifest.row_digest(FIELDS)), "kind", "id").prove()
    proven = proven.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    found = [(r.leaf, r.subroot, r.root, sha(*(s.before + s.after for s in r.proof))) for r in proven]
    assert sorted(found) == expected(rows)
    assert all(r.folded == r.root for r in proven)


def test_repeated_rows_and_chosen_leaves(spark):
    rows = [(1, "a", "same", 0, 0)] * 20 + [(None, "a", None, 0, 0), (None, None, None, 0, 0)]
    leaves = spark.createDataFrame(rows, ROWS).withColumn("leaf", manifest.row_digest(FIELDS))
    made = manifest.Manifest(leaves, "kind", "id")
    found = made.prove().withColumn("proof", manifest.proof_digest(F.col("proof"))).select("leaf", "subroot", "root", "proof")
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert made.prove(made.leaves.where("row.kind is null")).count() == 1


def test_changed_row_gives_another_root(spark):
    _, df = table(spark, {"a": 30})
    rows = df.withColumn("leaf", manifest.row_digest(FIELDS))
    changed = F.when(F.col("row.id") == 9, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    proven = manifest.Manifest(rows, "kind", "id").prove().where(manifest.fold(changed, F.col("proof")) != F.col("root"))
    assert [r.row.id for r in proven.collect()] == [9]


def test_no_rows(spark):
    rows = spark.createDataFrame([], ROWS).withColumn("leaf", manifest.row_digest(FIELDS))
    made = manifest.Manifest(rows, "kind", "id")
    assert made.root.count() == made.prove().count() == 0
