"""A manifest of digests that proves, row by row, what a dataset holds.

Every row is a leaf. Within a group, eight consecutive digests become the children of a new one, until
one digest is left for the group; the groups' digests go on in the same way to a single root. The
manifest keeps the children of each digest. The proof of a row comes from there: a path descends from
the root to the row, its turns given by the digits of the row's rank, and collects the children that
it passes by. With these digests, anyone can compute the root again from the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import global_row_number
from ..session import broadcast_within, materialize

FAN_OUT = 8
SEGMENT = "struct<before:string,after:string>"


def digest_of(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def row_digest(columns: list[str]) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and its text, or a dash for a null."""
    def part(name):
        text = F.col(name).cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path, lowest first."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def proof_digest(proof: Column) -> Column:
    return digest_of(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])))


class Tree:
    """Digests of nodes over ``leaves`` (tree, rank from 0, digest, size: the leaves of the tree).

    ``levels`` has the children of each digest, from the lowest nodes to the highest; ``roots`` has
    one row for each tree: tree and digest.
    """

    def __init__(self, leaves: DataFrame):
        self.levels: list[tuple[DataFrame, int]] = []
        nodes, roots = leaves, leaves.where("size = 1").select("tree", "digest")
        while not (grows := nodes.where("size > 1")).isEmpty():
            children = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
            runs = grows.groupBy("tree", F.floor(F.col("rank") / FAN_OUT).alias("rank"), F.ceil(F.col("size") / FAN_OUT).alias("size"))
            nodes = materialize(runs.agg(children.alias("children")).withColumn("digest", digest_of(F.col("children"))))
            # Repeated rows can give equal nodes.
            self.levels.append((nodes.select("digest", "children").dropDuplicates(["digest"]), nodes.count()))
            roots = roots.unionByName(nodes.where("size = 1").select("tree", "digest"))
        self.roots = roots

    def descend(self, paths: DataFrame, lowest: int = 0) -> DataFrame:
        """Lead ``paths`` down to the level ``lowest`` (0: the leaves).

        Each has the ``digest`` where it starts, the ``rank`` of its leaf, and the ``segments`` passed
        so far. Those of lower trees join in when their root's level is reached.
        """
        for height in range(len(self.levels), lowest, -1):
            records, bound = self.levels[height - 1]
            turn = F.floor(F.col("rank") / FAN_OUT ** (height - 1)) % FAN_OUT
            joined = paths.join(broadcast_within(records, bound), "digest", "left")
            paths = joined.select(*(c for c in paths.columns if c not in ("digest", "segments")), *step(turn))
        return paths


def step(turn: Column) -> tuple[Column, Column]:
    """The child at ``turn`` as ``digest``, and ``segments`` with the children before and after it added.

    Without ``children``, a path stays where it is.
    """
    before = F.array_join(F.slice("children", F.lit(1), turn), "")
    after = F.array_join(F.slice("children", turn + 2, F.lit(FAN_OUT)), "")
    passed = F.array(F.struct(before.alias("before"), after.alias("after")))
    return (
        F.when(F.col("children").isNull(), F.col("digest")).otherwise(F.get("children", turn)).alias("digest"),
        F.when(F.col("children").isNull(), F.col("segments")).otherwise(F.concat("segments", passed)).alias("segments"),
    )


class Manifest:
    """The digests of ``rows``, which have a column ``leaf``, in groups and in the order of an id.

    Groups follow each other by value, null first. Rows that share an id are ordered by digest. Any
    other columns are kept in ``row``. A table without rows has neither root nor proofs.
    """

    def __init__(self, rows: DataFrame, group: str, order: str):
        packed = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("digest"))
        placed = global_row_number(packed, [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest")], "place")
        groups = placed.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("first"))
        groups = materialize(global_row_number(groups, [F.col("group").asc_nulls_first()], "tree"))
        self.group_count = groups.count()
        own = broadcast_within(groups.withColumnRenamed("group", "_group"), self.group_count)
        self.leaves = placed.join(own, F.col("group").eqNullSafe(F.col("_group"))).select(
            "row", "digest", "tree", "size", (F.col("place") - F.col("first")).alias("rank")
        )
        self.groups = Tree(self.leaves.select("tree", "rank", "digest", "size"))
        subroots = self.groups.roots.select(
            F.lit(0).alias("tree"), (F.col("tree") - 1).alias("rank"), "digest", F.lit(self.group_count).cast("long").alias("size")
        )
        self.subroots = materialize(subroots)
        self.top = Tree(self.subroots)

    @property
    def root(self) -> DataFrame:
        """The root in one row (``root``)."""
        return self.top.roots.select(F.col("digest").alias("root"))

    def prove(self, leaves: DataFrame | None = None) -> DataFrame:
        """Proof of each of ``leaves``, a choice of this manifest's leaves (all if missing).

        Returns ``row``, ``leaf``, ``subroot``, ``root`` and ``proof``: the digests before and after the
        path on each level, lowest first. Leaves of one run share their path, so only runs descend.
        """
        leaves = (self.leaves if leaves is None else leaves).withColumn("run", F.floor(F.col("rank") / FAN_OUT))
        none = F.array().cast(f"array<{SEGMENT}>")
        start = self.subroots.select((F.col("rank") + 1).alias("tree"), "rank", F.col("digest").alias("subroot")).crossJoin(F.broadcast(self.root))
        groups = self.top.descend(start.select("*", F.col("root").alias("digest"), none.alias("segments"))).drop("rank")
        runs = leaves.select("tree", "run").distinct().join(broadcast_within(groups, self.group_count), "tree")
        runs = self.groups.descend(runs.withColumn("rank", F.col("run") * FAN_OUT), lowest=1).drop("rank")
        if self.groups.levels:
            runs = runs.join(broadcast_within(*self.groups.levels[0]), "digest", "left")
        else:
            runs = runs.withColumn("children", F.lit(None).cast("array<string>"))
        found = leaves.withColumnRenamed("digest", "leaf").join(runs, ["tree", "run"])
        _, segments = step(F.col("rank") % FAN_OUT)
        return found.select("row", "leaf", "subroot", "root", F.reverse(segments).alias("proof"))
