"""Group near-duplicate documents by SimHash fingerprints within a few differing bits.

A fingerprint bit is set if it is set in more than half of the hashes of the document's word
shingles. Different fingerprints are filed under blocks of bits so that two close ones share at least
one bucket. Inside a bucket they are sorted by Gray rank, which puts similar values side by side, and
indexed in levels: a node keeps the bits that all fingerprints below it share. Pairs of nodes are
compared from the top. A pair whose shared bits already differ too much is dropped with all
fingerprints below it, and a pair that cannot differ too much is linked as a whole.

Buckets of more than ``BUCKET_ROWS`` fingerprints are split by filing theirs under more, narrower
blocks, so a large group of near copies spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .expressions import parts

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
BUCKET_ROWS = 20_000
_SEED = 42
_FANOUT = 16
_FRONTIER = 1 << 20
_ONES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> bytes:
    """Concatenated big-endian 64-bit hashes of all runs of ``size`` words, repeats included."""
    words = text.lower().split()  # bytes: only ASCII letters change
    if len(words) <= size:
        return xxhash.xxh64_digest(b" ".join(words), _SEED) if words else b""
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-size].tolist()]
    digest = xxhash.xxh64_digest
    return b"".join([digest(joined[a : b - 1], _SEED) for a, b in zip(starts, ends[size - 1 :].tolist())])


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of ``counts`` hashes, the bits set in more than half of each; 0 for none."""
    result = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return result
    counts = counts[filled]
    # Eight counters of eight bits share a word, so sums are taken over at most 255 hashes.
    parts = -(-counts // 255)
    first = np.cumsum(parts) - parts
    inside = np.arange(parts.sum()) - np.repeat(first, parts)
    cuts = np.repeat(np.cumsum(counts) - counts, parts) + 255 * inside
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _ONES, cuts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        is_set = (2 * sums > counts[:, None]).astype(np.uint8)
        result[filled] |= np.ascontiguousarray(is_set).view(np.uint64).ravel() << np.uint64(shift)
    return result


def simhash_texts(texts: list[bytes | None], size: int) -> np.ndarray:
    hashed = [shingle_hashes(text or b"", size) for text in texts]
    counts = np.fromiter((len(h) // 8 for h in hashed), np.int64, len(hashed))
    return majority_bits(np.frombuffer(b"".join(hashed), ">u8").astype(np.uint64), counts)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text as a long; 0 if it is null or has no words."""

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        found = [simhash_texts(part, shingle_words) for part in parts(texts.cast(pa.binary()))]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))

    return compute(text)


def _steps(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of consecutive items whose sizes add up to about ``_FRONTIER`` at most."""
    step = np.cumsum(sizes) // _FRONTIER
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in zip(cuts, cuts[1:]) if start < end)


class _GrayIndex:
    """Levels of nodes over the Gray-sorted fingerprints of many buckets.

    Level 0 holds the fingerprints. A node of the next level covers up to ``_FANOUT`` neighbours of
    one bucket and keeps the bits set in all of them and in any of them.
    """

    def __init__(self, prints: np.ndarray, bucket_starts: np.ndarray):
        self.all_bits, self.any_bits = [prints], [prints]
        self.first_child: list[np.ndarray] = []
        starts, size = bucket_starts, len(prints)
        while size > len(starts):
            lengths = np.diff(starts, append=size)
            nodes = -(-lengths // _FANOUT)
            tops = np.cumsum(nodes) - nodes
            children = np.repeat(starts, nodes) + _FANOUT * (np.arange(nodes.sum()) - np.repeat(tops, nodes))
            self.all_bits.append(np.bitwise_and.reduceat(self.all_bits[-1], children))
            self.any_bits.append(np.bitwise_or.reduceat(self.any_bits[-1], children))
            self.first_child.append(np.append(children, size))
            starts, size = tops, len(children)

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows that lie within ``max_bits``, as pairs that connect all that are linked."""
        top = len(self.all_bits) - 1
        roots = np.arange(len(self.all_bits[top]))
        yield from self._compare(top, roots, roots, max_bits)

    def _compare(self, level: int, a: np.ndarray, b: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        all_bits, any_bits = self.all_bits[level], self.any_bits[level]
        # Bits set in all of one side and in none of the other differ in every pair below.
        differ = np.bitwise_count((all_bits[a] & ~any_bits[b]) | (all_bits[b] & ~any_bits[a]))
        a, b = a[differ <= max_bits], b[differ <= max_bits]
        if level == 0:
            yield a[a != b], b[a != b]
            return
        # Bits that are equal in all fingerprints below both nodes can't differ in any pair.
        may_differ = np.bitwise_count((any_bits[a] | any_bits[b]) & ~(all_bits[a] & all_bits[b]))
        whole = may_differ <= max_bits
        whole_a, whole_b = a[whole], b[whole]
        # So few bits allow only so many different fingerprints.
        for step in _steps(np.full(len(whole_a), min(1 << max_bits, _FANOUT**level))):
            for rows in (whole_a[step], whole_b[step]):
                yield self._below(level, rows, whole_a[step])
        a, b = a[~whole], b[~whole]
        first = self.first_child[level - 1]
        for step in _steps((first[a + 1] - first[a]) * (first[b + 1] - first[b])):
            yield from self._compare(level - 1, *self._children(first, a[step], b[step]), max_bits)

    @staticmethod
    def _children(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a child of ``a`` and one of the matching ``b``, each pair once."""
        n_b = first[b + 1] - first[b]
        pairs = (first[a + 1] - first[a]) * n_b
        pair = np.repeat(np.arange(len(a)), pairs)
        place = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        left, right = first[a[pair]] + place // n_b[pair], first[b[pair]] + place % n_b[pair]
        return left[left <= right], right[left <= right]

    def _below(self, level: int, nodes: np.ndarray, hubs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row under ``nodes`` with the first row under the matching hub."""
        start, end, hub = nodes, nodes + 1, hubs
        for first in reversed(self.first_child[:level]):
            start, end, hub = first[start], first[end], first[hub]
        rows = np.repeat(start, end - start) + np.arange((end - start).sum()) - np.repeat(np.cumsum(end - start) - (end - start), end - start)
        return rows, np.repeat(hub, end - start)


def _spanning_links(prints: np.ndarray, buckets: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of each bucket as all its close pairs would."""
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    root = np.arange(len(prints))
    for a, b in _GrayIndex(prints, starts).links(max_bits):
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := root[root], root):
                root = up
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def _masks(blocks: int, max_bits: int) -> list[int]:
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, blocks - max_bits)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _gray_rank(value: Column) -> Column:
    """Place of a 64-bit value in Gray order, shifted so that signed order is the same."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value.bitwiseXOR(F.lit(-(1 << 63)).cast("long"))


def _file_under(prints: DataFrame, blocks: int, max_bits: int) -> DataFrame:
    masks = F.array(*(F.lit(mask).cast("long") for mask in _masks(blocks, max_bits)))
    filed = prints.select("fingerprint", F.explode(masks).alias("mask"))
    return filed.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def find_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between different fingerprints that connect all those within ``max_bits``.

    ``prints`` has a column ``fingerprint`` of distinct longs. Every pair that close is connected by
    a path of returned links, and each link joins fingerprints of one such group.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, buckets in _whole_buckets(batches):
            a, b = _spanning_links(prints, buckets, max_bits)
            yield pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    links, blocks = None, max_bits + 1
    while True:
        filed = _file_under(prints, blocks, max_bits)
        large = materialize(filed.groupBy("mask", "key").count().where(F.col("count") > BUCKET_ROWS).select("mask", "key"))
        split = blocks < 2 * (max_bits + 1) and not large.isEmpty()
        small = filed.join(large, ["mask", "key"], "left_anti") if split else filed
        found = (
            small.repartition("mask", "key")
            .sortWithinPartitions("mask", "key", _gray_rank(F.col("fingerprint")))
            .select("fingerprint", F.xxhash64("mask", "key").alias("bucket"))
            .mapInArrow(link, "a bigint, b bigint")
        )
        links = found if links is None else links.unionByName(found)
        if not split:
            return links.distinct()
        prints = materialize(filed.join(large, ["mask", "key"], "left_semi").select("fingerprint").distinct())
        blocks += 2


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and bucket ids in runs of about a million rows that never cut a bucket."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    rows = 0
    for batch in batches:
        prints, buckets = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        held.append((prints.view(np.uint64), buckets))
        rows += len(prints)
        if rows >= _FRONTIER:
            prints, buckets = map(np.concatenate, zip(*held))
            last = int(np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])[-1])
            if last:
                yield prints[:last], buckets[:last]
            held, rows = [(prints[last:], buckets[last:])], 0
    if held and sum(len(prints) for prints, _ in held):
        prints, buckets = map(np.concatenate, zip(*held))
        yield prints, buckets


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``) the smallest node it is connected to, as (``node``, ``root``).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node next to it. Chains halve in length each time.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        larger = (
            both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        )
        nearest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(nearest, "high")
        edges = materialize(
            smaller.select("high", F.col("least").alias("low"))
            .unionByName(smaller.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` (with columns ``id`` and ``fingerprint``) with ``component_id``, the smallest id reachable over links.

    ``root`` names the component too, also if none of its rows has an id. Equal fingerprints are
    searched once, however many rows have them.
    """
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(find_links(distinct, max_bits))
    member = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(member.select("fingerprint", "root").join(smallest, "root"), "fingerprint")


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row (``id_col``, ``fingerprint``, ``component_id``) for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id reachable over links. Documents without words have fingerprint
    0 and are linked like others. A null id counts only if a component has no other. No texts are
    shuffled.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")))
    return group_fingerprints(prints, max_bits).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each near-duplicate group; rows without id come last.

    Of rows that share that id, one stays.
    """
    digest = F.xxhash64(text_col)
    prints = materialize(
        docs.select(F.col(id_col).alias("id"), digest.alias("digest"), simhash(F.col(text_col), shingle_words).alias("fingerprint"))
    )
    first = F.struct(F.col("id").isNull().alias("no_id"), F.col("id").alias("id"), F.col("digest").alias("digest"))
    kept = materialize(
        group_fingerprints(prints, max_bits)
        .groupBy("root", "id", "digest")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("root")
        .agg(F.min(F.struct(*(first[name] for name in ("no_id", "id", "digest")), "copies")).alias("first"))
        .select(F.col("first.id").alias("__id"), F.col("first.digest").alias("__digest"), F.col("first.copies").alias("__copies"))
    )
    rows = docs.join(kept, F.col(id_col).eqNullSafe(F.col("__id")) & (digest == F.col("__digest")), "left_semi")
    if kept.where("__copies > 1").isEmpty():
        return rows
    return rows.withColumn("__digest", digest).dropDuplicates([id_col, "__digest"]).drop("__digest")
