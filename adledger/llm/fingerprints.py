"""SimHash fingerprints of texts, and search for similar ones.

Every pair of neighbouring words is hashed, and its hash votes on the 64 signed bits of the
fingerprint with a weight that grows with the length of the words, since long words are rarer. A
search finds all fingerprints within a chosen number of differing bits: the bits are cut into blocks,
and two fingerprints that close agree on all but that many blocks, so each choice of the other blocks
is a table to look them up in.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Han and kana characters count as words of their own.
_WORD_CHARACTER = "([\\u3040-\\u30FF\\u3400-\\u9FFF])"
_MAX_WEIGHT = 4
_TWO_LANES = 0x0000000100000001
_LOW_LANE = 0xFFFFFFFF


def _words(text: Column) -> Column:
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.when(text.rlike(_WORD_CHARACTER), F.regexp_replace(text, _WORD_CHARACTER, " $1 ")).otherwise(text)
    for space in "\t\n\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def add_fingerprints(docs: DataFrame, text_col: str = "text", output: str = "fingerprint") -> DataFrame:
    """``docs`` with the text replaced by its 64-bit fingerprint, a long named ``output``.

    Equal texts have equal fingerprints; null, empty and blank texts have 0. Repeated rows stay
    repeated. Votes are summed before they are shuffled, so one row per document moves; the other
    columns are grouping keys and must not be maps.
    """
    keys = [c for c in docs.columns if c not in (text_col, output)]
    words = docs.select(*keys, F.xxhash64(text_col).alias("__text"), _words(F.col(text_col)).alias("__words"))
    pairs = F.arrays_zip(F.col("__words").alias("word"), F.expr("slice(__words, 2, size(__words))").alias("after"))
    # The last word has no neighbour and votes alone only if it is the sole one.
    pairs = F.slice(pairs, F.lit(1), F.greatest(F.size("__words") - 1, F.lit(1)))
    votes = words.select(*keys, "__text", F.posexplode_outer(pairs).alias("__place", "__pair")).select(
        *keys,
        "__text",
        F.coalesce(F.col("__place") == 0, F.lit(True)).alias("__first"),
        F.xxhash64("__pair.word", "__pair.after").alias("__hash"),
        F.when(F.col("__pair").isNull(), 0).otherwise(F.least(F.lit(_MAX_WEIGHT), 1 + F.floor(F.length("__pair.word") / 3))).cast("long").alias("__weight"),
    )
    # Each sum holds the votes for two bits, 32 apart.
    lanes = [
        F.sum(F.shiftrightunsigned("__hash", bit).bitwiseAND(F.lit(_TWO_LANES)) * F.col("__weight")).alias(f"__sum{bit}")
        for bit in range(BITS // 2)
    ]
    summed = votes.groupBy(*keys, "__text").agg(F.sum("__weight").alias("__total"), F.count_if("__first").alias("__copies"), *lanes)
    value = F.lit(0).cast("long")
    for bit in range(BITS // 2):
        for place, votes_for in (
            (bit, F.col(f"__sum{bit}").bitwiseAND(F.lit(_LOW_LANE))),
            (bit + BITS // 2, F.shiftrightunsigned(f"__sum{bit}", 32)),
        ):
            flag = (1 << place) - (1 << BITS if place == BITS - 1 else 0)
            value = value.bitwiseOR(F.when(2 * votes_for > F.col("__total"), F.lit(flag).cast("long")).otherwise(F.lit(0).cast("long")))
    return summed.select(*keys, value.alias(output), F.explode(F.array_repeat(F.lit(0), F.col("__copies").cast("int"))).alias("__copy")).drop("__copy")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def as_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _block_masks(blocks: int, radius: int) -> list[int]:
    """For each choice of ``blocks - radius`` blocks, the mask of their bits as a signed 64-bit number."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, blocks - radius)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _tables(prints: DataFrame, blocks: int, radius: int) -> DataFrame:
    masks = F.array(*(F.lit(mask).cast("long") for mask in _block_masks(blocks, radius)))
    return prints.select("*", F.posexplode(masks).alias("table", "mask")).select(
        *prints.columns, "table", F.col("mask").bitwiseAND(F.col(prints.columns[0])).alias("key")
    )


def find_similar(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of a query fingerprint and a stored one that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint`` (long); equal values are looked up once and nulls are
    ignored. Returns distinct rows (``query``, ``fingerprint``, ``distance``). The default tables
    share 32 bits; more ``blocks`` make the tables more selective, and more numerous.
    """
    wanted = _tables(queries.select(F.col("fingerprint").alias("query")).dropna().distinct(), blocks, radius)
    stored = _tables(prints.select("fingerprint").dropna().distinct(), blocks, radius)
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (
        wanted.join(stored, ["table", "key"])
        .select("query", "fingerprint", distance.alias("distance"))
        .where(F.col("distance") <= radius)
        .distinct()
    )
