"""Hard negatives: rows of other labels that score high for an anchor, but well below its positives.

Scores are exact inner products of whole numbers. They are computed as float32 products of residues
modulo small primes, each too small for rounding, from which the signed score is put together again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vectors import Meeting, highest, keep_first, pair_of_matrices, queries_at_once, whole_numbers

# Components multiplied at once, and the largest prime whose residues (up to half of it, with either
# sign) then add up to less than 2**24, below which float32 holds every whole number.
_SPAN = 64
_LARGEST_PRIME = 1021

_POSITIVES = "anchor long, id long, score long"
_NEGATIVES = "anchor long, positive long, positive_score long, id long, score long"


def primes_beyond(product: int) -> list[int]:
    """Primes from the largest down whose product is greater than ``product``."""
    found, value, candidate = [], 1, _LARGEST_PRIME
    while value <= product:
        if all(candidate % d for d in range(2, int(candidate**0.5) + 1)):
            found.append(candidate)
            value *= candidate
        candidate -= 1
    return found


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """``values`` (whole float32 numbers, changed in place) less the nearest multiple of ``prime``."""
    values -= np.rint(values * np.float32(1 / prime)) * np.float32(prime)
    return values


class ResidueProducts:
    """Exact inner products of the rows of whole-number matrices with those of ``right``."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        longest = [float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for m in (left, right)]
        # No product exceeds that of the lengths; the factor leaves room for rounding and for either sign.
        self.primes = primes_beyond(int(4 * longest[0] * longest[1]) + 4)
        self.left, self.right = ([self._residues(m, p) for p in self.primes] for m in (left, right))

    @staticmethod
    def _residues(values: np.ndarray, prime: int) -> np.ndarray:
        rest = values % prime
        return np.where(rest > prime // 2, rest - prime, rest).astype(np.float32)

    def __call__(self, some: slice) -> np.ndarray:
        """Scores of ``some`` rows of the left matrix: one line for each, one column for each right row."""
        digits = []
        for place, prime in enumerate(self.primes):
            left, right = self.left[place][some], self.right[place]
            digit = np.zeros((len(left), len(right)), np.float32)
            for start in range(0, left.shape[1], _SPAN):
                part = slice(start, start + _SPAN)
                digit += _centred(left[:, part] @ right[:, part].T, prime)
                _centred(digit, prime)
            # The digit of this prime's place in the score, once the places before it are taken off.
            for earlier, other in zip(digits, self.primes):
                digit -= earlier
                _centred(digit, prime)
                inverse = pow(other, -1, prime)
                digit *= np.float32(inverse if inverse <= prime // 2 else inverse - prime)
                _centred(digit, prime)
            digits.append(digit)
        scores, worth = digits[0].astype(np.int64), 1
        for digit, prime in zip(digits[1:], self.primes):
            worth *= prime
            scores += digit.astype(np.int64) * worth
        return scores


def _by_anchor(rows: pa.Table, anchors: pa.Table):
    """For each anchor: its place, and ids, labels and scores of all rows by ascending id."""
    rows = rows.sort_by("id")
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    right, left = pair_of_matrices(rows, anchors)
    products, step = ResidueProducts(left, right), queries_at_once(len(ids))
    for start in range(0, len(left), step):
        for place, scores in enumerate(products(slice(start, start + step)), start):
            yield place, ids, labels, scores


def _table(columns: list[list[np.ndarray]], names: list[str]) -> pa.Table:
    joined = [np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in columns]
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, joined)})


def _find_positives(count: int):
    def choose(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [[], [], []]
        own, own_label = anchors["query"].to_numpy(), anchors["label"].to_numpy()
        for place, ids, labels, scores in _by_anchor(rows, anchors):
            others = np.flatnonzero((labels == own_label[place]) & (ids != own[place]))
            best = others[highest(scores[others], count)]
            for column, values in zip(found, (np.full(len(best), own[place]), ids[best], scores[best])):
                column.append(values)
        return _table(found, ["anchor", "id", "score"])

    return choose


def _find_negatives(count: int, least: int, most: int):
    def choose(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [[], [], [], [], []]
        own, own_label, positives = anchors["query"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
        for place, ids, labels, scores in _by_anchor(rows, anchors):
            others = np.flatnonzero(labels != own_label[place])
            percent = 100 * scores[others]
            for positive in positives[place]:
                score = positive["score"]
                inside = others[(percent >= least * score) & (percent <= most * score)]
                best = inside[highest(scores[inside], count)]
                same = [np.full(len(best), value) for value in (own[place], positive["id"], score)]
                for column, values in zip(found, (*same, ids[best], scores[best])):
                    column.append(values)
        return _table(found, ["anchor", "positive", "positive_score", "id", "score"])

    return choose


def mine(
    rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best scoring rows of other labels inside a window.

    ``rows`` has ``id``, ``label`` and ``vector``; ``is_anchor`` is a condition on ``id``. Components
    count as ``scale`` times their value, rounded down, and missing ones of shorter vectors as 0. An
    anchor's positives are the ``positives`` other rows of its label with the highest scores. Of the
    rows of other labels whose score is ``least`` to ``most`` percent of the positive's, the
    ``negatives`` highest are returned: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Of equal scores the smaller id comes first.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part. Of
    rows that share an id one counts, that with the smallest label and vector. A negative positive
    score leaves an empty window. Other columns are ignored; an empty table gives no rows.
    """
    usable = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole_numbers(F.col("vector"), scale).alias("vector"))
    usable = usable.dropna().groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anchors = usable.where(is_anchor).withColumnRenamed("id", "query")
    blocks = Meeting(usable, anchors)
    order = [F.col("score").desc(), F.col("id")]
    near = keep_first(blocks.run(blocks.of_all_rows(anchors), _find_positives(positives), _POSITIVES), positives, ["anchor"], order)
    near = near.groupBy(F.col("anchor").alias("query")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = blocks.run(blocks.of_all_rows(anchors.join(near, "query")), _find_negatives(negatives, least, most), _NEGATIVES)
    return keep_first(found, negatives, ["anchor", "positive"], order).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
