"""Exact top-k search by inner product, in three phases with one cutoff for all lists.

Each vector is cut into parts, and each part gives every query a list of scores of its own; a row's
score is the sum over the lists. First the best entries of each list are gathered, block by block. The
full scores of these rows give a cutoff that the k best rows reach. A row can only reach it if it has an even share
of the cutoff in one list at least, so just those entries are collected, and in the end the scores
that they lack in other lists are looked up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .vectors import Meeting, highest, keep_first, pair_of_matrices, queries_at_once, whole_numbers

_ENTRIES = "query long, id long, part int, score long, cutoff long"
# Whole numbers up to this size are exact as float64.
_EXACT = 1 << 53


def _entries(choose):
    """Entries of one list: ``choose(ids, scores, query)`` gives the places that a query takes, of rows by ascending id."""
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query": [], "id": [], "score": [], "cutoff": []}
        if len(rows) and len(queries):
            rows = rows.sort_by("id")
            ids, part = rows["id"].to_numpy(), rows["part"][0].as_py()
            right, left = pair_of_matrices(rows, queries)
            if left.shape[1] * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) < _EXACT:
                left, right = left.astype(np.float64), right.astype(np.float64)
            asked, step = queries.drop(["vector"]).to_pylist(), queries_at_once(len(ids))
            for start in range(0, len(left), step):
                for query, scores in zip(asked[start : start + step], left[start : start + step] @ right.T):
                    scores = scores.astype(np.int64)
                    places = choose(ids, scores, query)
                    found["query"].append(np.full(len(places), query["query"]))
                    found["id"].append(ids[places])
                    found["score"].append(scores[places])
                    found["cutoff"].append(pa.repeat(pa.scalar(query.get("cutoff"), pa.int64()), len(places)))
        cutoffs = pa.chunked_array(found.pop("cutoff"), pa.int64())
        query, id_, score = (np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in found.values())
        parts = np.full(len(id_), part if len(id_) else 0, np.int32)
        return pa.table({"query": query, "id": id_, "part": parts, "score": score, "cutoff": cutoffs})

    return run


def _best(count: int):
    def choose(ids, scores, query):
        others = np.flatnonzero(ids != query["query"])
        return others[highest(scores[others], count)]

    return choose


def _above_share(parts: int):
    def choose(ids, scores, query):
        takes = ids != query["query"]
        if query["cutoff"] is not None:
            # A row with exactly an even share in every list ties with the last of the k best; the smaller id wins.
            share = scores * parts
            takes &= (share > query["cutoff"]) | ((share == query["cutoff"]) & (ids <= query["last"]))
        return np.flatnonzero(takes)

    return choose


def _wanted(ids, scores, query):
    return np.searchsorted(ids, np.sort(query["wanted"]))


def search(rows: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, parts: int = 2) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query: query_id, rank, id, score.

    ``rows`` has ``id`` and ``vector``; ``is_query`` is a condition on ``id``, and a query's own row is
    no candidate for it. Components count as ``scale`` times their value, rounded down, and missing
    ones of shorter vectors as 0. Of equal scores the smaller id comes first. A query with fewer than
    ``k`` candidates gets all of them.

    Rows with a null id or vector, or a component that is null or not finite, take no part. Of rows that
    share an id one counts, that with the smallest vector. Other columns are ignored; an empty table
    gives no rows.
    """
    usable = rows.select(F.col("id").cast("long").alias("id"), whole_numbers(F.col("vector"), scale).alias("vector")).dropna()
    usable = materialize(usable.groupBy("id").agg(F.min("vector").alias("vector")))
    queries = usable.where(is_query)
    # Equal vectors score alike, so of their rows only the first k and the query's own can be among the best.
    candidates = keep_first(usable, k + 1, ["vector"], [F.col("id")]).drop("rank")

    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    size = max(1, -(-width // parts))
    cut = F.posexplode(F.array(*[F.slice("vector", 1 + part * size, size) for part in range(parts)])).alias("part", "vector")
    lists, asked = candidates.select("id", cut), queries.select(F.col("id").alias("query"), cut)
    blocks = Meeting(lists, asked)
    best_first = [F.col("score").desc(), F.col("id")]

    def full_scores(entries: DataFrame) -> DataFrame:
        """Scores of the rows in ``entries`` over all lists, but for rows that can't reach their cutoff."""
        seen = entries.groupBy("query", "id").agg(F.sum("score").alias("score"), F.collect_list("part").alias("parts"), F.first("cutoff").alias("cutoff"))
        lacking = F.array_except(F.sequence(F.lit(0), F.lit(parts - 1)), "parts")
        # A list that did not return an entry has less than an even share of the cutoff for it, or just as much.
        possible = parts * F.col("score") + F.size(lacking) * F.col("cutoff") >= parts * F.col("cutoff")
        seen = materialize(seen.where(F.col("cutoff").isNull() | possible).select("query", "id", "score", lacking.alias("lacking")))
        wanted = seen.select("query", "id", F.explode("lacking").alias("part"))
        rest = blocks.run(blocks.of_wanted_rows(asked, wanted, ["query", "part"]), _entries(_wanted), _ENTRIES, ("part",))
        scores = seen.select("query", "id", "score").unionByName(rest.select("query", "id", "score"))
        return scores.groupBy("query", "id").agg(F.sum("score").alias("score"))

    gathered = blocks.run(blocks.of_all_rows(asked), _entries(_best(k)), _ENTRIES, ("part",))
    cutoffs = keep_first(full_scores(gathered), k, ["query"], best_first).where(F.col("rank") == k)
    cutoffs = cutoffs.select("query", F.col("score").alias("cutoff"), F.col("id").alias("last"))
    collected = blocks.run(blocks.of_all_rows(asked.join(cutoffs, "query", "left")), _entries(_above_share(parts)), _ENTRIES, ("part",))
    return keep_first(full_scores(collected), k, ["query"], best_first).select(F.col("query").alias("query_id"), "rank", "id", "score")
