"""Inner products of whole-number vectors with a set of queries, block by block.

Rows and queries are dealt into blocks of bounded size. Each block of queries meets each block of
rows in a task of its own, which returns only the few scores that its caller chooses.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Components in a block (32 MB as 64-bit numbers) and scores computed at once (8 MB).
BLOCK_COMPONENTS = 1 << 22
_SCORES_AT_ONCE = 1 << 20
# Rows are dealt into this many blocks at least, so that small tables use several cores too.
_LEAST_BLOCKS = 16


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def block_count(rows: DataFrame, least: int = 1) -> int:
    """How many blocks the vectors of ``rows`` (column ``vector``) fill, taking all to be as long as the longest."""
    size = rows.agg(F.count("vector").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    return max(least, math.ceil(size["rows"] * (size["width"] or 0) / BLOCK_COMPONENTS))


def block_of(id_column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(blocks)).cast("int")


class Meeting:
    """Blocks of ``rows`` (id, vector, other columns) and of ``queries`` (query, vector, other columns)."""

    def __init__(self, rows: DataFrame, queries: DataFrame):
        self.row_blocks, self.query_blocks = block_count(rows, _LEAST_BLOCKS), block_count(queries)
        self.rows = rows.withColumns({
            "row_block": block_of("id", self.row_blocks),
            "query_block": F.explode(F.sequence(F.lit(0), F.lit(self.query_blocks - 1))),
        })

    def of_all_rows(self, queries: DataFrame) -> DataFrame:
        """``queries`` for the blocks of all rows."""
        return self._dealt(queries).withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(self.row_blocks - 1))))

    def of_wanted_rows(self, queries: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
        """``queries`` for the blocks that hold the rows they want, whose ids are in ``wanted``.

        ``wanted`` has one row for each ``keys`` and id; a list of ids is at most as long as a block of rows.
        """
        lists = wanted.groupBy(*keys, block_of("id", self.row_blocks).alias("row_block")).agg(F.collect_list("id").alias("wanted"))
        return self._dealt(queries).join(lists, keys)

    def _dealt(self, queries: DataFrame) -> DataFrame:
        return queries.withColumn("query_block", block_of("query", self.query_blocks))

    def run(self, queries: DataFrame, choose: Callable[[pa.Table, pa.Table], pa.Table], schema: str, also: tuple[str, ...] = ()) -> DataFrame:
        """``choose(rows, queries)`` for each pair of blocks, and for each value of the columns ``also``."""
        keys = ["row_block", "query_block", *also]
        queries = queries.toDF(*queries.columns)  # new columns, as the queries may stem from the rows
        return self.rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(choose, schema)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector, filled up with zeros to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    filled = np.zeros((len(sizes), width), np.int64)
    filled[row, place] = pc.list_flatten(vectors).to_numpy()
    return filled


def pair_of_matrices(rows: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    width = max((pc.max(pc.list_value_length(table["vector"])).as_py() or 0 for table in (rows, queries)), default=0)
    return matrix(rows["vector"], width), matrix(queries["vector"], width)


def queries_at_once(rows: int) -> int:
    return max(1, _SCORES_AT_ONCE // max(rows, 1))


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first; of equal scores the first places."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[: count - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")]


def keep_first(rows: DataFrame, count: int, by: list[str], order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``count`` rows of each group in ``order``, with their ``rank`` from 1."""
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(rank) <= count)
