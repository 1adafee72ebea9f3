"""Keys of stored rows, kept beside the history store so that no row is keyed twice.

How a row is keyed depends on the key list of the files that it is compared with: the key columns of
the tab and their roles. The first load that brings a list to a tab keys the tab's rows under it, as far as
they can have the dates of the load; later loads key only what was stored since or has other dates, and
rows that a load appends keep the keys they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import incremental as inc
from ..session import among, broadcast_within
from .store import HistoryStore, read_parts

# Stands for the attempt of rows that a deployment had before its store. They never change.
BEFORE_STORE = "before"
_KEYS = "target_id bigint, klist bigint, attempt string, key string"
# ``days`` are the dates (days since 1970) whose rows have keys; NULL if all rows have.
_KEYED = "target_id bigint, klist bigint, attempt string, days array<int>"
_PART = ["target_id", "klist", "attempt"]


def _array(days: list[int] | None) -> Column:
    return F.from_json(F.lit(None if days is None else str(days)).cast("string"), "array<int>")


def _write(store: HistoryStore, keys: DataFrame, parts: DataFrame) -> None:
    """Keys first, then the note that they are there; a load that fails in between leaves nothing wrong."""
    name = uuid.uuid4().hex
    # Dealt by hash, since finding ranges would key all rows twice. Keys of a tab still lie together in each file.
    keys.select(*_PART, "key").repartition("target_id", F.pmod(F.xxhash64("key"), F.lit(16))).sortWithinPartitions("target_id", "key").write.parquet(f"{store.root}/keys/set={name}")
    parts.select(*_PART, "days").coalesce(1).write.parquet(f"{store.root}/keyed/set={name}")


def known_keys(store: HistoryStore, rows: DataFrame, lists: DataFrame, bound: int, days: list[int] | None = None) -> DataFrame:
    """(target_id, key) of the visible stored rows of the tabs in ``lists``, under each of their key lists.

    ``rows``: target_id, cells, attempt. ``lists``: target_id, role_pos, key_roles, at most ``bound`` rows.
    With ``days``, for all tabs or as a column of ``lists``, rows may be left out that can't have the key
    of a row of these dates.
    """
    lists = lists.withColumn("klist", inc.key_list_id(F.col("role_pos"), F.col("key_roles")))
    if "days" not in lists.columns:
        lists = lists.withColumn("days", _array(days))
    attempts = store.index().select("target_id", "attempt").distinct()
    parts = lists.select("target_id", "klist", "days").join(attempts, "target_id").unionByName(
        lists.select("target_id", "klist", "days", F.lit(BEFORE_STORE).alias("attempt"))
    )
    keyed = read_parts(store.spark, f"{store.root}/keyed", _KEYED)
    has_days = keyed["days"].isNull() | (F.size(F.array_except(parts["days"], keyed["days"])) == 0)
    has_keys = [parts[name] == keyed[name] for name in _PART]
    missing = parts.join(keyed, [*has_keys, has_days], "left_anti").join(lists.drop("days"), ["target_id", "klist"])
    if not missing.isEmpty():
        new = inc.rows_of_lists(among(rows, "target_id", missing), missing, bound, "attempt")
        new = inc.with_key_pairs(new, "cells", "role_pos")
        _write(store, new.withColumn("key", inc.key_of(F.col("_kpairs"), F.col("key_roles"))), missing)
    keys = among(read_parts(store.spark, f"{store.root}/keys", _KEYS), "target_id", lists)
    return keys.join(broadcast_within(parts, bound), _PART, "left_semi").select("target_id", "key")


def keep_keys(store: HistoryStore, attempt: str, rows: DataFrame) -> None:
    """Keep the keys that appended rows came with, for tabs where all of them are whole and of one list.

    ``rows``: target_id, klist, key, and whether the write window holds all key cells (``whole_key``).
    """
    parts = rows.groupBy("target_id").agg(F.min("klist").alias("klist"), F.max("klist").alias("_other"), F.min("whole_key").alias("_whole"))
    parts = parts.where(F.col("_whole") & (F.col("klist") == F.col("_other"))).select("target_id", "klist", F.lit(attempt).alias("attempt"), _array(None).alias("days"))
    if not parts.isEmpty():
        _write(store, rows.join(parts.drop("days"), ["target_id", "klist"]), parts)
