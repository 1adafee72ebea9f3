"""Append-only history store with versions, idempotent batches and safe overlapping loads.

Layout under the store root:

  rows/batch_id=<b>/attempt=<a>/                  appended history rows, in order of their tabs
  targets/batch_id=<b>/attempt=<a>/               destination tabs registered by a batch
  index/batch_id=<b>/attempt=<a>/                 row index of the appended rows
  keys/, keyed/                                   keys of stored rows, and which rows have them (see ``keys``)
  commits/version=<n>/                            one row per batch, put in place last

A batch becomes visible with its commit, so readers never see half of it. A commit takes the next free
version by renaming a finished folder, which only one load can do. A load that comes second looks at
what was committed since it read the store: if that touches its tabs, it must be judged again.

Repeating a batch commits a new attempt, which replaces the batch's rows, index and keys in the place
that the batch had in the order of loads. Nothing is ever updated or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.row_index import INDEX_SCHEMA, index_rows
from ..session import constant_rows, ensure_checkpoint_dir

_BATCH = ", batch_id string, attempt string"
ROW_SCHEMA = (
    "target_id bigint, row_no bigint, cells array<string>, key string, key_parts map<string,string>, "
    f"report_date date, loaded_on date, start_col int, width int{_BATCH}"
)
TARGET_SCHEMA = f"target_id bigint, book_id string, tab string, headers array<string>{_BATCH}"
# ``step`` orders the batches of one commit; ``place`` and ``place_step`` are those of the batch's first commit.
COMMIT_SCHEMA = f"version bigint, step int, place bigint, place_step int, committed_at timestamp{_BATCH}"


class OverlappingLoad(Exception):
    """Tabs of this load have changed since it read them."""


def scratch_store_path(spark: SparkSession, name: str) -> str:
    """A fresh store folder for one run, inside the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/adledger-store-{name}-{uuid.uuid4().hex}"


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that may not exist yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return constant_rows(spark, [], schema)
        raise


def put_in_place(spark: SparkSession, staged: str, final: str) -> bool:
    """Rename a finished folder; False if another writer has taken the name."""
    fs = spark._jvm.org.apache.hadoop.fs
    source, target = fs.Path(staged), fs.Path(final)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target.getFileSystem(conf).mkdirs(target.getParent())
    context = fs.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    no_options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    try:
        context.rename(source, target, no_options)
        return True
    except Py4JJavaError:
        if target.getFileSystem(conf).exists(target):
            return False
        raise


def window_of_stored() -> Column:
    """The cells of a stored row that its load wrote; stored rows have the full width of their tab."""
    return F.slice("cells", F.col("start_col"), F.greatest("width", F.lit(0)))


class HistoryStore:
    """The store as it is, or as of a ``version``, or as a load of one batch must see it."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None, own_batches: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self._version = version
        self._own_batches = own_batches

    def latest_version(self) -> int:
        return self._all_commits().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    @property
    def version(self) -> int:
        """The version that this view reads."""
        return self.latest_version() if self._version is None else self._version

    def before(self, *batch_ids: str) -> HistoryStore:
        """The store of now as a load of these batches must see it: with the batches that come before them.

        Of batches that were committed already, their own rows and later batches stay out, so a repeated load decides alike.
        """
        return HistoryStore(self.spark, self.root, self.latest_version(), batch_ids)

    def _all_commits(self) -> DataFrame:
        return read_parts(self.spark, f"{self.root}/commits", COMMIT_SCHEMA)

    def commits(self) -> DataFrame:
        """Latest attempt of every visible batch: batch_id, attempt, place, place_step."""
        seen = self._all_commits()
        if self._version is not None:
            seen = seen.where(F.col("version") <= self._version)
        latest = seen.groupBy("batch_id").agg(F.max_by(F.struct("attempt", "place", "place_step"), F.struct("version", "step")).alias("last"))
        latest = latest.select("batch_id", "last.*")
        if self._own_batches:
            place = F.struct("place", "place_step")
            own = latest.where(F.col("batch_id").isin(*self._own_batches)).agg(F.min(place).alias("own"))
            latest = latest.crossJoin(F.broadcast(own)).where(F.col("own").isNull() | (place < F.col("own"))).drop("own")
        return latest

    def _visible(self, name: str, schema: str) -> DataFrame:
        commits = self.commits().select("batch_id", "attempt")
        return read_parts(self.spark, f"{self.root}/{name}", schema).join(commits, ["batch_id", "attempt"], "left_semi")

    def rows(self) -> DataFrame:
        """Appended rows of committed attempts only."""
        return self._visible("rows", ROW_SCHEMA)

    def targets(self) -> DataFrame:
        return self._visible("targets", TARGET_SCHEMA)

    def index(self) -> DataFrame:
        """Row index of the appended rows."""
        return self._visible("index", INDEX_SCHEMA + _BATCH)

    def kept(self, name: str, schema: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table that is built once for the store, by whichever load needs it first."""
        path = f"{self.root}/kept/{name}"
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
        staged = f"{self.root}/staged/{uuid.uuid4().hex}"
        build().write.parquet(staged)
        put_in_place(self.spark, staged, path)
        return self.spark.read.schema(schema).parquet(path)

    def batch(self, batch_id: str) -> DataFrame:
        return self.rows().filter(F.col("batch_id") == batch_id)

    def changed_since(self, version: int, tabs: DataFrame, registers: bool) -> bool:
        """Whether commits after ``version`` wrote to any of ``tabs`` (target_id), or registered tabs while this load does."""
        newer = self._all_commits().where(F.col("version") > version).select("batch_id", "attempt")
        added = lambda name, schema: read_parts(self.spark, f"{self.root}/{name}", schema).join(F.broadcast(newer), ["batch_id", "attempt"], "left_semi")
        if registers and not added("targets", TARGET_SCHEMA).isEmpty():
            return True
        return not added("index", INDEX_SCHEMA + _BATCH).join(tabs, "target_id", "left_semi").isEmpty()

    def write_batches(self, batch_ids: list[str], rows: DataFrame, new_targets: DataFrame, read_tabs: DataFrame, read_version: int) -> str:
        """Write one attempt of each batch and commit them together, in the given order.

        ``rows`` and ``new_targets`` have a ``batch_id``; ``rows`` also the date that a later reader
        finds in the cells (``stored_date``). ``read_tabs`` are the tabs (target_id) that the load was
        judged against at ``read_version``. Raises ``OverlappingLoad`` if they have changed since.
        """
        attempt = uuid.uuid4().hex

        def write(df: DataFrame, name: str, schema: str) -> None:
            columns = [field.split(" ")[0] for field in schema.split(", ")]
            df.withColumn("attempt", F.lit(attempt)).select(*columns).write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{self.root}/{name}")

        # Rows of a tab lie together, so that readers of a few tabs skip the rest, and files don't grow in number with the tabs.
        place = ["batch_id", "target_id", "row_no"]
        write(rows.repartitionByRange(*place).sortWithinPartitions(*place), "rows", ROW_SCHEMA)
        write(new_targets, "targets", TARGET_SCHEMA)
        dated = rows.select("batch_id", "target_id", "row_no", "cells", F.col("stored_date").alias("report_date"))
        write(index_rows(dated, "batch_id"), "index", INDEX_SCHEMA + _BATCH)

        registers = not new_targets.isEmpty()
        earlier = self._all_commits().groupBy("batch_id").agg(F.min(F.struct("place", "place_step")).alias("first"))
        order = constant_rows(self.spark, list(enumerate(batch_ids)), "step int, batch_id string")
        version = read_version + 1
        while True:
            commit = order.join(earlier, "batch_id", "left").select(
                "step", F.coalesce("first.place", F.lit(version)).alias("place"), F.coalesce("first.place_step", "step").alias("place_step"),
                F.current_timestamp().alias("committed_at"), "batch_id", F.lit(attempt).alias("attempt"),
            )
            staged = f"{self.root}/staged/{attempt}-{version}"
            commit.coalesce(1).write.parquet(staged)
            if put_in_place(self.spark, staged, f"{self.root}/commits/version={version}"):
                return attempt
            if self.changed_since(read_version, read_tabs, registers):
                raise OverlappingLoad(f"batches {batch_ids}: version {version} has changed their tabs")
            version += 1


def append_only_write(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append rows to a partitioned log table; existing files are never touched."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
