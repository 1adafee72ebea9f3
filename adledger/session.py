"""Session helpers: checkpoint folder and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    The decoding stage and the NFKC UDF run package code on executors; the package is zipped
    from its own folder and added with ``addPyFile``, as one would pass ``--py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    name = os.path.basename(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="adledger-pkg-"), f"{name}.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(app)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by that setting. Only a local
    session without the setting gets a fresh private folder, as tests use.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adledger-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so later stages never recompute ``df``.

    Used after the Python decoding stage: its output feeds several branches of one plan and
    must not be decoded twice or lost with an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def constant_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows that the code itself names, as part of the plan; ``createDataFrame`` would start Python workers for them."""
    from pyspark.sql import functions as F

    fields = ", ".join(field.replace(" ", ": ") for field in schema.split(", "))
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1).select(F.inline(values.cast(f"array<struct<{fields}>>")))


# Largest row bound of a per-tab or per-file table broadcast to every task of a join with the
# rows (up to about 1 KB a row with its header arrays, so about 100 MB at most); above it
# the join shuffles both sides on its keys.
BROADCAST_ROW_LIMIT = 100_000
# The same for tables of an id with a date or a few positions, which take about 100 bytes a row.
NARROW_ROW_LIMIT = 1_000_000


def broadcast_within(small: DataFrame, bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast when ``bound``, a proven upper bound of its rows, is within
    ``limit``; otherwise unchanged, so the planner shuffles both sides.

    Per-tab tables (roles, key lists, write windows) meet the stored rows this way. Without the
    mark, adaptive execution may broadcast the stored rows instead once their shuffle turns out
    small, and then stream the few tab rows through a single task that does all the per-row work.
    """
    from pyspark.sql import functions as F

    return F.broadcast(small) if bound <= limit else small


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it arrives in fewer partitions than that.

    A small table stored as one or two Parquet row groups would otherwise run its per-row work
    (key normalization) in one or two tasks. Large tables already arrive split by the scan and
    are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


# Most values of a column that are named one by one in the filter of a scan.
NAMED_VALUES = 10_000


def among(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` occurs in ``wanted``.

    Few values become a filter of the scan, which then skips files and row groups without them.
    """
    from pyspark.sql import functions as F

    found = wanted.select(column).distinct().limit(NAMED_VALUES + 1).collect()
    if len(found) > NAMED_VALUES:
        return df.join(wanted.select(column).distinct(), column, "left_semi")
    return df.where(F.col(column).isin([row[0] for row in found]))
