"""Streaming ingestion: load landed files as they arrive, each exactly once.

The landing listing is read with Structured Streaming. Each micro-batch runs the batch load on
its files in download order, against the stored history plus every batch committed before it,
and commits its rows to the history store under a batch id derived from the micro-batch id.

Exactly-once: the streaming checkpoint records which files each micro-batch took. If a
micro-batch is retried after a failure, it is replayed with the same id; the store's commit
protocol makes the retry replace that batch's rows instead of adding to them. Late rows follow
the per-destination stale rule of the batch load, not an event-time watermark, because a
watermark is global to the query while the high-water mark belongs to each destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import seoul_time
from ..plans.run import Load
from ..sinks.store import HistoryStore, window_of_stored
from ..sources.landing import Landing
from ..sources.tables import Tables


def micro_batch_loader(tables: Tables, store: HistoryStore, outcomes_path: str):
    """The foreachBatch function: load one micro-batch of files and record its outcomes."""

    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path", "modification_time", "length", "content")
        name = f"stream-{batch_id:012d}"
        clock = files.agg(F.max("modification_time").alias("as_of"))
        outcomes = Load(tables, store, [name], clock, files, sequential=True).commit()
        outcomes.withColumn("micro_batch", F.lit(batch_id)).write.mode("append").parquet(f"{outcomes_path}/micro_batch={batch_id}")

    return load


def ingest_stream(
    spark: SparkSession,
    tables: Tables,
    stream: DataFrame,
    store_root: str,
    checkpoint: str,
) -> DataFrame:
    """Run the stream until every available file is loaded; return the rows it added.

    ``stream`` is a streaming DataFrame with the landing columns (path, modification_time,
    length, content), e.g. ``readStream.format("binaryFile")`` over the landing folder.
    Restarting with the same checkpoint continues where the previous run stopped.
    """
    store = HistoryStore(spark, store_root)
    query = (
        stream.writeStream.foreachBatch(micro_batch_loader(tables, store, f"{store_root}/outcomes"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.rows().select("target_id", "row_no", window_of_stored().alias("cells"), "report_date", "batch_id")


def stage_arrivals(files: DataFrame, folder: str, parts: int = 1) -> None:
    """Write a landing listing in ``parts``, one after another in the order of download.

    A stream over ``folder`` takes older files first, so it meets the listing in this order. Each part
    is one file, except that a listing in one part is written by all tasks at once.
    """
    if parts == 1:
        files.write.mode("append").parquet(folder)
        return
    order = Landing(files).file_seq
    ordered = files.join(order, "path")
    part = F.floor((F.col("file_seq") - 1) * parts / order.count())
    for number in range(parts):
        ordered.where(part == number).drop("file_seq").coalesce(1).write.mode("append").parquet(folder)


def landing_folder_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A landing folder of export files as a stream, with the landing table's column names."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.load(folder)
    return df.select("path", seoul_time("modificationTime").alias("modification_time"), "length", "content")


def ingest_table_as_stream(spark: SparkSession, base: str, root: str, parts: int = 1) -> DataFrame:
    """Stream the landing table of ``base`` in ``parts`` micro-batches into a store under ``root``.

    Calling it again with the same ``root`` loads only what has not been loaded.
    """
    tables, arrivals = Tables(spark, base), f"{root}/arrivals"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(arrivals)
    if not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        stage_arrivals(tables.landing_files, arrivals, parts)
    reader = spark.readStream.schema(tables.landing_files.schema)
    if parts > 1:
        reader = reader.option("maxFilesPerTrigger", 1)
    return ingest_stream(spark, tables, reader.parquet(arrivals), f"{root}/store", f"{root}/checkpoint")
