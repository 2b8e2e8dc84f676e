"""Exactly-once ingestion of file streams into stored Parquet tables.

Each micro-batch is written with ``foreachBatch``: its rows are reduced to one per
key, rows whose key is already stored are removed with an anti-join, and the rest
are appended. The stored table is partitioned (by day, or by a range of ids), and the
anti-join reads only the partitions the batch touches, named in its filter, so the cost of
a batch follows the batch. Replaying a batch after a failure finds its rows already
stored and appends nothing, so a stop and restart from the checkpoint neither loses
nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.session import path_exists
from quarry.sources.merge import touched_partitions


def append_new_rows(batch: DataFrame, path: str, keys: Sequence[str], part_col: str,
                    part_expr: Column) -> int:
    """Append the rows of ``batch`` whose key is not yet stored at ``path``; return how many."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(list(keys)).withColumn(part_col, part_expr).persist()
    try:
        current = touched_partitions(spark, path, rows, part_col)
        new = rows if current is None else rows.join(current.select(*keys, part_col), [*keys, part_col], "left_anti")
        n = new.count()
        if n:
            # Rebalancing by the partition column gives few files per touched partition;
            # adaptive execution splits a partition that holds a large share of the batch.
            (new.hint("rebalance", part_col).write.mode("append").partitionBy(part_col)
             .parquet(path))
        return n
    finally:
        rows.unpersist()


def stored_rows(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored table with the columns of ``like``; an empty one if no row was ever stored."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns) if path_exists(spark, path) else like.limit(0)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def run_stream(spark: SparkSession, source: str, schema: StructType, sink: Callable[[DataFrame, int], None],
               checkpoint: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
               max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
    """Read ``source`` (a Parquet file, folder or glob) as a stream and feed each batch to ``sink``.

    Processes everything available, then stops (``availableNow``). With
    ``stop_after_batches`` it stops early instead, as a crash would; running again
    with the same ``checkpoint`` resumes where it left off.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        # A file source watches folders: watch the file's folder, limited to that name.
        folder, _, name = source.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        source = folder
    stream = reader.parquet(source)
    if prepare is not None:
        stream = prepare(stream)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    try:
        if stop_after_batches is None:
            query.awaitTermination()
        else:
            while query.isActive and (query.lastProgress is None
                                      or query.lastProgress["batchId"] + 1 < stop_after_batches):
                query.awaitTermination(0.2)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
