"""Key-based merge (upsert) of delivery batches into a stored Parquet table.

The stored table is partitioned by a function of the key. A merge lists the partitions its
batch touches, reads and rewrites only those, and keeps one row per key. With a partition
that follows the order in which keys are given out, such as a range of ids, new rows touch
few partitions and the work per batch follows the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir, path_exists, remove_own_folder

BUCKET = "_bucket"


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Written as a ``max`` over a struct so the choice is made by a hash aggregate with
    map-side partial aggregation, which holds up when one key has very many rows.
    Remaining ties are settled by the other columns, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    ranked = [c for c in order] + [c for c in rest if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
            .select(*df.columns))


def touched_partitions(spark: SparkSession, path: str, batch: DataFrame, column: str) -> DataFrame | None:
    """The stored rows in the partitions that ``batch`` touches; None without a stored table.

    The partition values are named in the filter, so other partitions are not read.
    """
    if not path_exists(spark, path):
        return None
    values = [r[0] for r in batch.select(column).distinct().collect()]
    return spark.read.schema(batch.schema).parquet(path).filter(F.col(column).isin(values))


def merge_by_key(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                 order: Sequence[str] = (), part: Column | None = None) -> DataFrame:
    """Merge ``batch`` into the table at ``path``; return the stored table (partition column dropped).

    Per key the row with the greatest ``order`` values stays; between equal ones, and with no
    ``order``, the incoming row wins. Rerunning a batch leaves the table unchanged. ``part`` is
    the partition of a row, by default one of 64 hash buckets of the key.
    """
    part = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(64)) if part is None else part
    incoming = batch.withColumn(BUCKET, F.coalesce(part.cast("int"), F.lit(-1))).persist()
    staged = f"{new_run_dir(spark, 'merge')}/rows"
    try:
        current = touched_partitions(spark, path, incoming, BUCKET)
        rows = incoming.withColumn("_incoming", F.lit(1))
        if current is not None:
            rows = rows.unionByName(current.withColumn("_incoming", F.lit(0)))
        # The merged rows replace files that this plan reads, so they are written aside first.
        (keep_one_per_key(rows, [*keys, BUCKET], [*order, "_incoming"]).drop("_incoming").write.parquet(staged))
    finally:
        incoming.unpersist()
    (spark.read.parquet(staged).hint("rebalance", BUCKET).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))
    remove_own_folder(spark, staged)
    return spark.read.schema(incoming.schema).parquet(path).drop(BUCKET)
