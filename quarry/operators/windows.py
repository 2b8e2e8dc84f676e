"""Window operators: per-group maxima, shares, totals, next/previous rows and ranks.

Every window here is partitioned by a key; global order goes through
``quarry.operators.ordered`` instead of a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_per_group(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Keep every row whose ``col`` equals its group's maximum (ties all kept).

    A group maximum joined back costs one aggregate with map-side combine instead
    of a full sort of each group, and a hot group is reduced before the shuffle.
    """
    keys = list(keys)
    best = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.max(col).alias("_best"))
    if keys:
        cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
        joined = df.join(best, cond)
    else:
        joined = df.crossJoin(best)
    return joined.filter(F.col(col) == F.col("_best")).select(*df.columns)


def share_of_group(df: DataFrame, keys: Sequence[str], col: str, name: str = "percent") -> DataFrame:
    """``100 * col / sum(col)`` within each group."""
    total = F.sum(col).over(Window.partitionBy(*keys))
    return df.withColumn(name, F.col(col) * F.lit(100.0) / total)


def neighbour_values(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str],
                     chunk: Column, direction: str = "next", prefix: str = "next_") -> DataFrame:
    """Values of ``cols`` from the next (or previous) row of the same key, by ``order_col``.

    Same result as ``lead``/``lag`` over ``Window.partitionBy(keys)``, but the window runs
    per (key, ``chunk``) -- for example per player and day -- so one key with a huge
    share of the rows is spread over many tasks. A row at a chunk edge takes its
    neighbour from the adjacent chunk's first (or last) row; those rows, one per chunk,
    are lined up with a window over chunks only. Both branches read the same windowed
    rows, so the input is scanned and shuffled once. Adds ``<prefix>missing``: true
    when the row has no neighbour at all. ``order_col`` must be unique within a key.
    """
    keys = list(keys)
    shift, back = (F.lead, F.lag) if direction == "next" else (F.lag, F.lead)
    tagged = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    inner = tagged.withColumns({**{f"_in_{c}": shift(c).over(w) for c in cols},
                                "_edge": shift(F.lit(1)).over(w).isNull(),
                                "_head": back(F.lit(1)).over(w).isNull()})
    heads = inner.filter(F.col("_head")).select(*keys, "_chunk",
                                                F.struct(*[F.col(c) for c in cols]).alias("_end"))
    ends = heads.select(*[F.col(k).alias(f"_e_{k}") for k in [*keys, "_chunk"]],
                        shift("_end").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_nb"))
    # Null-safe keys keep the optimizer from adding different not-null filters to the
    # two branches, so both share one scan and one shuffle of the windowed rows.
    cond = [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in [*keys, "_chunk"]]
    joined = inner.join(ends, cond)
    return joined.select(
        *df.columns,
        *[F.when(F.col("_edge"), F.col(f"_nb.{c}")).otherwise(F.col(f"_in_{c}")).alias(prefix + c)
          for c in cols],
        (F.col("_edge") & F.col("_nb").isNull()).alias(prefix + "missing"))


def chunked_row_number(df: DataFrame, keys: Sequence[str], order_col: str, chunk: Column,
                       name: str = "row_number") -> DataFrame:
    """``row_number()`` over ``Window.partitionBy(keys).orderBy(order_col)``, computed per
    (key, ``chunk``) plus the row count of the key's earlier chunks.

    A key holding a large share of the rows is thereby numbered by many tasks; the
    per-chunk counts (one row per chunk) are the only thing ordered per key.
    """
    keys = list(keys)
    tagged = df.withColumn("_chunk", chunk)
    inner = tagged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(order_col)))
    counts = inner.groupBy(*keys, "_chunk").agg(F.max("_rn").alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"_e_{k}") for k in [*keys, "_chunk"]],
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    cond = [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in [*keys, "_chunk"]]
    return inner.join(offsets, cond).select(*df.columns, (F.col("_off") + F.col("_rn")).alias(name))
