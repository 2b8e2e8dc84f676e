"""Reshaping (pivot, unpivot, unnest), labelled unions and table comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_wide(df: DataFrame, ids: Sequence[str], names: str, values: Column,
               levels: Sequence | None = None, fill=None, null_name: str | None = None) -> DataFrame:
    """Long to wide: one column per level of ``names`` holding the aggregate ``values``.

    Pass ``levels`` to fix the output schema and skip the job that discovers them.
    A NULL level becomes a column called ``null_name`` when that is given. ``fill``
    replaces both absent and NULL cells.
    """
    src = df
    if null_name is not None:
        src = df.withColumn(names, F.coalesce(F.col(names).cast("string"), F.lit(null_name)))
        if levels is not None:
            levels = [null_name if v is None else v for v in levels]
    grouped = src.groupBy(*ids)
    wide = (grouped.pivot(names, list(levels)) if levels is not None else grouped.pivot(names)).agg(values)
    if fill is not None:
        wide = wide.fillna(fill, subset=[c for c in wide.columns if c not in ids])
    return wide


def unnest(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """One row per element of an array column; NULL or empty arrays give no rows."""
    return df.withColumn(name or col, F.explode(col))


def union_labelled(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Stack frames with like columns, adding the name each came from as ``label``."""
    parts = [f.withColumn(label, F.lit(n)) for n, f in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def compare_tables(a: DataFrame, b: DataFrame, lenient: bool = False) -> DataFrame:
    """Distinct rows that two tables hold a different number of times, with ``left_rows`` and ``right_rows``.

    Order does not matter and NULLs compare equal. Both tables are counted in one aggregate, so a row
    repeated many times is one row before it moves. Strict mode requires the same column names and types
    in the same order; lenient mode matches columns by case-insensitive name and compares values as text.
    """
    if lenient:
        bcols = {c.lower(): c for c in b.columns}
        missing = [c for c in a.columns if c.lower() not in bcols]
        if missing or len(a.columns) != len(b.columns):
            raise ValueError(f"tables do not have matching columns: {missing}")
        b = b.select(*[F.col(bcols[c.lower()]).cast("string").alias(c) for c in a.columns])
        a = a.select(*[F.col(c).cast("string").alias(c) for c in a.columns])
    elif a.dtypes != b.dtypes:
        raise ValueError(f"schemas differ: {a.dtypes} vs {b.dtypes}")
    both = a.withColumn("_left", F.lit(1)).unionByName(b.withColumn("_left", F.lit(0)))
    return (both.groupBy(*a.columns).agg(F.sum("_left").alias("left_rows"), F.sum(1 - F.col("_left")).alias("right_rows"))
            .filter("left_rows <> right_rows"))
