"""Running totals and ranks over a global order, without a single-partition window.

A window with no ``partitionBy`` sends every row to one task. Here rows are first
reduced to one per distinct ordered value, spread over range buckets whose
boundaries come from ``percentile_approx`` (a one-row aggregate, broadcast), and
running sums are taken inside each bucket. Per-bucket totals (a few hundred rows
per group) give each bucket its offset. A group or value that holds a large share
of the rows is still one row after the first reduction, so nothing hot reaches a
single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_BUCKETS))
    return max(2, int(conf))


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                   keys: Sequence[str] = (), descending: bool = False,
                   buckets: int | None = None) -> DataFrame:
    """Add ``<c>_before`` (sum over earlier rows of the same key) and ``<c>_total``.

    ``df`` must hold one row per (``keys``, ``order_col``); "earlier" follows
    ``order_col`` ascending, or descending when ``descending``. Rows with a NULL
    ``order_col`` must be removed first.
    """
    keys = list(keys)
    n = _bucket_count(df, buckets)
    probs = [i / n for i in range(1, n)]
    v, past = F.col(order_col).cast("double"), (lambda b: b > v) if descending else (lambda b: b < v)
    bounds = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10000).alias("_bounds"))
    if descending:
        bounds = bounds.select(F.reverse("_bounds").alias("_bounds"))
    # Each value is compared with the last boundary of every stretch, then within one stretch.
    stretch = math.isqrt(n) + 1
    bounds = bounds.withColumn("_lasts", F.filter("_bounds", lambda b, i: (i + 1) % stretch == 0))
    tagged = (df.crossJoin(F.broadcast(bounds))
              .withColumn("_bk", F.size(F.filter("_lasts", past)) * stretch)
              .withColumn("_bk", F.col("_bk") + F.size(F.filter(F.slice("_bounds", F.col("_bk") + 1, F.lit(stretch)), past)))
              .drop("_bounds", "_lasts"))

    per_bucket = tagged.groupBy(*keys, "_bk").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    by_bucket = Window.partitionBy(*keys).orderBy("_bk")
    offsets = per_bucket.select(
        *keys, "_bk",
        *[F.coalesce(F.sum(f"_bt_{c}").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_bt_{c}").over(Window.partitionBy(*keys)).alias(f"{c}_total")
          for c in sum_cols])

    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = Window.partitionBy(*keys, "_bk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = tagged.select(*tagged.columns,
                          *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_in_{c}")
                            for c in sum_cols])
    out = local.join(offsets, [*keys, "_bk"])
    return out.select(*df.columns,
                      *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"{c}_before")
                        for c in sum_cols],
                      *[F.col(f"{c}_total") for c in sum_cols])


def value_counts(df: DataFrame, col: str, keys: Sequence[str] = (), name: str = "_n") -> DataFrame:
    """Rows per (keys, non-null value) -- the reduction every ordered operator starts from."""
    return df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias(name))


def average_rank_table(df: DataFrame, col: str, descending: bool = True,
                       keys: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """One row per (keys, distinct value) with its average rank as ``rank``.

    Tied values share the mean of the positions they occupy; NULLs take no position.
    """
    counts = value_counts(df, col, keys)
    rt = running_totals(counts, col, ["_n"], keys, descending=descending, buckets=buckets)
    return rt.select(*keys, col, (F.col("_n_before") + (F.col("_n") + F.lit(1)) / F.lit(2.0))
                     .cast("double").alias("rank"))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], keys: Sequence[str] = (),
                    names: Sequence[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles per group, exact and fully distributed.

    For sorted values x0..x(n-1) the quantile p sits at position p * (n - 1),
    interpolated between its neighbours (1, 2, 3, 10 give 1.75, 2.5, 4.75 for the
    quartiles). Returns ``keys``, ``n`` and one column per probability. Groups with
    no non-null value are absent.
    """
    names = list(names or [f"q{int(round(p * 100)):02d}" for p in probs])
    counts = value_counts(df, col, keys)
    rt = running_totals(counts, col, ["_n"], keys, buckets=buckets)
    x = F.col(col).cast("double")
    before, cnt, total = F.col("_n_before"), F.col("_n"), F.col("_n_total")
    aggs = [F.max(total).alias("n")]
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (total - F.lit(1))
        lo, hi = F.floor(pos), F.ceil(pos)
        covers = lambda i: (before <= i) & (i < before + cnt)
        aggs += [F.max(F.when(covers(lo), x)).alias(f"_lo_{name}"),
                 F.max(F.when(covers(hi), x)).alias(f"_hi_{name}"),
                 F.max(pos - lo).alias(f"_fr_{name}")]
    grouped = rt.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, "n", *[
        (F.col(f"_lo_{m}") + F.col(f"_fr_{m}") * (F.col(f"_hi_{m}") - F.col(f"_lo_{m}"))).alias(m)
        for m in names])
