"""Aggregations and descriptive statistics."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import exact_quantiles, value_counts

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def group_aggregate(df: DataFrame, keys: Sequence[str | Column], aggs: Mapping[str, Column]) -> DataFrame:
    """``groupBy(keys).agg(...)`` with named aggregates; keys may be expressions."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def group_median_sd(df: DataFrame, keys: Sequence[str], col: str,
                    names: tuple[str, str] = ("median", "sd"), approximate: bool = False) -> DataFrame:
    """Interpolated median and sample standard deviation per group (NULLs skipped).

    Exact by default; ``approximate`` uses a bounded-memory sketch for the median.
    """
    if approximate:
        med = approx_quantiles(df, col, [0.5], keys, [names[0]])
    else:
        med = exact_quantiles(df, col, [0.5], keys, names=[names[0]])
    sd = df.groupBy(*keys).agg(F.stddev_samp(col).alias(names[1]))
    return sd.join(med.drop("n"), list(keys), "left").select(*keys, names[0], names[1])


def _long_from_row(agg_row: DataFrame, cols: Sequence[str], stats: Sequence[str],
                   name: str = "column") -> DataFrame:
    """Turn a one-row frame with ``<col>__<stat>`` columns into one row per column."""
    structs = [F.struct(F.lit(c).alias(name), *[F.col(f"`{c}__{s}`").alias(s) for s in stats])
               for c in cols]
    return agg_row.select(F.inline(F.array(*structs)))


def column_stats(df: DataFrame, cols: Sequence[str], name: str = "column",
                 with_median: bool = False) -> DataFrame:
    """Per column: count, mean, sample deviation, minimum and maximum (and median)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    out = _long_from_row(df.agg(*aggs), cols, ["count", "mean", "sd", "min", "max"], name)
    if with_median:
        med = exact_quantiles(to_long(df, cols, name), "value", [0.5], [name], names=["median"])
        out = out.join(med.drop("n"), name, "left")
    return out


def to_long(df: DataFrame, cols: Sequence[str], name: str = "column",
            value: str = "value") -> DataFrame:
    """Unpivot numeric columns into (name, value) rows, values as double."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), name, value)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), column, type, non_null and nulls.

    NaN counts as null in floating columns; ``''`` is a value.
    """
    aggs, structs = [], []
    for i, (c, t) in enumerate(df.dtypes, start=1):
        missing = F.col(f"`{c}`").isNull()
        if t in ("double", "float"):
            missing = missing | F.isnan(F.col(f"`{c}`"))
        aggs += [F.count_if(~missing).alias(f"_nn{i}"), F.count_if(missing).alias(f"_nu{i}")]
        structs.append(F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"),
                                F.lit(t).alias("type"), F.col(f"_nn{i}").alias("non_null"),
                                F.col(f"_nu{i}").alias("nulls")))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [c for c, t in df.dtypes if t in NUMERIC_TYPES and c not in exclude]


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: count, mean, std, min, q25, q50, q75, max (quartiles exact, interpolated)."""
    cols = list(cols or numeric_columns(df))
    base = column_stats(df, cols).withColumnRenamed("sd", "std")
    quart = exact_quantiles(to_long(df, cols), "value", [0.25, 0.5, 0.75], ["column"],
                            names=["q25", "q50", "q75"])
    return (base.join(quart.drop("n"), "column", "left")
            .select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], names=("col_a", "col_b", "corr")) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, in one pass.

    NULL when either column is constant over those rows or fewer than two remain;
    the diagonal is exactly 1 where defined.
    """
    cols = list(cols)
    aggs, structs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            key = f"{a}__{b}"
            aggs += [F.regr_sxy(y, x).alias(f"sxy_{key}"), F.regr_sxx(y, x).alias(f"sxx_{key}"),
                     F.regr_syy(y, x).alias(f"syy_{key}")]
    row = df.agg(*aggs)
    for a in cols:
        for b in cols:
            i, j = cols.index(a), cols.index(b)
            key = f"{a}__{b}" if i <= j else f"{b}__{a}"
            sxx, syy, sxy = F.col(f"sxx_{key}"), F.col(f"syy_{key}"), F.col(f"sxy_{key}")
            if a == b:
                corr = F.when(sxx > 0, F.lit(1.0))
            else:
                corr = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            structs.append(F.struct(F.lit(a).alias(names[0]), F.lit(b).alias(names[1]),
                                    corr.cast("double").alias(names[2])))
    return row.select(F.inline(F.array(*structs)))


def linear_trend(df: DataFrame, x: str | Column, y: str | Column, keys: Sequence[str] = ()) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` over rows where both are non-null.

    ``n`` counts those rows; slope and intercept are NULL when x is constant or n < 2.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    xc, yc = xc.cast("double"), yc.cast("double")
    out = df.groupBy(*keys).agg(F.regr_sxy(yc, xc).alias("_sxy"), F.regr_sxx(yc, xc).alias("_sxx"),
                                F.regr_avgx(yc, xc).alias("_ax"), F.regr_avgy(yc, xc).alias("_ay"),
                                F.regr_count(yc, xc).alias("n"))
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    return out.select(*keys, slope.alias("slope"),
                      (F.col("_ay") - slope * F.col("_ax")).alias("intercept"), "n")


def histogram(df: DataFrame, col: str) -> DataFrame:
    """Equal-width histogram with an automatic bin count; empty bins included.

    Width is the smaller of the Sturges width ``range / (log2(n) + 1)`` and the
    Freedman-Diaconis width ``2 * IQR * n^(-1/3)`` (Sturges alone when IQR is 0).
    Bin i spans [lo, hi); the last bin includes the maximum.
    """
    x = F.col(col).cast("double")
    stats = df.agg(F.count(x).alias("n"), F.min(x).alias("mn"), F.max(x).alias("mx"))
    quart = exact_quantiles(df.select(x.alias("_x")), "_x", [0.25, 0.75], names=["q1", "q3"])
    s = stats.crossJoin(quart.drop("n"))
    rng = F.col("mx") - F.col("mn")
    sturges = rng / (F.log2(F.col("n")) + F.lit(1.0))
    iqr = F.col("q3") - F.col("q1")
    fd = F.lit(2.0) * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(rng > 0, F.greatest(F.lit(1), F.ceil(rng / width).cast("int"))).otherwise(F.lit(1))
    spec = s.filter(F.col("n") > 0).select("mn", "mx", bins.alias("bins"))
    spec = F.broadcast(spec)
    binned = (df.select(x.alias("_x")).filter(F.col("_x").isNotNull()).crossJoin(spec)
              .select(F.when(F.col("mx") > F.col("mn"), F.least(
                  F.floor((F.col("_x") - F.col("mn")) /
                          ((F.col("mx") - F.col("mn")) / F.col("bins"))).cast("int") + F.lit(1),
                  F.col("bins"))).otherwise(F.lit(1)).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = spec.select("mn", "mx", "bins", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    step = (F.col("mx") - F.col("mn")) / F.col("bins")
    grid = grid.select("bin", (F.col("mn") + (F.col("bin") - 1) * step).alias("lo"),
                       F.when(F.col("bin") == F.col("bins"), F.col("mx"))
                       .otherwise(F.col("mn") + F.col("bin") * step).alias("hi"))
    return (grid.join(binned, "bin", "left")
            .select(F.col("bin").cast("int"), "lo", "hi",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def kernel_density(df: DataFrame, col: str, keys: Sequence[str] = (), grid: int = 200,
                   span: float = 3.0, bin_width: float | None = None) -> DataFrame:
    """Gaussian kernel density per group on ``grid`` points from min - span*h to max + span*h.

    Bandwidth ``h = s * n^(-1/5)`` with s the sample deviation. Groups with n < 2 or
    s = 0 give no rows. Rows are first reduced to distinct values with their counts,
    so the cost is (distinct values x grid points), not rows x grid points. With
    ``bin_width`` the values are first rounded to that width, which bounds the number
    of distinct values (an approximation; the bandwidth and grid still use exact
    statistics).
    """
    keys = list(keys)
    x = F.col(col).cast("double")
    per = (df.filter(x.isNotNull()).groupBy(*keys)
           .agg(F.count(x).alias("_n"), F.stddev_samp(x).alias("_s"),
                F.min(x).alias("_mn"), F.max(x).alias("_mx"))
           .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
           .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    lo = F.col("_mn") - F.lit(span) * F.col("_h")
    hi = F.col("_mx") + F.lit(span) * F.col("_h")
    points = per.select(*keys, "_n", "_h", lo.alias("_lo"), hi.alias("_hi"),
                        F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("point"))
    points = points.select(*keys, "_n", "_h", "point",
                           (F.col("_lo") + (F.col("point") - 1) * (F.col("_hi") - F.col("_lo"))
                            / F.lit(grid - 1)).alias("value"))
    source = df
    if bin_width:
        source = df.withColumn(col, F.round(x / F.lit(float(bin_width))) * F.lit(float(bin_width)))
    counts = value_counts(source, col, keys, "_c").withColumn("_x", F.col(col).cast("double"))
    z = (F.col("value") - F.col("_x")) / F.col("_h")
    contrib = counts.join(points, keys) if keys else counts.crossJoin(points)
    dens = (contrib.groupBy(*keys, "point", "value", "_n", "_h")
            .agg(F.sum(F.col("_c") * F.exp(F.lit(-0.5) * z * z)).alias("_k")))
    return dens.select(*keys, F.col("point").cast("int"), "value",
                       (F.col("_k") * F.lit(_INV_SQRT_2PI) / (F.col("_n") * F.col("_h"))).alias("density"))


def box_stats(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the count of outliers."""
    keys = list(keys)
    q = exact_quantiles(df, col, [0.25, 0.5, 0.75], keys, names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    x = F.col(col).cast("double")
    low = F.col("q1") - F.lit(1.5) * F.col("iqr")
    high = F.col("q3") + F.lit(1.5) * F.col("iqr")
    rows = df.filter(F.col(col).isNotNull()).join(q.drop("n"), keys)
    whisk = rows.groupBy(*keys).agg(
        F.min(F.when(x >= low, x)).alias("whisker_low"),
        F.max(F.when(x <= high, x)).alias("whisker_high"),
        F.count_if((x < low) | (x > high)).alias("outliers"))
    return q.join(whisk, keys).select(*keys, "n", "q1", "median", "q3", "whisker_low",
                                      "whisker_high", "outliers")


def violin_stats(df: DataFrame, col: str, keys: Sequence[str], grid: int = 200) -> DataFrame:
    """Density per group (grid two bandwidths past the data) beside its quartiles."""
    keys = list(keys)
    dens = kernel_density(df, col, keys, grid=grid, span=2.0)
    q = exact_quantiles(df, col, [0.25, 0.5, 0.75], keys, names=["q1", "median", "q3"])
    return dens.join(q.drop("n"), keys).select(*keys, "point", "value", "density",
                                               "q1", "median", "q3")


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], keys: Sequence[str],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quantiles per group from a bounded-memory sketch (``percentile_approx``).

    Each result is an actual value whose rank is within about n / accuracy of the
    exact rank. ``n`` counts the non-null values exactly; a group with none gets
    NULL quantiles and n = 0.
    """
    x = F.col(col).cast("double")
    out = df.groupBy(*keys).agg(F.count(x).alias("n"),
                                F.percentile_approx(x, list(probs), accuracy).alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
