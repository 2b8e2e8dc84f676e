"""Comparable sales: the nearest earlier sales of other houses, found on grids of growing cells.

Every sale is listed in the four cells nearest to it, so each cell knows all sales within half its width
of any point in it. A sale looks into its own cell; once ``k`` earlier sales lie within that distance, the
answer is final. The other sales, in thinly settled places or early in the record, look again on a grid of
larger cells, up to the whole globe. The first cells are so small that few sales share one, so no sale is
compared with all others, and partners too far away to count are dropped where they are met.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sources.files import read_table

EARTH_RADIUS = 6_371_000.0
FINEST, COARSEST = 24, 2  # cells are 360 / 2**level degrees wide: from 2 m to 90 degrees
SHARED = 8  # sales in the first cell of a sale, on average
FEW, SENT = 50, 50_000  # early sales that others look at; sales that are sent to all tasks


def distance(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Great-circle distance in metres between points in degrees."""
    half = lambda a, b: F.sin((F.radians(b) - F.radians(a)) / 2)
    chord = F.pow(half(lat, other_lat), F.lit(2)) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(half(long, other_long), F.lit(2))
    return F.lit(2 * EARTH_RADIUS) * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def _nearest(pairs: DataFrame, k: int, within: Column | None = None, cell: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` nearest partners of each sale, or those ``within`` a distance, and those as near as the last of them.

    ``cell`` names columns that are the same for all partners of a sale.
    """
    earlier = (pairs.filter((F.col("o_id") != F.col("id")) & (F.col("o_date") < F.col("date")))
               .withColumn("distance_m", F.round(distance(F.col("lat"), F.col("long"), F.col("o_lat"), F.col("o_long"))).cast("bigint")))
    near = earlier if within is None else earlier.filter(F.col("distance_m") < within)
    return near.withColumn("_rank", F.rank().over(Window.partitionBy(*cell, "sale").orderBy("distance_m"))).filter(F.col("_rank") <= k)


def _first_level(sales: DataFrame) -> int:
    """The finest grid on which a sale shares its cell with ``SHARED`` others on average, or the finest of all."""
    cell = lambda c, edge, level: F.floor((F.col(c) + edge) * F.pow(F.lit(2.0), level) / 360)
    counts = (sales.select("lat", "long", F.explode(F.sequence(F.lit(COARSEST + 1), F.lit(FINEST))).alias("level"))
              .groupBy("level", cell("lat", 90, F.col("level")).alias("row"), cell("long", 180, F.col("level")).alias("column")).agg(F.count(F.lit(1)).alias("n")))
    full = counts.groupBy("level").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("shared")).filter(F.col("shared") >= SHARED)
    return full.agg(F.max("level")).first()[0] or COARSEST + 1


def comparable_sales(houses: DataFrame, k: int = 5) -> DataFrame:
    """For each sale the ``k`` nearest earlier sales of other houses; equally near ones are all kept.

    Sales without a price are left out and repeated rows are one sale. Coordinates are in degrees.
    """
    spark, run = houses.sparkSession, new_run_dir(houses.sparkSession, "comparables")
    distinct = houses.filter("price IS NOT NULL").distinct().select("id", "date", "price", "lat", "long")
    by_day = distinct.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    earlier = by_day.select("date", (F.sum("_n").over(Window.orderBy("date")) - F.col("_n")).alias("earlier"))  # one row per day
    (distinct.join(earlier, "date").withColumn("sale", F.monotonically_increasing_id()).write.parquet(f"{run}/sales"))
    sales = spark.read.parquet(f"{run}/sales")
    others = sales.select(*[F.col(c).alias(f"o_{c}") for c in ("id", "date", "price", "lat", "long")])
    columns = ["sale", "id", "date", "price", "lat", "long"]
    result = ["id", "date", "price", F.col("o_id").alias("comparable_id"), F.col("o_date").alias("comparable_date"),
              F.col("o_price").alias("comparable_price"), "distance_m"]

    # Sales with at most FEW earlier ones look at just these, which are the first of all.
    first = sales.filter(F.col("earlier") < FEW).orderBy("date", "sale").limit(FEW)
    first = first.select(*[F.col(c).alias(f"o_{c}") for c in ("id", "date", "price", "lat", "long")])
    found = [_nearest(sales.filter(F.col("earlier").between(1, FEW)).select(columns).join(F.broadcast(first)), k).select(result)]
    level = _first_level(sales)
    sales.filter(F.col("earlier") > FEW).select(columns).write.parquet(f"{run}/open-{level}")
    while True:
        waiting = spark.read.parquet(f"{run}/open-{level}")
        count = waiting.count()
        if not count:
            break
        width, around, whole = 360 / 2 ** level, 2 ** level, level == COARSEST
        if whole:
            found.append(_nearest(others.join(F.broadcast(waiting) if count <= SENT else waiting), k).select(result))
            break
        place = lambda c, edge, back=0.0: F.floor((F.col(c) + edge) / width - back)
        asked = waiting.withColumns({"row": place("lat", 90), "column": F.pmod(place("long", 180), F.lit(around))})
        both = lambda first: F.explode(F.array(first, first + 1))
        placed = (others.withColumn("row", both(place("o_lat", 90, 0.5))).withColumn("column", both(place("o_long", 180, 0.5)))
                  .withColumn("column", F.pmod("column", F.lit(around))))
        # What a cell does not list differs from its sales by half a cell's width in latitude or in longitude.
        half = math.radians(width / 2)
        safe = F.floor(F.lit(EARTH_RADIUS) * F.least(F.lit(half), F.asin(F.cos(F.radians("lat")) * math.sin(half)))) - 1
        asked = asked.withColumn("within", safe)
        apart = F.abs(F.col("o_long") - F.col("long"))
        beside = ((F.abs(F.col("o_lat") - F.col("lat")) <= width / 2) & (F.least(apart, 360 - apart) <= width / 2 + 1e-9))
        pairs = placed.join(F.broadcast(asked) if count <= SENT else asked, ["row", "column"]).filter(beside)
        met = _nearest(pairs, k, F.col("within"), ("row", "column"))
        met.select("sale", *result).write.parquet(f"{run}/met-{level}")
        met = spark.read.parquet(f"{run}/met-{level}")
        done = met.groupBy("sale").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k).select("sale")
        found.append(met.join(done, "sale", "left_semi").drop("sale"))
        level = COARSEST if level == COARSEST + 1 else max(level - (1 if count > 1000 else 2), COARSEST + 1)
        waiting.join(done, "sale", "left_anti").write.parquet(f"{run}/open-{level}")
    return reduce(DataFrame.unionByName, found)


def run_comparable_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return comparable_sales(read_table(spark, source_dir, "house_sales"))


# The same result stated as SQL (DuckDB dialect), by comparing every sale with all earlier ones.
COMPARABLE_SALES_SQL = """
WITH s AS (SELECT row_number() OVER () AS n, id, date, price, lat, long FROM (SELECT DISTINCT * FROM house_sales WHERE price IS NOT NULL)),
p AS (SELECT a.n, a.id, a.date, a.price, b.id AS comparable_id, b.date AS comparable_date, b.price AS comparable_price,
             CAST(round(2 * 6371000 * asin(sqrt(least(1, power(sin(radians(b.lat - a.lat) / 2), 2)
                  + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.long - a.long) / 2), 2))))) AS BIGINT) AS distance_m
      FROM s a JOIN s b ON b.date < a.date AND b.id <> a.id)
SELECT id, date, price, comparable_id, comparable_date, comparable_price, distance_m FROM p
QUALIFY rank() OVER (PARTITION BY n ORDER BY distance_m) <= 5
"""
