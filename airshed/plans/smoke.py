"""Smoke attribution and PM2.5 gap filling.

Neither has a single right answer; the rules are stated here and kept
simple enough to audit.

Attribution scores each candidate fire for a smoke county-day by size,
distance and age: score = acres / (1 + km / 25)^2 * exp(-days / 3), over
fires of class D and above that started 0-7 days before the day within
MAX_KM of the county's centre. Shares are scores normalised per county-day.

Gap filling estimates PM2.5 county-days that have no hourly mean, inside each
county's reporting span. It starts from the county's mean and adds what four
signals say about that day: the county's own days nearby, its neighbours, its
daily file and its PM10. A signal counts by how well it has followed the
county's PM2.5 so far, and not at all where that may be chance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import iso_date
from airshed.functions.codes import NOT_AVAILABLE
from airshed.operators import geo
from airshed.plans import air, fires
from airshed.plans.exposure import SMOKE_THRESHOLD
from airshed.sources.tables import read_table

# Attribution parameters: search radius, days after a fire's start, decay
# length in days and distance scale in km.
MAX_KM = 300.0
MAX_DAYS = 7
DECAY_DAYS = 3.0
DISTANCE_SCALE_KM = 25.0
# Grid cell (degrees) used to find fires near a county without pairing all.
CELL_DEGREES = 3.0
EARTH_KM = 6371.0
PM10_CODE = "81102"


def county_centres(shapes: DataFrame) -> DataFrame:
    """Centre of each county's bounding box (all its rings)."""
    pts = shapes.select("stcountyfp", F.explode("ring").alias("p"))
    return (pts.groupBy("stcountyfp")
            .agg(((F.min("p.lat") + F.max("p.lat")) / 2).alias("c_lat"),
                 ((F.min("p.lon") + F.max("p.lon")) / 2).alias("c_lon"))
            .withColumnRenamed("stcountyfp", "STCOUNTYFP"))


def _km(lat1: F.Column, lon1: F.Column, lat2: F.Column, lon2: F.Column) -> F.Column:
    """Great-circle distance (haversine) in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def fires_in_reach(places: DataFrame, fire_points: DataFrame, on: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of a place and a fire at most MAX_KM apart, with ``distance_km``.

    ``places`` has c_lat and c_lon, ``fire_points`` LATITUDE and LONGITUDE; both
    also match in the columns ``on``. Each place is copied to the grid cells
    that its circle touches, so only fires in those are compared.
    """
    around = int(360 / CELL_DEGREES)
    radius = MAX_KM / EARTH_KM
    # A circle spans more degrees of longitude the closer it is to a pole, and
    # all of them once it holds the pole.
    holds_pole = F.abs("c_lat") + math.degrees(radius) >= 90
    width = F.when(holds_pole, 180.0).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), math.sin(radius) / F.cos(F.radians("c_lat"))))))

    def cells(centre: str, reach: F.Column | float) -> F.Column:
        return F.sequence(F.floor((F.col(centre) - reach) / CELL_DEGREES),
                          F.floor((F.col(centre) + reach) / CELL_DEGREES))
    columns = F.array_distinct(F.transform(cells("c_lon", width), lambda x: F.pmod(x, F.lit(around))))
    place_cells = (places.withColumn("cy", F.explode(cells("c_lat", math.degrees(radius))))
                   .withColumn("cx", F.explode(columns)))
    fire_cells = (fire_points.withColumn("cy", F.floor(F.col("LATITUDE") / CELL_DEGREES))
                  .withColumn("cx", F.pmod(F.floor(F.col("LONGITUDE") / CELL_DEGREES), F.lit(around))))
    km = _km(F.col("c_lat"), F.col("c_lon"), F.col("LATITUDE"), F.col("LONGITUDE"))
    return (place_cells.join(fire_cells, ["cy", "cx", *on]).withColumn("distance_km", km)
            .where(F.col("distance_km") <= MAX_KM).drop("cy", "cx"))


def possible_starts(smoke_days: DataFrame) -> DataFrame:
    """Each smoke day once for every START date of a fire that can matter to it."""
    return smoke_days.withColumn(
        "START", F.explode(F.sequence(F.date_sub("RECORD_DATE", MAX_DAYS), "RECORD_DATE")))


def attribute_smoke(smoke_days: DataFrame, fire_points: DataFrame,
                    centres: DataFrame) -> DataFrame:
    """Candidate fires of each smoke county-day with score, share and rank.

    ``smoke_days``: STCOUNTYFP, RECORD_DATE. ``fire_points``: FOD_ID, START,
    LATITUDE, LONGITUDE, FIRE_SIZE. The few smoke days are copied to the start
    dates and grid cells that can matter to them, then equi-joined with the
    fires; the distance check is exact. Every fire within MAX_KM comes back.
    """
    days = possible_starts(smoke_days.join(centres, "STCOUNTYFP"))
    scored = (fires_in_reach(days, fire_points, on=("START",))
              .withColumn("days_after_start", F.datediff("RECORD_DATE", "START"))
              .withColumn("score", F.col("FIRE_SIZE")
                          / F.pow(1 + F.col("distance_km") / DISTANCE_SCALE_KM, 2)
                          * F.exp(-F.col("days_after_start") / DECAY_DAYS)))
    per_day = Window.partitionBy("STCOUNTYFP", "RECORD_DATE")
    ranked = Window.partitionBy("STCOUNTYFP", "RECORD_DATE").orderBy(
        F.col("score").desc(), F.col("FOD_ID"))
    return (scored.withColumn("share", F.col("score") / F.sum("score").over(per_day))
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .select("STCOUNTYFP", "RECORD_DATE", "rank", "FOD_ID", "distance_km",
                    "days_after_start", "score", "share"))


def smoke_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The fires most likely behind each smoke county-day, with their shares."""
    summary = air.aq_hourly_rollup(spark, root)
    smoky = (summary.where((F.col("PCODE") == air.PM25_CODE) & (F.col("MEAN") > SMOKE_THRESHOLD))
             .select("STCOUNTYFP", iso_date("RECORD_DATE").alias("RECORD_DATE"))
             .where(F.col("RECORD_DATE").isNotNull()).distinct())
    cleansed = fires.fire_cleanse(spark, root)
    points = (cleansed.where(F.col("START_DATE") != NOT_AVAILABLE)
              .where(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull())
              .select("FOD_ID", F.to_date("START_DATE").alias("START"), "LATITUDE", "LONGITUDE",
                      "FIRE_SIZE").distinct())
    centres = county_centres(read_table(spark, root, "county_shapes"))
    return attribute_smoke(smoky, points, centres)


# ------------------------------------------------------------------ gap fill

NEAR_DAYS = 3
# A signal counts from this many standard errors of its correlation on; with
# four signals in every county, two would let many through by chance.
LEAST_ERRORS = 3.0
SIGNALS = ("nearby_days", "neighbours", "daily", "pm10")


def fill_gaps(days: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Estimate each county-day of a county's PM2.5 span that has no mean.

    ``days`` has one row per county-day: STCOUNTYFP, day, pm25, pm10, daily.
    Returns STCOUNTYFP, RECORD_DATE, estimate and method, the signals used or
    ``county_mean``.
    """
    seen = F.when(F.col("pm25").isNotNull(), F.col("day"))
    grid = (days.groupBy("STCOUNTYFP").agg(F.min(seen).alias("lo"), F.max(seen).alias("hi"))
            .where(F.col("lo").isNotNull())
            .select("STCOUNTYFP", F.explode(F.sequence("lo", "hi")).alias("day")))
    county = Window.partitionBy("STCOUNTYFP")
    around = county.orderBy(F.unix_date("day")).rangeBetween(-NEAR_DAYS, NEAR_DAYS)
    # All signals are differences from the county's own mean.
    table = grid.join(days, ["STCOUNTYFP", "day"], "left").withColumn("mean", F.avg("pm25").over(county))
    for c in ("pm25", "pm10", "daily"):
        table = table.withColumn(c, F.col(c) - F.avg(c).over(county))
    others = F.count("pm25").over(around) - F.col("pm25").isNotNull().cast("int")
    table = table.withColumn("nearby_days", F.try_divide(
        F.sum("pm25").over(around) - F.coalesce("pm25", F.lit(0.0)), others))
    a, b = F.col("county_a"), F.col("county_b")
    both_ways = (adjacency.select(a.alias("STCOUNTYFP"), b.alias("next"))
                 .union(adjacency.select(b, a)))
    neighbours = (table.select(F.col("STCOUNTYFP").alias("next"), "day", "pm25").join(both_ways, "next")
                  .groupBy("STCOUNTYFP", "day").agg(F.avg("pm25").alias("neighbours")))
    table = table.join(neighbours, ["STCOUNTYFP", "day"], "left")

    says = []
    for c in SIGNALS:
        both = F.when(F.col("pm25").isNotNull(), F.col(c))
        errors = F.corr(c, "pm25").over(county) * F.sqrt(F.count(both).over(county))
        slope = F.try_divide(F.sum(both * F.col("pm25")).over(county), F.sum(both * both).over(county))
        says.append(F.when(errors > LEAST_ERRORS, slope * F.col(c)).alias(c))
    told = table.select("STCOUNTYFP", "day", "pm25", "mean", *says).where(F.col("pm25").isNull())
    heard = sum(F.col(c).isNotNull().cast("int") for c in SIGNALS)
    total = sum(F.coalesce(c, F.lit(0.0)) for c in SIGNALS)
    names = F.concat_ws("+", *[F.when(F.col(c).isNotNull(), F.lit(c)) for c in SIGNALS])
    return told.select("STCOUNTYFP", F.col("day").alias("RECORD_DATE"),
                       (F.col("mean") + total / F.greatest(heard, F.lit(1))).alias("estimate"),
                       F.when(heard > 0, names).otherwise("county_mean").alias("method"))


def _county_days(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 and PM10 means of the hourly files and PM2.5 of the daily ones."""
    def means(summary: DataFrame, **codes: str) -> DataFrame:
        return summary.where(F.col("PCODE").isin(*codes.values())).select(
            "STCOUNTYFP", iso_date("RECORD_DATE").alias("day"),
            *[F.when(F.col("PCODE") == code, F.col("MEAN")).alias(c) for c, code in codes.items()])
    hourly = means(air.aq_hourly_rollup(spark, root), pm25=air.PM25_CODE, pm10=PM10_CODE)
    daily = means(air.aq_daily_rollup(spark, root), daily=air.PM25_CODE)
    return (hourly.unionByName(daily, allowMissingColumns=True).where(F.col("day").isNotNull())
            .groupBy("STCOUNTYFP", "day").agg(*[F.avg(c).alias(c) for c in ("pm25", "pm10", "daily")]))


def pm25_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Estimates for PM2.5 county-days missing from the hourly summary."""
    return fill_gaps(_county_days(spark, root), geo.county_adjacency(read_table(spark, root, "county_shapes")))


def gap_fill_holdout(spark: SparkSession, root: str, modulus: int = 10) -> DataFrame:
    """Hold out one in ``modulus`` observed county-days, fill them, and report
    per method the days filled, the mean absolute error, and the error of
    always guessing the county's own average (the baseline)."""
    days = _county_days(spark, root)
    hidden = F.pmod(F.xxhash64("STCOUNTYFP", "day"), F.lit(modulus)) == 0
    kept = days.withColumn("pm25", F.when(~hidden, F.col("pm25")))
    truth = days.where(hidden & F.col("pm25").isNotNull()).select("STCOUNTYFP", "day", "pm25")
    filled = fill_gaps(kept, geo.county_adjacency(read_table(spark, root, "county_shapes")))
    average = kept.groupBy("STCOUNTYFP").agg(F.avg("pm25").alias("average"))
    scored = truth.join(filled.withColumnRenamed("RECORD_DATE", "day"), ["STCOUNTYFP", "day"]).join(average, "STCOUNTYFP")
    return scored.rollup("method").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs(F.col("estimate") - F.col("pm25"))).alias("mae"),
        F.avg(F.abs(F.col("average") - F.col("pm25"))).alias("baseline_mae"))
