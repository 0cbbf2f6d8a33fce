"""Analyses of all monitors: the permanent ones and those set up near fires.

Both sample tables have the same columns and are read as one. Most analyses
start from PM2.5 county-days, the roll-up's rows for that parameter.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import doy_to_date, fips, iso_date, to_float
from airshed.functions.aqi import ozone_aqi, ozone_category
from airshed.operators.fires import large_fires, latest_per_key
from airshed.operators.readings import hourly_rollup
from airshed.plans import fires, smoke
from airshed.plans.air import PM25_CODE
from airshed.plans.analytics import SAMPLE_KEY
from airshed.plans.exposure import SMOKE_DAYS, SMOKE_THRESHOLD, fire_starts
from airshed.sources.tables import read_table

OZONE_CODE = "44201"
FIVE_DIGITS = r"^[0-9]{5}\z"


def all_samples(spark: SparkSession, root: str) -> DataFrame:
    """Hourly samples of permanent and of temporary monitors."""
    return read_table(spark, root, "hourly_samples").unionByName(
        read_table(spark, root, "smoke_monitor_samples"))


def pm25_days(samples: DataFrame) -> DataFrame:
    """PM2.5 per county and day: STCOUNTYFP, RECORD_DATE, pm25, c_lat, c_lon."""
    days = hourly_rollup(samples.where(F.col("parameter_code") == PM25_CODE))
    return days.select(
        "STCOUNTYFP", iso_date("RECORD_DATE").alias("RECORD_DATE"), F.col("MEAN").alias("pm25"),
        F.col("LATITUDE").cast("double").alias("c_lat"), F.col("LONGITUDE").cast("double").alias("c_lon"),
    ).where("RECORD_DATE is not null and pm25 is not null")


# ---------------------------------------------------------------- neighbours

def fill_from_neighbours(days: DataFrame, adjacency: DataFrame, report: Observation | None = None) -> DataFrame:
    """Estimate county-days without a mean by the average of adjacent counties.

    The estimator is also applied to days that have a mean; each estimate comes
    with its county's number of such days and their mean absolute error (NULL
    if there are none). ``report`` receives both over all counties. Estimates
    never feed others, and a day without known neighbours gets none.
    """
    a, b = F.col("county_a"), F.col("county_b")
    borders = adjacency.select(a.alias("STCOUNTYFP"), b.alias("next")).union(adjacency.select(b, a))
    known = days.select("STCOUNTYFP", "RECORD_DATE", "pm25")
    around = (known.withColumnRenamed("STCOUNTYFP", "next").join(borders, "next")
              .groupBy("STCOUNTYFP", "RECORD_DATE")
              .agg(F.avg("pm25").alias("estimate"), F.count("pm25").cast("int").alias("neighbours")))
    error = F.abs(F.col("estimate") - F.col("pm25"))
    both = around.join(known, ["STCOUNTYFP", "RECORD_DATE"], "left").withColumn("error", error)
    if report is not None:
        both = both.observe(report, F.count("error").alias("error_days"), F.avg("error").alias("mean_abs_error"))
    county = Window.partitionBy("STCOUNTYFP")
    return (both.withColumn("error_days", F.count("error").over(county))
            .withColumn("mean_abs_error", F.avg("error").over(county))
            .where(F.col("pm25").isNull())
            .select("STCOUNTYFP", "RECORD_DATE", "estimate", "neighbours", "error_days", "mean_abs_error"))


def pm25_gap_fill_neighbours(spark: SparkSession, root: str, report: Observation | None = None) -> DataFrame:
    """PM2.5 of county-days without readings, from adjacent counties.

    ``report`` receives ``error_days`` and ``mean_abs_error`` over all counties.
    """
    return fill_from_neighbours(pm25_days(all_samples(spark, root)), fires.county_adjacency(spark, root), report)


# --------------------------------------------------------------------- ozone

def ozone_days(samples: DataFrame) -> DataFrame:
    """Highest 8-hour ozone mean per county and day, with index and category.

    A mean belongs to the hour that it begins at and needs six of eight values,
    so it may begin up to two hours before the first of them. Each sample
    therefore looks at the three spans that can begin there.
    """
    current = latest_per_key(samples.where(F.col("parameter_code") == OZONE_CODE), SAMPLE_KEY, ["landed_at"])
    on_the_hour = F.col("time_local").rlike(r"^([01][0-9]|2[0-3]):00\z")
    readings = current.where(on_the_hour).select(
        "state_code", "county_code", "site_num", "poc", to_float("sample_measurement").alias("value"),
        (F.unix_date(iso_date("date_local")) * 24 + F.substring("time_local", 1, 2).cast("int")).alias("hour"),
    ).where("value is not null and hour is not null")
    monitor = Window.partitionBy("state_code", "county_code", "site_num", "poc").orderBy("hour")

    def span(early: int) -> Column:
        eight = monitor.rangeBetween(-early, 7 - early)
        mean = F.when(F.count("value").over(eight) >= 6, F.avg("value").over(eight))
        return F.struct((F.col("hour") - early).alias("begin"), mean.alias("mean"))
    means = (readings.withColumn("spans", F.array(span(0), span(1), span(2)))
             .select(fips("state_code", "county_code").alias("STCOUNTYFP"), F.inline("spans"))
             .where(F.col("mean").isNotNull() & F.col("STCOUNTYFP").rlike(FIVE_DIGITS)))
    # Whole thousandths, cut and not rounded, as the index is defined on them.
    thousandths = (F.round("mean", 6).cast("decimal(30,6)") * 1000).cast("long")
    highest = (means.groupBy("STCOUNTYFP", F.date_from_unix_date(F.floor(F.col("begin") / 24).cast("int"))
                             .alias("RECORD_DATE"))
               .agg(F.max(thousandths).alias("top")))
    return highest.select("STCOUNTYFP", "RECORD_DATE", (F.col("top") / 1000).alias("ozone_8h"),
                          ozone_aqi(F.col("top")).alias("aqi"), ozone_category(F.col("top")).alias("category"))


def county_daily_aqi_ozone(spark: SparkSession, root: str) -> DataFrame:
    """Daily ozone index per county from 8-hour means."""
    return ozone_days(all_samples(spark, root))


# --------------------------------------------------------------- attribution

def large_fire_points(spark: SparkSession, root: str) -> DataFrame:
    """Current records of large fires with a place, a size and a start date."""
    current = large_fires(fires.fire_report_upsert(spark, root))
    return current.select(
        "fod_id", iso_date(doy_to_date("fire_year", "discovery_doy")).alias("START"),
        F.col("latitude").cast("double").alias("LATITUDE"), F.col("longitude").cast("double").alias("LONGITUDE"),
        F.col("fire_size").cast("double").alias("fire_size"),
    ).where("START is not null and LATITUDE is not null and LONGITUDE is not null and fire_size > 0")


def rank_causes(smoky: DataFrame, fire_points: DataFrame) -> DataFrame:
    """All fires that may have caused each smoke day, by falling likelihood.

    A fire scores its size over (1 + km) * (1 + days since its start). Days that
    no fire in reach explains, or without a place, come back with NULLs.
    """
    key = ["STCOUNTYFP", "RECORD_DATE"]
    days = F.datediff("RECORD_DATE", "START")
    scored = (smoke.fires_in_reach(smoke.possible_starts(smoky), fire_points, on=("START",))
              .withColumn("days", days)
              .withColumn("score", F.col("fire_size") / ((1 + F.col("distance_km")) * (1 + F.col("days")))))
    day = Window.partitionBy(*key)
    rank = F.row_number().over(day.orderBy(F.desc("score"), "fod_id"))
    causes = scored.select(*key, "fod_id", "days", "distance_km", "score",
                           (F.col("score") / F.sum("score").over(day)).alias("share"),
                           rank.cast("int").alias("likelihood_rank"))
    return smoky.select(*key, "pm25").join(causes, key, "left")


def smoke_attribution_scored(spark: SparkSession, root: str) -> DataFrame:
    """Smoke county-days with the large fires that may lie behind them."""
    smoky = pm25_days(all_samples(spark, root)).where(
        (F.col("pm25") > SMOKE_THRESHOLD) & F.col("STCOUNTYFP").rlike(FIVE_DIGITS))
    return rank_causes(smoky, large_fire_points(spark, root))


# ------------------------------------------------------------------ exposure

def excess_exposure(days: DataFrame, starts: DataFrame, population: DataFrame) -> DataFrame:
    """PM2.5 that fire days had above the county's usual level, per year.

    Fire days lie within a week of a fire's start in the county. The usual level
    is the median of its other days in that calendar month, over all years.
    ``starts``: STCOUNTYFP, START. ``population``: STCOUNTYFP, year, population.
    """
    covered = (starts.select("STCOUNTYFP", F.explode(F.sequence("START", F.date_add("START", SMOKE_DAYS)))
                             .alias("RECORD_DATE"))
               .distinct().withColumn("fire", F.lit(True)))
    marked = (days.select("STCOUNTYFP", "RECORD_DATE", "pm25", F.month("RECORD_DATE").alias("month"))
              .join(covered, ["STCOUNTYFP", "RECORD_DATE"], "left"))
    usual = (marked.where(F.col("fire").isNull()).groupBy("STCOUNTYFP", "month")
             .agg(F.percentile("pm25", F.lit(0.5)).alias("usual")))
    above = F.when(F.col("usual").isNotNull(), F.greatest(F.col("pm25") - F.col("usual"), F.lit(0.0)))
    years = (marked.where("fire").join(usual, ["STCOUNTYFP", "month"], "left")
             .groupBy("STCOUNTYFP", F.year("RECORD_DATE").alias("year"))
             .agg(F.count(F.lit(1)).alias("fire_days"), F.count("usual").alias("compared_days"),
                  F.sum(above).alias("excess")))
    return (years.join(population.select("STCOUNTYFP", "year", "population"), ["STCOUNTYFP", "year"], "left")
            .withColumn("person_excess", F.col("excess") * F.col("population")))


def smoke_excess_exposure(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 that fires added per county and year, and who breathed it."""
    population = read_table(spark, root, "county_population").withColumnRenamed("stcountyfp", "STCOUNTYFP")
    return excess_exposure(pm25_days(all_samples(spark, root)), fire_starts(spark, root), population)


# ------------------------------------------------------------------ forecast

FORECAST_FROM = "2021-01-01"
FEATURES = ("pm25", "week", "level", "fire_load")


def fire_load(centres: DataFrame, fire_points: DataFrame) -> DataFrame:
    """Fires that burn near each county per day, as one number.

    A fire counts from its start for a week by its size over its distance.
    """
    near = smoke.fires_in_reach(centres, fire_points)
    until = F.date_add("START", smoke.MAX_DAYS)
    return (near.withColumn("RECORD_DATE", F.explode(F.sequence("START", until)))
            .groupBy("STCOUNTYFP", "RECORD_DATE")
            .agg(F.log1p(F.sum(F.col("fire_size") / (1 + F.col("distance_km")))).alias("fire_load")))


def known_by_then(days: DataFrame, load: DataFrame) -> DataFrame:
    """What is known at the end of each day, beside the next day's mean.

    Rows whose county has no mean on the next day are left out.
    """
    county = Window.partitionBy("STCOUNTYFP").orderBy(F.unix_date("RECORD_DATE"))
    following = F.when(F.lead("RECORD_DATE").over(county) == F.date_add("RECORD_DATE", 1),
                       F.lead("pm25").over(county))
    return (days.withColumn("observed", following)
            .withColumn("week", F.avg("pm25").over(county.rangeBetween(-6, 0)))
            .withColumn("level", F.avg("pm25").over(county.rangeBetween(Window.unboundedPreceding, 0)))
            .where(F.col("observed").isNotNull())
            .join(load, ["STCOUNTYFP", "RECORD_DATE"], "left").fillna(0.0, ["fire_load"])
            .withColumn("TARGET_DATE", F.date_add("RECORD_DATE", 1)))


def forecast_next_day(known: DataFrame, start: str = FORECAST_FROM, report: Observation | None = None) -> DataFrame:
    """Forecast the mean of every target from ``start`` on.

    A linear model learns from earlier targets alone, with a loss that the few
    days of heavy smoke don't rule; without any, the county's mean so far is the
    forecast. ``report`` receives the mean absolute error and
    that of repeating the day before.
    """
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    past = table.where(F.col("TARGET_DATE") < F.lit(start).cast("date"))
    ahead = table.where(F.col("TARGET_DATE") >= F.lit(start).cast("date"))
    if past.isEmpty():
        told = ahead.withColumn("forecast", F.col("level"))
    else:
        model = LinearRegression(loss="huber", labelCol="observed", predictionCol="forecast").fit(past)
        told = model.transform(ahead)
    if report is not None:
        told = told.observe(report, F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("error"),
                            F.avg(F.abs(F.col("pm25") - F.col("observed"))).alias("repeat_error"))
    return told.select("STCOUNTYFP", "TARGET_DATE", "forecast", "observed")


def pm25_next_day_forecast(spark: SparkSession, root: str, report: Observation | None = None) -> DataFrame:
    """Each county's PM2.5 of the next day, from readings and fires so far."""
    days = pm25_days(all_samples(spark, root)).where(F.col("STCOUNTYFP").rlike(FIVE_DIGITS))
    centres = smoke.county_centres(read_table(spark, root, "county_shapes"))
    return forecast_next_day(known_by_then(days, fire_load(centres, large_fire_points(spark, root))), report=report)
