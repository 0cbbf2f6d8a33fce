"""How far fire smoke reaches, whom it reaches, and how PM2.5 figures settle.

These analyses read the readings of permanent and temporary monitors together,
except for the restatements, which follow the permanent ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import doy_to_date, fips, iso_date, to_float
from airshed.operators.fires import large_fires, latest_per_key
from airshed.operators.readings import hourly_rollup
from airshed.plans import air, fires, monitors, smoke
from airshed.plans.analytics import SAMPLE_KEY
from airshed.sources.tables import read_table

# ------------------------------------------------------------- people reached


def people_per_fire(causes: DataFrame, reports: DataFrame, population: DataFrame) -> DataFrame:
    """Counties, county-days and person-days of smoke for each fire in ``causes``.

    ``causes`` has a row per smoke day of a county and fire that may lie behind
    it, with the fire's share of that day. People count by that share, so a day
    with several fires is not counted several times. County-years without a
    population add no person-days; a fire with none at all has NULL.
    ``reports`` holds one record per fire, ``population`` one row per county and year.
    """
    people = population.select("STCOUNTYFP", "year", "population")
    days = causes.where(F.col("fod_id").isNotNull()).withColumn("year", F.year("RECORD_DATE"))
    reached = days.join(people, ["STCOUNTYFP", "year"], "left").groupBy("fod_id").agg(
        F.count_distinct("STCOUNTYFP").alias("counties"), F.count(F.lit(1)).alias("county_days"),
        F.sum(F.col("share") * F.col("population")).alias("person_days"))
    return (reached.join(reports.select("fod_id", "fire_name", "state", "fire_size"), "fod_id", "left")
            .select("fod_id", "fire_name", "state", "fire_size", "counties", "county_days", "person_days"))


def fire_population_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many people breathed each large fire's smoke, and for how many days."""
    population = read_table(spark, root, "county_population").withColumnRenamed("stcountyfp", "STCOUNTYFP")
    return people_per_fire(monitors.smoke_attribution_scored(spark, root),
                           fires.fire_report_upsert(spark, root), population)


# --------------------------------------------------------- distance and window

BANDS_KM = (50, 100, 200, 300)
DAYS_BEFORE = 14
DAYS_AFTER = 14


def change_after_fires(days: DataFrame, fire_points: DataFrame) -> DataFrame:
    """PM2.5 above a county's usual level, by distance from a fire and days since its start.

    ``days``: county-days as ``monitors.pm25_days`` gives them. ``fire_points``:
    START, LATITUDE, LONGITUDE. The usual level is the mean of the two weeks
    before the start; fires and counties without one are left out. Fires that
    start on one day at like distances from a county are counted, not repeated.
    """
    places = (days.groupBy("STCOUNTYFP").agg(F.avg("c_lat").alias("c_lat"), F.avg("c_lon").alias("c_lon"))
              .where("c_lat is not null and c_lon is not null"))
    edges = [0, *BANDS_KM]
    near = smoke.fires_in_reach(places, fire_points).groupBy("STCOUNTYFP", "START").agg(F.array(*[
        F.struct(F.lit(high).alias("band_km"),
                 F.count_if((F.col("distance_km") <= high) & ((F.col("distance_km") > low) | F.lit(low == 0)))
                 .alias("fires"))
        for low, high in zip(edges, edges[1:])]).alias("bands"))
    around = (near.withColumn("days", F.explode(F.sequence(F.lit(-DAYS_BEFORE), F.lit(DAYS_AFTER))))
              .withColumn("RECORD_DATE", F.date_add("START", F.col("days")))
              .join(days.select("STCOUNTYFP", "RECORD_DATE", "pm25"), ["STCOUNTYFP", "RECORD_DATE"]))
    usual = F.avg(F.when(F.col("days") < 0, F.col("pm25"))).over(Window.partitionBy("STCOUNTYFP", "START"))
    after = (around.withColumn("change", F.col("pm25") - usual)
             .where("days >= 0 and change is not null")
             .select("days", "change", F.inline("bands")).where("fires > 0"))
    return after.groupBy("band_km", "days").agg(
        F.sum("fires").alias("county_days"),
        (F.sum(F.col("fires") * F.col("change")) / F.sum("fires")).alias("pm25_change"))


def smoke_reach(spark: SparkSession, root: str) -> DataFrame:
    """How far from large fires, and how long after their start, PM2.5 rises."""
    days = monitors.pm25_days(monitors.all_samples(spark, root)).where(
        F.col("STCOUNTYFP").rlike(monitors.FIVE_DIGITS))
    points = large_fires(fires.fire_report_upsert(spark, root)).select(
        iso_date(doy_to_date("fire_year", "discovery_doy")).alias("START"),
        F.col("latitude").cast("double").alias("LATITUDE"), F.col("longitude").cast("double").alias("LONGITUDE"),
    ).where("START is not null and LATITUDE is not null and LONGITUDE is not null")
    return change_after_fires(days, points)


# ------------------------------------------------------------- combined series

OTHER_PM25_CODE = "88502"


def combine_methods(summary: DataFrame, report: Observation | None = None) -> DataFrame:
    """One PM2.5 value per county and day from reference and other monitors.

    ``summary`` is the roll-up of both parameters. Days with both tell the
    least-squares line from other to reference means; where only other monitors
    measured, the line's value stands in. Without two different means to fit it
    to, those means are taken as they are. ``report`` receives the line's slope
    and intercept, its number of pairs and their mean absolute error.
    """
    reference = F.col("PCODE") == air.PM25_CODE
    days = (summary.where(F.col("PCODE").isin(air.PM25_CODE, OTHER_PM25_CODE))
            .withColumn("RECORD_DATE", iso_date("RECORD_DATE"))
            .where("RECORD_DATE is not null and MEAN is not null")
            .groupBy("STCOUNTYFP", "RECORD_DATE")
            .agg(F.max(F.when(reference, F.col("MEAN"))).alias("frm"),
                 F.max(F.when(~reference, F.col("MEAN"))).alias("nonfrm")))
    line = days.where("frm is not null and nonfrm is not null").agg(
        F.regr_slope("frm", "nonfrm").alias("slope"), F.regr_intercept("frm", "nonfrm").alias("intercept"),
        (F.min("nonfrm") < F.max("nonfrm")).alias("fits")).first()
    slope, intercept = (line.slope, line.intercept) if line.fits else (1.0, 0.0)
    told = F.lit(slope) * F.col("nonfrm") + F.lit(intercept)
    if report is not None:
        error = F.abs(told - F.col("frm"))
        days = days.observe(report, F.count(error).alias("pairs"), F.avg(error).alias("mean_abs_error"),
                            F.max(F.lit(slope)).alias("slope"), F.max(F.lit(intercept)).alias("intercept"))
    return days.select("STCOUNTYFP", "RECORD_DATE", F.coalesce("frm", told).alias("pm25"),
                       F.when(F.col("frm").isNotNull(), "frm").otherwise("nonfrm").alias("method"))


def pm25_combined(spark: SparkSession, root: str, report: Observation | None = None) -> DataFrame:
    """Daily PM2.5 per county, with other monitors adjusted to the reference ones."""
    samples = monitors.all_samples(spark, root)
    wanted = samples.where(F.col("parameter_code").isin(air.PM25_CODE, OTHER_PM25_CODE))
    return combine_methods(hourly_rollup(wanted), report)


ALL_SAMPLES_SQL = "(SELECT * FROM hourly_samples UNION ALL BY NAME SELECT * FROM smoke_monitor_samples)"

PM25_COMBINED_SQL = f"""
WITH s AS ({air.HOURLY_COUNTY_DAY_SUMMARY_SQL.replace('hourly_samples', ALL_SAMPLES_SQL)}),
d AS (SELECT STCOUNTYFP, TRY_CAST(RECORD_DATE AS DATE) AS RECORD_DATE,
             max(MEAN) FILTER (WHERE PCODE = '88101') AS frm, max(MEAN) FILTER (WHERE PCODE = '88502') AS nonfrm
      FROM s WHERE PCODE IN ('88101', '88502') AND MEAN IS NOT NULL
        AND regexp_full_match(RECORD_DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND TRY_CAST(RECORD_DATE AS DATE) IS NOT NULL GROUP BY 1, 2),
line AS (SELECT count(DISTINCT nonfrm) > 1 AS fits, regr_slope(frm, nonfrm) AS slope,
                regr_intercept(frm, nonfrm) AS intercept FROM d WHERE frm IS NOT NULL AND nonfrm IS NOT NULL)
SELECT STCOUNTYFP, RECORD_DATE,
       coalesce(frm, CASE WHEN fits THEN slope * nonfrm + intercept ELSE nonfrm END) AS pm25,
       CASE WHEN frm IS NOT NULL THEN 'frm' ELSE 'nonfrm' END AS method
FROM d, line
"""


# ----------------------------------------------------------------- restatements

def restate(samples: DataFrame) -> DataFrame:
    """Each county-day's mean as published at the start of every month.

    A publication uses the latest revision of each sample that had landed by
    then. A county-day comes back for every month in which any of its samples
    landed. Its samples are few, so after the latest revision of each month is
    picked, one more shuffle brings them together and all else happens there.
    """
    month = F.add_months(F.trunc("landed_at", "month"), 1)
    landed = samples.select(*SAMPLE_KEY, "landed_at", "sample_measurement", month.alias("since")).where(
        "landed_at is not null")
    states = latest_per_key(landed, [*SAMPLE_KEY, "since"], ["landed_at"]).withColumn(
        "STCOUNTYFP", fips("state_code", "county_code"))
    day = ["parameter_code", "date_local", "STCOUNTYFP"]
    sample = Window.partitionBy(*dict.fromkeys([*day, *SAMPLE_KEY])).orderBy("since")
    current = (F.col("published") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("published") < F.col("until")))
    used = (states.withColumn("months", F.collect_set("since").over(Window.partitionBy(*day)))
            .withColumn("until", F.lead("since").over(sample))
            .withColumn("value", to_float("sample_measurement"))
            .select(*day, "value", "since", "until", F.explode("months").alias("published")).where(current))
    means = used.groupBy(*day, "published").agg(F.count("value").alias("samples"), F.avg("value").alias("mean"))
    before = F.lag("mean").over(Window.partitionBy(*day).orderBy("published"))
    return means.select(F.col("parameter_code").alias("PCODE"), F.col("date_local").alias("RECORD_DATE"),
                        "STCOUNTYFP", "published", "samples", "mean", before.alias("previous_mean"))


def summary_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How county-day means changed between monthly publications as samples landed late."""
    return restate(read_table(spark, root, "hourly_samples"))


_SQL_NUMBER = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

SUMMARY_RESTATEMENTS_SQL = f"""
WITH r AS (SELECT *, coalesce(state_code, '*') || coalesce(county_code, '*') AS fips,
                  CAST(date_trunc('month', landed_at) + INTERVAL 1 MONTH AS DATE) AS since FROM hourly_samples),
p AS (SELECT DISTINCT parameter_code, date_local, fips, since AS published FROM r),
u AS (SELECT p.published, r.*, row_number() OVER (
        PARTITION BY p.published, {', '.join(f'r.{c}' for c in SAMPLE_KEY)} ORDER BY landed_at DESC) AS rn
      FROM p JOIN r ON r.parameter_code = p.parameter_code AND r.date_local = p.date_local AND r.fips = p.fips
                   AND r.landed_at < p.published),
m AS (SELECT parameter_code AS PCODE, date_local AS RECORD_DATE, fips AS STCOUNTYFP, published,
             count(v) AS samples, avg(v) AS mean
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(sample_measurement), {_SQL_NUMBER})
                           THEN TRY_CAST(trim(sample_measurement) AS FLOAT)::DOUBLE END AS v FROM u WHERE rn = 1)
      GROUP BY 1, 2, 3, 4)
SELECT *, lag(mean) OVER (PARTITION BY PCODE, RECORD_DATE, STCOUNTYFP ORDER BY published) AS previous_mean FROM m
"""
