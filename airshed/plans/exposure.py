"""Smoke exposure: county-days of high PM2.5 after fires, and people affected.

A fire's window (its start date to a few days later) is expanded into one
row per covered day, so every fire-to-reading match is an equi-join on
(county, date). A range join on county alone would pair every fire of a
busy county with every reading of that county; the expansion keeps the
work proportional to fires x window length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import iso_date
from airshed.functions.codes import NOT_AVAILABLE
from airshed.plans import air, fires
from airshed.plans.air import HOURLY_COUNTY_DAY_SUMMARY_SQL, PM25_CODE, PM25_CODES
from airshed.plans.fires import FIRE_CLEANSE_SQL
from airshed.sources.tables import read_table

# Defaults of the smoke-day rule: PM2.5 codes, daily-mean level (ug/m3) and
# days after a fire's start that count.
SMOKE_PCODES = (PM25_CODE,)
SMOKE_THRESHOLD = 35.0
SMOKE_DAYS = 7


def fire_starts(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed fires with a start date: FOD_ID, STCOUNTYFP, START, FIRE_SIZE."""
    cleansed = fires.fire_cleanse(spark, root)
    return (cleansed.where(F.col("START_DATE") != NOT_AVAILABLE)
            .select("FOD_ID", "STCOUNTYFP", F.to_date("START_DATE").alias("START"),
                    "FIRE_SIZE"))


def smoke_day_rows(readings: DataFrame, starts: DataFrame,
                   pcodes: tuple[str, ...] = SMOKE_PCODES,
                   threshold: float = SMOKE_THRESHOLD, days: int = SMOKE_DAYS) -> DataFrame:
    """County-days whose mean exceeds ``threshold`` within ``days`` after a fire
    started in the same county: STCOUNTYFP, RECORD_DATE, PEAK_MEAN, FIRE_COUNT."""
    high = (readings.where(F.col("PCODE").isin(*pcodes) & (F.col("MEAN") > threshold))
            .select("STCOUNTYFP", iso_date("RECORD_DATE").alias("RECORD_DATE"), "MEAN")
            .where(F.col("RECORD_DATE").isNotNull())
            .groupBy("STCOUNTYFP", "RECORD_DATE").agg(F.max("MEAN").alias("PEAK_MEAN")))
    covered = (starts.select("STCOUNTYFP", "FOD_ID",
                             F.explode(F.sequence("START", F.date_add("START", days)))
                             .alias("RECORD_DATE"))
               .groupBy("STCOUNTYFP", "RECORD_DATE")
               .agg(F.count_distinct("FOD_ID").alias("FIRE_COUNT")))
    # Both sides are aggregated on (county, date): the join reuses their
    # partitioning and adds no exchange.
    return high.join(covered, ["STCOUNTYFP", "RECORD_DATE"])


def smoke_days(spark: SparkSession, root: str) -> DataFrame:
    """High-PM2.5 county-days within a week after a large fire in the county."""
    return smoke_day_rows(air.aq_hourly_rollup(spark, root), fire_starts(spark, root)).select(
        "STCOUNTYFP", "RECORD_DATE", "PEAK_MEAN", "FIRE_COUNT")


_SQL_VALID_RECORD_DATE = ("CASE WHEN regexp_full_match(RECORD_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                          "THEN TRY_CAST(RECORD_DATE AS DATE) END")

_SQL_FIRE_STARTS = f"""SELECT DISTINCT FOD_ID, STCOUNTYFP, CAST(START_DATE AS DATE) AS START,
       FIRE_SIZE FROM ({FIRE_CLEANSE_SQL}) WHERE START_DATE <> 'NA'"""

SMOKE_DAYS_SQL = f"""
WITH s AS (SELECT STCOUNTYFP, {_SQL_VALID_RECORD_DATE} AS d, MEAN
           FROM ({HOURLY_COUNTY_DAY_SUMMARY_SQL})
           WHERE PCODE IN ('{PM25_CODE}') AND MEAN > {SMOKE_THRESHOLD}),
f AS ({_SQL_FIRE_STARTS})
SELECT s.STCOUNTYFP, s.d AS RECORD_DATE, max(s.MEAN) AS PEAK_MEAN,
       count(DISTINCT f.FOD_ID) AS FIRE_COUNT
FROM s JOIN f ON s.STCOUNTYFP = f.STCOUNTYFP
 AND s.d BETWEEN f.START AND f.START + INTERVAL {SMOKE_DAYS} DAY
GROUP BY 1, 2
"""


def _population(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "county_population").select(
        F.col("stcountyfp").alias("STCOUNTYFP"), "state", "year", "population")


def people_reached(days: DataFrame, population: DataFrame) -> DataFrame:
    """People in counties with a smoke day, per year and state and per year.

    A county counts once a year. County-years without a population row
    add nothing. The national row of a year has state NULL.
    """
    county_years = days.select("STCOUNTYFP", F.year("RECORD_DATE").alias("year")).distinct()
    people = county_years.join(population, ["STCOUNTYFP", "year"])
    rolled = (people.rollup("year", "state")
              .agg(F.count(F.lit(1)).alias("counties"),
                   F.sum("population").cast("long").alias("population"),
                   F.grouping_id().alias("_level")))
    return rolled.where(F.col("_level") < 3).select("year", "state", "counties", "population")


def population_impacted(spark: SparkSession, root: str) -> DataFrame:
    """People in counties with a smoke day, per year and state and per year."""
    return people_reached(smoke_days(spark, root), _population(spark, root))


POPULATION_IMPACTED_SQL = f"""
WITH cy AS (SELECT DISTINCT STCOUNTYFP, CAST(year(RECORD_DATE) AS INTEGER) AS year
            FROM ({SMOKE_DAYS_SQL})),
p AS (SELECT cy.year, p.state, p.population FROM cy JOIN county_population p
      ON p.stcountyfp = cy.STCOUNTYFP AND p.year = cy.year)
SELECT year, state, count(*) AS counties, sum(population)::BIGINT AS population
FROM p GROUP BY GROUPING SETS ((year, state), (year))
"""


def person_days(days: DataFrame, population: DataFrame) -> DataFrame:
    """Smoke days times population, per county and year."""
    per_year = (days.groupBy("STCOUNTYFP", F.year("RECORD_DATE").alias("year"))
                .agg(F.count(F.lit(1)).alias("smoke_days")))
    people = per_year.join(population, ["STCOUNTYFP", "year"])
    return people.select("STCOUNTYFP", "year", "smoke_days", "population",
                         (F.col("smoke_days") * F.col("population")).alias("person_days"))


def smoke_person_days(spark: SparkSession, root: str) -> DataFrame:
    """Smoke days times population, per county and year."""
    return person_days(smoke_days(spark, root), _population(spark, root))


SMOKE_PERSON_DAYS_SQL = f"""
WITH s AS (SELECT STCOUNTYFP, CAST(year(RECORD_DATE) AS INTEGER) AS year, count(*) AS smoke_days
           FROM ({SMOKE_DAYS_SQL}) GROUP BY 1, 2)
SELECT s.STCOUNTYFP, s.year, s.smoke_days, p.population, s.smoke_days * p.population AS person_days
FROM s JOIN county_population p ON p.stcountyfp = s.STCOUNTYFP AND p.year = s.year
"""


def _pm25_county_days(spark: SparkSession, root: str, codes: tuple[str, ...],
                      need_mean: bool) -> DataFrame:
    summary = air.aq_hourly_rollup(spark, root).where(F.col("PCODE").isin(*codes))
    if need_mean:
        summary = summary.where(F.col("MEAN").isNotNull())
    return (summary.select("STCOUNTYFP", iso_date("RECORD_DATE").alias("day"), "MEAN")
            .where(F.col("day").isNotNull()))


def fire_pm25_lift(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 in a large fire's county the week after its start against the week before."""
    starts = fire_starts(spark, root).select("FOD_ID", "STCOUNTYFP", "START").distinct()
    window = starts.select("FOD_ID", "STCOUNTYFP", "START",
                           F.explode(F.sequence(F.lit(-7), F.lit(6))).alias("offset"))
    window = window.withColumn("day", F.date_add("START", F.col("offset")))
    days = _pm25_county_days(spark, root, (PM25_CODE,), need_mean=True)
    joined = window.join(days, ["STCOUNTYFP", "day"], "left")
    lifted = (joined.groupBy("FOD_ID", "STCOUNTYFP", "START")
              .agg(F.avg(F.when(F.col("offset") < 0, F.col("MEAN"))).alias("before"),
                   F.avg(F.when(F.col("offset") >= 0, F.col("MEAN"))).alias("after")))
    return lifted.select("FOD_ID", "STCOUNTYFP", F.col("START").alias("START_DATE"),
                         "before", "after", (F.col("after") - F.col("before")).alias("lift"))


_SQL_PM25_DAYS = f"""SELECT STCOUNTYFP, {_SQL_VALID_RECORD_DATE} AS day, MEAN
FROM ({HOURLY_COUNTY_DAY_SUMMARY_SQL}) WHERE PCODE = '{PM25_CODE}' AND MEAN IS NOT NULL"""

FIRE_PM25_LIFT_SQL = f"""
WITH f AS (SELECT DISTINCT FOD_ID, STCOUNTYFP, START FROM ({_SQL_FIRE_STARTS})),
d AS ({_SQL_PM25_DAYS})
SELECT f.FOD_ID, f.STCOUNTYFP, f.START AS START_DATE,
       avg(d.MEAN) FILTER (WHERE d.day < f.START) AS before,
       avg(d.MEAN) FILTER (WHERE d.day >= f.START) AS after,
       after - before AS lift
FROM f LEFT JOIN d ON d.STCOUNTYFP = f.STCOUNTYFP
 AND d.day BETWEEN f.START - INTERVAL 7 DAY AND f.START + INTERVAL 6 DAY
GROUP BY 1, 2, 3
"""


def unmonitored_fires(spark: SparkSession, root: str) -> DataFrame:
    """Large fires whose county had no PM2.5 monitor reporting in the first week."""
    starts = (fire_starts(spark, root).groupBy("FOD_ID", "STCOUNTYFP", "START")
              .agg(F.max("FIRE_SIZE").alias("FIRE_SIZE")))
    week = starts.select("FOD_ID", "STCOUNTYFP", "START",
                         F.explode(F.sequence("START", F.date_add("START", 6))).alias("day"))
    monitored_days = (_pm25_county_days(spark, root, PM25_CODES, need_mean=False)
                      .select("STCOUNTYFP", "day").distinct())
    monitored = (week.join(monitored_days, ["STCOUNTYFP", "day"], "left_semi")
                 .select("FOD_ID", "STCOUNTYFP", "START").distinct())
    result = starts.join(monitored, ["FOD_ID", "STCOUNTYFP", "START"], "left_anti")
    return result.select("FOD_ID", "STCOUNTYFP", F.col("START").alias("START_DATE"), "FIRE_SIZE")


UNMONITORED_FIRES_SQL = f"""
WITH f AS (SELECT FOD_ID, STCOUNTYFP, START, max(FIRE_SIZE) AS FIRE_SIZE
           FROM ({_SQL_FIRE_STARTS}) GROUP BY 1, 2, 3),
d AS (SELECT STCOUNTYFP, {_SQL_VALID_RECORD_DATE} AS day FROM ({HOURLY_COUNTY_DAY_SUMMARY_SQL})
      WHERE PCODE IN ('88101', '88502'))
SELECT FOD_ID, STCOUNTYFP, START AS START_DATE, FIRE_SIZE FROM f
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.STCOUNTYFP = f.STCOUNTYFP
                  AND d.day BETWEEN f.START AND f.START + INTERVAL 6 DAY)
"""
