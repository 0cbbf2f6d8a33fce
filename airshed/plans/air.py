"""Air monitoring jobs: projections, county-day roll-ups and reading analyses.

Every public function taking ``(spark, root)`` reads the tables of the data
folder ``root`` and returns the job's result as a lazy DataFrame. SQL
constants beside the jobs state the same results in plain SQL over the same
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import fips, granularity, iso_date, to_float
from airshed.functions.aqi import PM25_BREAKPOINTS, pm25_aqi, pm25_category
from airshed.operators.readings import (
    daily_rollup, hourly_rollup, project_daily,
    project_hourly, reduction_audit as audit_of, rollup_all)
from airshed.operators.topk import top_k_per_group
from airshed.session import fresh_folder
from airshed.sources.tables import read_table

# PM2.5 (FRM/FEM) parameter code and the daily-mean level counted as high.
PM25_CODE = "88101"
PM25_CODES = ("88101", "88502")
HIGH_PM25 = 35.0


def _sql_num(col: str, sql_type: str = "FLOAT") -> str:
    """SQL text of the lenient numeric conversion used by the jobs."""
    return (f"CASE WHEN regexp_full_match(trim({col}), "
            f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({col}) AS {sql_type}) END")


_SQL_FIPS = "coalesce(state_code, '*') || coalesce(county_code, '*')"
_SQL_DATE = ("CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN TRY_CAST(date_local AS DATE) END")


def _summary_sql(table: str, mean_expr: str, max_expr: str) -> str:
    return f"""
SELECT parameter_code AS PCODE, date_local AS RECORD_DATE, {_SQL_FIPS} AS STCOUNTYFP,
       min(state_code) AS STATE_CODE, min(county_code) AS COUNTY_CODE,
       min(state_name) AS STATE_LONG, min(county_name) AS COUNTY,
       count(DISTINCT site_num) AS SITE_COUNT,
       CAST(avg(DISTINCT {_sql_num('latitude')}) AS FLOAT) AS LATITUDE,
       CAST(avg(DISTINCT {_sql_num('longitude')}) AS FLOAT) AS LONGITUDE,
       avg({mean_expr}) AS MEAN, max({max_expr}) AS MAX, count(*) AS REC_COUNT
FROM {table}
GROUP BY 1, 2, 3
"""


HOURLY_COUNTY_DAY_SUMMARY_SQL = _summary_sql(
    "hourly_samples", _sql_num("sample_measurement"), _sql_num("sample_measurement"))
DAILY_COUNTY_DAY_SUMMARY_SQL = _summary_sql(
    "daily_summaries", _sql_num("arithmetic_mean"), _sql_num("first_max_value"))


# ---------------------------------------------------------------- projections

def aq_hourly_project(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sample columns the roll-up needs, renamed and typed."""
    return project_hourly(read_table(spark, root, "hourly_samples"))


HOURLY_PROJECTION_SQL = f"""
SELECT state_code AS STATE_CODE, county_code AS COUNTY_CODE, state_name AS STATE_LONG,
       county_name AS COUNTY, site_num AS SITE_NUM, {_sql_num('latitude')} AS LATITUDE,
       {_sql_num('longitude')} AS LONGITUDE, date_local AS RECORD_DATE,
       parameter_code AS PCODE, parameter_name AS PNAME,
       {_sql_num('sample_measurement')} AS VALUE
FROM hourly_samples
"""


def aq_daily_project(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary columns the roll-up needs, renamed and typed."""
    return project_daily(read_table(spark, root, "daily_summaries"))


DAILY_PROJECTION_SQL = f"""
SELECT state_code AS STATE_CODE, county_code AS COUNTY_CODE, state_name AS STATE_LONG,
       county_name AS COUNTY, site_num AS SITE_NUM, {_sql_num('latitude')} AS LATITUDE,
       {_sql_num('longitude')} AS LONGITUDE, date_local AS RECORD_DATE,
       parameter_code AS PCODE, parameter_name AS PNAME,
       {_sql_num('arithmetic_mean')} AS MEAN, {_sql_num('first_max_value')} AS MAX
FROM daily_summaries
"""


# ------------------------------------------------------------------- roll-ups

def aq_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per parameter, local date and county from every hourly sample."""
    return hourly_rollup(read_table(spark, root, "hourly_samples"))


def aq_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per parameter, local date and county from every daily row."""
    return daily_rollup(read_table(spark, root, "daily_summaries"))


def aq_rollup_all(spark: SparkSession, root: str) -> DataFrame:
    """Every category of both tables rolled up in one plan, category first."""
    return rollup_all(read_table(spark, root, "hourly_samples"),
                      read_table(spark, root, "daily_summaries"))


ALL_CATEGORIES_SUMMARY_SQL = f"""
WITH readings AS (
  SELECT category, parameter_code, date_local, state_code, county_code, state_name,
         county_name, site_num, latitude, longitude,
         {_sql_num('sample_measurement')} AS mean_in, {_sql_num('sample_measurement')} AS max_in
  FROM hourly_samples
  UNION ALL
  SELECT category, parameter_code, date_local, state_code, county_code, state_name,
         county_name, site_num, latitude, longitude,
         {_sql_num('arithmetic_mean')}, {_sql_num('first_max_value')}
  FROM daily_summaries)
SELECT category, parameter_code AS PCODE, date_local AS RECORD_DATE, {_SQL_FIPS} AS STCOUNTYFP,
       min(state_code) AS STATE_CODE, min(county_code) AS COUNTY_CODE,
       min(state_name) AS STATE_LONG, min(county_name) AS COUNTY,
       count(DISTINCT site_num) AS SITE_COUNT,
       CAST(avg(DISTINCT {_sql_num('latitude')}) AS FLOAT) AS LATITUDE,
       CAST(avg(DISTINCT {_sql_num('longitude')}) AS FLOAT) AS LONGITUDE,
       avg(mean_in) AS MEAN, max(max_in) AS MAX, count(*) AS REC_COUNT
FROM readings
WHERE category LIKE '%daily%' OR category LIKE '%hourly%'
GROUP BY 1, 2, 3, 4
"""


def reduction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and out of the roll-up, per category."""
    return audit_of(aq_rollup_all(spark, root))


REDUCTION_AUDIT_SQL = f"""
WITH r AS (
  SELECT category, parameter_code AS p, date_local AS d, {_SQL_FIPS} AS f FROM hourly_samples
  UNION ALL
  SELECT category, parameter_code, date_local, {_SQL_FIPS} FROM daily_summaries)
SELECT category, count(*) AS rows_in, count(DISTINCT (p, d, f)) AS rows_out
FROM r
WHERE category LIKE '%daily%' OR category LIKE '%hourly%'
GROUP BY category
"""


def write_summary(summary: DataFrame, target: str, mode: str = "errorifexists",
                  partition_by: tuple[str, ...] = ()) -> dict[str, int]:
    """Write a county-day summary as Parquet and return its row audit.

    The default mode fails when the target exists. Row counts ride on the
    single write job through observations instead of extra scans.
    """
    out_obs = Observation("summary_rows")
    observed = summary.observe(out_obs, F.count(F.lit(1)).alias("rows"),
                               F.sum("REC_COUNT").alias("rows_in"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    metrics = out_obs.get
    rows_in = metrics.get("rows_in") or 0
    return {"rows_in": int(rows_in), "rows_out": int(metrics["rows"])}


def run_hourly_rollup(spark: SparkSession, root: str, target: str,
                      mode: str = "errorifexists") -> dict[str, int]:
    """Roll up the hourly samples of ``root`` into a Parquet table at ``target``."""
    return write_summary(aq_hourly_rollup(spark, root), target, mode)


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the hourly summary to a fresh Parquet folder and read it back.

    The folder is new under the session's checkpoint root, so the default
    'errorifexists' mode applies to an empty target.
    """
    target = fresh_folder(spark, "parquet_sink")
    run_hourly_rollup(spark, root, target)
    return spark.read.parquet(target)


def run_daily_rollup(spark: SparkSession, root: str, target: str,
                     mode: str = "errorifexists") -> dict[str, int]:
    """Roll up the daily summaries of ``root`` into a Parquet table at ``target``."""
    return write_summary(aq_daily_rollup(spark, root), target, mode)


def run_rollup_all(spark: SparkSession, root: str, target: str,
                   mode: str = "errorifexists") -> DataFrame:
    """Write every category's summary to one table partitioned by category.

    Returns the per-category audit (rows in, rows out), computed from the
    written table so it costs a scan of the small output only. A category
    with no rows writes no partition and needs no special case.
    """
    summary = aq_rollup_all(spark, root)
    summary.write.mode(mode).partitionBy("category").parquet(target)
    return audit_of(spark.read.parquet(target))


# ----------------------------------------------------------- parts of the key

def site_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct sites per parameter, county and day."""
    readings = project_hourly(read_table(spark, root, "hourly_samples"))
    return (readings.withColumn("STCOUNTYFP", fips("STATE_CODE", "COUNTY_CODE"))
            .groupBy("PCODE", "RECORD_DATE", "STCOUNTYFP")
            .agg(F.count_distinct("SITE_NUM").alias("SITE_COUNT")))


SITE_COUNT_SQL = f"""
SELECT parameter_code AS PCODE, date_local AS RECORD_DATE, {_SQL_FIPS} AS STCOUNTYFP,
       count(DISTINCT site_num) AS SITE_COUNT
FROM hourly_samples GROUP BY 1, 2, 3
"""


def distinct_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Mean of distinct latitudes and, separately, distinct longitudes."""
    summary = hourly_rollup(read_table(spark, root, "hourly_samples"))
    return summary.select("PCODE", "RECORD_DATE", "STCOUNTYFP", "LATITUDE", "LONGITUDE")


DISTINCT_CENTROID_SQL = f"""
SELECT parameter_code AS PCODE, date_local AS RECORD_DATE, {_SQL_FIPS} AS STCOUNTYFP,
       CAST(avg(DISTINCT {_sql_num('latitude')}) AS FLOAT) AS LATITUDE,
       CAST(avg(DISTINCT {_sql_num('longitude')}) AS FLOAT) AS LONGITUDE
FROM hourly_samples GROUP BY 1, 2, 3
"""


def fips_concat(spark: SparkSession, root: str) -> DataFrame:
    """The FIPS key of every distinct (state code, county code) pair."""
    return (read_table(spark, root, "hourly_samples")
            .select("state_code", "county_code").distinct()
            .withColumn("STCOUNTYFP", fips("state_code", "county_code")))


FIPS_CONCAT_SQL = f"""
SELECT DISTINCT state_code, county_code, {_SQL_FIPS} AS STCOUNTYFP FROM hourly_samples
"""


def lenient_cast(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct measurement text with its float value (NULL if not numeric)."""
    return (read_table(spark, root, "hourly_samples")
            .select("sample_measurement").distinct()
            .withColumn("value", to_float("sample_measurement")))


LENIENT_CAST_SQL = f"""
SELECT DISTINCT sample_measurement, {_sql_num('sample_measurement')} AS value FROM hourly_samples
"""


def granularity_route(spark: SparkSession, root: str) -> DataFrame:
    """The roll-up rule each category gets from its name."""
    cats = (read_table(spark, root, "hourly_samples").select("category")
            .unionByName(read_table(spark, root, "daily_summaries").select("category"))
            .distinct())
    return cats.withColumn("granularity", granularity("category"))


GRANULARITY_ROUTE_SQL = """
SELECT category,
       CASE WHEN category LIKE '%daily%' THEN 'daily'
            WHEN category LIKE '%hourly%' THEN 'hourly' END AS granularity
FROM (SELECT category FROM hourly_samples UNION SELECT category FROM daily_summaries)
"""


# ------------------------------------------------------------------ analyses

def daily_hourly_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Daily-file against hourly-file county-day means, every key of either."""
    d = aq_daily_rollup(spark, root).select(
        "PCODE", "RECORD_DATE", "STCOUNTYFP", F.col("MEAN").alias("daily_mean"))
    h = aq_hourly_rollup(spark, root).select(
        "PCODE", "RECORD_DATE", "STCOUNTYFP", F.col("MEAN").alias("hourly_mean"))
    # Both sides come out of aggregations keyed on the join key, so the full
    # outer join reuses their partitioning and adds no shuffle. The key
    # columns are never NULL (missing code parts are written as '*'), so a
    # plain key join matches exactly.
    key = ["PCODE", "RECORD_DATE", "STCOUNTYFP"]
    joined = d.join(h, on=key, how="full")
    return joined.select(*key, "daily_mean", "hourly_mean",
                         (F.col("hourly_mean") - F.col("daily_mean")).alias("diff"))


DAILY_HOURLY_AGREEMENT_SQL = f"""
WITH d AS ({DAILY_COUNTY_DAY_SUMMARY_SQL}), h AS ({HOURLY_COUNTY_DAY_SUMMARY_SQL})
SELECT coalesce(d.PCODE, h.PCODE) AS PCODE, coalesce(d.RECORD_DATE, h.RECORD_DATE) AS RECORD_DATE,
       coalesce(d.STCOUNTYFP, h.STCOUNTYFP) AS STCOUNTYFP,
       d.MEAN AS daily_mean, h.MEAN AS hourly_mean, h.MEAN - d.MEAN AS diff
FROM d FULL OUTER JOIN h
  ON d.PCODE IS NOT DISTINCT FROM h.PCODE AND d.RECORD_DATE IS NOT DISTINCT FROM h.RECORD_DATE
 AND d.STCOUNTYFP IS NOT DISTINCT FROM h.STCOUNTYFP
"""


def site_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per site and parameter: reporting span, row count, location.

    Spark keeps the least number of a group in place, but sorts all rows to find
    the least text. So dates are compared as numbers, and texts only once there
    are few rows: one per site, parameter, county name and unreadable date.
    """
    cols = ["state_code", "county_code", "site_num", "parameter_code", "date_local",
            "latitude", "longitude", "county_name"]
    rows = (read_table(spark, root, "hourly_samples").select(*cols)
            .unionByName(read_table(spark, root, "daily_summaries").select(*cols)))
    key, day = ["STCOUNTYFP", "site_num", "parameter_code"], iso_date("date_local")
    few = (rows.withColumns({"STCOUNTYFP": fips("state_code", "county_code"), "day": day,
                             "other_date": F.when(day.isNull(), F.col("date_local"))})
           .groupBy(*key, "county_name", "other_date")
           .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                F.count(F.lit(1)).alias("rows"),
                F.min(to_float("latitude")).alias("latitude"),
                F.min(to_float("longitude")).alias("longitude")))
    return (few.groupBy(*key)
            .agg(F.min(F.coalesce("other_date", F.col("first_day").cast("string"))).alias("first_date"),
                 F.max(F.coalesce("other_date", F.col("last_day").cast("string"))).alias("last_date"),
                 F.sum("rows").alias("rows"), F.min("latitude").alias("latitude"),
                 F.min("longitude").alias("longitude"), F.min("county_name").alias("county_name")))


SITE_INVENTORY_SQL = f"""
WITH rows AS (
  SELECT state_code, county_code, site_num, parameter_code, date_local, latitude, longitude, county_name
  FROM hourly_samples
  UNION ALL
  SELECT state_code, county_code, site_num, parameter_code, date_local, latitude, longitude, county_name
  FROM daily_summaries)
SELECT {_SQL_FIPS} AS STCOUNTYFP, site_num, parameter_code,
       min(date_local) AS first_date, max(date_local) AS last_date, count(*) AS rows,
       min({_sql_num('latitude')}) AS latitude, min({_sql_num('longitude')}) AS longitude,
       min(county_name) AS county_name
FROM rows GROUP BY 1, 2, 3
"""


def site_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Hours with a numeric sample per site, parameter, instrument and day."""
    samples = read_table(spark, root, "hourly_samples")
    hour = F.when(to_float("sample_measurement").isNotNull(), F.col("time_local"))
    keys = ["state_code", "county_code", "site_num", "parameter_code", "poc", "date_local"]
    # A site-day has at most 24 distinct hours, so the set stays tiny and the
    # count needs no second (distinct) aggregation.
    return (samples.groupBy(*keys)
            .agg(F.size(F.collect_set(hour)).cast("int").alias("hours"))
            .withColumn("complete", F.col("hours") >= 18))


SITE_DAY_COMPLETENESS_SQL = f"""
SELECT state_code, county_code, site_num, parameter_code, poc, date_local,
       CAST(count(DISTINCT CASE WHEN {_sql_num('sample_measurement')} IS NOT NULL
                                THEN time_local END) AS INTEGER) AS hours,
       count(DISTINCT CASE WHEN {_sql_num('sample_measurement')} IS NOT NULL
                           THEN time_local END) >= 18 AS complete
FROM hourly_samples GROUP BY ALL
"""


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows landing on time, late (> 60 days) and very late (> 180 days)."""
    cols = ["category", "date_local", "landed_at"]
    rows = (read_table(spark, root, "hourly_samples").select(*cols)
            .unionByName(read_table(spark, root, "daily_summaries").select(*cols)))
    delay = F.datediff(F.to_date("landed_at"), iso_date("date_local"))
    return (rows.withColumn("delay_days", delay)
            .groupBy("category", F.trunc(F.to_date("landed_at"), "month").alias("landed_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("delay_days") > 60).alias("late"),
                 F.count_if(F.col("delay_days") > 180).alias("very_late"),
                 F.max("delay_days").cast("int").alias("max_delay_days")))


LATE_ARRIVAL_AUDIT_SQL = f"""
WITH rows AS (
  SELECT category, date_local, landed_at FROM hourly_samples
  UNION ALL SELECT category, date_local, landed_at FROM daily_summaries),
d AS (SELECT category, landed_at,
             date_diff('day', {_SQL_DATE}, CAST(landed_at AS DATE)) AS delay_days FROM rows)
SELECT category, CAST(date_trunc('month', landed_at) AS DATE) AS landed_month,
       count(*) AS rows, count(*) FILTER (WHERE delay_days > 60) AS late,
       count(*) FILTER (WHERE delay_days > 180) AS very_late,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1, 2
"""


def _pm25_days(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 county-days with a valid date and a mean."""
    summary = aq_hourly_rollup(spark, root)
    return (summary.where((F.col("PCODE") == PM25_CODE) & F.col("MEAN").isNotNull())
            .withColumn("day", iso_date("RECORD_DATE"))
            .where(F.col("day").isNotNull()))


_SQL_PM25_DAYS = f"""
SELECT *, {_SQL_DATE.replace('date_local', 'RECORD_DATE')} AS day
FROM ({HOURLY_COUNTY_DAY_SUMMARY_SQL})
WHERE PCODE = '{PM25_CODE}' AND MEAN IS NOT NULL
  AND {_SQL_DATE.replace('date_local', 'RECORD_DATE')} IS NOT NULL
"""


def county_monthly_air(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profile per county and parameter from the hourly summary."""
    summary = aq_hourly_rollup(spark, root).withColumn("day", iso_date("RECORD_DATE"))
    return (summary.where(F.col("day").isNotNull())
            .groupBy("STCOUNTYFP", "PCODE", F.trunc("day", "month").alias("month"))
            .agg(F.count("MEAN").alias("days"),
                 F.avg("MEAN").alias("mean_of_days"),
                 F.max("MAX").alias("peak"),
                 F.count_if(F.col("MEAN") > HIGH_PM25).alias("p_days_over")))


COUNTY_MONTHLY_AIR_SQL = f"""
WITH s AS (SELECT *, {_SQL_DATE.replace('date_local', 'RECORD_DATE')} AS day
           FROM ({HOURLY_COUNTY_DAY_SUMMARY_SQL}))
SELECT STCOUNTYFP, PCODE, CAST(date_trunc('month', day) AS DATE) AS month,
       count(MEAN) AS days, avg(MEAN) AS mean_of_days, max(MAX) AS peak,
       count(*) FILTER (WHERE MEAN > {HIGH_PM25}) AS p_days_over
FROM s WHERE day IS NOT NULL GROUP BY 1, 2, 3
"""


def pm25_rolling_week(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day PM2.5 mean per county (missing days simply absent)."""
    days = _pm25_days(spark, root).select("STCOUNTYFP", "day", "MEAN")
    # One row per county-day, so a county's window partition holds at most
    # one row per calendar day however many samples fed it.
    w = (Window.partitionBy("STCOUNTYFP").orderBy(F.unix_date("day"))
         .rangeBetween(-6, 0))
    return days.select("STCOUNTYFP", F.col("day").alias("RECORD_DATE"),
                       F.avg("MEAN").over(w).alias("mean_7d"),
                       F.count(F.lit(1)).over(w).cast("int").alias("days_7d"))


PM25_ROLLING_WEEK_SQL = f"""
WITH p AS ({_SQL_PM25_DAYS})
SELECT STCOUNTYFP, day AS RECORD_DATE,
       avg(MEAN) OVER w AS mean_7d, CAST(count(*) OVER w AS INTEGER) AS days_7d
FROM p
WINDOW w AS (PARTITION BY STCOUNTYFP ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def worst_county_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest PM2.5 county-day means of each year nationally."""
    days = (_pm25_days(spark, root)
            .select(F.year("day").alias("year"), "STCOUNTYFP",
                    F.col("day").alias("RECORD_DATE"), "MEAN"))
    return top_k_per_group(days, ["year"],
                           [F.col("MEAN").desc(), F.col("STCOUNTYFP").asc(),
                            F.col("RECORD_DATE").asc()],
                           k=10).select(
        "year", "rank", "STCOUNTYFP", "RECORD_DATE", "MEAN")


WORST_COUNTY_DAYS_SQL = f"""
WITH p AS ({_SQL_PM25_DAYS}),
r AS (SELECT CAST(year(day) AS INTEGER) AS year,
             CAST(row_number() OVER (PARTITION BY year(day)
                  ORDER BY MEAN DESC, STCOUNTYFP, day) AS INTEGER) AS rank,
             STCOUNTYFP, day AS RECORD_DATE, MEAN FROM p)
SELECT * FROM r WHERE rank <= 10
"""


def county_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Daily PM2.5 Air Quality Index and category per county.

    From PM2.5 county-day means with a valid date; the mean is truncated to
    one decimal and placed in the published breakpoint bands.
    """
    days = _pm25_days(spark, root)
    return days.select("STCOUNTYFP", F.col("day").alias("RECORD_DATE"), "MEAN",
                       pm25_aqi(F.col("MEAN")).alias("AQI"),
                       pm25_category(F.col("MEAN")).alias("CATEGORY"))


def _sql_in_band(c: str, lo: float, hi: float) -> str:
    """The last band has no upper end."""
    return f"{c} >= {lo}" if hi == PM25_BREAKPOINTS[-1][1] else f"{c} BETWEEN {lo} AND {hi}"


def _sql_aqi_case(value: str) -> str:
    c = f"floor({value} * 10) / 10"
    index = " ".join(
        f"WHEN {_sql_in_band(c, lo, hi)} THEN CAST(round(({ihi} - {ilo}) / ({hi} - {lo}) * "
        f"({c} - {lo}) + {ilo}) AS INTEGER)" for lo, hi, ilo, ihi, _ in PM25_BREAKPOINTS)
    name = " ".join(f"WHEN {_sql_in_band(c, lo, hi)} THEN '{n}'"
                    for lo, hi, _, _, n in PM25_BREAKPOINTS)
    return f"CASE {index} END AS AQI, CASE {name} END AS CATEGORY"


COUNTY_DAILY_AQI_SQL = f"""
SELECT STCOUNTYFP, day AS RECORD_DATE, MEAN, {_sql_aqi_case('MEAN')}
FROM ({_SQL_PM25_DAYS})
"""


def csv_category_rollup(spark: SparkSession, csv_root: str, category: str,
                        header: list[str]) -> DataFrame:
    """Roll up one category folder of unzipped CSV files (``<csv_root>/<category>/*.csv``).

    ``header`` is the expected CSV header; files whose header differs fail
    the read. Columns are bound by name and renamed to table columns
    ('1st Max Value' -> first_max_value), then the category's rule (daily or
    hourly, from its name) applies. A category naming neither returns no rows.
    """
    from airshed.plans.ingest import column_name_of
    from airshed.sources.csv import read_category_csv

    raw = read_category_csv(spark, csv_root, category, header)
    names = [column_name_of(h) for h in header]
    table = raw.toDF(*names).withColumn("category", F.lit(category))
    rule = "daily" if "daily" in category else "hourly" if "hourly" in category else None
    if rule == "daily":
        return daily_rollup(table)
    if rule == "hourly":
        return hourly_rollup(table)
    return hourly_rollup(table).limit(0)
