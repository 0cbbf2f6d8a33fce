"""Wildfire jobs: cleansing, county placement, audits and fire summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import county_from_json, county_key, doy_to_date
from airshed.functions.codes import NOT_AVAILABLE
from airshed.operators import geo
from airshed.operators.fires import (
    CLEANSED_COLUMNS, attach_fips, county_keys, large_fires, latest_per_key,
    project_fires, size_class_of)
from airshed.operators.graph import connected_components
from airshed.operators.topk import top_k, top_k_per_group
from airshed.session import ensure_checkpoint_dir
from airshed.sources.sinks import write_checked
from airshed.sources.tables import read_table

# Fire size (acres) from which a fire counts as large in summaries.
LARGE_FIRE_ACRES = 100.0

_SQL_KEY = """CASE WHEN {c} IS NULL THEN 'NA'
     WHEN len(string_split({c}, ' ')) <= 1
       OR string_split({c}, ' ')[2] IN ('County', 'Parish', 'City', 'Municipio')
     THEN coalesce(string_split({c}, ' ')[1], '')
     ELSE string_split({c}, ' ')[1] || ' ' || string_split({c}, ' ')[2] END"""


def _sql_key(col: str) -> str:
    return _SQL_KEY.format(c=col)


_SQL_START_DATE = """CASE WHEN fire_year IS NULL OR discovery_doy IS NULL THEN 'NA'
     WHEN year(make_date(fire_year, 1, 1) + (discovery_doy - 1)) BETWEEN 1 AND 9999
     THEN strftime(make_date(fire_year, 1, 1) + (discovery_doy - 1), '%Y-%m-%d')
     ELSE 'NA' END"""

_SQL_LARGE = "fire_size_class IS NOT NULL AND fire_size_class NOT IN ('A', 'B', 'C')"

_SQL_COUNTIES = f"""SELECT DISTINCT state AS STATE, {_sql_key('countyname')} AS COUNTY,
       countyname AS COUNTYNAME, stcountyfp AS STCOUNTYFP FROM county_crosswalk"""

# Brute-force point-in-county lookup: every point against every edge.
_SQL_LOCATED = """
WITH e AS (
  SELECT stcountyfp, countyname, ring_no, x1, y1, x2, y2 FROM (
    SELECT stcountyfp, countyname, ring_no,
           ring[i].lon AS x1, ring[i].lat AS y1,
           ring[(i % len(ring)) + 1].lon AS x2, ring[(i % len(ring)) + 1].lat AS y2
    FROM (SELECT *, unnest(generate_series(1, len(ring))) AS i FROM county_shapes))),
p AS (SELECT DISTINCT {lat} AS lat, {lon} AS lon FROM {table}
      WHERE {lat} IS NOT NULL AND {lon} IS NOT NULL),
c AS (SELECT lat, lon, stcountyfp, ring_no, min(countyname) AS countyname, count(*) AS n
      FROM p JOIN e ON (e.y1 > p.lat) <> (e.y2 > p.lat)
       AND p.lon < e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
      GROUP BY ALL),
k AS (SELECT lat, lon, stcountyfp, min(countyname) AS countyname FROM c WHERE n % 2 = 1
      GROUP BY lat, lon, stcountyfp HAVING count(*) % 2 = 1)
SELECT lat, lon, min(stcountyfp) AS stcountyfp, arg_min(countyname, stcountyfp) AS countyname
FROM k GROUP BY lat, lon"""


def _sql_located(table: str, lat: str = "latitude", lon: str = "longitude") -> str:
    return _SQL_LOCATED.format(table=table, lat=lat, lon=lon)


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fire_reports")


# ------------------------------------------------------------ simple pieces

def fire_project(spark: SparkSession, root: str) -> DataFrame:
    """Fire columns with START_DATE; the reported county name becomes COUNTY."""
    return project_fires(_reports(spark, root))


FIRE_PROJECTION_SQL = f"""
SELECT fod_id AS FOD_ID, fire_name AS FIRE_NAME, fire_year AS FIRE_YEAR,
       discovery_doy AS DISCOVERY_DOY, {_SQL_START_DATE} AS START_DATE,
       stat_cause_descr AS STAT_CAUSE_DESCR, fire_size AS FIRE_SIZE,
       fire_size_class AS FIRE_SIZE_CLASS, latitude AS LATITUDE, longitude AS LONGITUDE,
       state AS STATE, fips_name AS COUNTY
FROM fire_reports
"""


def size_class_filter(spark: SparkSession, root: str) -> DataFrame:
    """Reports of size class D and above (classes A, B, C and NULL dropped)."""
    return large_fires(_reports(spark, root)).select(
        "fod_id", "fire_size_class", "fire_size", "reported_at")


SIZE_CLASS_FILTER_SQL = f"""
SELECT fod_id, fire_size_class, fire_size, reported_at FROM fire_reports WHERE {_SQL_LARGE}
"""


def county_null_split(spark: SparkSession, root: str) -> DataFrame:
    """Each large report marked by whether a county name was reported."""
    return large_fires(_reports(spark, root)).select(
        "fod_id", "reported_at", F.col("fips_name").isNotNull().alias("has_county"))


COUNTY_NULL_SPLIT_SQL = f"""
SELECT fod_id, reported_at, fips_name IS NOT NULL AS has_county FROM fire_reports WHERE {_SQL_LARGE}
"""


def crosswalk_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct counties of the ZIP crosswalk with their number of ZIP codes."""
    return (read_table(spark, root, "county_crosswalk")
            .groupBy("state", "countyname", "stcountyfp")
            .agg(F.count_distinct("zip").alias("zips")))


CROSSWALK_DISTINCT_SQL = """
SELECT state, countyname, stcountyfp, count(DISTINCT zip) AS zips
FROM county_crosswalk GROUP BY 1, 2, 3
"""


def crosswalk_project(spark: SparkSession, root: str) -> DataFrame:
    """Distinct crosswalk counties with the short key fires are matched on."""
    return county_keys(read_table(spark, root, "county_crosswalk"))


CROSSWALK_PROJECTION_SQL = _SQL_COUNTIES


def county_key_query(spark: SparkSession, root: str) -> DataFrame:
    """The match key of every distinct county name in fires and crosswalk."""
    names = (_reports(spark, root).select(F.col("fips_name").alias("name"))
             .unionByName(read_table(spark, root, "county_crosswalk")
                          .select(F.col("countyname").alias("name")))
             .distinct())
    return names.withColumn("key", county_key("name"))


COUNTY_KEY_SQL = f"""
SELECT name, {_sql_key('name')} AS key
FROM (SELECT fips_name AS name FROM fire_reports UNION SELECT countyname FROM county_crosswalk)
"""


def doy_to_date_query(spark: SparkSession, root: str) -> DataFrame:
    """ISO start date of every distinct (year, day of year) pair."""
    return (_reports(spark, root).select("fire_year", "discovery_doy").distinct()
            .withColumn("START_DATE", doy_to_date("fire_year", "discovery_doy")))


DOY_TO_DATE_SQL = f"""
SELECT fire_year, discovery_doy, {_SQL_START_DATE} AS START_DATE
FROM (SELECT DISTINCT fire_year, discovery_doy FROM fire_reports)
"""


def fips_join(spark: SparkSession, root: str) -> DataFrame:
    """FIPS codes of fires with a reported county name (lossy key, inner join)."""
    fires = _reports(spark, root).where(F.col("fips_name").isNotNull())
    joined = attach_fips(fires, read_table(spark, root, "county_crosswalk"),
                         state="state", name="fips_name")
    return joined.select("fod_id", "reported_at", "STCOUNTYFP", "COUNTYNAME")


FIPS_JOIN_SQL = f"""
SELECT f.fod_id, f.reported_at, c.STCOUNTYFP, c.COUNTYNAME
FROM fire_reports f JOIN ({_SQL_COUNTIES}) c
  ON f.state = c.STATE AND {_sql_key('f.fips_name')} = c.COUNTY
WHERE f.fips_name IS NOT NULL
"""


def nearest_names(names: DataFrame, counties: DataFrame) -> DataFrame:
    """Each (state, name) with the counties of its state whose names take the fewest edits.

    A county's name counts with and without its last word. Case and outer spaces
    do not matter. Each distinct name meets the counties of one state only.
    """
    def plain(c: str) -> F.Column:
        return F.lower(F.trim(c))
    asked = names.select(plain("state").alias("_state"), plain("name").alias("_name")).distinct()
    listed = counties.select(plain("state").alias("_state"), "countyname", "stcountyfp").distinct()
    full = plain("countyname")
    edits = F.least(F.levenshtein("_name", full), F.levenshtein("_name", F.regexp_replace(full, " [^ ]*$", "")))
    pairs = asked.join(listed, "_state").withColumn("distance", edits)
    least = pairs.groupBy("_state", "_name").agg(F.min("distance").alias("distance"))
    found = pairs.join(least, ["_state", "_name", "distance"])
    keyed = names.withColumn("_state", plain("state")).withColumn("_name", plain("name"))
    return keyed.join(found, ["_state", "_name"], "left").select(*names.columns, "countyname", "stcountyfp", "distance")


def lost_fire_counties(spark: SparkSession, root: str) -> DataFrame:
    """Large fires whose reported county matches none, with the nearest names of their state.

    These are the fires that the cleansing loses at its join with the counties.
    """
    crosswalk = read_table(spark, root, "county_crosswalk")
    keys = county_keys(crosswalk).select(F.col("STATE").alias("state"), F.col("COUNTY").alias("_key")).distinct()
    named = large_fires(_reports(spark, root)).where(F.col("fips_name").isNotNull()).select(
        "fod_id", "state", F.col("fips_name").alias("name")).distinct()
    lost = named.withColumn("_key", county_key("name")).join(keys, ["state", "_key"], "left_anti").drop("_key")
    return nearest_names(lost, crosswalk).select(
        "fod_id", "state", F.col("name").alias("fips_name"), "countyname", "stcountyfp", "distance")


LOST_FIRE_COUNTIES_SQL = f"""
WITH lost AS (
  SELECT DISTINCT fod_id, state, fips_name FROM fire_reports f
  WHERE {_SQL_LARGE} AND fips_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ({_SQL_COUNTIES}) c WHERE f.state = c.STATE AND {_sql_key('f.fips_name')} = c.COUNTY)),
c AS (SELECT DISTINCT lower(trim(state)) AS st, countyname, stcountyfp FROM county_crosswalk),
d AS (SELECT l.*, c.countyname, c.stcountyfp,
             least(levenshtein(lower(trim(fips_name)), lower(trim(countyname))),
                   levenshtein(lower(trim(fips_name)), regexp_replace(lower(trim(countyname)), ' [^ ]*$', ''))) AS distance
      FROM lost l LEFT JOIN c ON lower(trim(l.state)) = c.st)
SELECT * FROM d QUALIFY distance IS NULL OR distance = min(distance) OVER (PARTITION BY fod_id, state, fips_name)
"""


# ----------------------------------------------------------- geography jobs

def reverse_geocode(spark: SparkSession, root: str) -> DataFrame:
    """County whose boundary holds each report's point."""
    located = geo.reverse_geocode(_reports(spark, root).select(
        "fod_id", "reported_at", "latitude", "longitude"),
        read_table(spark, root, "county_shapes"))
    return located.select("fod_id", "reported_at", "countyname", "stcountyfp")


REVERSE_GEOCODE_SQL = f"""
WITH b AS ({_sql_located('fire_reports')})
SELECT f.fod_id, f.reported_at,
       CASE WHEN f.latitude IS NULL OR f.longitude IS NULL THEN 'NA' ELSE b.countyname END
         AS countyname,
       b.stcountyfp
FROM fire_reports f LEFT JOIN b ON f.latitude = b.lat AND f.longitude = b.lon
"""


def county_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of counties whose boundaries share an edge."""
    return geo.county_adjacency(read_table(spark, root, "county_shapes"))


COUNTY_ADJACENCY_SQL = """
WITH e AS (
  SELECT stcountyfp, ring[i].lon AS x1, ring[i].lat AS y1,
         ring[(i % len(ring)) + 1].lon AS x2, ring[(i % len(ring)) + 1].lat AS y2
  FROM (SELECT *, unnest(generate_series(1, len(ring))) AS i FROM county_shapes)),
s AS (SELECT stcountyfp,
             CASE WHEN (x1, y1) <= (x2, y2) THEN x1 ELSE x2 END AS ax,
             CASE WHEN (x1, y1) <= (x2, y2) THEN y1 ELSE y2 END AS ay,
             CASE WHEN (x1, y1) <= (x2, y2) THEN x2 ELSE x1 END AS bx,
             CASE WHEN (x1, y1) <= (x2, y2) THEN y2 ELSE y1 END AS by
      FROM e WHERE x1 <> x2 OR y1 <> y2)
SELECT DISTINCT a.stcountyfp AS county_a, b.stcountyfp AS county_b
FROM s a JOIN s b ON a.ax = b.ax AND a.ay = b.ay AND a.bx = b.bx AND a.by = b.by
WHERE a.stcountyfp < b.stcountyfp
"""


def large_fire_counties(reports: DataFrame, shapes: DataFrame) -> DataFrame:
    """Large fires with the county name to match on: the reported one, else
    the boundary lookup's, keeping the lookup's result for the audit.

    Only points of reports without a county name are located, and each
    distinct point once. Reports are never deduplicated.
    """
    fires = large_fires(project_fires(reports), "FIRE_SIZE_CLASS")
    missing = fires.where(F.col("COUNTY").isNull())
    located = geo.locate_points(missing, shapes, lat="LATITUDE", lon="LONGITUDE")
    joined = fires.join(located, (fires["COUNTY"].isNull())
                        & (fires["LATITUDE"] == located["lat"])
                        & (fires["LONGITUDE"] == located["lon"]), "left")
    return joined.select(*[fires[c] for c in fires.columns],
                         located["countyname"].alias("FOUND_COUNTY"))


def _large_fire_counties(spark: SparkSession, root: str) -> DataFrame:
    return large_fire_counties(_reports(spark, root), read_table(spark, root, "county_shapes"))


def cleanse_fires(reports: DataFrame, crosswalk: DataFrame, shapes: DataFrame) -> DataFrame:
    """Large fires with start date and county FIPS, from any three inputs.

    ``reports`` has the fire report columns (lower-case names), ``crosswalk``
    the ZIP-level county file and ``shapes`` the county rings.
    """
    fires = large_fire_counties(reports, shapes)
    # The lookup yields a name only for points inside a county, so reports
    # with a NULL coordinate or an offshore point drop out here.
    named = (fires.withColumn("COUNTY", F.coalesce("COUNTY", "FOUND_COUNTY"))
             .where(F.col("COUNTY").isNotNull()))
    return attach_fips(named, crosswalk).select(*CLEANSED_COLUMNS)


def fire_cleanse(spark: SparkSession, root: str) -> DataFrame:
    """Large fires with start date and county FIPS.

    Fires of class D and above keep their reported county name, or take the
    name of the county whose boundary holds their point; fires with neither
    are dropped. The name's short key is matched to the crosswalk by state.
    """
    return cleanse_fires(_reports(spark, root), read_table(spark, root, "county_crosswalk"),
                         read_table(spark, root, "county_shapes"))


FIRE_CLEANSE_SQL = f"""
WITH f AS (SELECT *, {_SQL_START_DATE} AS START_DATE FROM fire_reports WHERE {_SQL_LARGE}),
b AS ({_sql_located('(SELECT * FROM fire_reports WHERE fips_name IS NULL AND ' + _SQL_LARGE + ')')}),
n AS (SELECT f.*, coalesce(f.fips_name, b.countyname) AS county_name
      FROM f LEFT JOIN b ON f.fips_name IS NULL AND f.latitude = b.lat AND f.longitude = b.lon)
SELECT n.fod_id AS FOD_ID, n.fire_name AS FIRE_NAME, n.fire_year AS FIRE_YEAR,
       n.discovery_doy AS DISCOVERY_DOY, n.START_DATE, n.stat_cause_descr AS STAT_CAUSE_DESCR,
       n.fire_size AS FIRE_SIZE, n.fire_size_class AS FIRE_SIZE_CLASS,
       n.latitude AS LATITUDE, n.longitude AS LONGITUDE,
       c.COUNTYNAME, c.STCOUNTYFP, c.STATE
FROM n JOIN ({_SQL_COUNTIES}) c ON n.state = c.STATE AND {_sql_key('n.county_name')} = c.COUNTY
WHERE n.county_name IS NOT NULL
"""


def county_fill_audit(spark: SparkSession, root: str) -> DataFrame:
    """Large fires: total, with a county name, without one, filled by lookup."""
    fires = _large_fire_counties(spark, root)
    return fires.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("COUNTY").isNotNull()).alias("known"),
        F.count_if(F.col("COUNTY").isNull()).alias("missing"),
        F.count_if(F.col("COUNTY").isNull() & F.col("FOUND_COUNTY").isNotNull()
                   & (F.col("FOUND_COUNTY") != NOT_AVAILABLE)).alias("filled"))


COUNTY_FILL_AUDIT_SQL = f"""
WITH f AS (SELECT * FROM fire_reports WHERE {_SQL_LARGE}),
b AS ({_sql_located('(SELECT * FROM fire_reports WHERE fips_name IS NULL AND ' + _SQL_LARGE + ')')})
SELECT count(*) AS total, count(*) FILTER (WHERE fips_name IS NOT NULL) AS known,
       count(*) FILTER (WHERE fips_name IS NULL) AS missing,
       count(*) FILTER (WHERE fips_name IS NULL AND b.countyname IS NOT NULL) AS filled
FROM f LEFT JOIN b ON f.latitude = b.lat AND f.longitude = b.lon
"""


def run_fire_cleanse(spark: SparkSession, root: str, target: str,
                     mode: str = "errorifexists") -> dict[str, int]:
    """Write the cleansed fires as Parquet (failing if the target exists)
    and return the fill audit: large fires, known, missing and filled."""
    fire_cleanse(spark, root).write.mode(mode).parquet(target)
    return county_fill_audit(spark, root).first().asDict()


# ------------------------------------------------------- stored geocoder replies

def county_from_json_query(spark: SparkSession, root: str) -> DataFrame:
    """County name of every stored geocoder reply ('ERROR' when unreadable)."""
    return read_table(spark, root, "geocoder_replies").select(
        "reply_id", county_from_json("reply").alias("county"))


def _sql_reply_county(col: str = "reply") -> str:
    return f"""CASE
  WHEN NOT coalesce(json_valid({col}), false) THEN 'ERROR'
  WHEN json_type({col}, '$.County') IS DISTINCT FROM 'OBJECT' THEN 'ERROR'
  WHEN json_type({col}, '$.County.name') IS NULL THEN 'ERROR'
  WHEN json_type({col}, '$.County.name') = 'NULL' THEN NULL
  ELSE json_extract_string({col}, '$.County.name') END"""


_SQL_REPLY_COUNTY = _sql_reply_county()

COUNTY_FROM_JSON_SQL = f"""
SELECT reply_id, {_SQL_REPLY_COUNTY} AS county FROM geocoder_replies
"""


def unresolved_filter(spark: SparkSession, root: str) -> DataFrame:
    """Replies whose county resolved (NULL and 'NA' dropped, 'ERROR' kept)."""
    replies = read_table(spark, root, "geocoder_replies").select(
        "reply_id", "fod_id", county_from_json("reply").alias("county"))
    return replies.where(F.col("county").isNotNull() & (F.col("county") != NOT_AVAILABLE))


UNRESOLVED_FILTER_SQL = f"""
SELECT * FROM (SELECT reply_id, fod_id, {_SQL_REPLY_COUNTY} AS county FROM geocoder_replies)
WHERE county IS NOT NULL AND county <> 'NA'
"""


def fire_geocode_fill(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing fire counties from the latest stored geocoder reply."""
    fires = large_fires(_reports(spark, root)).where(F.col("fips_name").isNull()).select(
        "fod_id", "reported_at", "state")
    replies = read_table(spark, root, "geocoder_replies")
    latest = (replies.groupBy("fod_id")
              .agg(F.max_by("reply", F.struct("fetched_at", "reply_id")).alias("reply")))
    named = (fires.join(latest, "fod_id")
             .select("fod_id", "reported_at", "state", county_from_json("reply").alias("county"))
             .where(F.col("county").isNotNull() & (F.col("county") != NOT_AVAILABLE)))
    joined = attach_fips(named, read_table(spark, root, "county_crosswalk"),
                         state="state", name="county")
    return joined.select("fod_id", "reported_at", "county", "STCOUNTYFP")


FIRE_GEOCODE_FILL_SQL = f"""
WITH f AS (SELECT fod_id, reported_at, state FROM fire_reports
           WHERE {_SQL_LARGE} AND fips_name IS NULL),
r AS (SELECT fod_id, arg_max(reply, (fetched_at, reply_id)) AS reply
      FROM geocoder_replies GROUP BY fod_id),
n AS (SELECT f.fod_id, f.reported_at, f.state,
             {_sql_reply_county('r.reply')} AS county
      FROM f JOIN r ON f.fod_id = r.fod_id)
SELECT n.fod_id, n.reported_at, n.county, c.STCOUNTYFP
FROM n JOIN ({_SQL_COUNTIES}) c ON n.state = c.STATE AND {_sql_key('n.county')} = c.COUNTY
WHERE n.county IS NOT NULL AND n.county <> 'NA'
"""


def geocode_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Stored geocoder county against the boundary lookup for every reply."""
    replies = read_table(spark, root, "geocoder_replies").select(
        "reply_id", "fod_id", "latitude", "longitude",
        county_from_json("reply").alias("reply_county"))
    located = geo.reverse_geocode(replies, read_table(spark, root, "county_shapes"))
    shape = F.when(F.col("countyname") != NOT_AVAILABLE, F.col("countyname"))
    return located.select(
        "reply_id", "fod_id", "reply_county", shape.alias("shape_county"),
        F.coalesce((F.col("reply_county") == shape) & (F.col("reply_county") != "ERROR"),
                   F.lit(False)).alias("agree"))


GEOCODE_AGREEMENT_SQL = f"""
WITH b AS ({_sql_located('geocoder_replies')}),
r AS (SELECT reply_id, fod_id, latitude, longitude, {_SQL_REPLY_COUNTY} AS reply_county
      FROM geocoder_replies)
SELECT r.reply_id, r.fod_id, r.reply_county, b.countyname AS shape_county,
       coalesce(r.reply_county = b.countyname AND r.reply_county <> 'ERROR', false) AS agree
FROM r LEFT JOIN b ON r.latitude = b.lat AND r.longitude = b.lon
"""


# ------------------------------------------------------ current fire records

def fire_report_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current record per fire: the report with the latest reported_at."""
    return latest_per_key(_reports(spark, root), ["fod_id"], ["reported_at"])


FIRE_REPORT_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY fod_id ORDER BY reported_at DESC) AS rn
  FROM fire_reports) WHERE rn = 1
"""


def fire_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fires, burned acres and large fires per state, year and cause."""
    current = fire_report_upsert(spark, root)
    return (current.groupBy("state", "fire_year", "stat_cause_descr")
            .agg(F.count(F.lit(1)).alias("fires"), F.sum("fire_size").alias("acres"),
                 F.count_if(F.col("fire_size") >= LARGE_FIRE_ACRES).alias("large")))


FIRE_SEASON_SUMMARY_SQL = f"""
SELECT state, fire_year, stat_cause_descr, count(*) AS fires, sum(fire_size) AS acres,
       count(*) FILTER (WHERE fire_size >= {LARGE_FIRE_ACRES}) AS large
FROM ({FIRE_REPORT_UPSERT_SQL}) GROUP BY 1, 2, 3
"""


# -------------------------------------------------------------- validation

def fire_reasons(reports: DataFrame) -> DataFrame:
    """Reports with ``reason``: the first failed check, NULL when clean."""
    lat, lon = F.col("latitude"), F.col("longitude")
    year, doy = F.col("fire_year"), F.col("discovery_doy")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days = F.when(leap, 366).otherwise(365)
    cls = F.col("fire_size_class")
    good_class = (F.coalesce(cls.rlike(r"^[A-G]\z"), F.lit(False))
                  & (cls == size_class_of(F.col("fire_size"))))
    reason = (F.when(lat.isNull() | lon.isNull() | ~lat.between(-90, 90)
                     | ~lon.between(-180, 180), "coordinates")
              .when(year.isNull() | doy.isNull() | ~doy.between(F.lit(1), days), "date")
              .when(~F.coalesce(good_class, F.lit(False)), "size_class")
              .when(~F.coalesce(F.col("state").rlike(r"^[A-Z]{2}\z"), F.lit(False)), "state"))
    return reports.withColumn("reason", reason)


def fire_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every report with the first check it fails, NULL when clean."""
    return fire_reasons(_reports(spark, root)).select("fod_id", "reported_at", "reason")


FIRE_VALIDATION_SQL = """
SELECT fod_id, reported_at, CASE
  WHEN latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90
    OR longitude NOT BETWEEN -180 AND 180 THEN 'coordinates'
  WHEN fire_year IS NULL OR discovery_doy IS NULL OR discovery_doy < 1
    OR discovery_doy > CASE WHEN (fire_year % 4 = 0 AND fire_year % 100 <> 0)
                              OR fire_year % 400 = 0 THEN 366 ELSE 365 END THEN 'date'
  WHEN fire_size_class IS NULL OR NOT regexp_full_match(fire_size_class, '[A-G]')
    OR fire_size_class <> CASE WHEN fire_size <= 0.25 THEN 'A' WHEN fire_size <= 10 THEN 'B'
         WHEN fire_size <= 100 THEN 'C' WHEN fire_size <= 300 THEN 'D'
         WHEN fire_size <= 1000 THEN 'E' WHEN fire_size <= 5000 THEN 'F' ELSE 'G' END
    THEN 'size_class'
  WHEN state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}') THEN 'state'
  END AS reason
FROM fire_reports
"""


def run_fire_validation(spark: SparkSession, root: str, clean_target: str,
                        quarantine_target: str, mode: str = "errorifexists") -> DataFrame:
    """Write clean reports and whole failing reports (with their reason) to two
    tables, and return the number of rows per reason (NULL = clean)."""
    checked = fire_reasons(_reports(spark, root))
    return write_checked(checked, clean_target, quarantine_target, mode)


# ------------------------------------------------------------------ hotspots

def _county_acres(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    cleansed = fire_cleanse(spark, root)
    aggs = [F.sum("FIRE_SIZE").alias("acres"), F.count_distinct("FOD_ID").alias("fire_count"),
            F.min("COUNTYNAME").alias("COUNTYNAME")]
    if "STATE" not in keys:
        aggs.append(F.min("STATE").alias("STATE"))
    return cleansed.groupBy(*keys).agg(*aggs)


def fire_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Top ten counties nationally by acres burned in cleansed large fires."""
    per_county = _county_acres(spark, root, ["STCOUNTYFP"])
    best = top_k(per_county, [F.col("acres").desc(), F.col("STCOUNTYFP").asc()], 10)
    return best.select("rank", "STCOUNTYFP", "COUNTYNAME", "STATE", "fire_count", "acres")


_SQL_COUNTY_ACRES = f"""SELECT {{keys}}, sum(FIRE_SIZE) AS acres,
       count(DISTINCT FOD_ID) AS fire_count, min(COUNTYNAME) AS COUNTYNAME{{state}}
FROM ({FIRE_CLEANSE_SQL}) GROUP BY {{keys}}"""

FIRE_HOTSPOTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY acres DESC, STCOUNTYFP) AS INTEGER) AS rank,
         STCOUNTYFP, COUNTYNAME, STATE, fire_count, acres
  FROM ({_SQL_COUNTY_ACRES.format(keys='STCOUNTYFP', state=', min(STATE) AS STATE')}))
WHERE rank <= 10
"""


def fire_hotspots_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Top ten counties by acres burned within each state."""
    per_county = _county_acres(spark, root, ["STATE", "STCOUNTYFP"])
    best = top_k_per_group(per_county, ["STATE"],
                           [F.col("acres").desc(), F.col("STCOUNTYFP").asc()], 10)
    return best.select("STATE", "rank", "STCOUNTYFP", "COUNTYNAME", "fire_count", "acres")


FIRE_HOTSPOTS_BY_STATE_SQL = f"""
SELECT * FROM (
  SELECT STATE, CAST(row_number() OVER (PARTITION BY STATE ORDER BY acres DESC, STCOUNTYFP)
                     AS INTEGER) AS rank,
         STCOUNTYFP, COUNTYNAME, fire_count, acres
  FROM ({_SQL_COUNTY_ACRES.format(keys='STATE, STCOUNTYFP', state='')}))
WHERE rank <= 10
"""


# Score from which a county counts as hot: about one in forty by chance.
HOT_SCORE = 1.96


def hotspot_scores(acres: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Getis-Ord Gi* of each county: how far its neighbourhood lies above the mean.

    ``acres`` has one row per county (STCOUNTYFP, acres), ``adjacency`` each pair of
    neighbours once. A county belongs to its own neighbourhood. The score is NULL
    where it is undefined: all counties equal, or all of them neighbours.
    """
    both = adjacency.select(F.col("county_a").alias("STCOUNTYFP"), F.col("county_b").alias("near")).union(
        adjacency.select("county_b", "county_a")).union(acres.select("STCOUNTYFP", "STCOUNTYFP"))
    around = both.join(acres.select(F.col("STCOUNTYFP").alias("near"), F.col("acres").alias("theirs")), "near")
    sums = around.groupBy("STCOUNTYFP").agg(F.sum("theirs").alias("total"), F.count(F.lit(1)).cast("int").alias("counties"))
    everywhere = Window.partitionBy(F.lit(0))  # one row per county
    w, n = F.col("counties"), F.count(F.lit(1)).over(everywhere)
    spread = F.sqrt(F.try_divide(n * w - w * w, n - 1)) * F.stddev_pop("acres").over(everywhere)
    excess = F.col("total") - w * F.avg("acres").over(everywhere)
    return acres.join(sums, "STCOUNTYFP").select("STCOUNTYFP", "acres", "counties", F.try_divide(excess, spread).alias("z"))


def fire_hotspot_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring counties where far more land burned than chance would explain.

    Every county has its score; hot ones that share borders are one cluster,
    named by its smallest code.
    """
    shapes = read_table(spark, root, "county_shapes")
    burned = fire_cleanse(spark, root).groupBy("STCOUNTYFP").agg(F.sum("FIRE_SIZE").alias("acres"))
    counties = shapes.select(F.col("stcountyfp").alias("STCOUNTYFP")).distinct()
    acres = counties.join(burned, "STCOUNTYFP", "left").na.fill(0.0, ["acres"])
    adjacency = geo.county_adjacency(shapes)
    ensure_checkpoint_dir(spark)
    scored = hotspot_scores(acres, adjacency).checkpoint()
    hot = scored.where(F.col("z") >= HOT_SCORE).select(F.col("STCOUNTYFP").alias("node"))
    edges = (adjacency.join(hot.withColumnRenamed("node", "county_a"), "county_a", "left_semi")
             .join(hot.withColumnRenamed("node", "county_b"), "county_b", "left_semi"))
    clusters = connected_components(hot, edges, src="county_a", dst="county_b")
    return scored.join(clusters.select(F.col("node").alias("STCOUNTYFP"), F.col("component").alias("cluster")),
                       "STCOUNTYFP", "left")
