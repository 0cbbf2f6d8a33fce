"""Wildfire report operators: projection, size filter, county keys, FIPS join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import county_key, doy_to_date

# Size classes below D (under 100 acres) that the cleansing drops.
SMALL_SIZE_CLASSES = ("A", "B", "C")

# Parts into which rows are dealt before they are sorted; Spark merges small ones and
# splits large ones. Up to 200, it writes them without gathering rows in memory.
DEALT_PARTS = 200

# Columns of the cleansed fire table, in order.
CLEANSED_COLUMNS = [
    "FOD_ID", "FIRE_NAME", "FIRE_YEAR", "DISCOVERY_DOY", "START_DATE",
    "STAT_CAUSE_DESCR", "FIRE_SIZE", "FIRE_SIZE_CLASS", "LATITUDE",
    "LONGITUDE", "COUNTYNAME", "STCOUNTYFP", "STATE",
]


def project_fires(reports: DataFrame) -> DataFrame:
    """Fire columns the cleansing needs plus START_DATE; fips_name becomes COUNTY."""
    return reports.select(
        F.col("fod_id").alias("FOD_ID"), F.col("fire_name").alias("FIRE_NAME"),
        F.col("fire_year").alias("FIRE_YEAR"), F.col("discovery_doy").alias("DISCOVERY_DOY"),
        doy_to_date("fire_year", "discovery_doy").alias("START_DATE"),
        F.col("stat_cause_descr").alias("STAT_CAUSE_DESCR"),
        F.col("fire_size").alias("FIRE_SIZE"), F.col("fire_size_class").alias("FIRE_SIZE_CLASS"),
        F.col("latitude").alias("LATITUDE"), F.col("longitude").alias("LONGITUDE"),
        F.col("state").alias("STATE"), F.col("fips_name").alias("COUNTY"))


def large_fires(fires: DataFrame, size_class: str = "fire_size_class",
                exclude: tuple[str, ...] = SMALL_SIZE_CLASSES) -> DataFrame:
    """Keep rows whose size class is present and not exactly one of ``exclude``.

    The comparison is case-sensitive and untrimmed, so 'a', '' or 'H' pass.
    """
    c = F.col(size_class)
    return fires.where(c.isNotNull() & ~c.isin(*exclude))


def county_keys(crosswalk: DataFrame) -> DataFrame:
    """Distinct counties of the ZIP-level crosswalk with their match key."""
    return (crosswalk.select(F.col("state").alias("STATE"),
                             county_key("countyname").alias("COUNTY"),
                             F.col("countyname").alias("COUNTYNAME"),
                             F.col("stcountyfp").alias("STCOUNTYFP"))
            .distinct())


def attach_fips(fires: DataFrame, crosswalk: DataFrame, state: str = "STATE",
                name: str = "COUNTY") -> DataFrame:
    """Inner join on state and lossy county key to the distinct crosswalk counties.

    Unmatched fires vanish and a key shared by two counties of one state
    gives two rows. Spark picks a broadcast from the counties' size, so the fire
    side is not shuffled for this join.
    """
    counties = county_keys(crosswalk).select(
        F.col("STATE").alias("_cw_state"), F.col("COUNTY").alias("_cw_key"),
        "COUNTYNAME", "STCOUNTYFP")
    keyed = fires.withColumn("_key", county_key(name))
    joined = keyed.join(counties,
                        (keyed[state] == F.col("_cw_state")) & (F.col("_key") == F.col("_cw_key")),
                        "inner")
    return joined.drop("_key", "_cw_state", "_cw_key")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    A row_number window filtered to rank 1. Spark plans this with a partial
    window group limit before the shuffle: every map task keeps only its
    best row per key, so a key repeated millions of times (re-sent copies)
    reaches the shuffle as one row per task. Rows tied on ``order`` must be
    identical for the result to be unique; here ties are exact copies.
    (max_by over a struct of strings plans as a sort-based aggregate and
    measured slower.) The limit is on by default
    (spark.sql.optimizer.windowGroupLimitThreshold); keep it on.

    That limit sorts a task's rows, and a few compressed files can hold many.
    So rows are first dealt out evenly, which bounds what a task sorts; copies
    of a row meet there, and too many of them are split over tasks.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    even = df.hint("rebalance", DEALT_PARTS, *[F.col(c) for c in dict.fromkeys([*keys, *order])])
    return (even.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def size_class_of(acres: F.Column) -> F.Column:
    """Size class A-G from burned acres (each upper bound inclusive)."""
    return (F.when(acres <= 0.25, "A").when(acres <= 10, "B").when(acres <= 100, "C")
            .when(acres <= 300, "D").when(acres <= 1000, "E").when(acres <= 5000, "F")
            .otherwise("G"))
