"""County-day summaries as partial results that can be stored and merged.

A summary row cannot be updated from new readings: the mean has lost its count,
and the number of sites does not tell which ones they are. A state keeps what is
needed: sums, counts, extremes and the few distinct sites and coordinates of a
county-day. Merging the states of two batches gives the state of both, so a new
batch is reduced on its own and history is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import fips
from airshed.operators.readings import SUMMARY_COLUMNS, SUMMARY_KEY, distinct_mean_of

_SMALLEST = ["STATE_CODE", "COUNTY_CODE", "STATE_LONG", "COUNTY"]
_SETS = {"SITES": "SITE_NUM", "LATITUDES": "LATITUDE", "LONGITUDES": "LONGITUDE"}


def partial_states(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """One state per parameter, date and county (and ``extra_keys``).

    ``readings`` are those of ``routed_readings``: MEAN_IN feeds the mean, MAX_IN
    the maximum, and coordinates are text.
    """
    keyed = readings.withColumn("STCOUNTYFP", fips("STATE_CODE", "COUNTY_CODE"))
    return keyed.groupBy(*extra_keys, *SUMMARY_KEY).agg(
        *[F.min(c).alias(c) for c in _SMALLEST],
        *[F.collect_set(c).alias(name) for name, c in _SETS.items()],
        F.sum(F.col("MEAN_IN").cast("double")).alias("TOTAL"), F.count("MEAN_IN").alias("VALUES"),
        F.max("MAX_IN").alias("MAX"), F.count(F.lit(1)).alias("REC_COUNT"))


def merged_states(states: DataFrame, *extra_keys: str) -> DataFrame:
    """States of several batches as one state per key."""
    return states.groupBy(*extra_keys, *SUMMARY_KEY).agg(
        *[F.min(c).alias(c) for c in _SMALLEST],
        *[F.array_distinct(F.flatten(F.collect_set(name))).alias(name) for name in _SETS],
        F.sum("TOTAL").alias("TOTAL"), F.sum("VALUES").alias("VALUES"), F.max("MAX").alias("MAX"),
        F.sum("REC_COUNT").alias("REC_COUNT"))


def finished(states: DataFrame, *extra_keys: str) -> DataFrame:
    """The summary rows that merged states stand for, as the roll-ups return them."""
    return states.select(
        *extra_keys, *SUMMARY_KEY, *_SMALLEST, F.size("SITES").cast("long").alias("SITE_COUNT"),
        distinct_mean_of(F.col("LATITUDES")).alias("LATITUDE"),
        distinct_mean_of(F.col("LONGITUDES")).alias("LONGITUDE"),
        F.try_divide("TOTAL", "VALUES").alias("MEAN"), F.col("MAX").cast("float").alias("MAX"), "REC_COUNT",
    ).select(*extra_keys, *SUMMARY_COLUMNS)
