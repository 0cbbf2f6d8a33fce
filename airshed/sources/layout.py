"""Laying a summary out so that readers of one county or one month skip most of it.

Parquet keeps the least and greatest value of each column per row group. Sorted
by date, a table answers a month quickly but not a county, and the other way
round. Along a Z-order curve, neighbouring rows are close in both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions import iso_date

# Bits per dimension: each is parted into 2 ** BITS steps.
BITS = 10


def z_order(x: Column, y: Column, bits: int = BITS) -> Column:
    """The bits of two whole numbers in turn, ``x`` first."""
    def spread(c: Column, shift: int) -> list[Column]:
        return [F.shiftleft(F.shiftright(c, i).bitwiseAND(1), 2 * i + shift) for i in range(bits)]
    return reduce(Column.bitwiseOR, spread(x.cast("long"), 1) + spread(y.cast("long"), 0))


def write_by_county_and_date(summary: DataFrame, target: str, files: int, mode: str = "errorifexists") -> None:
    """Write a stored summary to ``target`` in ``files`` files along a curve of county and date.

    Rows are dealt by range, so a busy county is split over files. Counties that
    are no number and dates that can't be read come first. ``summary`` is read
    twice, for the range of its values and to write it.
    """
    county, day = F.col("STCOUNTYFP").try_cast("int"), F.unix_date(iso_date("RECORD_DATE"))
    ends = summary.agg(F.min(county), F.max(county), F.min(day), F.max(day)).first()

    def step(c: Column, low: int | None, high: int | None) -> Column:
        width = max(1, (high or 0) - (low or 0))
        return F.coalesce(F.floor((c - F.lit(low or 0)) * ((1 << BITS) - 1) / width), F.lit(0))
    placed = summary.withColumn("_place", z_order(step(county, *ends[:2]), step(day, *ends[2:])))
    key = ["_place", "STCOUNTYFP", "RECORD_DATE"]
    placed.repartitionByRange(files, *key).sortWithinPartitions(*key).drop("_place").write.mode(mode).parquet(target)
