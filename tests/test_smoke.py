"""Smoke attribution and gap filling: hand-built rows and held-out errors."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from airshed.plans import smoke


def test_attribution_by_hand(spark):
    day = dt.date(2020, 8, 10)
    smoky = spark.createDataFrame([("06001", day)], "STCOUNTYFP string, RECORD_DATE date")
    centres = spark.createDataFrame([("06001", 37.0, -120.0)],
                                    "STCOUNTYFP string, c_lat double, c_lon double")
    fires = spark.createDataFrame([
        (1, day - dt.timedelta(1), 37.1, -120.0, 1000.0),   # close, recent, large
        (2, day - dt.timedelta(2), 37.0, -121.0, 1000.0),   # about 89 km away
        (3, day - dt.timedelta(9), 37.0, -120.0, 9000.0),   # started too long ago
        (4, day - dt.timedelta(1), 45.0, -120.0, 9000.0),   # too far
        (5, day + dt.timedelta(1), 37.0, -120.0, 9000.0),   # starts after the day
    ], "FOD_ID long, START date, LATITUDE double, LONGITUDE double, FIRE_SIZE double")
    got = smoke.attribute_smoke(smoky, fires, centres).orderBy("rank").collect()
    assert [r.FOD_ID for r in got] == [1, 2]
    assert math.isclose(sum(r.share for r in got), 1.0)
    assert got[0].days_after_start == 1 and got[0].distance_km < 12


def test_attribution_finds_all_fires_far_north_and_across_the_date_line(spark):
    day = dt.date(2020, 8, 10)
    smoky = spark.createDataFrame([("02001", day), ("02016", day)], "STCOUNTYFP string, RECORD_DATE date")
    centres = spark.createDataFrame([("02001", 68.0, -150.0), ("02016", 52.0, 179.5)],
                                    "STCOUNTYFP string, c_lat double, c_lon double")
    # At 68 degrees north, 7 degrees of longitude are about 290 km.
    fires = spark.createDataFrame(
        [(i, day, 68.0, -150.0 + d, 100.0) for i, d in enumerate((-7, -6, -4, -1, 1, 4, 6, 7))]
        + [(8, day, 68.0, -142.0, 100.0), (9, day, 52.0, -179.5, 100.0)],
        "FOD_ID long, START date, LATITUDE double, LONGITUDE double, FIRE_SIZE double")
    got = smoke.attribute_smoke(smoky, fires, centres).collect()
    assert sorted((r.STCOUNTYFP, r.FOD_ID) for r in got) == [("02001", i) for i in range(8)] + [("02016", 9)]


def test_gap_fill_follows_only_signals_that_have_held(spark):
    start = dt.date(2020, 1, 1)
    # A has ten-day episodes; in B each day differs from the next.
    rows = [("A", start + dt.timedelta(i), 10.0 + 20 * (i // 10 % 2), None, None) for i in range(40) if i != 15]
    rows += [("B", start + dt.timedelta(i), 10.0 + 20 * (i % 2), None, None) for i in range(40) if i != 15]
    days = spark.createDataFrame(rows, "STCOUNTYFP string, day date, pm25 double, pm10 double, daily double")
    adjacency = spark.createDataFrame([], "county_a string, county_b string")
    got = {r.STCOUNTYFP: r for r in smoke.fill_gaps(days, adjacency).collect()}
    assert got["A"].RECORD_DATE == got["B"].RECORD_DATE == start + dt.timedelta(15)
    assert got["A"].method == "nearby_days" and got["A"].estimate > 28
    assert got["B"].method == "county_mean" and math.isclose(got["B"].estimate, 770 / 39)


def test_gap_fill_holdout_report(spark, root):
    report = {r.method: r for r in smoke.gap_fill_holdout(spark, root).collect()}
    overall = report[None]
    assert overall.days > 0 and overall.mae <= 1.01 * overall.baseline_mae
    filled = smoke.pm25_gap_fill(spark, root)
    assert filled.where(F.col("estimate").isNull()).count() == 0
