"""Analyses of all monitors on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from airshed.functions.aqi import ozone_aqi, ozone_category
from airshed.plans import monitors

DAY = dt.date(2020, 8, 10)
DAYS = "STCOUNTYFP string, RECORD_DATE date, pm25 double"


def after(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def test_neighbours_fill_only_days_without_a_mean(spark):
    borders = spark.createDataFrame([("A", "B"), ("A", "C"), ("C", "D")], "county_a string, county_b string")
    days = spark.createDataFrame([
        ("B", DAY, 10.0), ("C", DAY, 20.0),                         # A and D are unknown
        ("A", after(1), 12.0), ("B", after(1), 10.0), ("C", after(1), 20.0),
    ], DAYS)
    report = Observation()
    got = {(r.STCOUNTYFP, r.RECORD_DATE): r[2:] for r in
           monitors.fill_from_neighbours(days, borders, report).collect()}
    assert got == {("A", DAY): (15.0, 2, 1, 3.0),                   # |15 - 12| on the next day
                   ("D", DAY): (20.0, 1, 0, None), ("D", after(1)): (20.0, 1, 0, None)}
    # The next day gives A 15 for 12, B 12 for 10 and C 12 for 20.
    assert report.get["error_days"] == 3 and math.isclose(report.get["mean_abs_error"], 13 / 3)


SAMPLES = ("state_code string, county_code string, site_num string, parameter_code string, poc int, "
           "date_local string, time_local string, sample_measurement string, landed_at timestamp")


def ozone(day: dt.date, hour: int, value: str | None, landed: int = 1, county: str = "001"):
    return ("06", county, "0001", "44201", 1, day.isoformat(), f"{hour:02d}:00", value, dt.datetime(2021, 1, landed))


def test_ozone_means_cross_midnight_and_need_six_values(spark):
    rows = [ozone(DAY, h, "0.060") for h in (22, 23)] + [ozone(after(1), h, "0.080") for h in range(4)]
    rows += [ozone(after(1), 3, "0.100", landed=2),                 # a later revision replaces 0.080
             ozone(DAY, 5, "n/a"), ozone(DAY, 6, None),
             *[ozone(DAY, h, "0.050", county="003") for h in range(5)],      # five values are too few
             *[ozone(DAY, h, "0.050", county="3") for h in range(8)]]        # not a five-digit county
    got = monitors.ozone_days(spark.createDataFrame(rows, SAMPLES)).collect()
    # (2 * 0.060 + 3 * 0.080 + 0.100) / 6 = 0.07667, cut to 0.076.
    assert [tuple(r) for r in got] == [("06001", DAY, 0.076, 119, "Unhealthy for Sensitive Groups")]


def test_an_ozone_mean_may_begin_before_its_first_value(spark):
    rows = [ozone(after(1), h, "0.040") for h in range(6)]
    got = monitors.ozone_days(spark.createDataFrame(rows, SAMPLES)).collect()
    # The spans that begin at 22:00 and 23:00 hold all six values too.
    assert sorted(r.RECORD_DATE for r in got) == [DAY, after(1)]


@pytest.mark.parametrize("thousandths, index, name", [
    (None, None, None), (-3, 0, "Good"), (0, 0, "Good"), (27, 25, "Good"), (54, 50, "Good"), (55, 51, "Moderate"),
    (70, 100, "Moderate"), (85, 150, "Unhealthy for Sensitive Groups"), (105, 200, "Unhealthy"),
    (200, 300, "Very Unhealthy"), (294, 399, "Hazardous")])
def test_ozone_index_at_band_edges(spark, thousandths, index, name):
    c = F.lit(thousandths).cast("long")
    assert tuple(spark.range(1).select(ozone_aqi(c), ozone_category(c)).first()) == (index, name)


def test_causes_are_ranked_and_unexplained_days_stay(spark):
    smoky = spark.createDataFrame(
        [("06001", DAY, 50.0, 37.0, -120.0), ("06003", DAY, 60.0, None, None), ("06005", DAY, 70.0, 60.0, -120.0)],
        DAYS + ", c_lat double, c_lon double")
    fires = spark.createDataFrame([
        (1, after(0), 37.0, -120.0, 100.0), (2, after(-1), 37.0, -120.0, 600.0),
        (3, after(-7), 37.0, -120.0, 800.0),                        # ties with fire 1
        (4, after(-8), 37.0, -120.0, 9e9), (5, after(1), 37.0, -120.0, 9e9), (6, DAY, 40.0, -120.0, 9e9),
    ], "fod_id long, START date, LATITUDE double, LONGITUDE double, fire_size double")
    got = monitors.rank_causes(smoky, fires).orderBy("STCOUNTYFP", "likelihood_rank").collect()
    assert [(r.fod_id, r.days, r.distance_km, r.score, r.share) for r in got] == [
        (2, 1, 0.0, 300.0, 0.6), (1, 0, 0.0, 100.0, 0.2), (3, 7, 0.0, 100.0, 0.2),
        (None,) * 5, (None,) * 5]
    assert [r.pm25 for r in got] == [50.0] * 3 + [60.0, 70.0]


def test_excess_is_measured_against_the_median_of_other_days(spark):
    days = spark.createDataFrame(
        [("A", after(0), 30.0), ("A", after(7), 4.0), ("A", after(8), 10.0), ("A", after(-1), 6.0),
         ("A", dt.date(2019, 8, 1), 100.0), ("A", dt.date(2018, 8, 1), 8.0), ("B", DAY, 50.0)], DAYS)
    starts = spark.createDataFrame([("A", DAY), ("A", DAY), ("B", DAY), ("C", DAY)], "STCOUNTYFP string, START date")
    people = spark.createDataFrame([("A", 2020, 1000)], "STCOUNTYFP string, year int, population long")
    got = monitors.excess_exposure(days, starts, people).orderBy("STCOUNTYFP").collect()
    # A's usual August level is 9: the median of 6, 8, 10 and 100.
    assert [tuple(r) for r in got] == [("A", 2020, 2, 2, 21.0, 1000, 21000.0), ("B", 2020, 1, 0, None, None, None)]


def test_forecast_uses_only_earlier_days_and_beats_repeating_them(spark, root):
    report = Observation()
    got = monitors.pm25_next_day_forecast(spark, root, report)
    rows = got.collect()
    assert rows and all(r.forecast is not None and r.TARGET_DATE.year >= 2021 for r in rows)
    assert report.get["error"] < 0.95 * report.get["repeat_error"]


def test_known_by_then_ignores_the_target_day(spark):
    none = spark.createDataFrame([], "STCOUNTYFP string, RECORD_DATE date, fire_load double")

    def features(last: float):
        rows = [("A", after(0), 10.0), ("A", after(1), 20.0), ("A", after(2), last), ("A", after(4), 5.0)]
        known = monitors.known_by_then(spark.createDataFrame(rows, DAYS), none)
        return [tuple(r) for r in known.orderBy("TARGET_DATE").select("TARGET_DATE", *monitors.FEATURES).collect()]
    assert features(30.0) == features(900.0) == [
        (after(1), 10.0, 10.0, 10.0, 0.0), (after(2), 20.0, 15.0, 15.0, 0.0)]


def test_forecast_without_earlier_days_is_the_level_so_far(spark):
    rows = [("A", dt.date(2021, 5, d), float(d)) for d in (1, 2, 3)]
    none = spark.createDataFrame([], "STCOUNTYFP string, RECORD_DATE date, fire_load double")
    known = monitors.known_by_then(spark.createDataFrame(rows, DAYS), none)
    got = monitors.forecast_next_day(known).orderBy("TARGET_DATE").collect()
    assert [(r.forecast, r.observed) for r in got] == [(1.0, 2.0), (1.5, 3.0)]


def test_neighbour_fill_reports_its_error_over_all_counties(spark, root):
    report = Observation()
    rows = monitors.pm25_gap_fill_neighbours(spark, root, report).collect()
    assert rows and report.get["error_days"] >= max(r.error_days for r in rows) > 0
    assert report.get["mean_abs_error"] > 0
