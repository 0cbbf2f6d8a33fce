"""Smoke reach, people reached, the combined series and restatements."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from airshed.operators.readings import hourly_rollup
from airshed.plans import analytics, impact, monitors, smoke
from tests.helpers import assert_same_rows

DAY = dt.date(2020, 8, 20)


def after(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


@pytest.mark.parametrize("folder", ["root", "odd_root"])
@pytest.mark.parametrize("job, sql", [(impact.pm25_combined, impact.PM25_COMBINED_SQL),
                                      (impact.summary_restatements, impact.SUMMARY_RESTATEMENTS_SQL)])
def test_same_rows_as_sql(spark, request, folder, job, sql):
    where = request.getfixturevalue(folder)
    assert_same_rows(job(spark, where), sql, where)


def test_people_count_by_each_fires_share(spark):
    causes = spark.createDataFrame(
        [("A", DAY, 1, 0.25), ("A", DAY, 2, 0.75), ("A", after(1), 1, 1.0), ("B", DAY, 1, 1.0), ("C", DAY, 3, 1.0),
         ("D", DAY, None, None)], "STCOUNTYFP string, RECORD_DATE date, fod_id long, share double")
    reports = spark.createDataFrame([(1, "ONE", "CA", 500.0), (2, None, "CA", 100.0), (3, "X", "OR", 900.0)],
                                    "fod_id long, fire_name string, state string, fire_size double")
    people = spark.createDataFrame([("A", 2020, 1000), ("A", 2019, 7), ("D", 2020, 9)],
                                   "STCOUNTYFP string, year int, population long")
    got = impact.people_per_fire(causes, reports, people).orderBy("fod_id").collect()
    assert [tuple(r) for r in got] == [(1, "ONE", "CA", 500.0, 2, 3, 1250.0), (2, None, "CA", 100.0, 1, 1, 750.0),
                                       (3, "X", "OR", 900.0, 1, 1, None)]


def test_person_days_add_up_to_the_people_of_explained_days(spark, root):
    total = impact.fire_population_impact(spark, root).agg(F.sum("person_days")).first()[0]
    explained = monitors.smoke_attribution_scored(spark, root).where("fod_id is not null").select(
        "STCOUNTYFP", "RECORD_DATE").distinct()
    people = spark.read.parquet(f"{root}/county_population.parquet").withColumnRenamed("stcountyfp", "STCOUNTYFP")
    want = (explained.withColumn("year", F.year("RECORD_DATE")).join(people, ["STCOUNTYFP", "year"])
            .agg(F.sum("population")).first()[0])
    assert want and math.isclose(total, want, rel_tol=1e-9)


def test_change_is_measured_against_the_weeks_before(spark):
    days = [("A", after(n), 10.0, 37.0, -120.0) for n in (-14, -1)] + [
        ("A", after(-15), 999.0, 37.0, -120.0), ("A", after(0), 14.0, 37.0, -120.0),
        ("A", after(14), 11.0, 37.0, None), ("A", after(15), 999.0, 37.0, -120.0),
        ("B", after(-2), 5.0, 37.0, -121.0), ("B", after(0), 5.0, 37.0, -121.0),   # 89 km west of A
        ("C", after(0), 50.0, 37.0, -120.0), ("D", after(-1), 1.0, None, None), ("D", after(0), 9.0, None, None)]
    table = spark.createDataFrame(days, "STCOUNTYFP string, RECORD_DATE date, pm25 double, c_lat double, c_lon double")
    fires = spark.createDataFrame([(DAY, 37.0, -120.0), (DAY, 37.0, -120.0), (DAY, 38.6, -120.0), (DAY, 45.0, -120.0)],
                                  "START date, LATITUDE double, LONGITUDE double")
    got = {(r.band_km, r.days): (r.county_days, r.pm25_change)
           for r in impact.change_after_fires(table, fires).collect()}
    # Two fires lie in A and 89 km from B; the third is 178 km from A and 198 km from B.
    assert got == {(50, 0): (2, 4.0), (50, 14): (2, 1.0), (100, 0): (2, 0.0), (200, 0): (2, 2.0), (200, 14): (1, 1.0)}


def test_reach_equals_every_pair_compared(spark, small_root):
    """The same measure in plain Python over all pairs of fires and counties."""
    days = monitors.pm25_days(monitors.all_samples(spark, small_root)).where("STCOUNTYFP rlike '^[0-9]{5}$'")
    points = monitors.large_fire_points(spark, small_root).select("START", "LATITUDE", "LONGITUDE").collect()
    county: dict[str, list] = {}
    for r in days.collect():
        county.setdefault(r.STCOUNTYFP, []).append(r)

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * smoke.EARTH_KM * math.asin(min(1, math.sqrt(h)))
    want: dict[tuple, list] = {}
    for rows in county.values():
        lat, lon = mean(r.c_lat for r in rows), mean(r.c_lon for r in rows)
        for fire in points if lat is not None and lon is not None else []:
            far = km(lat, lon, fire.LATITUDE, fire.LONGITUDE)
            since = [((r.RECORD_DATE - fire.START).days, r.pm25) for r in rows]
            usual = mean(v for n, v in since if -14 <= n < 0)
            for n, v in since if far <= 300 and usual is not None else []:
                if 0 <= n <= 14:
                    want.setdefault((min(b for b in impact.BANDS_KM if far <= b), n), []).append(v - usual)
    got = {(r.band_km, r.days): (r.county_days, r.pm25_change) for r in impact.smoke_reach(spark, small_root).collect()}
    assert got.keys() == want.keys()
    for key, (n, change) in got.items():
        assert n == len(want[key]) and math.isclose(change, mean(want[key]), rel_tol=1e-9, abs_tol=1e-9)


def test_other_monitors_follow_the_line_of_common_days(spark):
    schema = "PCODE string, RECORD_DATE string, STCOUNTYFP string, MEAN double"
    both = [(code, f"2020-01-0{d}", "A", m) for d, pair in ((1, (5.0, 2.0)), (2, (9.0, 4.0)))
            for code, m in zip(("88101", "88502"), pair)]
    alone = [("88502", "2020-01-03", "A", 10.0), ("88101", "2020-01-03", "B", 7.0), ("88502", "2020-02-30", "A", 1.0),
             ("88502", "2020-01-04", "A", None), ("44201", "2020-01-05", "A", 1.0)]
    report = Observation()
    got = impact.combine_methods(spark.createDataFrame(both + alone, schema), report)
    values = {(r.STCOUNTYFP, r.RECORD_DATE.day): (round(r.pm25, 9), r.method) for r in got.collect()}
    assert values == {("A", 1): (5.0, "frm"), ("A", 2): (9.0, "frm"), ("A", 3): (21.0, "nonfrm"), ("B", 3): (7.0, "frm")}
    assert report.get["pairs"] == 2 and math.isclose(report.get["slope"], 2) and report.get["mean_abs_error"] < 1e-9
    # A single pair has no line.
    got = impact.combine_methods(spark.createDataFrame(both[:2] + alone[:1], schema))
    assert {(r.pm25, r.method) for r in got.collect()} == {(5.0, "frm"), (10.0, "nonfrm")}
    assert impact.combine_methods(spark.createDataFrame([], schema)).count() == 0


def test_the_last_restatement_is_the_mean_of_latest_revisions(spark, odd_root):
    last = impact.summary_restatements(spark, odd_root).groupBy("PCODE", "RECORD_DATE", "STCOUNTYFP").agg(
        F.max_by("mean", "published").alias("mean"))
    latest = hourly_rollup(analytics.hourly_latest_revision(spark, odd_root))
    joined = last.join(latest.select("PCODE", "RECORD_DATE", "STCOUNTYFP", "MEAN").withColumnRenamed("MEAN", "want"),
                       ["PCODE", "RECORD_DATE", "STCOUNTYFP"], "full")
    assert joined.where("not (mean <=> want or abs(mean - want) < 1e-6)").count() == 0 and joined.count() > 0
