"""Smoke-exposure jobs against their SQL statements."""

from __future__ import annotations

import pytest

from airshed.plans import exposure
from tests.helpers import assert_same_rows

ORACLE_CASES = [
    (exposure.smoke_days, exposure.SMOKE_DAYS_SQL),
    (exposure.population_impacted, exposure.POPULATION_IMPACTED_SQL),
    (exposure.smoke_person_days, exposure.SMOKE_PERSON_DAYS_SQL),
    (exposure.fire_pm25_lift, exposure.FIRE_PM25_LIFT_SQL),
    (exposure.unmonitored_fires, exposure.UNMONITORED_FIRES_SQL),
]
IDS = [c[0].__name__ for c in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", ORACLE_CASES[:2], ids=IDS[:2])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def test_smoke_day_rule_by_hand(spark):
    import datetime as dt
    readings = spark.createDataFrame([
        ("88101", "2020-07-01", "06001", 40.0),   # day of fire 1's start
        ("88101", "2020-07-08", "06001", 50.0),   # seventh day after: counts
        ("88101", "2020-07-09", "06001", 60.0),   # only fire 2 covers it
        ("88101", "2020-07-13", "06001", 65.0),   # past both windows
        ("88101", "2020-06-30", "06001", 70.0),   # before the start
        ("88101", "2020-07-03", "06001", 35.0),   # not above the level
        ("88502", "2020-07-02", "06001", 90.0),   # other parameter
        ("88101", "2020-07-02", "06003", 80.0),   # other county
    ], "PCODE string, RECORD_DATE string, STCOUNTYFP string, MEAN double")
    starts = spark.createDataFrame([
        (1, "06001", dt.date(2020, 7, 1)), (2, "06001", dt.date(2020, 7, 5)),
        (2, "06001", dt.date(2020, 7, 5))], "FOD_ID long, STCOUNTYFP string, START date")
    got = {(r.RECORD_DATE.isoformat(), r.PEAK_MEAN, r.FIRE_COUNT)
           for r in exposure.smoke_day_rows(readings, starts).collect()}
    assert got == {("2020-07-01", 40.0, 1), ("2020-07-08", 50.0, 2), ("2020-07-09", 60.0, 1)}


def test_people_reached_by_hand(spark):
    import datetime as dt
    days = spark.createDataFrame([
        ("06001", dt.date(2020, 7, 1)), ("06001", dt.date(2020, 7, 2)), ("06003", dt.date(2020, 7, 1)),
        ("41001", dt.date(2020, 7, 1)), ("06001", dt.date(2021, 7, 1)), ("99999", dt.date(2020, 7, 1)),
    ], "STCOUNTYFP string, RECORD_DATE date")
    population = spark.createDataFrame([
        ("06001", "CA", 2020, 100), ("06003", "CA", 2020, 10), ("41001", "OR", 2020, 7),
        ("06001", "CA", 2021, 110), ("06005", "CA", 2020, 5000),
    ], "STCOUNTYFP string, state string, year int, population long")
    assert {tuple(r) for r in exposure.people_reached(days, population).collect()} == {
        (2020, "CA", 2, 110), (2020, "OR", 1, 7), (2020, None, 3, 117), (2021, "CA", 1, 110), (2021, None, 1, 110)}
    assert {tuple(r) for r in exposure.person_days(days, population).collect()} == {
        ("06001", 2020, 2, 100, 200), ("06003", 2020, 1, 10, 10), ("41001", 2020, 1, 7, 7),
        ("06001", 2021, 1, 110, 110)}
