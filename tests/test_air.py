"""Air monitoring jobs against their SQL statements and hand-worked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airshed.operators.readings import county_day_rollup, hourly_rollup
from airshed.plans import air
from tests.helpers import assert_same_rows

ORACLE_CASES = [
    (air.aq_hourly_rollup, air.HOURLY_COUNTY_DAY_SUMMARY_SQL),
    (air.aq_daily_rollup, air.DAILY_COUNTY_DAY_SUMMARY_SQL),
    (air.aq_rollup_all, air.ALL_CATEGORIES_SUMMARY_SQL),
    (air.reduction_audit, air.REDUCTION_AUDIT_SQL),
    (air.aq_hourly_project, air.HOURLY_PROJECTION_SQL),
    (air.aq_daily_project, air.DAILY_PROJECTION_SQL),
    (air.site_count, air.SITE_COUNT_SQL),
    (air.distinct_centroid, air.DISTINCT_CENTROID_SQL),
    (air.fips_concat, air.FIPS_CONCAT_SQL),
    (air.lenient_cast, air.LENIENT_CAST_SQL),
    (air.granularity_route, air.GRANULARITY_ROUTE_SQL),
    (air.daily_hourly_agreement, air.DAILY_HOURLY_AGREEMENT_SQL),
    (air.site_inventory, air.SITE_INVENTORY_SQL),
    (air.site_day_completeness, air.SITE_DAY_COMPLETENESS_SQL),
    (air.late_arrival_audit, air.LATE_ARRIVAL_AUDIT_SQL),
    (air.county_monthly_air, air.COUNTY_MONTHLY_AIR_SQL),
    (air.pm25_rolling_week, air.PM25_ROLLING_WEEK_SQL),
    (air.worst_county_days, air.WORST_COUNTY_DAYS_SQL),
    (air.county_daily_aqi, air.COUNTY_DAILY_AQI_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", ORACLE_CASES[:4], ids=[c[0].__name__ for c in ORACLE_CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def test_hand_worked_group(spark):
    # Four readings of one county-day: distinct latitudes {1, 4}, longitudes
    # {1, 2, 6}, one NULL value.
    rows = [("1", 1.0, 1.0, 2.0), ("1", 1.0, 1.0, None), ("2", 1.0, 2.0, 4.0), ("3", 4.0, 6.0, 9.0)]
    df = spark.createDataFrame(rows, "SITE_NUM string, LATITUDE float, LONGITUDE float, VALUE float")
    df = df.select(F.lit("06").alias("STATE_CODE"), F.lit("029").alias("COUNTY_CODE"),
                   F.lit("S").alias("STATE_LONG"), F.lit("C").alias("COUNTY"), "*",
                   F.lit("2020-01-01").alias("RECORD_DATE"), F.lit("88101").alias("PCODE"))
    out = county_day_rollup(df, "VALUE", "VALUE").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.SITE_COUNT, r.LATITUDE, r.LONGITUDE, r.MEAN, r.MAX, r.REC_COUNT) == (3, 2.5, 3.0, 5.0, 9.0, 4)
    assert r.STCOUNTYFP == "06029"


def test_all_null_group(spark):
    df = spark.createDataFrame([(None, None, None, None)],
                               "SITE_NUM string, LATITUDE float, LONGITUDE float, VALUE float")
    df = df.select(F.lit(None).cast("string").alias("STATE_CODE"),
                   F.lit("013").alias("COUNTY_CODE"), F.lit("S").alias("STATE_LONG"),
                   F.lit("C").alias("COUNTY"), "*", F.lit("2020-01-01").alias("RECORD_DATE"),
                   F.lit("88101").alias("PCODE"))
    r = county_day_rollup(df, "VALUE", "VALUE").collect()[0]
    assert (r.SITE_COUNT, r.LATITUDE, r.LONGITUDE, r.MEAN, r.MAX, r.REC_COUNT) == (0, None, None, None, None, 1)
    assert r.STCOUNTYFP == "*013"


def test_rec_count_law(spark, root):
    summary = air.aq_hourly_rollup(spark, root)
    total = summary.agg(F.sum("REC_COUNT")).first()[0]
    assert total == spark.read.parquet(f"{root}/hourly_samples.parquet").count()
    assert summary.count() == summary.select("PCODE", "RECORD_DATE", "STCOUNTYFP").distinct().count()


def test_write_fails_on_existing_target(spark, small_root, tmp_path):
    target = str(tmp_path / "summary")
    audit = air.run_hourly_rollup(spark, small_root, target)
    assert audit["rows_in"] == spark.read.parquet(f"{small_root}/hourly_samples.parquet").count()
    assert audit["rows_out"] == spark.read.parquet(target).count()
    with pytest.raises(Exception):
        air.run_hourly_rollup(spark, small_root, target)
    air.run_hourly_rollup(spark, small_root, target, mode="overwrite")
    assert spark.read.parquet(target).count() == audit["rows_out"]


def test_rollup_all_partitioned_write(spark, small_root, tmp_path):
    target = str(tmp_path / "all")
    audit = {r.category: (r.rows_in, r.rows_out)
             for r in air.run_rollup_all(spark, small_root, target).collect()}
    one = next(iter(audit))
    part = spark.read.parquet(f"{target}/category={one}")
    assert part.count() == audit[one][1]


def test_single_shuffle_rollup(spark, root):
    plan = hourly_rollup(spark.read.parquet(f"{root}/hourly_samples.parquet"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_parquet_sink_round_trip(spark, small_root):
    back = air.parquet_sink(spark, small_root)
    direct = air.aq_hourly_rollup(spark, small_root)
    assert [(f.name, f.dataType) for f in back.schema] == \
        [(f.name, f.dataType) for f in direct.schema]
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_pm25_aqi_by_hand(spark):
    from airshed.functions.aqi import pm25_aqi, pm25_category
    vals = [(0.0,), (9.0,), (9.05,), (12.0,), (35.49,), (35.5,), (55.5,), (500.0,), (None,)]
    df = spark.createDataFrame(vals, "c double")
    got = [(r.a, r.k) for r in df.select(pm25_aqi(F.col("c")).alias("a"),
                                         pm25_category(F.col("c")).alias("k")).collect()]
    assert got == [(0, "Good"), (50, "Good"), (50, "Good"), (56, "Moderate"),
                   (100, "Moderate"), (101, "Unhealthy for Sensitive Groups"),
                   (151, "Unhealthy"), (848, "Hazardous"), (None, None)]


def test_iso_date_cases(spark):
    import datetime as dt

    from airshed.functions import iso_date
    texts = ["2020-02-29", "2021-02-29", "2020-13-01", "2020-1-05", "2020-01-05x", "", None,
             "2020-01-05\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(iso_date("t").alias("d")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None, None, None]


def test_site_inventory_compares_any_date_text_without_sorting_readings(spark, tmp_path):
    dates = {"0001": ["2020-02-01", "2020-10-03", "2019-12-31"], "0002": ["2020-02-30", "2020-02-28", "n/a", " 2021"],
             "0003": ["0000-01-01", "0001-01-01", "1582-10-10", "9999-12-31"]}
    rows = [("06", "013", site, "88101", d, "37.5", "-121", "C") for site, days in dates.items() for d in days]
    for name in ("hourly_samples", "daily_summaries"):
        spark.createDataFrame(rows, "state_code string, county_code string, site_num string, parameter_code string, "
                              "date_local string, latitude string, longitude string, county_name string"
                              ).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = air.site_inventory(spark, str(tmp_path))
    assert {r.site_num: (r.first_date, r.last_date, r.rows) for r in found.collect()} == {
        site: (min(days), max(days), 2 * len(days)) for site, days in dates.items()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    # A plan's lines go from the result down to the tables.
    assert plan.rindex("HashAggregate") > plan.rindex("SortAggregate")
