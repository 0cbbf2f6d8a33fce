"""Streaming and incremental jobs end where the batch jobs end."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from airshed.operators.readings import hourly_rollup
from airshed.plans import air
from airshed.plans.incremental import hourly_rollup_incremental
from airshed.streaming import incremental, jobs
from tests.helpers import assert_same_rows


def _stage(spark, root, table, order, folder, batches=3):
    """Lay a table out as files landing in ``order`` order, batch by batch."""
    df = spark.read.parquet(f"{root}/{table}.parquet")
    cuts = incremental.landing_cuts(df.withColumnRenamed(order, "landed_at"), batches)
    lo = None
    for hi in cuts:
        part = df.where(F.col(order) <= F.lit(hi))
        if lo is not None:
            part = part.where(F.col(order) > F.lit(lo))
        part.write.mode("append").parquet(folder)
        lo = hi
    return df.schema


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rollup_stream_equals_batch_and_survives_restart(spark, small_root, tmp_path):
    src = str(tmp_path / "landing")
    schema = _stage(spark, small_root, "hourly_samples", "landed_at", src)
    state = str(tmp_path / "state")
    jobs.hourly_rollup_stream(spark, src, schema, state)
    # A restart with nothing new adds nothing.
    again = jobs.hourly_rollup_stream(spark, src, schema, state)
    assert_same_rows(again, air.HOURLY_COUNTY_DAY_SUMMARY_SQL, small_root)


def test_fire_stream_equals_upsert(spark, root, tmp_path):
    src = str(tmp_path / "fires")
    schema = _stage(spark, root, "fire_reports", "reported_at", src)
    out = jobs.fire_upsert_stream(spark, src, schema, str(tmp_path / "state"))
    assert_same_rows(out, jobs.FIRE_UPSERT_STREAM_SQL, root)


def test_alert_stream_equals_sql(spark, root, tmp_path):
    src = str(tmp_path / "samples")
    schema = _stage(spark, root, "hourly_samples", "landed_at", src)
    out = jobs.pm25_alert_stream(spark, src, schema, str(tmp_path / "state"))
    assert_same_rows(out, jobs.PM25_ALERTS_SQL, root)


def test_incremental_equals_batch(spark, root):
    assert_same_rows(hourly_rollup_incremental(spark, root), air.HOURLY_COUNTY_DAY_SUMMARY_SQL,
                     root)


def test_incremental_restart_does_not_double_count(spark, small_root, tmp_path):
    samples = spark.read.parquet(f"{small_root}/hourly_samples.parquet")
    cuts = incremental.landing_cuts(samples, 3)
    state = str(tmp_path / "state")
    incremental.incremental_rollup(spark, samples, state, cuts[:1])
    # A stop and restart, replaying the first cut and going on.
    incremental.incremental_rollup(spark, samples, state, cuts)
    assert not incremental.apply_batch(spark, samples, state, cuts[0] - dt.timedelta(days=1))
    assert_same_rows(incremental.current_summary(spark, state),
                     air.HOURLY_COUNTY_DAY_SUMMARY_SQL, small_root)


def test_rollup_stream_resumes_across_landings(spark, small_root, tmp_path):
    samples = spark.read.parquet(f"{small_root}/hourly_samples.parquet")
    cut = incremental.landing_cuts(samples, 2)[0]
    src, state = str(tmp_path / "landing"), str(tmp_path / "state")
    samples.where(F.col("landed_at") <= F.lit(cut)).write.parquet(src, mode="append")
    jobs.hourly_rollup_stream(spark, src, samples.schema, state)
    # More files land after the stream stopped; the restart picks up only them.
    samples.where(F.col("landed_at") > F.lit(cut)).write.parquet(src, mode="append")
    out = jobs.hourly_rollup_stream(spark, src, samples.schema, state)
    assert_same_rows(out, air.HOURLY_COUNTY_DAY_SUMMARY_SQL, small_root)


def test_fire_stream_with_rocksdb_state(spark, small_root, tmp_path):
    from airshed.session import ROCKSDB_STATE_STORE
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        src = str(tmp_path / "fires")
        schema = _stage(spark, small_root, "fire_reports", "reported_at", src)
        out = jobs.fire_upsert_stream(spark, src, schema, str(tmp_path / "state"))
        assert_same_rows(out, jobs.FIRE_UPSERT_STREAM_SQL, small_root)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def test_incremental_rewrites_only_touched_months(spark, small_root, tmp_path):
    samples = spark.read.parquet(f"{small_root}/hourly_samples.parquet")
    state = str(tmp_path / "state")
    first_cut = incremental.landing_cuts(samples, 2)[0]
    incremental.apply_batch(spark, samples, state, first_cut)
    # A later batch holding one sample of one old county-day.
    late = samples.orderBy("landed_at").limit(1).withColumn(
        "landed_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    landed = samples.where(F.col("landed_at") <= F.lit(first_cut)).unionByName(late)
    summary = tmp_path / "state" / "summary"
    first = set(summary.iterdir())
    incremental.apply_batch(spark, landed, state, dt.datetime(2030, 1, 2))
    second, = set(summary.iterdir()) - first
    changed = {p.name for p in second.iterdir() if p.name.startswith("month=")}
    # The late sample's month, and those of rows that share the applied landing
    # time, which is read again.
    again = (landed.where(F.col("landed_at") >= F.lit(first_cut))
             .select(F.substring("date_local", 1, 7).alias("m")).distinct().collect())
    assert changed == {f"month={r.m}" for r in again}


def test_readers_see_committed_batches_only(spark, small_root, tmp_path):
    samples = spark.read.parquet(f"{small_root}/hourly_samples.parquet")
    state = str(tmp_path / "state")
    incremental.apply_batch(spark, samples, state, incremental.landing_cuts(samples, 2)[0])
    before = sorted(map(str, incremental.current_summary(spark, state).collect()))
    # A batch that stopped before its commit leaves only its months.
    done, = (tmp_path / "state" / "summary").iterdir()
    shutil.copytree(done, done.with_name("batch=bstopped"))
    assert sorted(map(str, incremental.current_summary(spark, state).collect())) == before


def test_incremental_keeps_rows_that_share_a_cut(spark, small_root, tmp_path):
    samples = spark.read.parquet(f"{small_root}/hourly_samples.parquet").limit(60)
    cut = dt.datetime(2030, 1, 1)
    tied = samples.withColumn("landed_at", F.lit(cut).cast("timestamp_ntz")).orderBy("site_num", "time_local")
    state = str(tmp_path / "state")
    incremental.apply_batch(spark, tied.limit(20), state, cut)
    incremental.apply_batch(spark, tied, state, cut)
    got = incremental.current_summary(spark, state)
    want = hourly_rollup(tied)
    assert got.select("RECORD_DATE", "STCOUNTYFP", "MEAN").exceptAll(
        want.select("RECORD_DATE", "STCOUNTYFP", "MEAN")).count() == 0 and got.count() == want.count()
    want = air.aq_hourly_rollup(spark, small_root).limit(0)
    got = incremental.current_summary(spark, state)
    assert got.columns == want.columns


def test_incremental_reads_each_landing_once_and_keeps_dates_without_text(spark, tmp_path):
    import datetime as dt

    from airshed.operators.readings import hourly_rollup
    from airshed.streaming.incremental import apply_batch, current_summary
    at = [dt.datetime(2020, 1, d) for d in (1, 2, 3)]
    # Made-up samples; the last one shares its landing time with the end of the first batch.
    rows = [("06", "001", f"000{i % 3}", "1.5", "2", day, "88101", "P", "S", "C", value, at[k])
            for i, (day, value, k) in enumerate([("2020-01-01", "1", 0), ("2020-01-01", "4", 1), ("", "7", 0),
                                                 ("2020-02-01", "n/a", 1), ("", "2", 2), ("2020-01-01", "9", 1)])]
    schema = ("state_code string, county_code string, site_num string, latitude string, longitude string, "
              "date_local string, parameter_code string, parameter_name string, state_name string, county_name string, "
              "sample_measurement string, landed_at timestamp_ntz")
    state = str(tmp_path / "state")
    assert apply_batch(spark, spark.createDataFrame(rows[:5], schema), state, at[1])
    # What landed earlier is gone from the table that later batches get: it must not be needed.
    later = spark.createDataFrame([r for r in rows if r[-1] >= at[1]], schema)
    assert apply_batch(spark, later, state, at[1]) and apply_batch(spark, later, state, at[2])
    assert not apply_batch(spark, later, state, at[0])
    want = hourly_rollup(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, current_summary(spark, state).collect())) == sorted(map(str, want))
    assert {r.RECORD_DATE for r in want} == {"", "2020-01-01", "2020-02-01"}
