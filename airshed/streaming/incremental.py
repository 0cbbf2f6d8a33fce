"""Incremental county-day roll-up driven by landing time.

Each landing batch (rows with landed_at in [last applied, cut]) is reduced on its
own to partial states (``operators.states``). The county-days that it touched are
then merged from the states of all batches, so no reading is read twice but those
that landed at the very moment where a batch ends.

State under ``state_dir``:
    states/batch=<id>/edge=<e>/    partial states of a batch's own rows; those
                                   landed exactly at its end (edge=true) are read
                                   again by the next batch, which replaces them
    summary/batch=<id>/month=<m>/  the months of RECORD_DATE that a batch
                                   touched, written whole
    commits/                       (version, applied_upto, batch) rows,
                                   appended last; the commit is the
                                   switch-over point
A month's rows are those of the last committed batch that wrote it. Nothing is
overwritten, so readers never see a batch half done; a stop before the commit
leaves files that no one reads, and the next run redoes the batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.readings import SUMMARY_COLUMNS, SUMMARY_KEY, hourly_inputs, hourly_rollup
from airshed.operators.states import finished, merged_states, partial_states

MONTH = "month"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def last_commit(spark: SparkSession, state_dir: str) -> tuple[int, dt.datetime | None]:
    """(version, applied_upto) of the last committed batch; (0, None) if none."""
    commits = _read(spark, f"{state_dir}/commits")
    if commits is None:
        return 0, None
    row = commits.orderBy(F.col("version").desc()).select("version", "applied_upto").first()
    return (int(row["version"]), row["applied_upto"]) if row else (0, None)


def _committed(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Each month's rows from the last committed batch that wrote it."""
    written, commits = _read(spark, f"{state_dir}/summary"), _read(spark, f"{state_dir}/commits")
    if written is None or commits is None:
        return None
    latest = (written.select("batch", MONTH).distinct().join(commits, "batch")
              .groupBy(MONTH).agg(F.max_by("batch", "version").alias("batch")))
    return written.join(latest, ["batch", MONTH], "left_semi")


def current_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The summary as of the last committed batch."""
    version, _ = last_commit(spark, state_dir)
    if version == 0:
        raise ValueError(f"no batch has been applied under {state_dir}")
    summary = _committed(spark, state_dir)
    if summary is None:
        return hourly_rollup(spark.createDataFrame([], _EMPTY_SAMPLES)).select(*SUMMARY_COLUMNS)
    return summary.select(*SUMMARY_COLUMNS)


_EMPTY_SAMPLES = ("state_code string, county_code string, state_name string, "
                  "county_name string, site_num string, latitude string, longitude string, "
                  "date_local string, parameter_code string, parameter_name string, "
                  "sample_measurement string")


def _month(record_date: F.Column) -> F.Column:
    """The folder of a date's month; empty text has one too, which Spark would read back as NULL."""
    return F.when(record_date != "", F.substring(record_date, 1, 7)).otherwise("none")


def _earlier_states(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """States of the committed batches, without rows that the next batch reads again."""
    states, commits = _read(spark, f"{state_dir}/states"), _read(spark, f"{state_dir}/commits")
    if states is None or commits is None:
        return None
    return states.where("not edge").join(commits.select("batch"), "batch", "left_semi").drop("batch", "edge")


def apply_batch(spark: SparkSession, samples: DataFrame, state_dir: str,
                upto: dt.datetime) -> bool:
    """Apply rows landed since the last commit and up to ``upto``.

    ``samples`` is the landed table (it may hold rows landed later; they are
    ignored). Rows that share the last applied landing time may arrive after
    it was applied, so that time is read again. Returns False when a later time
    than ``upto`` is already applied.
    """
    version, applied = last_commit(spark, state_dir)
    if applied is not None and upto < applied:
        return False
    batch = samples.where(F.col("landed_at") <= F.lit(upto))
    if applied is not None:
        batch = batch.where(F.col("landed_at") >= F.lit(applied))
    name = f"b{uuid.uuid4().hex}"
    inputs = hourly_inputs(batch, (F.col("landed_at") == F.lit(upto)).alias("edge"))
    partial_states(inputs, "edge").write.partitionBy("edge").parquet(f"{state_dir}/states/batch={name}")
    own = _read(spark, f"{state_dir}/states/batch={name}")
    earlier, current = _earlier_states(spark, state_dir), _committed(spark, state_dir)
    if own is None:  # nothing landed
        rewritten = None
    elif earlier is None or current is None:
        rewritten = finished(merged_states(own))
    else:
        touched = own.select(*SUMMARY_KEY).distinct()
        known = earlier.join(touched, SUMMARY_KEY, "left_semi")
        fresh = finished(merged_states(known.unionByName(own.drop("edge"))))
        months = touched.select(_month(F.col("RECORD_DATE")).alias(MONTH)).distinct()
        kept = (current.join(months, MONTH, "left_semi")
                .join(touched, SUMMARY_KEY, "left_anti").select(*SUMMARY_COLUMNS))
        rewritten = kept.unionByName(fresh)
    if rewritten is not None:
        (rewritten.withColumn(MONTH, _month(F.col("RECORD_DATE")))
         .write.partitionBy(MONTH).parquet(f"{state_dir}/summary/batch={name}"))
    (spark.createDataFrame([(version + 1, upto, name)], "version long, applied_upto timestamp_ntz, batch string")
     .write.mode("append").parquet(f"{state_dir}/commits"))
    return True


def incremental_rollup(spark: SparkSession, samples: DataFrame, state_dir: str,
                       cuts: list[dt.datetime]) -> DataFrame:
    """Apply the landing batches ending at ``cuts`` in order; resumable."""
    for upto in sorted(cuts):
        apply_batch(spark, samples, state_dir, upto)
    return current_summary(spark, state_dir)


def landing_cuts(samples: DataFrame, batches: int = 4) -> list[dt.datetime]:
    """Cut points splitting the landed rows into about ``batches`` batches by
    landing time (approximate quantiles; the last cut is the latest landing)."""
    secs = samples.select(F.unix_micros(F.col("landed_at").cast("timestamp")).alias("t"))
    probs = [i / batches for i in range(1, batches)]
    qs = secs.approxQuantile("t", probs, 0.01) if probs else []
    last = secs.agg(F.max("t")).first()[0]
    epoch = dt.datetime(1970, 1, 1)
    return sorted({epoch + dt.timedelta(microseconds=int(q)) for q in [*qs, last]})
