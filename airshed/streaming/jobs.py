"""Streaming jobs over landing folders of hourly samples and fire reports.

Each job reads a folder that new Parquet files land in, keeps its
aggregation state in Structured Streaming's checkpointed state store, and
upserts every micro-batch's changed keys into a change-log table. No
watermark is set: a sample landing months late still updates its
county-day, so state holds one entry per key ever seen (use the RocksDB
state store provider on a cluster).

State folders: ``<state_dir>/checkpoint`` (stream progress and state) and
``<state_dir>/table`` (the change log). Restarting with the same state_dir
resumes where the last run stopped, neither losing nor repeating a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions import fips, to_double
from airshed.operators.readings import SUMMARY_KEY, hourly_rollup
from airshed.plans.air import PM25_CODES
from airshed.streaming.changelog import current_rows, run_to_end

# Files taken per micro-batch from a landing folder.
FILES_PER_BATCH = 8
# Level (ug/m3) at which a single PM2.5 sample raises an alert.
ALERT_LEVEL = 55.5

FIRE_STREAM_COLUMNS = ["fod_id", "fire_size", "fire_size_class", "state", "fips_name",
                       "reported_at"]
ALERT_KEY = ["STCOUNTYFP", "date_local", "time_local"]


def landing_stream(spark: SparkSession, folder: str, schema: StructType,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files of a landing folder as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def hourly_rollup_stream(spark: SparkSession, folder: str, schema: StructType,
                         state_dir: str) -> DataFrame:
    """Keep the county-day summary current as hourly samples land.

    The aggregation is the batch roll-up itself applied to the stream, so
    the final table equals the batch result over all rows.
    """
    summary = hourly_rollup(landing_stream(spark, folder, schema))
    run_to_end(summary, f"{state_dir}/checkpoint", f"{state_dir}/table")
    return current_rows(spark, f"{state_dir}/table", SUMMARY_KEY, summary.schema)


def fire_upsert_stream(spark: SparkSession, folder: str, schema: StructType,
                       state_dir: str) -> DataFrame:
    """Keep one current row per fire as reports land: the latest report wins.

    An older report arriving after a newer one changes nothing, since the
    state keeps the row with the greatest reported_at.
    """
    reports = landing_stream(spark, folder, schema)
    latest = (reports.groupBy("fod_id")
              .agg(F.max_by(F.struct(*FIRE_STREAM_COLUMNS[1:]), "reported_at").alias("r"))
              .select("fod_id", *[F.col(f"r.{c}").alias(c) for c in FIRE_STREAM_COLUMNS[1:]]))
    run_to_end(latest, f"{state_dir}/checkpoint", f"{state_dir}/table")
    return current_rows(spark, f"{state_dir}/table", ["fod_id"], latest.schema)


def pm25_alerts(samples: DataFrame, level: float = ALERT_LEVEL,
                pcodes: tuple[str, ...] = PM25_CODES) -> DataFrame:
    """One alert per county and hour with a PM2.5 sample at or above ``level``."""
    value = to_double("sample_measurement")
    high = samples.where(F.col("parameter_code").isin(*pcodes) & (value >= level)).select(
        fips("state_code", "county_code").alias("STCOUNTYFP"), "date_local", "time_local",
        "site_num", "landed_at", value.alias("v"))
    return (high.groupBy(*ALERT_KEY)
            .agg(F.max("v").alias("peak"),
                 F.size(F.collect_set("site_num")).cast("long").alias("sites"),
                 F.min("landed_at").alias("first_landed_at")))


def pm25_alert_stream(spark: SparkSession, folder: str, schema: StructType,
                      state_dir: str, level: float = ALERT_LEVEL) -> DataFrame:
    """PM2.5 alerts kept current as samples land; late samples still count."""
    alerts = pm25_alerts(landing_stream(spark, folder, schema), level)
    run_to_end(alerts, f"{state_dir}/checkpoint", f"{state_dir}/table")
    return current_rows(spark, f"{state_dir}/table", ALERT_KEY, alerts.schema)


_NUM = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

PM25_ALERTS_SQL = f"""
WITH v AS (
  SELECT coalesce(state_code, '*') || coalesce(county_code, '*') AS STCOUNTYFP, date_local,
         time_local, site_num, landed_at,
         CASE WHEN regexp_full_match(trim(sample_measurement), {_NUM})
              THEN TRY_CAST(trim(sample_measurement) AS DOUBLE) END AS v
  FROM hourly_samples WHERE parameter_code IN ('88101', '88502'))
SELECT STCOUNTYFP, date_local, time_local, max(v) AS peak, count(DISTINCT site_num) AS sites,
       min(landed_at) AS first_landed_at
FROM v WHERE v >= {ALERT_LEVEL} GROUP BY 1, 2, 3
"""

FIRE_UPSERT_STREAM_SQL = """
SELECT fod_id, fire_size, fire_size_class, state, fips_name, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY fod_id ORDER BY reported_at DESC) AS rn
  FROM fire_reports) WHERE rn = 1
"""
