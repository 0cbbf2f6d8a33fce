"""From a published manifest and a folder of ZIP archives to county-day summaries.

One run lands what is new and brings the summaries up to date. All its output
carries the run's name, and nothing that an earlier run wrote is changed:

    landing/run=<run>/category=<c>/   one row per CSV line, all columns as text
    states/run=<run>/category=<c>/    those rows as mergeable partial summaries
    summary/run=<run>/category=<c>/   the whole summary of each category touched
    audit/run=<run>/                  rows in and out of those summaries
    ledger/                           every member met, with its status

The ledger is appended last, as one file. What a run has written counts only
once its rows are there, so a stop at any point leaves the store as it was and
the next run does the work again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import granularity, path_tail
from airshed.operators.readings import SUMMARY_COLUMNS, reduction_audit, routed_readings
from airshed.operators.states import finished, merged_states, partial_states
from airshed.plans.ingest import column_name, column_name_of, route_by_prefix
from airshed.session import fresh_folder
from airshed.sources.listing import list_store, read_manifest_csv
from airshed.sources.zip_store import archive_members, checked_members, member_lines_at

LEDGER_SCHEMA = ("version long, run string, category string, archive string, path string, member string, "
                 "status string, data_rows long")
SUMMARY_SCHEMA = ("category string, PCODE string, RECORD_DATE string, STCOUNTYFP string, STATE_CODE string, "
                  "COUNTY_CODE string, STATE_LONG string, COUNTY string, SITE_COUNT long, LATITUDE float, "
                  "LONGITUDE float, MEAN double, MAX float, REC_COUNT long")

# Columns that the roll-ups read, by table name; a member without them is quarantined.
LABELS = ["state_code", "county_code", "site_num", "parameter_code", "latitude", "longitude", "date_local",
          "state_name", "county_name"]
MEASURES = {"hourly": ["sample_measurement"], "daily": ["arithmetic_mean", "first_max_value"]}


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store; empty before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def ledger(spark: SparkSession, store: str) -> DataFrame:
    """Every member met so far: 'landed', 'quarantined', or 'known' when its category has that name already."""
    return stored_table(spark, f"{store}/ledger", LEDGER_SCHEMA)


def readable(header: F.Column, category: F.Column) -> F.Column:
    """Whether a header has all columns that the roll-up of its category reads."""
    names, kind = F.transform(header, column_name), granularity(category)
    def has(columns: list[str]) -> F.Column:
        return F.size(F.array_except(F.array(*map(F.lit, columns)), names)) == 0
    return F.when(kind == "hourly", has(LABELS + MEASURES["hourly"])).when(
        kind == "daily", has(LABELS + MEASURES["daily"])).otherwise(F.lit(True))


def new_members(spark: SparkSession, source: str, manifest: str, catalog: DataFrame, known: DataFrame) -> DataFrame:
    """(category, archive, path, member, header, data_rows, status) of members not in the ledger ``known``.

    Archives count when their file name is in the manifest and their path is not
    in the ledger. A category takes each member name once, from the first path in
    text order; only those members are unpacked.
    """
    published = read_manifest_csv(spark, manifest).distinct()
    stored = list_store(spark, source).select("path", path_tail("path").alias("file_name"))
    pending = stored.join(published, "file_name", "left_semi").join(known.select("path").distinct(), "path", "left_anti")
    routed = route_by_prefix(pending.withColumnRenamed("file_name", "archive"), catalog, "archive")
    members = routed.join(archive_members(routed), "path")
    taken = known.select("category", "member", F.lit(True).alias("taken")).distinct()
    place = F.row_number().over(Window.partitionBy("category", "member").orderBy("path"))
    met = members.withColumn("place", place).join(taken, ["category", "member"], "left").withColumn(
        "wanted", F.col("taken").isNull() & (F.col("place") == 1)).drop("taken", "place")
    folder = fresh_folder(spark, "new_members")
    met.write.parquet(folder)
    met = spark.read.parquet(folder)
    checked = checked_members(met.where("wanted"))
    status = F.when(~F.col("wanted"), "known").when(
        F.col("utf8") & readable(F.col("header"), F.col("category")), "landed").otherwise("quarantined")
    return met.join(checked, ["path", "member"], "left").select(
        "category", "archive", "path", "member", "header", F.when(F.col("wanted"), F.col("data_rows")).alias("data_rows"),
        status.alias("status"))


def land_members(members: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write the lines of landed members by category, each column as text under its table name."""
    names = {column_name_of(r.name) for r in members.select(F.explode("header").alias("name")).distinct().collect()}
    names -= {"", "category", "archive", "member", "line_no"}
    lines = member_lines_at(members).join(members.select("category", "path", "member"), ["path", "member"])
    lines = lines.withColumn("names", F.transform("header", column_name))

    def field(name: str) -> F.Column:
        place = F.array_position("names", name).cast("int")
        value = F.when(place > 0, F.get("fields", place - 1))
        return F.when(value != "", value).alias(name)
    (lines.select("category", "archive", "member", "line_no", *map(field, sorted(names)))
     .write.mode(mode).partitionBy("category").parquet(target))


def landed_readings(spark: SparkSession, path: str, *keep: str) -> DataFrame:
    """Landed lines as the roll-ups read them, with the text columns ``keep``."""
    columns = ["category", *keep, *LABELS, "parameter_name", *sum(MEASURES.values(), [])]
    rows = spark.read.schema(", ".join(f"{c} string" for c in columns)).parquet(path)
    kind = granularity("category")
    return routed_readings(rows.where(kind == "hourly"), rows.where(kind == "daily"), *keep)


def _runs(table: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of a table that committed runs wrote."""
    return table.join(known.select("run").distinct(), "run", "left_semi")


def refresh_summaries(spark: SparkSession, source: str, manifest: str, catalog: DataFrame, store: str) -> DataFrame:
    """Land what is new in ``source`` and return the summaries of all categories.

    ``source`` is a folder of ZIP archives, ``manifest`` the CSV list of those that
    are published, ``catalog`` their categories by prefix (prefix, category), and
    ``store`` the folder of all results. A run reads the new members, and of what
    landed before only the partial summaries of the same categories. A run
    that finds nothing new writes nothing.
    """
    known = ledger(spark, store)
    run = f"r{uuid.uuid4().hex}"
    folder = fresh_folder(spark, "members")
    new_members(spark, source, manifest, catalog, known).write.parquet(folder)
    met = spark.read.parquet(folder)
    if met.isEmpty():
        return summaries(spark, store)
    landed = met.where("status = 'landed' and data_rows > 0")
    touched = [r.category for r in landed.select("category").distinct().collect()]
    if touched:
        land_members(landed, f"{store}/landing/run={run}")
        readings = landed_readings(spark, f"{store}/landing/run={run}")
        partial_states(readings, "category").write.partitionBy("category").parquet(f"{store}/states/run={run}")

        own = spark.read.parquet(f"{store}/states/run={run}").withColumn("category", F.col("category").cast("string"))
        states = spark.read.schema(f"run string, {schema_of(own)}").parquet(f"{store}/states")
        runs = known.select("run").distinct().union(spark.createDataFrame([(run,)], "run string"))
        merged = merged_states(states.where(F.col("category").isin(touched)).join(runs, "run", "left_semi"), "category")
        finished(merged, "category").write.partitionBy("category").parquet(f"{store}/summary/run={run}")
        reduction_audit(spark.read.parquet(f"{store}/summary/run={run}")).write.parquet(f"{store}/audit/run={run}")
    version = known.agg(F.coalesce(F.max("version"), F.lit(0)) + 1).first()[0]
    (met.select(F.lit(version).cast("long").alias("version"), F.lit(run).alias("run"), "category", "archive", "path",
                "member", "status", "data_rows").coalesce(1).write.mode("append").parquet(f"{store}/ledger"))
    return summaries(spark, store)


def schema_of(table: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)


def _latest(spark: SparkSession, store: str) -> DataFrame:
    """The last committed run that summarised each category."""
    return (ledger(spark, store).where("status = 'landed' and data_rows > 0").groupBy("category")
            .agg(F.max_by("run", "version").alias("run")))


def summaries(spark: SparkSession, store: str) -> DataFrame:
    """The county-day summaries of every category as of the last committed run."""
    written = stored_table(spark, f"{store}/summary", f"run string, {SUMMARY_SCHEMA}")
    return written.join(_latest(spark, store), ["run", "category"], "left_semi").select("category", *SUMMARY_COLUMNS)


def audit(spark: SparkSession, store: str) -> DataFrame:
    """Rows in and out of the current summary of each category."""
    written = stored_table(spark, f"{store}/audit", "run string, category string, rows_in long, rows_out long")
    return written.join(_latest(spark, store), ["run", "category"], "left_semi").drop("run")


def landed_rows(spark: SparkSession, store: str) -> DataFrame:
    """All landed lines of committed runs, with every column that any of them has."""
    rows = spark.read.option("mergeSchema", "true").parquet(f"{store}/landing")
    return _runs(rows, ledger(spark, store))
