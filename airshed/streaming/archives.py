"""County-day summaries kept current from a folder that ZIP archives appear in.

An archive may be published again: a file of the same name, at another path,
replaces what the earlier one brought. Each micro-batch writes its own folders:

    versions/batch=<n>/              archives that arrived, with their categories
    members/batch=<n>/               their members: 'landed' or 'quarantined'
    landing/batch=<n>/category=<c>/  one row per CSV line, all columns as text
    states/batch=<n>/category=<c>/   those rows as mergeable partial summaries
    summary/batch=<n>/category=<c>/  the whole summary of each category touched

Nothing that an earlier batch wrote is changed: rows of a replaced archive stay on
disk but no longer count. ``versions`` is written last, so a batch counts as a
whole or not at all, and one that is repeated after a stop replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import path_tail
from airshed.operators.readings import SUMMARY_COLUMNS
from airshed.operators.states import finished, merged_states, partial_states
from airshed.plans.ingest import route_by_prefix
from airshed.plans.store import (SUMMARY_SCHEMA, land_members, landed_readings, readable, schema_of,
                                 stored_table)
from airshed.session import fresh_folder
from airshed.sources.zip_store import archive_members, checked_members

FILES_PER_BATCH = 1000

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
VERSION_SCHEMA = "batch long, category string, archive string, path string, modified timestamp"
MEMBER_SCHEMA = "batch long, category string, archive string, path string, member string, status string, data_rows long"


def arriving_archives(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """ZIP files below ``folder`` as a stream, each path once, however old the file is.

    Only names and times are read here, not the files.
    """
    return (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.zip")
            .option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
            .option("maxFilesPerTrigger", files_per_batch).load(folder)
            .select("path", path_tail("path").alias("archive"), F.col("modificationTime").alias("modified")))


def _newest(versions: DataFrame) -> DataFrame:
    """(archive, path, batch) of the newest version of each archive; the later path of equally old ones."""
    newest = F.max_by(F.struct("path", "batch"), F.struct("modified", "path"))
    return versions.groupBy("archive").agg(newest.alias("v")).select("archive", "v.*")


def take_batch(arrived: DataFrame, batch: int, catalog: DataFrame, store: str) -> None:
    """Land the archives of one micro-batch and renew the summaries of their categories.

    Of several versions of an archive only the newest is unpacked, and none if a
    newer one came before. Archives of no category are passed over.
    """
    spark, folder = arrived.sparkSession, fresh_folder(arrived.sparkSession, "arrived")
    (route_by_prefix(arrived, catalog, "archive").withColumn("batch", F.lit(batch).cast("long"))
     .select("batch", "category", "archive", "path", "modified").write.parquet(f"{folder}/versions"))
    own = spark.read.parquet(f"{folder}/versions")
    touched = [r.category for r in own.select("category").distinct().collect()]
    if not touched:
        return
    earlier = stored_table(spark, f"{store}/versions", VERSION_SCHEMA).where(F.col("batch") < batch)
    _newest(earlier.unionByName(own)).write.parquet(f"{folder}/newest")
    newest = spark.read.parquet(f"{folder}/newest")

    fresh = own.join(newest.select("path", "batch"), ["path", "batch"], "left_semi")
    members = fresh.join(archive_members(fresh), "path")
    status = F.when(F.col("utf8") & readable(F.col("header"), F.col("category")), "landed").otherwise("quarantined")
    (members.join(checked_members(members), ["path", "member"])
     .select("category", "archive", "path", "member", "header", "data_rows", status.alias("status"))
     .write.parquet(f"{folder}/members"))
    members = spark.read.parquet(f"{folder}/members")
    members.drop("header").write.mode("overwrite").parquet(f"{store}/members/batch={batch}")

    landing = f"{store}/landing/batch={batch}"
    land_members(members.where("status = 'landed' and data_rows > 0"), landing, "overwrite")
    states = partial_states(landed_readings(spark, landing, "archive"), "category", "archive")
    states.write.mode("overwrite").partitionBy("category").parquet(f"{store}/states/batch={batch}")
    stored = spark.read.schema(f"batch long, {schema_of(states)}").parquet(f"{store}/states")
    current = stored.where(F.col("category").isin(touched)).join(newest, ["batch", "archive"], "left_semi")
    (finished(merged_states(current, "category"), "category")
     .write.mode("overwrite").partitionBy("category").parquet(f"{store}/summary/batch={batch}"))
    own.drop("batch").write.mode("overwrite").parquet(f"{store}/versions/batch={batch}")


def republished_summaries(spark: SparkSession, folder: str, catalog: DataFrame, store: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Take in all archives that have appeared in ``folder`` and return the summaries.

    ``catalog`` gives their categories by prefix (prefix, category). Started again
    with the same ``store``, it goes on where it stopped. How archives fall into
    batches does not change the result. A new version needs a path of its own.
    """
    query = (arriving_archives(spark, folder, files_per_batch).writeStream
             .option("checkpointLocation", f"{store}/checkpoint")
             .foreachBatch(lambda arrived, batch: take_batch(arrived, batch, catalog, store))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_summaries(spark, store)


def current_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The summaries of every category as of the last whole batch."""
    last = (stored_table(spark, f"{store}/versions", VERSION_SCHEMA)
            .groupBy("category").agg(F.max("batch").alias("batch")))
    written = stored_table(spark, f"{store}/summary", f"batch long, {SUMMARY_SCHEMA}")
    return written.join(last, ["batch", "category"], "left_semi").select("category", *SUMMARY_COLUMNS)


def current_members(spark: SparkSession, store: str) -> DataFrame:
    """Members of the newest version of every archive, with their status."""
    newest = _newest(stored_table(spark, f"{store}/versions", VERSION_SCHEMA))
    return stored_table(spark, f"{store}/members", MEMBER_SCHEMA).join(newest, ["batch", "path"], "left_semi").drop("batch")


def current_lines(spark: SparkSession, store: str) -> DataFrame:
    """Landed lines of the newest version of every archive."""
    newest = _newest(stored_table(spark, f"{store}/versions", VERSION_SCHEMA))
    rows = spark.read.option("mergeSchema", "true").parquet(f"{store}/landing")
    return rows.join(newest, ["batch", "archive"], "left_semi").drop("batch")
