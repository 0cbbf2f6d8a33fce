"""Exactly-once upsert sink for streaming aggregations.

Update-mode aggregations emit, per micro-batch, the full current value of
every key the batch touched. The sink appends those rows to a change log
partitioned by batch id; a replayed batch (after a restart) overwrites its
own partition, so nothing is counted twice. The current table is the last
row of every key. ``compact`` folds the log into one snapshot when it grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.operators.fires import latest_per_key

BATCH_COLUMN = "batch_id"


def changelog_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(table_dir))
    return write


def current_rows(spark: SparkSession, table_dir: str, keys: list[str],
                 schema: StructType) -> DataFrame:
    """The latest row of every key in the change log (batch id column dropped).

    A stream that never emitted a row leaves no log; its table is empty.
    """
    try:
        log = spark.read.parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return latest_per_key(log, keys, [BATCH_COLUMN]).drop(BATCH_COLUMN)


def run_to_end(stream: DataFrame, checkpoint: str, table_dir: str,
               output_mode: str = "update") -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(changelog_writer(table_dir))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def compact(spark: SparkSession, table_dir: str, keys: list[str], target: str) -> None:
    """Fold the change log into one snapshot table at ``target`` (a new folder).

    Readers can switch to the snapshot and the log can then be trimmed by
    whoever owns the storage; nothing is deleted here.
    """
    log = spark.read.parquet(table_dir)
    latest_per_key(log, keys, [BATCH_COLUMN]).write.mode("errorifexists").parquet(target)
