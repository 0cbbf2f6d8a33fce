"""Writers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_checked(checked: DataFrame, clean_target: str, quarantine_target: str,
                  mode: str = "errorifexists", reason: str = "reason") -> DataFrame:
    """Split rows by their check result into a clean and a quarantine table.

    Clean rows (``reason`` NULL) are written without the reason column;
    failing rows are written whole with it. Returns rows per reason read
    back from the two small outputs (NULL reason = clean).
    """
    spark = checked.sparkSession
    checked.where(F.col(reason).isNull()).drop(reason).write.mode(mode).parquet(clean_target)
    checked.where(F.col(reason).isNotNull()).write.mode(mode).parquet(quarantine_target)
    clean = (spark.read.parquet(clean_target).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(None).cast("string").alias(reason), "rows"))
    bad = spark.read.parquet(quarantine_target).groupBy(reason).agg(
        F.count(F.lit(1)).alias("rows"))
    return clean.unionByName(bad)
