"""Access to the Parquet tables of a data folder.

Every table lives at ``<root>/<name>.parquet``. Readers never infer or
narrow a schema; callers select the columns they need so that Parquet
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))
