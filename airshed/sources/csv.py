"""CSV readers that bind columns by header name and never infer types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airshed.functions import strip_prefix

# Quotes inside a value are doubled, and a quoted value may hold line breaks. Backslashes mean nothing.
_QUOTED = {"header": "true", "escape": '"', "multiLine": "true"}


def read_category_csv(spark: SparkSession, root: str, category: str,
                      columns: list[str]) -> DataFrame:
    """Every ``*.csv`` of a category folder, all columns as strings.

    ``columns`` is the full expected header. With ``enforceSchema`` off, the
    reader checks each file's header against it, so a file with reordered
    or renamed columns fails instead of being read by position. Types are
    never inferred (codes such as '06' keep their leading zero).
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.option("header", "true").option("enforceSchema", "false")
            .schema(schema).csv(f"{root.rstrip('/')}/{category}/*.csv"))


def _without_empty(df: DataFrame) -> DataFrame:
    """Empty text as NULL in every column, whether the file quotes it or not."""
    return df.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in df.columns])


def read_categories(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The CSV files of every category folder under ``root`` as one table of text columns.

    ``category`` is the folder's name (or what follows ``category=`` in it), and
    ``columns`` the header that all files must have: one with another header fails
    the read instead of being read by position. A file with only a header adds no rows.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    files = spark.read.options(**_QUOTED, enforceSchema="false").schema(schema).csv(f"{root.rstrip('/')}/*/*.csv")
    folder = F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -2))
    return _without_empty(files.select(strip_prefix(folder, "category=").alias("category"), *columns))


def read_csv_file(spark: SparkSession, path: str, lower_names: bool = False) -> DataFrame:
    """One CSV file with a header row, every column as a string; empty text is NULL.

    With ``lower_names`` the columns are renamed to lower case, the naming
    the jobs use (for example FOD_ID -> fod_id).
    """
    df = _without_empty(spark.read.options(**_QUOTED, inferSchema="false").csv(path))
    return df.toDF(*[c.lower() for c in df.columns]) if lower_names else df
