"""Store listings and the published archive manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import strip_prefix

# Folder of the landing store that holds downloaded archives.
LANDING_PREFIX = "input/aq_data/"


def list_store(spark: SparkSession, folder: str) -> DataFrame:
    """Recursive listing of a store folder as (path, length).

    Uses the binaryFile source with only metadata columns selected, so file
    contents are never read. Zero-byte objects (folder markers) are not
    listed by this source.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(folder).select("path", "length"))


def under_prefix(listing: DataFrame, prefix: str = LANDING_PREFIX, key: str = "key",
                 keep_marker: bool = False) -> DataFrame:
    """Keys that start with ``prefix`` (case-sensitive), nested keys included.

    The folder marker equal to the prefix itself is dropped unless
    ``keep_marker`` is set.
    """
    c = F.col(key)
    cond = c.startswith(prefix)
    if not keep_marker:
        cond = cond & (c != prefix)
    return listing.where(cond)


def landed_names(listing: DataFrame, prefix: str = LANDING_PREFIX, key: str = "key") -> DataFrame:
    """Names of landed objects: keys under the prefix with the prefix removed."""
    return under_prefix(listing, prefix, key).select(strip_prefix(key, prefix).alias("name"))


def manifest_names(manifest: DataFrame, column: str = "file_name") -> DataFrame:
    """Published archive names, one per manifest row, exactly as given."""
    return manifest.select(F.col(column).alias("file_name")).where(F.col("file_name").isNotNull())


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """The first column of a published CSV manifest (header row dropped)."""
    raw = spark.read.option("header", "true").option("escape", '"').csv(path)
    return manifest_names(raw, raw.columns[0])
