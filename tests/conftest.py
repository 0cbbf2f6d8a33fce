"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from airshed.session import DEFAULT_CONF

DATA_DIR = os.environ["TEST_DATA_DIR"]

# Tables the oracle SQL may reference; each is registered as a DuckDB view.
TABLES = [
    "hourly_samples", "smoke_monitor_samples", "daily_summaries", "fire_reports", "geocoder_replies",
    "county_crosswalk", "county_shapes", "county_population", "category_catalog",
    "file_manifest", "landed_objects", "archive_blobs", "extracted_members",
]


def sf_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("airshed-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their session, so they may name a checkpoint folder when the
    # environment has none.
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="airshed-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def root():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return sf_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
