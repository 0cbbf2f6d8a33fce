"""Incremental roll-up job over the hourly samples of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.session import fresh_folder
from airshed.sources.tables import read_table
from airshed.streaming.incremental import incremental_rollup, landing_cuts


def hourly_rollup_incremental(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Apply the hourly samples in landing-time batches and return the summary.

    State (summary versions and the commit log) lives in a fresh folder
    under the session's checkpoint root.
    """
    samples = read_table(spark, root, "hourly_samples")
    state_dir = fresh_folder(spark, "hourly_rollup_incremental")
    return incremental_rollup(spark, samples, state_dir, landing_cuts(samples, batches))
