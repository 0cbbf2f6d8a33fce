"""Physical plans: no row-at-a-time Python, no nested loops, lean roll-ups."""

from __future__ import annotations

import pytest

from airshed.__main__ import jobs
from airshed.operators.readings import hourly_rollup

# Jobs that write, train or stream as part of building their result.
ACTIVE = {"category_sink", "parquet_sink", "hourly_rollup_incremental", "fire_cause_model",
          "fire_complexes", "smoke_episode_regions", "heavy_reporting_sites", "gap_fill_holdout",
          "fire_hotspot_clusters", "pm25_next_day_forecast"}
NAMES = sorted(n for n in jobs() if n not in ACTIVE)


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_slow_operators(spark, small_root, name):
    plan = jobs()[name](spark, small_root)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_repartitioning_changes_nothing(spark, small_root):
    samples = spark.read.parquet(f"{small_root}/hourly_samples.parquet")
    a = hourly_rollup(samples)
    b = hourly_rollup(samples.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_and_top_k_limit_groups_before_the_shuffle(spark, small_root):
    from airshed.plans import air, analytics
    for df in (analytics.hourly_latest_revision(spark, small_root),
               air.worst_county_days(spark, small_root)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_revision_deals_rows_out_before_it_sorts_them(spark, small_root):
    from airshed.plans import analytics
    plan = analytics.hourly_latest_revision(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    # A plan's lines go from the result down to the table.
    assert plan.rindex("Sort [") < plan.rindex("Exchange hashpartitioning")


def test_building_a_query_starts_no_job_beyond_schema_reads(spark, small_root):
    from airshed.plans import air, exposure, fires, ingest
    sc = spark.sparkContext
    # Each query with the number of reads of tables it makes.
    for i, (query, reads) in enumerate([(air.aq_rollup_all, 2), (fires.fire_cleanse, 4),
                                        (exposure.population_impacted, 8), (ingest.pending_files, 3)]):
        sc.setJobGroup(f"building-{i}", "")
        query(spark, small_root)
        assert len(sc.statusTracker().getJobIdsForGroup(f"building-{i}")) <= reads, query.__name__
    sc.setJobGroup("tests", "")
