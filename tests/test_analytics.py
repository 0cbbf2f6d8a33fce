"""Components, heavy sites, revisions and checks: SQL, brute force and bounds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from airshed.operators.graph import connected_components
from airshed.plans import analytics
from tests.conftest import duck
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (analytics.hourly_latest_revision, analytics.HOURLY_LATEST_REVISION_SQL),
    (analytics.hourly_validation, analytics.HOURLY_VALIDATION_SQL),
], ids=["hourly_latest_revision", "hourly_validation"])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)
    assert_same_rows(job(spark, sf_odd := root.replace("sf0.01", "odd")), sql, sf_odd)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, j) for j in range(101, 140)] + [(200, 200)]
    nodes = list(range(0, 61)) + list(range(100, 140)) + [200, 300]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == _union_find(nodes, edges)


def test_fire_complexes_against_brute_force(spark, root):
    got = {r.fod_id: (r.complex_id, r.complex_size, r.complex_acres)
           for r in analytics.fire_complexes(spark, root).collect()}
    con = duck(root)
    pts = con.execute(f"""
        SELECT fod_id, latitude, longitude, fire_size,
               make_date(fire_year, 1, 1) + (discovery_doy - 1) AS d
        FROM ({analytics.fires.FIRE_REPORT_UPSERT_SQL})
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND fire_year IS NOT NULL
          AND discovery_doy IS NOT NULL""").fetchall()
    pts = [p for p in pts if 1 <= p[4].year <= 9999]
    edges = [(a[0], b[0]) for i, a in enumerate(pts) for b in pts[i + 1:]
             if abs(a[1] - b[1]) <= 0.05 and abs(a[2] - b[2]) <= 0.05
             and abs((a[4] - b[4]).days) <= 3]
    comp = _union_find([p[0] for p in pts], edges)
    size = {}
    acres = {}
    for p in pts:
        size[comp[p[0]]] = size.get(comp[p[0]], 0) + 1
        acres[comp[p[0]]] = acres.get(comp[p[0]], 0.0) + p[3]
    assert set(got) == {p[0] for p in pts}
    for fid, (cid, n, a) in got.items():
        assert cid == comp[fid] and n == size[cid] and math.isclose(a, acres[cid])


def test_smoke_episodes_by_hand(spark):
    day = dt.date(2020, 8, 1)
    nodes = spark.createDataFrame([
        ("A", day), ("B", day), ("A", day + dt.timedelta(1)), ("C", day + dt.timedelta(1)),
        ("D", day), ("A", day + dt.timedelta(5))], "STCOUNTYFP string, RECORD_DATE date")
    nodes = nodes.withColumn("node", F.concat_ws("/", F.date_format("RECORD_DATE", "yyyy-MM-dd"),
                                                  "STCOUNTYFP"))
    adjacency = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "D")],
                                      "county_a string, county_b string")
    got = {(r.STCOUNTYFP, r.RECORD_DATE.day): (r.episode, r.size)
           for r in analytics.smoke_episodes(nodes, adjacency).collect()}
    # A/B on day 1 share a border; A day 1 -> A day 2; C day 2 shares no day
    # with B; D day 1 is alone (C is not smoky on day 1); A day 6 is alone.
    assert got[("A", 1)] == ("2020-08-01/A", 3)
    assert got[("B", 1)] == ("2020-08-01/A", 3)
    assert got[("A", 2)] == ("2020-08-01/A", 3)
    assert got[("C", 2)] == ("2020-08-02/C", 1)
    assert got[("D", 1)] == ("2020-08-01/D", 1)
    assert got[("A", 6)] == ("2020-08-06/A", 1)


def test_approx_site_reach_within_bound(spark, root):
    got = {(r.parameter_code, r.year): r.sites for r in
           analytics.approx_site_reach(spark, root).collect()}
    exact = {(p, y): n for p, y, n in duck(root).execute(
        analytics.APPROX_SITE_REACH_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_percentiles_within_rank_bound(spark, root):
    got = analytics.pm25_percentiles_approx(spark, root).collect()
    values = duck(root).execute(f"""
        SELECT coalesce(state_code, '*') || coalesce(county_code, '*') AS f,
               year(TRY_CAST(date_local AS DATE)) AS y,
               list(TRY_CAST(trim(sample_measurement) AS FLOAT) ORDER BY 1) AS v
        FROM hourly_samples WHERE parameter_code = '88101'
          AND regexp_full_match(trim(sample_measurement), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
          AND TRY_CAST(date_local AS DATE) IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    exact = {(f, y): sorted(v) for f, y, v in values}
    assert {(r.STCOUNTYFP, r.year) for r in got} == set(exact)
    for r in got:
        vals = exact[(r.STCOUNTYFP, r.year)]
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.98, r.p98)):
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, q)


def test_heavy_sites_bounds(spark, root):
    got = {(r.state_code, r.county_code, r.site_num): r.rows
           for r in analytics.heavy_reporting_sites(spark, root).collect()}
    exact = {(s, c, n): k for s, c, n, k in duck(root).execute(
        "SELECT state_code, county_code, site_num, count(*) FROM hourly_samples GROUP BY ALL"
    ).fetchall()}
    total = sum(exact.values())
    for site, n in exact.items():
        if n >= 0.01 * total:
            assert site in got
        if n < 0.005 * total:
            assert site not in got
    for site, est in got.items():
        assert exact[site] - 0.005 * total <= est <= exact[site]


def test_upsert_is_order_free(spark, small_root):
    samples = spark.read.parquet(f"{small_root}/hourly_samples.parquet")
    a, b = samples.randomSplit([0.5, 0.5], seed=7)
    one = analytics.upsert_latest(a, b, analytics.SAMPLE_KEY, "landed_at")
    two = analytics.upsert_latest(analytics.upsert_latest(b, a, analytics.SAMPLE_KEY, "landed_at"),
                                  b, analytics.SAMPLE_KEY, "landed_at")
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_hourly_validation_write(spark, small_root, tmp_path):
    counts = analytics.run_hourly_validation(spark, small_root, str(tmp_path / "ok"),
                                             str(tmp_path / "bad"))
    assert sum(r.rows for r in counts.collect()) == \
        spark.read.parquet(f"{small_root}/hourly_samples.parquet").count()


def test_fire_table_merge_round_trip(spark, small_root, tmp_path):
    reports = spark.read.parquet(f"{small_root}/fire_reports.parquet")
    a, b = reports.randomSplit([0.5, 0.5], seed=3)
    first = analytics.write_current_fires(spark, None, a, str(tmp_path / "v1"))
    second = analytics.write_current_fires(spark, first, b, str(tmp_path / "v2"))
    merged = spark.read.parquet(second)
    want = analytics.fires.fire_report_upsert(spark, small_root)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
