"""Lost county names, hot clusters, refresh plan and the grid behind the point lookup."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from airshed.operators import geo
from airshed.plans import fires, ingest
from airshed.sources.csv import read_categories
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("data", ["root", "odd_root"])
@pytest.mark.parametrize("job,sql", [(fires.lost_fire_counties, fires.LOST_FIRE_COUNTIES_SQL),
                                     (fires.reverse_geocode, fires.REVERSE_GEOCODE_SQL),
                                     (ingest.archive_refresh_plan, ingest.ARCHIVE_REFRESH_PLAN_SQL)])
def test_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same_rows(job(spark, folder), sql, folder)


def test_nearest_names(spark):
    names = spark.createDataFrame([(1, "CA", " ALAMEDA"), (2, "ca", "Mono Lake"), (3, "ZZ", "x"), (4, "CA", "Mona")],
                                  "fod_id long, state string, name string")
    counties = spark.createDataFrame([("CA", "Alameda County", "1"), ("CA", "Mono County", "2"), ("CA", "Mont County", "3"),
                                      ("CA", "Mono County", "2")], "state string, countyname string, stcountyfp string")
    got = sorted((r.fod_id, r.stcountyfp, r.distance) for r in fires.nearest_names(names, counties).collect()
                 if r.fod_id != 3)
    assert got == [(1, "1", 0), (2, "2", 5), (4, "2", 1), (4, "3", 1)]
    assert fires.nearest_names(names, counties).where("fod_id = 3 and distance is null").count() == 1


def gi_star(acres: dict, near: dict) -> dict:
    n, values = len(acres), acres.values()
    mean = sum(values) / n
    spread = math.sqrt(sum((v - mean) ** 2 for v in values) / n)
    out = {}
    for c in acres:
        w = len(near[c])
        divisor = spread * math.sqrt((n * w - w * w) / (n - 1)) if n > 1 else 0
        out[c] = (sum(acres[o] for o in near[c]) - w * mean) / divisor if divisor else None
    return out


def test_hot_clusters_equal_a_plain_count(spark, root):
    got = {r.STCOUNTYFP: r for r in fires.fire_hotspot_clusters(spark, root).collect()}
    acres = {c: r.acres for c, r in got.items()}
    near = {c: {c} for c in got}
    for a, b in fires.county_adjacency(spark, root).collect():
        near[a].add(b)
        near[b].add(a)
    want = gi_star(acres, near)
    assert {c: r.counties for c, r in got.items()} == {c: len(o) for c, o in near.items()}
    assert {c: r.z for c, r in got.items()} == pytest.approx(want)
    hot = {c for c, z in want.items() if z >= fires.HOT_SCORE}
    assert hot and {c for c, r in got.items() if r.cluster} == hot
    for c in hot:
        reach, todo = {c}, [c]
        while todo:
            new = (near[todo.pop()] & hot) - reach
            reach |= new
            todo += new
        assert got[c].cluster == min(reach)
    burned = fires.fire_cleanse(spark, root).join(spark.createDataFrame([(c,) for c in got], "STCOUNTYFP string"), "STCOUNTYFP")
    assert sum(acres.values()) == pytest.approx(burned.agg(F.sum("FIRE_SIZE")).first()[0])


def test_equal_counties_have_no_score(spark):
    acres = spark.createDataFrame([("1", 2.0), ("2", 2.0)], "STCOUNTYFP string, acres double")
    pairs = spark.createDataFrame([("1", "2")], "county_a string, county_b string")
    assert {r.z for r in fires.hotspot_scores(acres, pairs).collect()} == {None}
    assert fires.hotspot_scores(acres.limit(1), pairs.limit(0)).first().z is None


def test_points_in_cells_without_borders_are_looked_up_once(spark):
    # A square with a hole that is a county of its own, and points on all kinds of lines.
    def ring(lo, hi):
        return [(lo, lo), (hi, lo), (hi, hi), (lo, hi), (lo, lo)]
    shapes = spark.createDataFrame([("1", "Outer", 0, ring(0.0, 1.0)), ("1", "Outer", 1, ring(.4, .6)),
                                    ("2", "Inner", 0, ring(.4, .6))],
                                   "stcountyfp string, countyname string, ring_no int, ring array<struct<lon:double,lat:double>>")
    rng = random.Random(1)
    points = [(rng.uniform(-.1, 1.1), rng.uniform(-.1, 1.1)) for _ in range(400)]
    points += [(x / 20, y / 20) for x in range(21) for y in range(21)]
    table = spark.createDataFrame(points, "lat double, lon double")
    got = {(r.lat, r.lon): r.stcountyfp for r in geo.locate_points(table, shapes).collect()}

    def county(lat, lon):
        if .4 <= lat < .6 and .4 <= lon < .6:
            return "2"
        return "1" if 0 <= lat < 1 and 0 <= lon < 1 else None
    assert got == {p: county(*p) for p in points if county(*p)}


def test_csv_folders_keep_every_character(spark, tmp_path):
    (tmp_path / "a_daily").mkdir()
    (tmp_path / "category=b hourly").mkdir()
    (tmp_path / "a_daily" / "x.csv").write_text('n,v\n06,"a ""b"", \\"\n " c ",""\n'.replace(' " c "', '" c "'))
    (tmp_path / "a_daily" / "none.csv").write_text("n,v\n")
    (tmp_path / "category=b hourly" / "y.csv").write_text('n,v\n"two\nlines",Doña\n')
    got = {tuple(r) for r in read_categories(spark, str(tmp_path), ["n", "v"]).collect()}
    assert got == {("a_daily", "06", 'a "b", \\'), ("a_daily", " c ", None), ("b hourly", "two\nlines", "Doña")}
    (tmp_path / "a_daily" / "swapped.csv").write_text("v,n\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_categories(spark, str(tmp_path), ["n", "v"]).collect()
