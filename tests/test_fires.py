"""Fire jobs against their SQL statements, plus hand-worked edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airshed.functions import county_from_json, county_key, doy_to_date
from airshed.operators import geo
from airshed.plans import fires
from tests.helpers import assert_same_rows

ORACLE_CASES = [
    (fires.fire_project, fires.FIRE_PROJECTION_SQL),
    (fires.size_class_filter, fires.SIZE_CLASS_FILTER_SQL),
    (fires.county_null_split, fires.COUNTY_NULL_SPLIT_SQL),
    (fires.crosswalk_distinct, fires.CROSSWALK_DISTINCT_SQL),
    (fires.crosswalk_project, fires.CROSSWALK_PROJECTION_SQL),
    (fires.county_key_query, fires.COUNTY_KEY_SQL),
    (fires.doy_to_date_query, fires.DOY_TO_DATE_SQL),
    (fires.fips_join, fires.FIPS_JOIN_SQL),
    (fires.reverse_geocode, fires.REVERSE_GEOCODE_SQL),
    (fires.county_adjacency, fires.COUNTY_ADJACENCY_SQL),
    (fires.fire_cleanse, fires.FIRE_CLEANSE_SQL),
    (fires.county_fill_audit, fires.COUNTY_FILL_AUDIT_SQL),
    (fires.county_from_json_query, fires.COUNTY_FROM_JSON_SQL),
    (fires.unresolved_filter, fires.UNRESOLVED_FILTER_SQL),
    (fires.fire_geocode_fill, fires.FIRE_GEOCODE_FILL_SQL),
    (fires.geocode_agreement, fires.GEOCODE_AGREEMENT_SQL),
    (fires.fire_report_upsert, fires.FIRE_REPORT_UPSERT_SQL),
    (fires.fire_season_summary, fires.FIRE_SEASON_SUMMARY_SQL),
    (fires.fire_validation, fires.FIRE_VALIDATION_SQL),
    (fires.fire_hotspots, fires.FIRE_HOTSPOTS_SQL),
    (fires.fire_hotspots_by_state, fires.FIRE_HOTSPOTS_BY_STATE_SQL),
]
IDS = [c[0].__name__ for c in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def test_county_key_cases(spark):
    names = [None, "", "Kern", "Kern County", "Acadia Parish", "Ponce Municipio", "Carson City",
             "James City County", "San Luis Obispo County", "Baltimore city", "KERN COUNTY",
             "St. Louis County", "St. Louis city", "Denali Borough", "Kern ", "a  b"]
    want = ["NA", "", "Kern", "Kern", "Acadia", "Ponce", "Carson", "James", "San Luis",
            "Baltimore city", "KERN COUNTY", "St. Louis", "St. Louis", "Denali Borough",
            "Kern ", "a "]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.k for r in df.select(county_key("name").alias("k")).collect()]
    assert got == want


def test_doy_to_date_cases(spark):
    rows = [(2004, 60), (2005, 60), (2005, 366), (2005, 0), (None, 5), (2005, None),
            (9999, 400), (0, 1)]
    want = ["2004-02-29", "2005-03-01", "2006-01-01", "2004-12-31", "NA", "NA", "NA", "NA"]
    df = spark.createDataFrame(rows, "y int, d int")
    assert [r.s for r in df.select(doy_to_date("y", "d").alias("s")).collect()] == want


def test_county_from_json_cases(spark):
    # Replies are made up for the test, including deliberately broken ones.
    replies = ['{"County":{"name":"Kern"}}', '{"County":{"name":null}}', "{}",
               '{"County":null}', "<html>error</html>", '{"County":"x"}', None]
    want = ["Kern", None, "ERROR", "ERROR", "ERROR", "ERROR", "ERROR"]
    df = spark.createDataFrame([(r,) for r in replies], "reply string")
    assert [r.c for r in df.select(county_from_json("reply").alias("c")).collect()] == want


def _square(x0, y0, x1, y1):
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1},
            {"lon": x0, "lat": y1}, {"lon": x0, "lat": y0}]


def test_point_in_county_cases(spark):
    # County A: square (0,0)-(2,2) with a hole (0.5,0.5)-(1,1) that is county
    # C, plus an island ring (5,5)-(6,6). County B shares A's east edge.
    shapes = spark.createDataFrame([
        ("A", "Alpha", 1, _square(0.0, 0.0, 2.0, 2.0)),
        ("A", "Alpha", 2, _square(0.5, 0.5, 1.0, 1.0)),
        ("A", "Alpha", 3, _square(5.0, 5.0, 6.0, 6.0)),
        ("B", "Beta", 1, _square(2.0, 0.0, 4.0, 2.0)),
        ("C", "Gamma", 1, _square(0.5, 0.5, 1.0, 1.0)),
    ], "stcountyfp string, countyname string, ring_no int, ring array<struct<lon:double,lat:double>>")
    pts = spark.createDataFrame([
        (1, 1.5, 1.5), (2, 0.75, 0.75), (3, 5.5, 5.5), (4, 1.0, 2.0), (5, 9.0, 9.0),
        (6, None, 1.0), (7, 1.0, 3.0)], "id int, latitude double, longitude double")
    # Point 4 lies on the A|B shared edge x = 2 (lat 1.0, lon 2.0).
    got = {r.id: (r.countyname, r.stcountyfp)
           for r in geo.reverse_geocode(pts, shapes).collect()}
    assert got[1] == ("Alpha", "A")
    assert got[2] == ("Gamma", "C")
    assert got[3] == ("Alpha", "A")
    assert got[4] in {("Alpha", "A"), ("Beta", "B")}
    assert got[5] == (None, None)
    assert got[6] == ("NA", None)
    assert got[7] == ("Beta", "B")
    adj = {(r.county_a, r.county_b) for r in geo.county_adjacency(shapes).collect()}
    assert adj == {("A", "B"), ("A", "C")}


def test_adjacency_with_other_vertices_on_each_side(spark):
    def ring(*points):
        return [{"lon": x, "lat": y} for x, y in (*points, points[0])]
    shapes = spark.createDataFrame([
        # The slanted border from (0, 0) to (0.3, 0.9) has a vertex at a third
        # of the way in B alone.
        ("A", "a", 1, ring((0.0, 0.0), (0.3, 0.9), (-1.0, 0.9))),
        ("B", "b", 1, ring((0.0, 0.0), (0.1, 0.3), (0.3, 0.9), (1.0, 0.0))),
        # C covers a part of B's southern border, and D the same part again.
        ("C", "c", 1, ring((0.2, 0.0), (0.6, 0.0), (0.4, -0.5))),
        ("D", "d", 1, ring((0.6, 0.0), (0.2, 0.0), (0.4, -0.2))),
        # E touches B at a vertex, in line with B's southern border.
        ("E", "e", 1, ring((1.0, 0.0), (2.0, 0.0), (2.0, -1.0))),
    ], "stcountyfp string, countyname string, ring_no int, ring array<struct<lon:double,lat:double>>")
    got = {(r.county_a, r.county_b) for r in geo.county_adjacency(shapes).collect()}
    assert got == {("A", "B"), ("B", "C"), ("B", "D"), ("C", "D")}


def test_size_filter_and_split_laws(spark, root):
    large = fires.size_class_filter(spark, root)
    split = fires.county_null_split(spark, root)
    assert large.count() == split.count()
    audit = fires.county_fill_audit(spark, root).first()
    assert audit.known + audit.missing == audit.total
    assert audit.filled <= audit.missing


def test_fire_cleanse_write(spark, small_root, tmp_path):
    target = str(tmp_path / "fires")
    audit = fires.run_fire_cleanse(spark, small_root, target)
    assert spark.read.parquet(target).count() == fires.fire_cleanse(spark, small_root).count()
    assert set(audit) == {"total", "known", "missing", "filled"}
    with pytest.raises(Exception):
        fires.run_fire_cleanse(spark, small_root, target)


def test_fire_validation_write(spark, small_root, tmp_path):
    counts = fires.run_fire_validation(spark, small_root, str(tmp_path / "ok"),
                                       str(tmp_path / "bad"))
    total = sum(r.rows for r in counts.collect())
    assert total == spark.read.parquet(f"{small_root}/fire_reports.parquet").count()
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert "remarks" in bad.columns and bad.where(F.col("reason").isNull()).count() == 0
