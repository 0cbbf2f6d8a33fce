"""Ingestion jobs against SQL statements and hand-built archives."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from airshed.plans import ingest
from airshed.sources import archives as zips
from tests.helpers import assert_same_rows

ORACLE_CASES = [
    (ingest.file_listing, ingest.FILE_LISTING_SQL),
    (ingest.prefix_filter, ingest.PREFIX_FILTER_SQL),
    (ingest.strip_prefix_query, ingest.STRIP_PREFIX_SQL),
    (ingest.path_head_query, ingest.PATH_HEAD_SQL),
    (ingest.category_discovery, ingest.CATEGORY_DISCOVERY_SQL),
    (ingest.manifest_scan, ingest.MANIFEST_SCAN_SQL),
    (ingest.pending_files, ingest.PENDING_FILES_SQL),
    (ingest.ingest_plan, ingest.INGEST_PLAN_SQL),
    (ingest.category_route, ingest.CATEGORY_ROUTE_SQL),
]
IDS = [c[0].__name__ for c in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    a = _zip({"daily_88101_2020.csv":
              b'\xef\xbb\xbf"State Code","Site Num","Arithmetic Mean"\r\n'
              b'"06","0001","1.5"\r\n"06","0002","a,b"\r\n',
              "empty.csv": b'"State Code","Site Num","Arithmetic Mean"\n'})
    b = _zip({"daily_88101_2021.csv":
              b'"Site Num","State Code","Arithmetic Mean"\n"0003","41","2.0"\n"0004","41",""'})
    return spark.createDataFrame([("s3://bucket/input/aq_data/daily_88101_2020.zip", a),
                                  ("s3://bucket/input/aq_data/daily_88101_2021.zip", b)],
                                 "path string, content binary")


def test_member_scan_long_form(spark):
    rows = zips.long_form(zips.member_lines(_archives(spark)))
    got = {(r.archive, r.member, r.line_no, r.column): r.value for r in rows.collect()}
    assert got[("daily_88101_2020.zip", "daily_88101_2020.csv", 1, "State Code")] == "06"
    assert got[("daily_88101_2020.zip", "daily_88101_2020.csv", 2, "Arithmetic Mean")] == "a,b"
    assert got[("daily_88101_2021.zip", "daily_88101_2021.csv", 2, "Arithmetic Mean")] == ""
    assert not [k for k in got if k[1] == "empty.csv"]
    assert len(got) == 12


def test_member_facts(spark):
    facts = {(r.archive, r.member): r for r in zips.member_facts(_archives(spark)).collect()}
    first = facts[("daily_88101_2020.zip", "daily_88101_2020.csv")]
    assert (first.data_rows, first.crlf, first.bom) == (2, True, True)
    assert first.header == ["State Code", "Site Num", "Arithmetic Mean"]
    assert facts[("daily_88101_2020.zip", "empty.csv")].data_rows == 0
    second = facts[("daily_88101_2021.zip", "daily_88101_2021.csv")]
    assert (second.data_rows, second.crlf, second.bom) == (2, False, False)


def test_archive_members_match_validation_counts(spark, root):
    ingest_rows = ingest.archive_ingest(spark, root)
    status = ingest.member_status(spark, root)
    new = status.where(F.col("status") == "new").select("category", "archive", "member")
    assert ingest_rows.select("category", "archive", "member").exceptAll(new).count() == 0
    assert new.exceptAll(ingest_rows.select("category", "archive", "member")).count() == 0
    scan = ingest.zip_member_scan(spark, root)
    lines = scan.select("archive", "member", "line_no").distinct() \
        .groupBy("archive", "member").count()
    facts = ingest.csv_member_validation(spark, root).join(lines, ["archive", "member"], "left")
    bad = facts.where(F.coalesce("count", F.lit(0)) != F.col("data_rows"))
    assert bad.count() == 0


def test_ingest_twice_adds_nothing(spark, small_root, tmp_path):
    landing, ledger, quarantine = (str(tmp_path / n) for n in ("landing", "ledger", "quarantine"))
    first = ingest.ingest_archives(spark, small_root, landing, ledger, quarantine)
    assert first.where("header_ok").count() > 0

    def state() -> list[list]:
        tables = (spark.read.parquet(landing).groupBy("category", "archive", "member").count(),
                  spark.read.parquet(ledger), spark.read.schema("data_rows long").parquet(quarantine))
        return [sorted(map(str, table.collect())) for table in tables]
    before = state()
    landed = spark.read.parquet(landing)
    assert landed.count() == first.where("header_ok").agg(F.sum("data_rows")).first()[0]
    assert {dict(landed.dtypes)[c] for c in ("State Code", "County Code")} == {"string"}
    for _ in range(2):
        assert ingest.ingest_archives(spark, small_root, landing, ledger, quarantine).count() == 0
        assert state() == before


def test_category_sink_reads_one_category(spark, small_root):
    stored = ingest.category_sink(spark, small_root)
    cats = [r.category for r in stored.select("category").distinct().collect()]
    assert cats
    one = stored.where(F.col("category") == cats[0])
    assert one.select("category").distinct().count() == 1


def test_archive_rollup_equals_table_rollup(spark, tmp_path):
    from airshed.operators.readings import hourly_rollup
    # Made-up readings, written once as rows and once as a zipped CSV whose
    # header is in another order.
    rows = [("06", "013", "0001", "88101", "37.5", "-121.0", "PM2.5", "2020-08-01", "S", "C", " 12.5"),
            ("06", "013", "0002", "88101", "37.6", "-121.1", "PM2.5", "2020-08-01", "S", "C", "n/a"),
            ("06", None, "0003", "88101", "37.6", "-121.1", "PM2.5", "2020-08-01", "S", "C", "30")]
    cols = ["state_code", "county_code", "site_num", "parameter_code", "latitude", "longitude",
            "parameter_name", "date_local", "state_name", "county_name", "sample_measurement"]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    header = ["Sample Measurement", "State Code", "County Code", "Site Num", "Parameter Code",
              "Latitude", "Longitude", "Parameter Name", "Date Local", "State Name", "County Name"]
    order = [10, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    text = ",".join(f'"{h}"' for h in header) + "\n" + "".join(
        ",".join(f'"{r[i]}"' if r[i] is not None else "" for i in order) + "\n" for r in rows)
    blob = spark.createDataFrame([("s3://b/input/aq_data/hourly_88101_2020.zip",
                                   _zip({"hourly_88101_2020.csv": text.encode()}))],
                                 "path string, content binary")
    catalog = spark.createDataFrame([("hourly_88101", "pm25_frm_hourly_summary")],
                                    "prefix string, category string")
    readings = ingest.archive_readings(blob, catalog)
    assert readings.where(F.col("category") != "pm25_frm_hourly_summary").count() == 0
    got = hourly_rollup(readings)
    want = hourly_rollup(table)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_archive_rollup_counts_every_line(spark, root):
    out = ingest.archive_rollup(spark, root)
    facts = ingest.csv_member_validation(spark, root)
    routed = ingest.member_status(spark, root).select("category", "archive", "member")
    lines = routed.join(facts, ["archive", "member"]).groupBy("category").agg(
        F.sum("data_rows").alias("n"))
    summed = out.groupBy("category").agg(F.sum("REC_COUNT").alias("n"))
    routed_lines = lines.where(F.col("n") > 0)
    assert summed.exceptAll(routed_lines).count() == 0
    assert routed_lines.exceptAll(summed).count() == 0


def _store(spark, tmp_path, archives: dict[str, dict[str, bytes]]) -> str:
    """A data folder with these archives, a catalog for them and an empty ledger."""
    root = str(tmp_path / "tables")
    tables = {
        "archive_blobs": spark.createDataFrame([(p, _zip(m)) for p, m in archives.items()], "path string, content binary"),
        "category_catalog": spark.createDataFrame([("hourly_88101", "pm25_hourly")], "prefix string, category string"),
        "extracted_members": spark.createDataFrame([], "category string, archive string, member string")}
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


def test_archives_of_one_name_land_each_line_once(spark, tmp_path):
    first, second = b'"a","b"\n1,2\n3,4\n', b'"a","b"\n5,6\n'
    root = _store(spark, tmp_path, {"z/hourly_88101_2020.zip": {"m.csv": second, "only.csv": second},
                                    "a/hourly_88101_2020.zip": {"m.csv": first}})
    got = sorted((r.member, r.data_rows) for r in ingest.archive_ingest(spark, root).collect())
    assert got == [("m.csv", 2), ("only.csv", 1)]
    assert ingest.member_status(spark, root).count() == 2
    stored = sorted((r.member, r.line_no, r.column, r.value) for r in ingest.category_sink(spark, root).collect())
    assert stored == [("m.csv", 1, "a", "1"), ("m.csv", 1, "b", "2"), ("m.csv", 2, "a", "3"), ("m.csv", 2, "b", "4"),
                      ("only.csv", 1, "a", "5"), ("only.csv", 1, "b", "6")]
    landing, ledger, quarantine = (str(tmp_path / n) for n in ("landing", "ledger", "quarantine"))
    ingest.ingest_archives(spark, root, landing, ledger, quarantine)
    assert sorted((r.member, r.a) for r in spark.read.parquet(landing).collect()) == [
        ("m.csv", "1"), ("m.csv", "3"), ("only.csv", "5")]


def test_member_in_another_encoding_is_quarantined(spark, tmp_path):
    root = _store(spark, tmp_path, {"hourly_88101_2020.zip": {
        "good.csv": 'n\n"Doña Ana"\n'.encode(), "latin.csv": 'n\n"Doña Ana"\n'.encode("latin-1")}})
    landing, ledger, quarantine = (str(tmp_path / n) for n in ("landing", "ledger", "quarantine"))
    ingest.ingest_archives(spark, root, landing, ledger, quarantine)
    assert [(r.member, r.n) for r in spark.read.parquet(landing).collect()] == [("good.csv", "Doña Ana")]
    assert [r.member for r in spark.read.parquet(quarantine).collect()] == ["latin.csv"]
    assert {r.member: r.status for r in spark.read.parquet(ledger).collect()} == {
        "good.csv": "landed", "latin.csv": "quarantined"}
    assert [r.value for r in ingest.category_sink(spark, root).collect()] == ["Doña Ana"]
