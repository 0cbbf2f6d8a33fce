"""File sources: each test writes its own small files and reads them back."""

from __future__ import annotations

import io
import zipfile

import pytest

from airshed.sources import archives as zips
from airshed.sources.csv import read_category_csv
from airshed.sources.listing import list_store, read_manifest_csv

HEADER = ["State Code", "County Code", "Site Num", "Sample Measurement"]


def _write(path, text: str):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_category_csv_binds_by_name_and_keeps_codes(spark, tmp_path):
    root = tmp_path / "unzipped"
    _write(root / "co_hourly_summary" / "a.csv",
           '"State Code","County Code","Site Num","Sample Measurement"\n"06","013","0001"," 1.5"\n')
    _write(root / "co_hourly_summary" / "empty.csv",
           '"State Code","County Code","Site Num","Sample Measurement"\n')
    df = read_category_csv(spark, str(root), "co_hourly_summary", HEADER)
    rows = df.collect()
    assert len(rows) == 1
    assert rows[0]["State Code"] == "06" and rows[0]["Sample Measurement"] == " 1.5"


def test_category_csv_rejects_reordered_header(spark, tmp_path):
    root = tmp_path / "unzipped"
    _write(root / "so2_hourly_summary" / "b.csv",
           '"County Code","State Code","Site Num","Sample Measurement"\n"013","06","0001","2"\n')
    with pytest.raises(Exception):
        read_category_csv(spark, str(root), "so2_hourly_summary", HEADER).collect()


def test_store_listing_and_manifest(spark, tmp_path):
    store = tmp_path / "store"
    _write(store / "daily_88101_2020.zip", "x" * 10)
    _write(store / "old" / "daily_88101_2019.zip", "y" * 5)
    listing = {r.path.rsplit("/", 1)[-1]: r.length for r in list_store(spark, str(store)).collect()}
    assert listing == {"daily_88101_2020.zip": 10, "daily_88101_2019.zip": 5}
    manifest = tmp_path / "file_list.csv"
    # A made-up manifest: a quoted name with a comma, and a repeated name.
    _write(manifest, 'File Name,Year\n"a,b.zip",2020\nc.zip,2020\nc.zip,2021\n')
    names = [r.file_name for r in read_manifest_csv(spark, str(manifest)).collect()]
    assert sorted(names) == ["a,b.zip", "c.zip", "c.zip"]


def test_archive_folder_round_trip(spark, tmp_path):
    folder = tmp_path / "archives"
    folder.mkdir()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("hourly_44201_2020.csv", '"Site Num","Sample Measurement"\n"0001","0.031"\n')
    (folder / "hourly_44201_2020.zip").write_bytes(buf.getvalue())
    rows = zips.long_form(zips.member_lines(zips.read_archives(spark, str(folder)))).collect()
    assert {(r.column, r.value) for r in rows} == {("Site Num", "0001"),
                                                   ("Sample Measurement", "0.031")}


def test_csv_category_rollup_matches_table_rollup(spark, tmp_path):
    from pyspark.sql import functions as F

    from airshed.plans.air import csv_category_rollup
    root = tmp_path / "unzipped"
    header = ["State Code", "County Code", "Site Num", "Parameter Code", "Latitude", "Longitude",
              "Parameter Name", "Date Local", "State Name", "County Name", "Sample Measurement"]
    lines = ['"06","013","0001","88101","37.5","-121.0","PM2.5","2020-08-01","S","C","12.5"',
             '"06","013","0002","88101","37.25","-121.0","PM2.5","2020-08-01","S","C","n/a"',
             '"06","013","0002","88101","37.25","-121.0","PM2.5","2020-08-02","S","C","40"']
    _write(root / "pm25_frm_hourly_summary" / "x.csv",
           ",".join(f'"{h}"' for h in header) + "\n" + "\n".join(lines) + "\n")
    got = csv_category_rollup(spark, str(root), "pm25_frm_hourly_summary", header)
    rows = {(r.RECORD_DATE, r.SITE_COUNT, r.MEAN, r.REC_COUNT) for r in got.collect()}
    assert rows == {("2020-08-01", 2, 12.5, 2), ("2020-08-02", 1, 40.0, 1)}
    assert {r.LATITUDE for r in got.where(F.col("RECORD_DATE") == "2020-08-01").collect()} == {37.375}


def test_daily_and_hourly_agree_on_consistent_input(spark):
    from pyspark.sql import functions as F

    from airshed.operators.readings import daily_rollup, hourly_rollup
    # Hourly samples of two sites, and the daily rows they summarise.
    hourly = spark.createDataFrame(
        [("06", "013", s, "88101", "37.5", "-121.0", "PM2.5", "2020-08-01", "S", "C", str(v))
         for s, vals in (("0001", [1.0, 3.0]), ("0002", [5.0, 9.0])) for v in vals],
        "state_code string, county_code string, site_num string, parameter_code string, "
        "latitude string, longitude string, parameter_name string, date_local string, "
        "state_name string, county_name string, sample_measurement string")
    daily = spark.createDataFrame(
        [("06", "013", "0001", "88101", "37.5", "-121.0", "PM2.5", "2020-08-01", "S", "C", "2.0", "3.0"),
         ("06", "013", "0002", "88101", "37.5", "-121.0", "PM2.5", "2020-08-01", "S", "C", "7.0", "9.0")],
        "state_code string, county_code string, site_num string, parameter_code string, "
        "latitude string, longitude string, parameter_name string, date_local string, "
        "state_name string, county_name string, arithmetic_mean string, first_max_value string")
    key = ["PCODE", "RECORD_DATE", "STCOUNTYFP", "MAX", "SITE_COUNT"]
    h = hourly_rollup(hourly).select(*key)
    d = daily_rollup(daily).select(*key)
    assert h.exceptAll(d).count() == 0 and d.exceptAll(h).count() == 0
    assert hourly_rollup(hourly).select("MEAN").first()[0] == daily_rollup(daily).select(
        F.col("MEAN")).first()[0] == 4.5


def test_fire_cleanse_from_csv_files(spark, root, tmp_path):
    from pyspark.sql import functions as F

    from airshed.plans.fires import cleanse_fires
    from airshed.sources.csv import read_csv_file
    reports = spark.read.parquet(f"{root}/fire_reports.parquet")
    crosswalk = spark.read.parquet(f"{root}/county_crosswalk.parquet")
    keep_spaces = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                   "ignoreTrailingWhiteSpace": "false"}
    reports.toDF(*[c.upper() for c in reports.columns]).write.options(**keep_spaces) \
        .csv(str(tmp_path / "fires"))
    crosswalk.toDF(*[c.upper() for c in crosswalk.columns]).write.options(**keep_spaces) \
        .csv(str(tmp_path / "crosswalk"))
    csv_reports = read_csv_file(spark, str(tmp_path / "fires"), lower_names=True)
    typed = csv_reports.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                 for f in reports.schema])
    got = cleanse_fires(typed, read_csv_file(spark, str(tmp_path / "crosswalk"), lower_names=True),
                        spark.read.parquet(f"{root}/county_shapes.parquet"))
    # CSV reads an empty field as NULL; apply the same to the table rows.
    strings = [f.name for f in reports.schema if f.dataType.simpleString() == "string"]
    normal = reports.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in strings
                              else F.col(c) for c in reports.columns])
    want = cleanse_fires(normal, crosswalk, spark.read.parquet(f"{root}/county_shapes.parquet"))
    key = ["FOD_ID", "STCOUNTYFP", "START_DATE"]
    assert got.select(*key).exceptAll(want.select(*key)).count() == 0
    assert want.select(*key).exceptAll(got.select(*key)).count() == 0
