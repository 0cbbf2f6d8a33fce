"""The chain from archives on disk to summaries: reruns, late archives, bad members."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airshed.operators.readings import rollup_all
from airshed.plans import store
from airshed.sources import zip_store
from tests.test_ingest import _zip

HEADER = ["State Code", "County Code", "Site Num", "Parameter Code", "Latitude", "Longitude", "Date Local",
          "State Name", "County Name"]
CATALOG = [("hourly_88101", "pm25_hourly"), ("daily_88101", "pm25_daily")]


def csv(measures: dict[str, list], last: list[str], reverse: bool = False) -> bytes:
    """A made-up member: a line per measurement, alternating between two sites of one county."""
    header = HEADER + list(measures)
    lines = [["06", "013", f"000{i % 2}", "88101", f"37.{i % 2}", "-121", last[i], "S", "Doña Ana", *m]
             for i, m in enumerate(zip(*measures.values()))]
    rows = [header, *lines]
    return "".join(",".join(f'"{v}"' if v else "" for v in (r[::-1] if reverse else r)) + "\n" for r in rows).encode()


def put(folder, archives: dict[str, dict[str, bytes]]) -> None:
    for name, members in archives.items():
        path = folder / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(_zip(members))


def files(folder) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if not f.startswith(".")}


@pytest.fixture
def chain(spark, tmp_path):
    source, manifest, target = tmp_path / "zips", tmp_path / "manifest.csv", tmp_path / "store"
    source.mkdir()
    catalog = spark.createDataFrame(CATALOG, "prefix string, category string")

    def run(published: list[str]):
        manifest.write_text("File Name,Year\n" + "".join(f'"{n}",2020\n' for n in published))
        found = store.refresh_summaries(spark, str(source), str(manifest), catalog, str(target))
        return sorted(map(tuple, found.collect()))
    return source, target, run


def test_runs_do_only_new_work_and_equal_one_roll_up(spark, chain):
    source, target, run = chain
    one = csv({"Sample Measurement": ["1.5", "n/a", "4"]}, ["2020-01-01"] * 3)
    two = csv({"Sample Measurement": ["7", "", "2"]}, ["2020-01-01", "2020-01-02", "2020-01-02"], reverse=True)
    put(source, {"b/hourly_88101_2020.zip": {"h1.csv": one, "taken.csv": one},
                 "a/hourly_88101_2020.zip": {"taken.csv": b"\xef\xbb\xbf" + two},
                 "hourly_88101_2021.zip": {"h2.csv": two},
                 "daily_88101_2020.zip": {"d.csv": csv({"Arithmetic Mean": ["3", "5"], "1st Max Value": ["9", "8"]},
                                                       ["2020-01-01"] * 2),
                                          "short.csv": csv({"Arithmetic Mean": ["3"]}, ["2020-01-01"]),
                                          "latin.csv": one.decode().encode("latin-1"), "none.csv": b""}})
    first = run(["hourly_88101_2020.zip", "daily_88101_2020.zip", "daily_88101_2020.zip", "other.zip"])
    assert {(r[0], r[2], r[-1]) for r in first} == {("pm25_hourly", "2020-01-01", 4), ("pm25_hourly", "2020-01-02", 2),
                                                    ("pm25_daily", "2020-01-01", 2)}
    status = {(r.archive, r.member, "/a/" in r.path): r.status for r in store.ledger(spark, str(target)).collect()}
    assert status == {("hourly_88101_2020.zip", "h1.csv", False): "landed",
                      ("hourly_88101_2020.zip", "taken.csv", True): "landed",
                      ("hourly_88101_2020.zip", "taken.csv", False): "known",
                      ("daily_88101_2020.zip", "d.csv", False): "landed",
                      ("daily_88101_2020.zip", "short.csv", False): "quarantined",
                      ("daily_88101_2020.zip", "latin.csv", False): "quarantined",
                      ("daily_88101_2020.zip", "none.csv", False): "quarantined"}
    before = files(target)
    assert run(["hourly_88101_2020.zip", "daily_88101_2020.zip"]) == first
    assert files(target) == before

    # A further archive is merged into what is there.
    second = run(["hourly_88101_2020.zip", "daily_88101_2020.zip", "hourly_88101_2021.zip"])
    assert {(r[0], r[2], r[-1]) for r in second} == {("pm25_hourly", "2020-01-01", 5), ("pm25_hourly", "2020-01-02", 4),
                                                     ("pm25_daily", "2020-01-01", 2)}
    rows = store.landed_rows(spark, str(target))
    assert rows.where("category = 'pm25_hourly'").count() == 9
    rows = rows.withColumn("parameter_name", F.lit(None).cast("string"))
    whole = rollup_all(rows.where("category like '%hourly%'"), rows.where("category like '%daily%'"))
    assert sorted(map(tuple, whole.collect())) == second
    assert {(r.category, r.rows_in, r.rows_out) for r in store.audit(spark, str(target)).collect()} == {
        ("pm25_hourly", 9, 2), ("pm25_daily", 2, 1)}


def test_a_run_that_stops_before_its_ledger_does_not_count(spark, chain, monkeypatch):
    source, target, run = chain
    put(source, {"hourly_88101_2020.zip": {"h.csv": csv({"Sample Measurement": ["1"]}, ["2020-01-01"])}})

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(store, "reduction_audit", stop)
        run(["hourly_88101_2020.zip"])
    assert store.summaries(spark, str(target)).count() == 0
    assert [r[-1] for r in run(["hourly_88101_2020.zip"])] == [1]
    assert store.landed_rows(spark, str(target)).count() == 1


def test_nothing_published(spark, chain):
    source, target, run = chain
    put(source, {"hourly_88101_2020.zip": {"h.csv": b"a\n1\n"}})
    assert run([]) == [] and not target.exists()


def test_each_member_is_a_task_and_known_ones_stay_packed(spark, tmp_path, chain):
    source, target, run = chain
    members = {f"m{i}.csv": b"a,b\n1,2\n" for i in range(10)}
    put(source, {"hourly_x.zip": members})
    path = spark.createDataFrame([(str(source / "hourly_x.zip"),)], "path string")
    listed = zip_store.archive_members(path)
    assert {r.member for r in listed.collect()} == set(members)
    lines = zip_store.member_lines_at(listed)
    tasks = lines.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) == 10 and {r["count"] for r in tasks} == {1}

    # Its data are cut off but not its directory: an archive of known members is never unpacked.
    good = csv({"Sample Measurement": ["1"]}, ["2020-01-01"])
    put(source, {"hourly_88101_2020.zip": {"h.csv": good}})
    first = run(["hourly_88101_2020.zip"])
    spoilt = bytearray(_zip({"h.csv": good}))
    spoilt[40:60] = b"\0" * 20
    (source / "hourly_88101_2021.zip").write_bytes(bytes(spoilt))
    assert run(["hourly_88101_2020.zip", "hourly_88101_2021.zip"]) == first
