"""Archives that appear in a folder, some of them published again."""

from __future__ import annotations

import os

import pytest

from airshed.streaming import archives
from tests.test_store import CATALOG, csv, put


def hourly(*values: str, day: str = "2020-01-01") -> bytes:
    return csv({"Sample Measurement": list(values)}, [day] * len(values))


@pytest.fixture
def landing(spark, tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    catalog = spark.createDataFrame(CATALOG, "prefix string, category string")

    def take(store: str, files_per_batch: int = 1000):
        found = archives.republished_summaries(spark, str(folder), catalog, str(tmp_path / store), files_per_batch)
        return {(r.category, r.RECORD_DATE): (r.REC_COUNT, r.MEAN) for r in found.collect()}

    def publish(path: str, members: dict[str, bytes], second: int):
        put(folder, {path: members})
        os.utime(folder / path, (1_600_000_000 + second,) * 2)
    return publish, take, str(tmp_path)


def test_a_new_version_replaces_all_of_the_old_one(spark, landing):
    publish, take, base = landing
    publish("1/hourly_88101.zip", {"a.csv": hourly("1", "3"), "b.csv": hourly("5", day="2020-01-02")}, 1)
    publish("1/hourly_88101_b.zip", {"a.csv": hourly("8")}, 1)           # another archive with the same member name
    publish("1/other.zip", {"a.csv": hourly("9")}, 1)                    # of no category
    publish("1/daily_88101.zip", {"d.csv": csv({"Arithmetic Mean": ["3"], "1st Max Value": ["9"]}, ["2020-01-01"])}, 1)
    assert take("store") == {("pm25_hourly", "2020-01-01"): (3, 4.0), ("pm25_hourly", "2020-01-02"): (1, 5.0),
                             ("pm25_daily", "2020-01-01"): (1, 3.0)}
    publish("2/hourly_88101.zip", {"c.csv": hourly("2"), "bad.csv": "ñ".encode("latin-1")}, 3)
    publish("0/hourly_88101.zip", {"a.csv": hourly("700")}, 2)           # older than the one before it
    publish("2/daily_88101.zip", {"d.csv": b"State Code\n"}, 3)          # nothing is left of the daily summary
    want = {("pm25_hourly", "2020-01-01"): (2, 5.0)}
    assert take("store") == want
    store = f"{base}/store"
    assert {(r.archive, r.member, r.status) for r in archives.current_members(spark, store).collect()} == {
        ("hourly_88101.zip", "c.csv", "landed"), ("hourly_88101.zip", "bad.csv", "quarantined"),
        ("hourly_88101_b.zip", "a.csv", "landed"), ("daily_88101.zip", "d.csv", "quarantined")}
    assert {r.sample_measurement for r in archives.current_lines(spark, store).collect()} == {"2", "8"}
    # Other batches give the same; a further start finds nothing new.
    assert take("few", 3) == take("store") == want


def test_a_batch_that_stops_is_done_again(spark, landing, monkeypatch):
    publish, take, base = landing
    publish("1/hourly_88101.zip", {"a.csv": hourly("1")}, 1)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(archives, "finished", stop)
        take("store")
    assert archives.current_summaries(spark, f"{base}/store").count() == 0
    assert take("store") == {("pm25_hourly", "2020-01-01"): (1, 1.0)}


def test_an_empty_folder(landing):
    assert landing[1]("store") == {}
