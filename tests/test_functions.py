"""Hand-worked cases of the scalar column expressions."""

from __future__ import annotations

from airshed.functions import fips, granularity, path_head, path_tail, strip_prefix, to_float


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_fips_marks_missing_parts(spark):
    df = spark.createDataFrame([("06", "037"), (None, "037"), (None, None), ("6", "37")],
                               "s string, c string")
    assert [r[0] for r in df.select(fips("s", "c")).collect()] == ["06037", "*037", "**", "637"]


def test_lenient_float(spark):
    got = _one(spark, to_float("v"), [" 12.0", "n/a", "", None, "-3.5", "1.5d", "NaN", "1e2",
                                      "Infinity", "0x10", ".5"])
    assert got == [12.0, None, None, None, -3.5, None, None, 100.0, None, None, 0.5]


def test_prefix_and_path_pieces(spark):
    keys = ["input/aq_data/", "input/aq_data/a.zip", "input/aq_data/old/b.zip", "other/c.zip",
            "x", "Input/aq_data/d.zip", "input/aq_data/input/aq_data/e.zip"]
    assert _one(spark, strip_prefix("v", "input/aq_data/"), keys) == [
        "", "a.zip", "old/b.zip", "other/c.zip", "x", "Input/aq_data/d.zip", "input/aq_data/e.zip"]
    assert _one(spark, path_head("v"), keys) == ["input", "input", "input", "other", "x", "Input",
                                                 "input"]
    assert _one(spark, path_tail("v"), keys) == ["", "a.zip", "b.zip", "c.zip", "x", "d.zip",
                                                 "e.zip"]


def test_granularity_from_name(spark):
    names = ["x_daily_hourly", "x_hourly", "annual", "DAILY_x", None]
    assert _one(spark, granularity("v"), names) == ["daily", "hourly", None, None, None]
