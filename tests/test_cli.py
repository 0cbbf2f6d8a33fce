"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

import sys

from airshed import __main__ as cli
from airshed.plans import air


def test_lists_jobs(capsys, monkeypatch):
    monkeypatch.setattr(sys, "argv", ["airshed", "--list"])
    cli.main()
    names = capsys.readouterr().out.split()
    assert "aq_hourly_rollup" in names and "fire_cleanse" in names
    assert "predict_causes" not in names


def test_runs_a_job_into_parquet(spark, small_root, tmp_path, monkeypatch):
    out = str(tmp_path / "summary")
    monkeypatch.setattr(sys, "argv", ["airshed", "aq_daily_rollup", "--root", small_root,
                                      "--out", out])
    cli.main()
    written = spark.read.parquet(out)
    want = air.aq_daily_rollup(spark, small_root)
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0


def test_prints_the_measured_error(spark, small_root, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(sys, "argv", ["airshed", "pm25_gap_fill_neighbours", "--root", small_root,
                                      "--out", str(tmp_path / "filled")])
    cli.main()
    assert "mean_abs_error: " in capsys.readouterr().out
