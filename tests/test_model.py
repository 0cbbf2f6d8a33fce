"""The cause model clears its hold-out bar and scores every fire it should."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from airshed.plans import fires, model
from airshed.session import ensure_checkpoint_dir


def test_cause_model_beats_commonest_cause(spark, root):
    ensure_checkpoint_dir(spark)
    report = Observation()
    predictions = model.fire_cause_model(spark, root, report).checkpoint()
    assert report.get["accuracy"] >= report.get["baseline"] + 0.05, report.get
    current = fires.fire_report_upsert(spark, root)
    expected = current.where((F.col("stat_cause_descr") == model.UNKNOWN_CAUSE)
                             | (F.col("fod_id") % 10 == 0)).select("fod_id")
    got = predictions.select("fod_id")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    causes = {r[0] for r in current.select("stat_cause_descr").distinct().collect()}
    assert {r[0] for r in predictions.select("predicted_cause").distinct().collect()} <= causes
