"""The layout of stored summaries."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airshed.sources.layout import write_by_county_and_date, z_order


def test_bits_take_turns(spark):
    got = spark.range(1).select(z_order(F.lit(0b101), F.lit(0b011)), z_order(F.lit(1023), F.lit(1023))).first()
    assert tuple(got) == (0b100111, (1 << 20) - 1)


def test_one_month_of_one_county_skips_most_row_groups(spark, tmp_path):
    table = spark.range(100 * 720).select(
        F.format_string("%05d", 1001 + F.col("id") % 100 * 500).alias("STCOUNTYFP"),
        F.date_add(F.lit("2019-01-01").cast("date"), F.floor(F.col("id") / 100).cast("int")).cast("string")
        .alias("RECORD_DATE"), F.col("id").alias("MEAN"))
    odd = spark.createDataFrame([(None, None, -1), ("*013", "2020-02-30", -2)],
                                "STCOUNTYFP string, RECORD_DATE string, MEAN long")
    table, target = table.union(odd), str(tmp_path / "summary")
    write_by_county_and_date(table, target, files=32)
    assert spark.read.parquet(target).exceptAll(table).count() == 0 and spark.read.parquet(target).count() == 72_002

    groups = [f.row_group(g) for path in (tmp_path / "summary").glob("*.parquet")
              for f in [pq.ParquetFile(path).metadata] for g in range(f.num_row_groups)]

    def met(column: int, low: str, high: str) -> list[bool]:
        found = [g.column(column).statistics for g in groups]
        return [s.min <= high and s.max >= low for s in found]
    county, month = met(0, "26001", "26001"), met(1, "2020-03-01", "2020-03-31")
    assert len(groups) >= 32
    # Each alone skips most groups, even where it lies across a border of the curve's cells.
    assert sum(county) < len(groups) / 2 and sum(month) < len(groups) / 2
    assert 1 <= sum(a and b for a, b in zip(county, month)) <= 4


def test_an_empty_summary(spark, tmp_path):
    table = spark.createDataFrame([], "STCOUNTYFP string, RECORD_DATE string, MEAN double")
    write_by_county_and_date(table, str(tmp_path / "none"), files=4)
    assert spark.read.parquet(str(tmp_path / "none")).count() == 0
