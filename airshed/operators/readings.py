"""Monitor readings: projections and the county-day roll-up.

Hourly samples and daily summaries share one output shape. Each is first
projected to named, typed columns, then grouped by parameter, local date and
county FIPS in a single aggregation (one shuffle, partial aggregation on the
map side). The county-day group is bounded by the monitors in one county on
one day, so even a county holding a large share of all rows splits into
many small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airshed.functions import fips, granularity, to_float

# Output columns of the county-day summary, in order.
SUMMARY_COLUMNS = [
    "PCODE", "RECORD_DATE", "STCOUNTYFP", "STATE_CODE", "COUNTY_CODE",
    "STATE_LONG", "COUNTY", "SITE_COUNT", "LATITUDE", "LONGITUDE", "MEAN",
    "MAX", "REC_COUNT",
]
SUMMARY_KEY = ["PCODE", "RECORD_DATE", "STCOUNTYFP"]


def _labels() -> list[F.Column]:
    return [
        F.col("state_code").alias("STATE_CODE"),
        F.col("county_code").alias("COUNTY_CODE"),
        F.col("state_name").alias("STATE_LONG"),
        F.col("county_name").alias("COUNTY"),
        F.col("site_num").alias("SITE_NUM"),
        to_float("latitude").alias("LATITUDE"),
        to_float("longitude").alias("LONGITUDE"),
        F.col("date_local").alias("RECORD_DATE"),
        F.col("parameter_code").alias("PCODE"),
        F.col("parameter_name").alias("PNAME"),
    ]


def _rollup_labels() -> list[F.Column]:
    """Label columns for the roll-up: coordinates stay text until the
    distinct step, so only the few distinct values per group are parsed."""
    return [c if name not in ("LATITUDE", "LONGITUDE") else F.col(name.lower()).alias(name)
            for c, name in zip(_labels(), _LABEL_NAMES)]


_LABEL_NAMES = ["STATE_CODE", "COUNTY_CODE", "STATE_LONG", "COUNTY", "SITE_NUM", "LATITUDE",
                "LONGITUDE", "RECORD_DATE", "PCODE", "PNAME"]


def project_hourly(samples: DataFrame) -> DataFrame:
    """Hourly sample columns the roll-up needs; VALUE is the measurement."""
    return samples.select(*_labels(), to_float("sample_measurement").alias("VALUE"))


def project_daily(summaries: DataFrame) -> DataFrame:
    """Daily summary columns the roll-up needs; MEAN and MAX as floats."""
    return summaries.select(*_labels(), to_float("arithmetic_mean").alias("MEAN"),
                            to_float("first_max_value").alias("MAX"))


def distinct_mean_of(texts: F.Column) -> F.Column:
    """Mean of the distinct numbers in an array of texts, as float."""
    numbers = F.filter(F.transform(texts, lambda x: to_float(x)), lambda x: x.isNotNull())
    return _mean_of(F.array_distinct(numbers))


def _mean_of(values: F.Column) -> F.Column:
    """Mean of an array; summing it sorted makes the result independent of its order."""
    total = F.aggregate(F.array_sort(values), F.lit(0.0).cast("double"),
                        lambda acc, x: acc + x.cast("double"))
    return F.try_divide(total, F.size(values)).cast("float")


def _distinct_mean(values: F.Column, as_text: bool) -> F.Column:
    """Mean of the distinct non-NULL float values of a column, as float.

    collect_set keeps one copy of each value per group; for a text column
    the set's members are converted after the shuffle and deduplicated
    again as floats, so per row nothing is parsed.
    """
    found = F.collect_set(values)
    return distinct_mean_of(found) if as_text else _mean_of(found)


def summary_aggregates(mean_input: str, max_input: str,
                       coords_as_text: bool = False) -> list[F.Column]:
    """The aggregate columns of the county-day summary.

    Labels take the smallest non-NULL value (repeatable, unlike first()).
    SITE_COUNT is the exact number of distinct sites, computed as the size
    of a set so the whole roll-up plans as one aggregation without Expand.
    """
    return [
        F.min("STATE_CODE").alias("STATE_CODE"),
        F.min("COUNTY_CODE").alias("COUNTY_CODE"),
        F.min("STATE_LONG").alias("STATE_LONG"),
        F.min("COUNTY").alias("COUNTY"),
        F.size(F.collect_set("SITE_NUM")).cast("long").alias("SITE_COUNT"),
        _distinct_mean(F.col("LATITUDE"), coords_as_text).alias("LATITUDE"),
        _distinct_mean(F.col("LONGITUDE"), coords_as_text).alias("LONGITUDE"),
        F.avg(mean_input).alias("MEAN"),
        F.max(max_input).cast("float").alias("MAX"),
        F.count(F.lit(1)).alias("REC_COUNT"),
    ]


def county_day_rollup(readings: DataFrame, mean_input: str, max_input: str,
                      extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Reduce projected readings to one row per parameter, date and county.

    ``mean_input`` feeds MEAN (an unweighted average, NULLs skipped) and
    ``max_input`` feeds MAX. ``extra_keys`` (for example the category) lead
    the grouping key and the output. LATITUDE and LONGITUDE may be floats or
    the raw text (converted after deduplication).
    """
    as_text = isinstance(readings.schema["LATITUDE"].dataType, StringType)
    keyed = readings.withColumn("STCOUNTYFP", fips("STATE_CODE", "COUNTY_CODE"))
    return (keyed.groupBy(*extra_keys, *SUMMARY_KEY)
            .agg(*summary_aggregates(mean_input, max_input, as_text))
            .select(*extra_keys, *SUMMARY_COLUMNS))


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """County-day summary of raw hourly samples; one value feeds MEAN and MAX."""
    readings = samples.select(*_rollup_labels(), to_float("sample_measurement").alias("VALUE"))
    return county_day_rollup(readings, "VALUE", "VALUE")


def daily_rollup(summaries: DataFrame) -> DataFrame:
    """County-day summary of raw daily summaries: mean of means, max of maxima."""
    readings = summaries.select(*_rollup_labels(), to_float("arithmetic_mean").alias("MEAN"),
                                to_float("first_max_value").alias("MAX"))
    return county_day_rollup(readings, "MEAN", "MAX")


def hourly_inputs(samples: DataFrame, *keep: str | F.Column) -> DataFrame:
    """Hourly samples with their labels; one value feeds both the mean and the maximum."""
    value = to_float("sample_measurement")
    return samples.select(*keep, *_rollup_labels(), value.alias("MEAN_IN"), value.alias("MAX_IN"))


def routed_readings(hourly: DataFrame, daily: DataFrame, *keep: str) -> DataFrame:
    """Both reading tables in one shape, tagged with category (and ``keep``), routed by name.

    Hourly rows feed one value to both the mean and the maximum; daily rows
    feed their mean and their daily maximum, so each table keeps its own
    rule. Categories whose name holds neither 'daily' nor 'hourly' are
    dropped before the shuffle.
    """
    h = hourly_inputs(hourly, "category", *keep)
    d = daily.select("category", *keep, *_rollup_labels(),
                     to_float("arithmetic_mean").alias("MEAN_IN"),
                     to_float("first_max_value").alias("MAX_IN"))
    return h.unionByName(d).where(granularity("category").isNotNull())


def rollup_all(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Roll up every category of both tables in one plan, category in the key."""
    return county_day_rollup(routed_readings(hourly, daily), "MEAN_IN", "MAX_IN",
                             extra_keys=("category",))


def reduction_audit(summary: DataFrame) -> DataFrame:
    """Rows in and rows out per category, from the summary itself.

    rows_in is the sum of REC_COUNT, which equals the input rows of the
    category by construction; rows_out counts summary rows.
    """
    return (summary.groupBy("category")
            .agg(F.sum("REC_COUNT").cast("long").alias("rows_in"),
                 F.count(F.lit(1)).alias("rows_out")))
