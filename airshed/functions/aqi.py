"""Air Quality Index of daily PM2.5 and 8-hour ozone concentrations.

Breakpoints of the US daily PM2.5 index (2024 revision): concentration
range in ug/m3 (low, high), index range (low, high) and category name.
The concentration is truncated to one decimal, then interpolated linearly
inside its band and rounded to the nearest whole index. The last band has no
upper end: its line goes on, so the index of extreme smoke exceeds 500.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (conc_low, conc_high, index_low, index_high, category)
PM25_BREAKPOINTS = [
    (0.0, 9.0, 0, 50, "Good"),
    (9.1, 35.4, 51, 100, "Moderate"),
    (35.5, 55.4, 101, 150, "Unhealthy for Sensitive Groups"),
    (55.5, 125.4, 151, 200, "Unhealthy"),
    (125.5, 225.4, 201, 300, "Very Unhealthy"),
    (225.5, 325.4, 301, 500, "Hazardous"),
]


def _truncated(conc: Column) -> Column:
    return F.floor(conc * 10) / 10


def _in_band(c: Column, low: float, high: float) -> Column:
    return (c >= low) if high == PM25_BREAKPOINTS[-1][1] else (c >= low) & (c <= high)


def pm25_aqi(conc: Column) -> Column:
    """Index value (int) of a daily mean; NULL for NULL or negative."""
    c = _truncated(conc)
    out = F.lit(None).cast("int")
    for c_lo, c_hi, i_lo, i_hi, _ in reversed(PM25_BREAKPOINTS):
        value = F.round((F.lit(i_hi - i_lo) / F.lit(c_hi - c_lo)) * (c - F.lit(c_lo))
                        + F.lit(i_lo)).cast("int")
        out = F.when(_in_band(c, c_lo, c_hi), value).otherwise(out)
    return out


def pm25_category(conc: Column) -> Column:
    """Category name of a daily mean, by the same bands."""
    c = _truncated(conc)
    out = F.lit(None).cast("string")
    for c_lo, c_hi, _, _, name in reversed(PM25_BREAKPOINTS):
        out = F.when(_in_band(c, c_lo, c_hi), F.lit(name)).otherwise(out)
    return out


# Daily ozone index on 8-hour means in thousandths of ppm: concentration range,
# index range and category. Above the last band its line goes on without end.
OZONE_BREAKPOINTS = [
    (0, 54, 0, 50, "Good"),
    (55, 70, 51, 100, "Moderate"),
    (71, 85, 101, 150, "Unhealthy for Sensitive Groups"),
    (86, 105, 151, 200, "Unhealthy"),
    (106, 200, 201, 300, "Very Unhealthy"),
]


def _by_ozone_band(thousandths: Column, values: list[Column], above: Column) -> Column:
    out = above
    for band, value in reversed(list(zip(OZONE_BREAKPOINTS, values))):
        out = F.when(thousandths <= band[1], value).otherwise(out)
    return F.when(thousandths.isNotNull(), out)


def ozone_aqi(thousandths: Column) -> Column:
    """Index (long) of an 8-hour ozone mean, halves rounded up; 0 if negative."""
    c = F.greatest(thousandths, F.lit(0))
    # Twice the rise plus half a step, over two steps: exact in whole numbers.
    lines = [F.floor((2 * (i_hi - i_lo) * (c - c_lo) + (c_hi - c_lo)) / (2 * (c_hi - c_lo))) + i_lo
             for c_lo, c_hi, i_lo, i_hi, _ in OZONE_BREAKPOINTS]
    return _by_ozone_band(thousandths, lines, lines[-1]).cast("long")


def ozone_category(thousandths: Column) -> Column:
    """Category name of an 8-hour ozone mean."""
    return _by_ozone_band(thousandths, [F.lit(b[4]) for b in OZONE_BREAKPOINTS], F.lit("Hazardous"))
