"""Column expressions: FIPS keys, lenient casts, county keys, dates, JSON."""

from airshed.functions.codes import (
    county_from_json, county_key, doy_to_date, fips, granularity, iso_date,
    path_head, path_tail, strip_prefix, to_double, to_float)
