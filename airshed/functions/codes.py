"""Scalar column expressions shared by the jobs.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker written for a missing part of a county FIPS key.
MISSING_CODE_PART = "*"
# Marker for a missing county name, point or start date.
NOT_AVAILABLE = "NA"
# Marker for a geocoder reply that cannot be read.
UNREADABLE_REPLY = "ERROR"
# Second words that end a county name in the crosswalk's naming scheme.
COUNTY_SUFFIXES = ("County", "Parish", "City", "Municipio")

# Plain decimal or scientific notation, optionally signed. Text outside this
# shape (for example 'n/a', '1.5d', 'NaN') is not a measurement. The \z
# anchor ends the match at the true end of text, not before a final newline.
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fips(state_code: Column | str, county_code: Column | str) -> Column:
    """State code followed by county code; each NULL part becomes '*'.

    No padding or trimming: ('6', '013') gives '6013'.
    """
    return F.concat(F.coalesce(_col(state_code), F.lit(MISSING_CODE_PART)),
                    F.coalesce(_col(county_code), F.lit(MISSING_CODE_PART)))


def numeric_text(text: Column | str) -> Column:
    """The text with surrounding white space removed, NULL unless numeric."""
    trimmed = F.trim(_col(text), F.lit(" \t\n\v\f\r"))
    return F.when(trimmed.rlike(_NUMBER_PATTERN), trimmed)


def to_float(text: Column | str) -> Column:
    """Lenient conversion of measurement text to a 4-byte float.

    Surrounding white space is ignored; empty, NULL or non-numeric text gives
    NULL instead of failing the job.
    """
    return numeric_text(text).try_cast("float")


def to_double(text: Column | str) -> Column:
    """Lenient conversion of measurement text to an 8-byte float."""
    return numeric_text(text).try_cast("double")


def iso_date(text: Column | str) -> Column:
    """Parse 'YYYY-MM-DD' text into a date; anything else gives NULL.

    The pattern fixes the shape; the cast then rejects impossible dates
    (month 13, 30 February) and is cheaper than a formatter-based parse.
    """
    c = _col(text)
    return F.when(c.rlike(_ISO_DATE_PATTERN), c.try_cast("date"))


def county_key(name: Column | str) -> Column:
    """Short key that matches a reported county name to the crosswalk.

    Words are split on single spaces. The key is word 1 when it is alone or
    word 2 is exactly County, Parish, City or Municipio; otherwise words 1
    and 2 joined by a space. NULL gives 'NA'. Case-sensitive, no trimming.
    """
    c = _col(name)
    words = F.split(c, " ", 3)
    first = F.coalesce(F.get(words, 0), F.lit(""))
    second = F.get(words, 1)
    return (F.when(c.isNull(), F.lit(NOT_AVAILABLE))
            .when((F.size(words) <= 1) | second.isin(*COUNTY_SUFFIXES), first)
            .otherwise(F.concat(first, F.lit(" "), second)))


def doy_to_date(year: Column | str, day_of_year: Column | str) -> Column:
    """ISO start date from a year and a 1-based day of year.

    Day 0 is the last day of the year before and days past the year's end
    roll into the next. NULL input, or a result outside years 1-9999, gives
    'NA'. The guards keep make_date/date_add inside their valid range.
    """
    y = _col(year).cast("int")
    d = _col(day_of_year).cast("int")
    in_range = (y.between(-1_000_000, 1_000_000)
                & d.between(-400_000_000, 400_000_000))
    start = F.when(in_range, F.date_add(F.make_date(y, F.lit(1), F.lit(1)),
                                        d - F.lit(1)))
    return (F.when(start.isNotNull() & F.year(start).between(1, 9999),
                   F.date_format(start, "yyyy-MM-dd"))
            .otherwise(F.lit(NOT_AVAILABLE)))


def strip_prefix(key: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` from the key when it is there."""
    c = _col(key)
    return F.when(c.startswith(prefix),
                  F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def path_head(key: Column | str) -> Column:
    """Text before the first '/', or the whole key when it has none."""
    return F.substring_index(_col(key), "/", 1)


def path_tail(path: Column | str) -> Column:
    """Text after the last '/' (the file name of a stored object)."""
    return F.substring_index(_col(path), "/", -1)


def county_from_json(reply: Column | str) -> Column:
    """County name at ``County.name`` of a geocoder reply.

    Unparseable text, a reply without an object at ``County`` or without a
    ``name`` inside it gives 'ERROR'; a JSON null name gives NULL.
    """
    parsed = F.try_parse_json(_col(reply))
    county = F.try_variant_get(parsed, "$.County", "variant")
    name = F.try_variant_get(parsed, "$.County.name", "variant")
    county_is_object = F.coalesce(
        F.schema_of_variant(county).startswith("OBJECT"), F.lit(False))
    return (F.when(parsed.isNull(), F.lit(UNREADABLE_REPLY))
            .when(~county_is_object, F.lit(UNREADABLE_REPLY))
            .when(name.isNull(), F.lit(UNREADABLE_REPLY))
            .when(F.is_variant_null(name), F.lit(None).cast("string"))
            .otherwise(F.try_variant_get(name, "$", "string")))


def granularity(category: Column | str) -> Column:
    """'daily' if the name contains 'daily', else 'hourly' if it contains
    'hourly', else NULL (the category is not rolled up)."""
    c = _col(category)
    return (F.when(c.contains("daily"), F.lit("daily"))
            .when(c.contains("hourly"), F.lit("hourly")))
