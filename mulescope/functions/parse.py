"""Parsing raw export strings into typed values, as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 12, 31)

# The range of dates the source system could represent (nanosecond timestamps):
# a parsed date outside these years is treated as invalid.
MIN_VALID_YEAR = 1678
MAX_VALID_YEAR = 2261

# Plain decimal or exponent notation with an optional sign and surrounding spaces.
# Locale forms ('1,5'), hex floats and type suffixes ('1d') are rejected.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Age limits in years; a rounded age outside them is nulled.
MIN_AGE_YEARS = 14.0
MAX_AGE_YEARS = 110.0
DAYS_PER_YEAR = 365.25


def parse_compact_date(col: Column) -> Column:
    """Parse an untrimmed ``YYYYMMDD`` string; anything else (7 digits, padding,
    impossible days, years outside the valid range) becomes null."""
    # A cast reads dashed dates faster than a pattern reads compact ones.
    dashed = F.concat_ws("-", F.substring(col, 1, 4), F.substring(col, 5, 2), F.substring(col, 7, 2))
    valid_year = F.substring(col, 1, 4).between(str(MIN_VALID_YEAR), str(MAX_VALID_YEAR))
    return F.when(col.rlike(r"\A[0-9]{8}\z") & valid_year, dashed.try_cast("date"))


def parse_number(col: Column) -> Column:
    """Parse a decimal or exponent number; anything else becomes null."""
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))  # a cast ignores spaces around it


def age_in_years(birth: Column, as_of: dt.date = DEFAULT_AS_OF,
                 min_age: float = MIN_AGE_YEARS, max_age: float = MAX_AGE_YEARS) -> Column:
    """Age at ``as_of`` in years (days / 365.25, two decimals); null outside the limits."""
    days = F.datediff(F.lit(as_of), birth).cast("double")
    age = F.round(days / F.lit(DAYS_PER_YEAR), 2)
    return F.when(age.between(min_age, max_age), age)


def extract_date_of_file(source_file: Column) -> Column:
    """The ``YYYYMMDD`` extract date embedded in a daily file name (``movs_YYYYMMDD_NNN.csv``)."""
    return F.try_to_date(F.regexp_extract(source_file, r"(\d{8})", 1), "yyyyMMdd")


def quarter_label(date: Column) -> Column:
    """Calendar quarter as text, ``YYYYQn``."""
    return F.concat(F.year(date).cast("string"), F.lit("Q"), F.quarter(date).cast("string"))


def month_label(date: Column) -> Column:
    """Calendar month as text, ``YYYY-MM``."""
    return F.date_format(date, "yyyy-MM")
