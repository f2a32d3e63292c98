"""Reusable Column expressions.

All helpers return native Spark expressions so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
_BARE_YEAR = r"^\d{4}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex16(c: str | Column) -> Column:
    """First 16 lower-case hex characters of the SHA-256 digest of the UTF-8 bytes."""
    return F.substring(F.sha2(col_of(c).cast("string"), 256), 1, 16)


def space_trim(c: str | Column) -> Column:
    """Remove leading and trailing spaces only (tabs and newlines stay)."""
    return F.trim(col_of(c))


def name_key(c: str | Column) -> Column:
    """Identity key of a person or venue name: lower-cased, outer spaces removed, hashed."""
    return hex16(F.lower(space_trim(c)))


def blank_to_null(c: str | Column) -> Column:
    """Null for null, empty or all-space strings; the value unchanged otherwise."""
    c = col_of(c)
    return F.when(space_trim(c) != F.lit(""), c)


def doi_key(c: str | Column) -> Column:
    """Normalised DOI: lower-cased, resolver prefix removed; null where nothing but blanks is left."""
    c = col_of(c)
    key = F.regexp_replace(F.lower(c), r"^https?://doi\.org/", "")
    return F.when(space_trim(key) != F.lit(""), key)


def iso_date(c: str | Column, bare_year: bool = False) -> Column:
    """A date from an ISO ``YYYY-MM-DD`` string or the date part of an ISO instant.

    Invalid calendar dates (``2021-02-30``) give null rather than an error.  With
    ``bare_year`` a four-digit year alone means 1 January of that year.
    """
    c = col_of(c)
    day = F.substring(c, 1, 10)
    valid = c.rlike(_ISO_DAY) | c.rlike(_ISO_INSTANT)
    parsed = F.when(valid, F.try_to_date(day, "yyyy-MM-dd"))
    if bare_year:
        parsed = F.when(c.rlike(_BARE_YEAR), F.make_date(c.cast("int"), F.lit(1), F.lit(1))).otherwise(parsed)
    return parsed


def utc_instant(c: str | Column) -> Column:
    """A landing instant written in UTC without a zone suffix, as a timestamp.

    The fraction of a second is optional.  The zone is fixed to UTC, so the result
    does not depend on the session time zone.
    """
    c = col_of(c)
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
