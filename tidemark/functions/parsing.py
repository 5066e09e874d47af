"""Strict text parsing as JVM-side column expressions.

Spark's own casts are lenient (they trim blanks and accept partial dates), so
each parser first checks the exact ISO shape with a regular expression and only
then lets ``try_cast`` validate the calendar (``2024-02-30`` becomes null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by a time of day after 'T' or a space.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
ISO_DATE_OR_DATETIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?\z"
ISO_T_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"

# One CSV field preceded by its separator: a double-quoted field in which a
# quote is written twice, or an unquoted field without quotes or commas.
# The repeats are possessive, so long fields are matched without recursion.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_LINE = r'^(?:"(?:[^"]++|"")*+"|[^,"]*+)(?:,(?:"(?:[^"]++|"")*+"|[^,"]*+))*+\z'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp_ntz(c: str | Column) -> Column:
    """Text to TIMESTAMP_NTZ: an ISO date gives midnight, an ISO date-time with
    'T' or a space gives that time, anything else (including impossible dates,
    blanks and padding) gives null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_OR_DATETIME), c.try_cast("timestamp_ntz"))


def iso_datetime_ntz(c: str | Column) -> Column:
    """Like :func:`iso_timestamp_ntz` but a time of day is required."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))


def iso_t_timestamp_ntz(c: str | Column) -> Column:
    """Exactly 'YYYY-MM-DDTHH:MM:SS' to TIMESTAMP_NTZ, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_T_DATETIME), c.try_cast("timestamp_ntz"))


def iso_date(c: str | Column) -> Column:
    """Exactly 'YYYY-MM-DD' to DATE, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def midnight(c: str | Column) -> Column:
    """A DATE as a zone-less timestamp at midnight; null stays null."""
    return _col(c).cast("timestamp_ntz")


def csv_line_is_wellformed(line: str | Column) -> Column:
    """True when the whole line splits cleanly into CSV fields."""
    return _col(line).rlike(_CSV_LINE)


def csv_fields(line: str | Column) -> Column:
    """Split one CSV line into an array of field values.

    Quotes around a field are removed and a doubled quote inside becomes one
    quote; every other character, blanks included, is kept.  An empty unquoted
    field becomes null, an empty quoted field the empty string.  Only
    meaningful where :func:`csv_line_is_wellformed` holds.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'))
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f),
    )
