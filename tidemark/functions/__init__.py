"""Column expressions shared by the models: strict ISO parsing and CSV splitting."""

from tidemark.functions.parsing import (
    csv_fields,
    csv_line_is_wellformed,
    iso_date,
    iso_datetime_ntz,
    iso_timestamp_ntz,
    midnight,
)

__all__ = [
    "csv_fields",
    "csv_line_is_wellformed",
    "iso_date",
    "iso_datetime_ntz",
    "iso_timestamp_ntz",
    "midnight",
]
