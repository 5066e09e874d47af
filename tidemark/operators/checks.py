"""Column checks that return the offending rows; an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is null (the empty string is not null)."""
    return df.where(F.col(column).isNull())


def duplicate_keys(df: DataFrame, columns: Sequence[str], count_name: str = "n_records") -> DataFrame:
    """Non-null key values that occur in more than one row, with their counts."""
    cols = list(columns)
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def passed(report: DataFrame) -> bool:
    """True when a check found no offending row (reads at most one row)."""
    return report.limit(1).count() == 0


def outcome(name: str, report: DataFrame) -> DataFrame:
    """One row for a check: ``check_name``, ``n_rows`` (offending rows) and ``passed``."""
    n = F.count(F.lit(1))
    return report.agg(F.lit(name).alias("check_name"), n.alias("n_rows"), (n == 0).alias("passed"))
