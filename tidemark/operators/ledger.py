"""The watermark ledger: how far each source of each target has been processed.

One row per target, source and run.  A run *captures* the current maximum of
every source (staged, ``complete = false``), processes the window between the
previous committed mark and that maximum, writes its target and only then
*commits* the marks (``complete = true``).  The ledger is a Parquet folder
partitioned by ``target_name`` so that resetting one target touches one
partition.

Matching rules: a target name is compared exactly; a source name is compared
ignoring case but otherwise exactly (``_`` is an ordinary character, unlike
in ``ILIKE``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampNTZType

from tidemark.sources.tables import Source, clear_partitions

LEDGER_SCHEMA = StructType(
    [
        StructField("target_name", StringType(), False),
        StructField("source_name", StringType(), False),
        StructField("invocation_id", StringType(), False),
        StructField("invocation_time", TimestampNTZType(), False),
        StructField("complete", BooleanType(), True),
        StructField("hwm_timestamp", TimestampNTZType(), False),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
_NOT_NULL = [f.name for f in LEDGER_SCHEMA.fields if not f.nullable]

# Lower bound of a pair that has never been committed.
FLOOR = dt.datetime(1900, 1, 1)


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal.

    Built from ISO text, because a Python ``datetime`` literal would be read
    as a zoned timestamp in the session's time zone.
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def source_key(c: str | Column) -> Column:
    """The form in which source names are compared: lower case."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


# ---------------------------------------------------------------- storage


def _reader(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(location).select(*LEDGER_COLUMNS)


def open_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The ledger stored at ``location``, created empty if it is missing.

    Opening an existing ledger changes nothing.
    """
    try:
        _reader(spark, location).limit(0).collect()
    except AnalysisException:
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").partitionBy("target_name").parquet(location)
    return _reader(spark, location)


def append_ledger_rows(spark: SparkSession, location: str, rows: DataFrame) -> None:
    """Append rows to the ledger in one write job (all of them or none)."""
    rows = rows.select(*LEDGER_COLUMNS)
    bad = rows.where(F.greatest(*[F.col(c).isNull() for c in _NOT_NULL])).limit(1).count()
    if bad:
        raise ValueError("ledger rows must not hold nulls in " + ", ".join(_NOT_NULL))
    rows.write.mode("append").partitionBy("target_name").parquet(location)


def reset_marks(spark: SparkSession, location: str, target_name: str) -> None:
    """Remove every ledger row of ``target_name`` (exact name), whatever its state.

    Other targets, including names that differ only in case, are untouched.
    Implemented as a static partition overwrite with no rows, so only the
    target's partition is replaced; resetting twice equals resetting once.
    """
    open_ledger(spark, location)
    clear_partitions(spark, location, LEDGER_SCHEMA, "target_name", [target_name])


def without_target(ledger: DataFrame, target_name: str) -> DataFrame:
    """The ledger rows that a reset of ``target_name`` keeps."""
    return ledger.where(F.col("target_name") != F.lit(target_name))


# ---------------------------------------------------------------- marks


@dataclass(frozen=True)
class StagedMarks:
    """This run's upper bounds, frozen at capture time.

    The values are held on the driver (one small row per source), so rows that
    arrive in a source while the run goes on cannot move them.
    """

    target_name: str
    invocation_id: str
    invocation_time: dt.datetime
    marks: dict[str, dt.datetime] = field(default_factory=dict)

    def frame(self, spark: SparkSession, complete: bool = False) -> DataFrame:
        rows = [
            (self.target_name, name, self.invocation_id, self.invocation_time, complete, mark)
            for name, mark in self.marks.items()
        ]
        return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def capture_marks(
    target_name: str,
    sources: Sequence[Source],
    invocation_id: str | None = None,
    invocation_time: dt.datetime | None = None,
) -> StagedMarks:
    """Stage each source's greatest change time over the whole source.

    One Spark job computes all maxima (partial aggregation on every
    partition, one row per source to the driver).  A source with no non-null
    change time gets no mark, so its window is empty and nothing is committed
    for it.
    """
    if not sources:
        raise ValueError("a target needs at least one source")
    parts = [
        s.frame.agg(F.max(F.col(s.change_col).cast("timestamp_ntz")).alias("hwm")).select(
            F.lit(i).alias("i"), "hwm"
        )
        for i, s in enumerate(sources)
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r["i"]: r["hwm"] for r in union.collect()}
    marks = {s.name: found[i] for i, s in enumerate(sources) if found.get(i) is not None}
    return StagedMarks(
        target_name=target_name,
        invocation_id=invocation_id or str(uuid.uuid4()),
        invocation_time=invocation_time or _now(),
        marks=marks,
    )


def staged_current(staged: DataFrame) -> DataFrame:
    """Upper bound per pair: the highest staged (incomplete) mark.

    Output ``target_name, source_name (lower case), hwm_timestamp``; pairs
    with no staged row are absent.
    """
    return (
        staged.where(F.col("complete") == F.lit(False))
        .groupBy("target_name", source_key("source_name").alias("source_name"))
        .agg(F.max("hwm_timestamp").alias("hwm_timestamp"))
    )


def previous_marks(ledger: DataFrame) -> DataFrame:
    """Lower bound per pair present in the ledger: the highest committed mark.

    The highest, not the latest by invocation time; rows whose ``complete``
    is false or null never count; a pair with no committed row starts at
    1900-01-01.
    """
    return ledger.groupBy("target_name", source_key("source_name").alias("source_name")).agg(
        F.coalesce(
            F.max(F.when(F.col("complete") == F.lit(True), F.col("hwm_timestamp"))), ntz_literal(FLOOR)
        ).alias("hwm_timestamp")
    )


def window_bounds(ledger: DataFrame, staged: StagedMarks) -> dict[str, tuple[dt.datetime, dt.datetime]]:
    """``{source: (lo, hi)}`` for every staged source of one target.

    ``hi`` is the staged mark; ``lo`` the highest committed mark of the pair,
    1900-01-01 for a source new to the ledger.  ``lo`` may exceed ``hi``
    when a source shrank; the window is then empty.
    """
    if not staged.marks:
        return {}
    names = {n.lower() for n in staged.marks}
    committed = (
        ledger.where(
            (F.col("target_name") == F.lit(staged.target_name))
            & (F.col("complete") == F.lit(True))
            & source_key("source_name").isin(sorted(names))
        )
        .groupBy(source_key("source_name").alias("source"))
        .agg(F.max("hwm_timestamp").alias("lo"))
        .collect()
    )
    lows = {r["source"]: r["lo"] for r in committed}
    return {name: (lows.get(name.lower(), FLOOR), hi) for name, hi in staged.marks.items()}


def windows_frame(spark: SparkSession, bounds: dict[str, tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """The bounds of :func:`window_bounds` as rows ``source_name, lo, hi``."""
    rows = [(name, lo, hi) for name, (lo, hi) in bounds.items()]
    return spark.createDataFrame(rows, "source_name STRING, lo TIMESTAMP_NTZ, hi TIMESTAMP_NTZ")


def committed_rows(spark: SparkSession, staged: StagedMarks) -> DataFrame:
    """The ledger rows a successful run appends: each source's mark, committed.

    A row is appended even if the mark did not move or lies below the
    previous one (the lower bound is a maximum, so it never moves back).
    """
    return staged.frame(spark, complete=True)


def commit_marks(spark: SparkSession, location: str, staged: StagedMarks) -> None:
    """Append the run's committed marks, after the target has been written."""
    if staged.marks:
        append_ledger_rows(spark, location, committed_rows(spark, staged).coalesce(1))


def unique_names(names: Iterable[str]) -> list[str]:
    """Source names that stay distinct when compared ignoring case."""
    seen: dict[str, str] = {}
    for n in names:
        if n.lower() in seen and seen[n.lower()] != n:
            raise ValueError(f"sources {seen[n.lower()]!r} and {n!r} share one ledger entry")
        seen[n.lower()] = n
    return list(seen.values())
