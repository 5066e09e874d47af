"""One incremental refresh of a target table, driven by the watermark ledger.

A run:

1. captures each source's current maximum (one job, a few rows to the driver);
2. if the target is missing or a rebuild is forced, clears the target's marks
   first, then builds the target from whole sources;
3. otherwise reads each source inside its own window ``[previous mark, current
   mark]``, lets the transform recompute the touched keys over whole sources
   and upserts them into the target;
4. commits the captured marks only after the write succeeded.

A failure anywhere before step 4 commits nothing, so the next run replays the
same windows; transforms recompute whole keys (never deltas), so a replay is
harmless.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import changed_rows
from tidemark.operators.ledger import (
    StagedMarks,
    capture_marks,
    commit_marks,
    open_ledger,
    reset_marks,
    unique_names,
    window_bounds,
)
from tidemark.operators.merge import replace_groups
from tidemark.sources.tables import Source, read_table, renew_keys, replace_table, table_exists

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Changes:
    """Rows a transform produced, and the key groups whose stored rows they replace.

    ``scope`` holds the key columns of every group to replace; stored rows of
    those groups are dropped even if ``rows`` has none for them.  Without a
    scope the keys of ``rows`` are used.
    """

    rows: DataFrame
    scope: DataFrame | None = None


Transform = Callable[[Mapping[str, DataFrame], Mapping[str, DataFrame]], "DataFrame | Changes"]


@dataclass(frozen=True)
class RefreshResult:
    mode: str  # "full" or "incremental"
    changes: DataFrame  # the rows written (full) or upserted (incremental)
    marks: StagedMarks
    bounds: dict[str, tuple[dt.datetime, dt.datetime]]


def refresh(
    spark: SparkSession,
    *,
    target_name: str,
    target_path: str,
    ledger_path: str,
    sources: Sequence[Source],
    transform: Transform,
    keys: Sequence[str],
    full_refresh: bool = False,
    invocation_id: str | None = None,
    invocation_time: dt.datetime | None = None,
    before_commit: Callable[[], None] | None = None,
    buckets: int | None = None,
) -> RefreshResult:
    """Bring the target at ``target_path`` up to date with its sources.

    ``transform(windowed, whole)`` receives two frames per source name: the
    rows inside the source's window and the whole source.  On a full build
    both arguments are the same mapping (``windowed is whole``), which a
    transform may use to skip work that only pays off for small windows.  It
    returns the rows for the touched keys, or a :class:`Changes`.  ``before_commit`` runs between the target write and
    the mark commit (a hook for orchestration).

    With ``buckets``, the target is stored partitioned by ``key_bucket``, a
    hash of its keys, and an incremental run reads and rewrites only the
    buckets holding touched keys, so its cost follows the change rather
    than the size of the target.  The returned rows never carry the bucket.
    """
    unique_names(s.name for s in sources)
    ledger = open_ledger(spark, ledger_path)
    marks = capture_marks(target_name, sources, invocation_id, invocation_time)
    target = Target(target_name, target_path, [s.name for s in sources], transform, keys, buckets)
    whole = {s.name: s.frame for s in sources}
    if full_refresh or not table_exists(spark, target_path):
        return _built(spark, target, marks, whole, ledger_path, before_commit)
    bounds = window_bounds(ledger, marks)
    windowed = {s.name: changed_rows(s.frame, s.change_col, *bounds.get(s.name, (None, None))) for s in sources}
    return _updated(spark, target, marks, bounds, windowed, whole, ledger_path, before_commit)


@dataclass(frozen=True)
class Target:
    """A table that :func:`refresh_all` keeps up to date.

    ``sources`` names its sources. ``touched`` says for a source which keys its changed
    rows touch, given these rows and all whole sources; without an entry these are the
    ``keys`` columns of the rows.
    """

    name: str
    path: str
    sources: Sequence[str]
    transform: Transform
    keys: Sequence[str]
    buckets: int | None = None
    touched: Mapping[str, Callable[[DataFrame, Mapping[str, DataFrame]], DataFrame]] = field(default_factory=dict)


def build_table(target: Target, whole: Mapping[str, DataFrame]) -> DataFrame:
    """Store a target built from whole sources; its marks stay as they are."""
    out = target.transform(whole, whole)
    return replace_table(out.rows if isinstance(out, Changes) else out, target.path, list(target.keys), target.buckets)


def _built(spark, target, marks, whole, ledger_path, before_commit=None) -> RefreshResult:
    # Clear the marks before replacing the target, so a crash in between
    # can never leave a mark above what the target holds.
    reset_marks(spark, ledger_path, target.name)
    changes = build_table(target, whole)
    if before_commit is not None:
        before_commit()
    commit_marks(spark, ledger_path, marks)
    return RefreshResult("full", changes, marks, {})


def _updated(spark, target, marks, bounds, windowed, whole, ledger_path, before_commit=None) -> RefreshResult:
    out = target.transform(windowed, whole)
    out = out if isinstance(out, Changes) else Changes(out)
    # Freeze the recomputed rows; the merged table is derived from them
    # and from the stored target, which is then replaced.
    rows, keys = out.rows.checkpoint(eager=True), list(target.keys)
    scope = rows.select(*keys) if out.scope is None else out.scope.checkpoint(eager=True)
    renew_keys(target.path, scope, keys, lambda stored: replace_groups(stored, rows, scope, keys), target.buckets)
    if before_commit is not None:
        before_commit()
    commit_marks(spark, ledger_path, marks)
    return RefreshResult("incremental", rows, marks, bounds)


def refresh_all(
    spark: SparkSession, targets: Sequence[Target], sources: Sequence[Source], ledger_path: str, invocation_id: str | None = None
) -> tuple[dict[str, RefreshResult | Exception], DataFrame]:
    """Bring several stored targets up to date in one run.

    Each source is asked for its mark once, and the rows that any target still needs are read
    once. Each target then has its own windows, and commits its own marks after its write. A
    target that fails commits none and is logged; the others go on. Targets that are missing
    are built in full.

    Returns each target's result or error by name, and a log of what each source brought to each
    target: ``target_name, source_name, lo, hi, n_rows`` and ``n_keys`` (distinct keys touched).
    Sources without a mark have no row in it.
    """
    unique_names(s.name for s in sources)
    ledger = open_ledger(spark, ledger_path)
    shared = capture_marks("", sources, invocation_id)
    frames, whole = {s.name: s for s in sources}, {s.name: s.frame for s in sources}
    marks = {t.name: replace(shared, target_name=t.name, marks={n: shared.marks[n] for n in t.sources if n in shared.marks}) for t in targets}
    bounds = {t.name: window_bounds(ledger, marks[t.name]) for t in targets}
    lowest = {name: min((b[name][0] for b in bounds.values() if name in b), default=None) for name in frames}
    read = {n: changed_rows(s.frame, s.change_col, lowest[n], shared.marks.get(n)).persist() for n, s in frames.items()}
    results: dict[str, RefreshResult | Exception] = {}
    try:
        windowed = {
            t.name: {n: changed_rows(read[n], frames[n].change_col, *bounds[t.name].get(n, (None, None))) for n in t.sources} for t in targets
        }
        brought = _brought(spark, targets, bounds, windowed, whole).checkpoint(eager=True)
        for target in targets:
            own = {n: whole[n] for n in target.sources}
            try:
                if table_exists(spark, target.path):
                    results[target.name] = _updated(spark, target, marks[target.name], bounds[target.name], windowed[target.name], own, ledger_path)
                else:
                    results[target.name] = _built(spark, target, marks[target.name], own, ledger_path)
            except Exception as error:
                log.exception("%s: not refreshed, its marks stay", target.name)
                results[target.name] = error
    finally:
        for frame in read.values():
            frame.unpersist()
    return results, brought


def _brought(spark, targets, bounds, windowed, whole) -> DataFrame:
    """The log of :func:`refresh_all`, counted in one job."""
    counts, windows = [], []
    for target in targets:
        for name, (lo, hi) in bounds[target.name].items():
            rows = windowed[target.name][name]
            keys = target.touched[name](rows, whole) if name in target.touched else rows.select(*target.keys)
            pair = [F.lit(target.name).alias("target_name"), F.lit(name).alias("source_name")]
            n, none = F.count(F.lit(1)), F.lit(0).cast("long")
            counts.append(rows.agg(n.alias("n_rows")).select(*pair, "n_rows", none.alias("n_keys")))
            counts.append(keys.distinct().agg(n.alias("n_keys")).select(*pair, none.alias("n_rows"), "n_keys"))
            windows.append((target.name, name, lo, hi))
    pairs = spark.createDataFrame(windows, "target_name STRING, source_name STRING, lo TIMESTAMP_NTZ, hi TIMESTAMP_NTZ")
    if not counts:
        return pairs.withColumns({"n_rows": F.lit(0).cast("long"), "n_keys": F.lit(0).cast("long")})
    totals = reduce(DataFrame.unionByName, counts).groupBy("target_name", "source_name").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_keys").alias("n_keys"))
    return pairs.join(totals, ["target_name", "source_name"])
