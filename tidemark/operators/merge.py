"""Keyed merges: upsert, day-by-day delivery, and type-2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows of ``current`` whose key is in ``changes`` and insert new keys.

    Keys compare null-safely, so a null key replaces the stored null key
    instead of being inserted again.  Nothing is ever deleted.  ``changes``
    must hold each key once.
    """
    keys = list(keys)
    cols = current.columns
    incoming = changes.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    on = [current[k].eqNullSafe(incoming[f"_k{i}"]) for i, k in enumerate(keys)]
    kept = current.join(incoming, on, "left_anti")
    return kept.unionByName(changes.select(*cols))


def replace_groups(current: DataFrame, rows: DataFrame, scope: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows of ``current`` whose key is in ``scope`` (null-safe) and add ``rows``."""
    scope = scope.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()
    on = [current[k].eqNullSafe(scope[f"_k{i}"]) for i, k in enumerate(keys)]
    return current.join(scope, on, "left_anti").unionByName(rows.select(*current.columns))


def _sort_key(cols: Sequence[str]) -> list[Column]:
    """Struct fields that order rows by ``cols`` ascending, nulls last."""
    out: list[Column] = []
    for c in cols:
        out.append(F.col(c).isNull().alias(f"_null_{c}"))
        out.append(F.col(c).alias(f"_val_{c}"))
    return out


def _pick_per_version(rows: DataFrame, keys: Sequence[str], at: str, tie_cols: Sequence[str]) -> DataFrame:
    """One row per ``(keys, at)``: the smallest by ``tie_cols`` (nulls last).

    Aggregated partially, so exact repeats and hot keys are collapsed on each
    partition before the shuffle.
    """
    others = [c for c in rows.columns if c not in (*keys, at)]
    ranked = F.struct(*_sort_key(tie_cols), *[F.col(c).alias(f"_row_{c}") for c in others])
    picked = rows.groupBy(*keys, at).agg(F.min(ranked).alias("_pick"))
    return picked.select(*keys, at, *[F.col(f"_pick._row_{c}").alias(c) for c in others])


def latest_versions(
    rows: DataFrame, keys: Sequence[str], at: str, tie_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """The current row of each key: the greatest ``at``, ties broken by the
    smallest ``tie_cols`` (nulls last).  Two partial aggregations, no window."""
    keys = list(keys)
    per_version = _pick_per_version(rows.select(*columns), keys, at, tie_cols)
    others = [c for c in columns if c not in keys]
    latest = per_version.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(at)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]).select(*columns)


def _version_id(keys: Sequence[str], at: str) -> Column:
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]
    parts.append(F.col(at).cast("string"))
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def history(
    rows: DataFrame, keys: Sequence[str], at: str, tie_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Type-2 history of ``rows`` as if delivered one ``at`` value at a time.

    One version per distinct ``(keys, at)``; of differing rows sharing both
    the smallest by ``tie_cols`` wins and exact repeats count once.
    ``valid_from`` is ``at`` as a zone-less timestamp, ``valid_to`` the next
    greater ``at`` of the key (null for the open version) and ``version_id``
    a hash of key and ``valid_from``.  Rows with a null ``at`` are ignored.
    """
    keys = list(keys)
    versions = _pick_per_version(rows.select(*columns).where(F.col(at).isNotNull()), keys, at, tie_cols)
    w = Window.partitionBy(*keys).orderBy(F.col(at))
    return versions.select(
        *columns,
        _version_id(keys, at).alias("version_id"),
        F.col(at).cast("timestamp_ntz").alias("valid_from"),
        F.lead(F.col(at).cast("timestamp_ntz")).over(w).alias("valid_to"),
    )


def apply_history(
    current: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    at: str,
    tie_cols: Sequence[str],
    columns: Sequence[str],
    *,
    keep_late: bool = True,
) -> DataFrame:
    """Apply one delivery to a stored type-2 history.

    A new key opens a version; a strictly newer ``at`` closes the open version and
    opens the next. Applying a delivery twice is a no-op.

    With ``keep_late``, a version older than the key's open one is inserted in its
    place, and of differing rows of one key and ``at`` the smallest by ``tie_cols``
    stays, also if they came in different deliveries. The result is then that of
    :func:`history` on all rows, however they were split. Without it, both are ignored,
    as a snapshot of current rows would do. Only keys of the delivery are re-windowed;
    all other stored rows pass through untouched.
    """
    keys = list(keys)
    fresh = _pick_per_version(batch.select(*columns).where(F.col(at).isNotNull()), keys, at, tie_cols)
    if current is None:
        return history(fresh, keys, at, tie_cols, columns)
    if not keep_late:
        open_at = current.where(F.col("valid_to").isNull()).select(*keys, F.col("valid_from").alias("_open"))
        on_keys = [fresh[k].eqNullSafe(open_at[k]) for k in keys]
        fresh = (
            fresh.join(open_at, on_keys, "left")
            .where(open_at["_open"].isNull() | (F.col(at).cast("timestamp_ntz") > open_at["_open"]))
            .select(*[fresh[c] for c in columns])
        )
    touched = fresh.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()
    on_touched = [current[k].eqNullSafe(touched[f"_k{i}"]) for i, k in enumerate(keys)]
    untouched = current.join(touched, on_touched, "left_anti")
    affected = current.join(touched, on_touched, "left_semi").select(*columns)
    rebuilt = history(affected.unionByName(fresh), keys, at, tie_cols, columns)
    return untouched.unionByName(rebuilt.select(*current.columns))


def snapshot(
    current: DataFrame | None, rows: DataFrame, keys: Sequence[str], at: str, tie_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply a snapshot of ``rows`` to a stored type-2 history.

    Only the current row of each key counts (see :func:`latest_versions`): it opens the
    key's first version, or closes the open one if it is strictly newer. Versions that
    were superseded since the last snapshot are never recorded.
    """
    latest = latest_versions(rows.where(F.col(at).isNotNull()), keys, at, tie_cols, columns)
    return apply_history(current, latest, keys, at, tie_cols, columns, keep_late=False)


def versions_at(
    facts: DataFrame, versions: DataFrame, key: str, at: str, version_key: str, columns: Sequence[str]
) -> DataFrame:
    """Add to every fact the ``columns`` of the version of its key that was valid ``at`` its time.

    ``versions`` is a type-2 history with ``valid_from`` and ``valid_to``; periods of one key
    don't overlap. Facts without a fitting version (no key, no time, or earlier than the first
    version) get nulls, and no fact is lost or repeated. Each key's versions are gathered into
    one row first, so the join pairs every fact with at most one row, whatever the number of
    versions; a key that holds many of the facts is split by adaptive execution.
    """
    held = F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", *columns)))
    timelines = versions.groupBy(F.col(version_key).alias("_key")).agg(held.alias("_versions"))
    moment = F.col(at).cast("timestamp_ntz")
    valid = lambda v: (v["valid_from"] <= moment) & (v["valid_to"].isNull() | (moment < v["valid_to"]))
    fitting = F.try_element_at(F.filter("_versions", valid), F.lit(1)).alias("_version")
    joined = facts.join(timelines, facts[key] == timelines["_key"], "left").select(*[facts[c] for c in facts.columns], fitting)
    return joined.select(*facts.columns, *[F.col(f"_version.{c}").alias(c) for c in (*columns, "valid_from")])


def delivery_days(deliveries: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """What was delivered for each key on each day: its least and greatest row.

    Returns the keys, ``_day``, the two rows ``_lo`` and ``_hi``, and ``_clear``, which is
    false if rows of that day differ. Rows without a day are left out.
    """
    row = F.struct(*[F.col(c) for c in deliveries.columns if c not in keys])
    return (
        deliveries.where(F.col(day_col).isNotNull())
        .groupBy(*keys, F.col(day_col).alias("_day"))
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .withColumn("_clear", F.col("_lo").eqNullSafe(F.col("_hi")))
    )


def decide_deliveries(deliveries: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Each differing row of ``deliveries`` once, with what becomes of it.

    ``_clear`` is true if the row has a day and is its key's only one on it, and ``_current``
    if it is also of the key's last day with such a row. Rows that are already partitioned by
    ``keys`` are not moved again, and are sorted once.
    """
    alone = F.count(F.lit(1)).over(Window.partitionBy(*keys, day_col)) == 1
    rows = deliveries.distinct().withColumn("_clear", alone & F.col(day_col).isNotNull())
    newest = F.max(F.when(F.col("_clear"), F.col(day_col))).over(Window.partitionBy(*keys))
    return rows.withColumn("_current", F.col("_clear") & (F.col(day_col) == newest))


def apply_deliveries(
    current: DataFrame | None, deliveries: DataFrame, keys: Sequence[str], day_col: str
) -> tuple[DataFrame, DataFrame]:
    """Merge keyed deliveries into a table, one delivery day at a time.

    Returns ``(table, quarantine)``.  Days apply in ascending order: a day's
    row replaces the stored row of its key and inserts new keys; keys absent
    that day stay.  Exact repeats count once.  A key with two different rows
    on one day is not applied that day and all its rows of that day go to
    quarantine (each differing row once), as do rows with a null day.  The stored row of a key is
    replaced only by a delivery of the same or a later day, so re-applying
    an old day changes nothing.

    Exact repeats are collapsed first, on each partition before they move, so a hot key
    never gathers them. A day is then unambiguous exactly when its key has one row left.
    Rows that are already partitioned by ``keys`` are not moved again.
    """
    keys = list(keys)
    cols = deliveries.columns
    others = [c for c in cols if c not in keys]
    rows = decide_deliveries(deliveries, keys, day_col)
    quarantine = rows.where(~F.col("_clear")).select(*cols)
    if current is None:
        return rows.where("_current").select(*cols), quarantine
    clear = rows.where("_clear")
    row = F.struct(*[F.col(c) for c in others]).alias("_row")
    candidates = current.select(*keys, F.col(day_col).alias("_day"), row, F.lit(0).alias("_src")).unionByName(
        clear.select(*keys, F.col(day_col).alias("_day"), row, F.lit(1).alias("_src"))
    )
    latest = candidates.groupBy(*keys).agg(F.max_by("_row", F.struct("_day", "_src")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols), quarantine
