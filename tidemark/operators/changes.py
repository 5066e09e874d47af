"""Finding and reprocessing what changed since the last committed mark."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ledger import ntz_literal


def changed_rows(
    df: DataFrame,
    change_col: str,
    lo: dt.datetime | None,
    hi: dt.datetime | None,
    *,
    exclusive_lo: bool = False,
) -> DataFrame:
    """Rows of one source inside its window ``lo <= change_col <= hi``.

    Both ends are included by default, so rows stamped exactly at the
    previous mark (a second load on the same day) are read again; the upsert
    downstream makes that replay harmless.  ``exclusive_lo`` reads
    ``lo < change_col <= hi`` instead.  Null change times are in no window,
    and a missing bound (a source with no mark) gives an empty window.  The
    bounds are literals, so the comparison reaches the Parquet scan as a
    pushed filter.
    """
    if lo is None or hi is None:
        return df.where(F.lit(False))
    c = F.col(change_col).cast("timestamp_ntz")
    lower = c > ntz_literal(lo) if exclusive_lo else c >= ntz_literal(lo)
    return df.where(lower & (c <= ntz_literal(hi)))


def changed_keys(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Distinct key values among the given (windowed) frames.

    Each frame is projected to the key columns first; the union is
    de-duplicated once, with a partial de-duplication on every partition
    before the shuffle.  A null key is one key.
    """
    if not frames:
        raise ValueError("no frames")
    keys = list(keys)
    union = frames[0].select(*keys)
    for f in frames[1:]:
        union = union.unionByName(f.select(*keys))
    return union.distinct()


def recompute(
    changed: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    defaults: Mapping[str, object] | None = None,
    *,
    null_keys_match: bool = False,
    narrow: bool = False,
) -> DataFrame:
    """Re-aggregate the whole history of each changed key.

    ``aggregates`` run over *all* fact rows of a key, not just the changed
    ones, so nothing is added as a delta and a replay yields the same rows.
    Every changed key gets a row; keys without facts take ``defaults``.
    Facts are aggregated before the join (partial aggregation collapses hot
    keys on each partition), so the join pairs one row per key on each side
    and cannot skew.  With ``null_keys_match`` a null key is a group of its
    own; otherwise a null key matches no fact.

    With ``narrow`` (meant for incremental runs, whose changed keys come
    from small windows), the facts are narrowed to the changed keys by a
    semi-join before aggregating.  Adaptive execution broadcasts the keys
    when their measured size allows it.
    """
    keys = list(keys)
    if not null_keys_match:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        facts = facts.where(cond)
    wanted = changed.select(*[F.col(k).alias(f"_w{i}") for i, k in enumerate(keys)]).distinct()
    if narrow:
        on = [facts[k].eqNullSafe(wanted[f"_w{i}"]) for i, k in enumerate(keys)]
        facts = facts.join(wanted, on, "left_semi")
    agg = facts.groupBy(*keys).agg(*aggregates)
    value_cols = [c for c in agg.columns if c not in keys]
    left = changed.select(*keys).alias("changed")
    right = agg.alias("agg")
    if null_keys_match:
        on = [F.col(f"changed.{k}").eqNullSafe(F.col(f"agg.{k}")) for k in keys]
    else:
        on = [F.col(f"changed.{k}") == F.col(f"agg.{k}") for k in keys]
    joined = left.join(right, on, "left")
    defaults = dict(defaults or {})
    out = [F.col(f"changed.{k}").alias(k) for k in keys]
    for c in value_cols:
        col = F.col(f"agg.{c}")
        if c in defaults:
            col = F.coalesce(col, F.lit(defaults[c]))
        out.append(col.alias(c))
    return joined.select(*out)


def rows_after_target(df: DataFrame, change_col: str, target: DataFrame, target_col: str) -> DataFrame:
    """Ledger-free increment: rows strictly newer than the target's newest row.

    One bound serves every source, so a late-arriving row older than the
    target's maximum is never read; prefer ledger windows where that matters.
    An empty target applies no filter.  The bound is fetched first (one small
    aggregate) and applied as a literal so that it can be pushed to the scan.
    """
    newest = target.agg(F.max(F.col(target_col).cast("timestamp_ntz")).alias("m")).first()["m"]
    c = F.col(change_col).cast("timestamp_ntz")
    if newest is None:
        return df
    return df.where(c > ntz_literal(newest))


def enrich_changes(
    orders: DataFrame,
    vendors: DataFrame,
    on: str,
    name_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the vendor name to (windowed) order rows with a left join.

    Every order row is kept; it is paired with each matching vendor row
    (repeats multiply) or gets a null name when none matches.  Which vendor
    rows take part (only those in their own window, or all) is the caller's
    choice.
    """
    names = vendors.select(F.col(on).alias("_key"), F.col(name_col).alias("_name"))
    joined = orders.join(names, orders[on] == names["_key"], "left")
    return joined.select(*[orders[c] for c in order_cols], F.col("_name").alias(name_col))
