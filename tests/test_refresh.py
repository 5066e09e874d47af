"""The watermark ledger and incremental refreshes on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from row_sets import as_set

from tidemark.operators import ledger as wm
from tidemark.operators.changes import changed_keys, changed_rows, recompute
from tidemark.plans.refresh import Target, refresh, refresh_all
from tidemark.sources.tables import Source, key_bucket, read_table, replace_buckets, replace_table

T = dt.datetime
FACTS = "vendor_id STRING, amount BIGINT, updated_at TIMESTAMP_NTZ"


def _spend(windowed, whole):
    touched = changed_keys(list(windowed.values()), ["vendor_id"])
    return recompute(touched, whole["facts"], ["vendor_id"], [F.sum("amount").alias("spend")], {"spend": 0})


def _run(spark, root, rows, **kw):
    facts = spark.createDataFrame(rows, FACTS)
    return refresh(
        spark,
        target_name="spend",
        target_path=f"{root}/target",
        ledger_path=f"{root}/ledger",
        sources=[Source("facts", facts, "updated_at", "vendor_id")],
        transform=_spend,
        keys=["vendor_id"],
        invocation_time=T(2025, 1, 1),
        **kw,
    )


ROWS_1 = [("a", 1, T(2024, 1, 1)), ("b", 2, T(2024, 1, 2)), (None, 5, T(2024, 1, 2))]
ROWS_2 = ROWS_1 + [("a", 10, T(2024, 1, 3)), ("c", 3, T(2024, 1, 3)), ("b", 7, None)]


def _full(spark, rows):
    df = spark.createDataFrame(rows, FACTS)
    keys = df.select("vendor_id").distinct()
    return recompute(keys, df, ["vendor_id"], [F.sum("amount").alias("spend")], {"spend": 0})


def test_first_run_builds_in_full_and_commits_marks(spark, workdir):
    first = _run(spark, workdir, ROWS_1)
    assert first.mode == "full"
    assert as_set(read_table(spark, f"{workdir}/target")) == as_set(_full(spark, ROWS_1))
    ledger = wm.open_ledger(spark, f"{workdir}/ledger").collect()
    assert [(r["source_name"], r["complete"], r["hwm_timestamp"]) for r in ledger] == [("facts", True, T(2024, 1, 2))]


def test_second_run_reads_only_its_window_and_equals_a_full_build(spark, workdir):
    _run(spark, workdir, ROWS_1)
    second = _run(spark, workdir, ROWS_2)
    assert second.mode == "incremental"
    assert second.bounds == {"facts": (T(2024, 1, 2), T(2024, 1, 3))}
    # Rows at the previous mark are read again (both ends included), so b and
    # the null key are recomputed too; the null key matches no fact.
    assert sorted(r["vendor_id"] or "" for r in second.changes.collect()) == ["", "a", "b", "c"]
    assert as_set(read_table(spark, f"{workdir}/target")) == as_set(
        spark.createDataFrame([("a", 11), ("b", 9), ("c", 3), (None, 0)], "vendor_id STRING, spend BIGINT")
    )


def test_rerun_with_no_new_rows_leaves_target_unchanged(spark, workdir):
    _run(spark, workdir, ROWS_1)
    _run(spark, workdir, ROWS_2)
    before = as_set(read_table(spark, f"{workdir}/target"))
    _run(spark, workdir, ROWS_2)
    assert as_set(read_table(spark, f"{workdir}/target")) == before


def test_stop_before_commit_commits_nothing_and_rerun_recovers(spark, workdir):
    _run(spark, workdir, ROWS_1)

    def stop():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        _run(spark, workdir, ROWS_2, before_commit=stop)
    assert wm.open_ledger(spark, f"{workdir}/ledger").count() == 1
    again = _run(spark, workdir, ROWS_2)
    assert again.bounds == {"facts": (T(2024, 1, 2), T(2024, 1, 3))}
    target = read_table(spark, f"{workdir}/target")
    assert target.count() == target.select("vendor_id").distinct().count() == 4
    assert wm.open_ledger(spark, f"{workdir}/ledger").count() == 2


def test_full_refresh_resets_only_this_target(spark, workdir):
    _run(spark, workdir, ROWS_1)
    other = wm.StagedMarks("other", "run-x", T(2025, 1, 1), {"facts": T(2023, 1, 1)})
    wm.commit_marks(spark, f"{workdir}/ledger", other)
    _run(spark, workdir, ROWS_2)
    _run(spark, workdir, ROWS_2, full_refresh=True)
    rows = wm.open_ledger(spark, f"{workdir}/ledger").collect()
    assert sorted((r["target_name"], r["hwm_timestamp"]) for r in rows) == [
        ("other", T(2023, 1, 1)),
        ("spend", T(2024, 1, 3)),
    ]


def test_empty_source_gets_no_mark_and_an_empty_window(spark):
    empty = spark.createDataFrame([], FACTS)
    staged = wm.capture_marks("spend", [Source("facts", empty, "updated_at")])
    assert staged.marks == {}
    assert changed_rows(empty, "updated_at", None, None).count() == 0


def test_window_bounds_match_sources_ignoring_case_but_not_as_a_pattern(spark):
    ledger = spark.createDataFrame(
        [
            ("t", "DB.S_X", "r1", T(2025, 1, 1), True, T(2024, 5, 1)),
            ("t", "db.s1x", "r1", T(2025, 1, 1), True, T(2024, 9, 1)),  # '_' is no wildcard
            ("t", "db.s_x", "r2", T(2025, 1, 2), False, T(2024, 12, 1)),  # staged only
            ("T", "db.s_x", "r3", T(2025, 1, 3), True, T(2024, 11, 1)),  # other target
        ],
        wm.LEDGER_SCHEMA,
    )
    staged = wm.StagedMarks("t", "r9", T(2025, 2, 1), {"db.s_x": T(2024, 12, 31), "db.new": T(2024, 12, 31)})
    assert wm.window_bounds(ledger, staged) == {
        "db.s_x": (T(2024, 5, 1), T(2024, 12, 31)),
        "db.new": (wm.FLOOR, T(2024, 12, 31)),
    }


def test_previous_mark_is_the_highest_committed_not_the_latest(spark):
    ledger = spark.createDataFrame(
        [
            ("t", "s", "r1", T(2025, 1, 1), True, T(2024, 6, 1)),
            ("t", "s", "r2", T(2025, 1, 2), True, T(2024, 3, 1)),
            ("t", "s", "r3", T(2025, 1, 3), None, T(2024, 9, 1)),
            ("u", "s", "r4", T(2025, 1, 3), False, T(2024, 9, 1)),
        ],
        wm.LEDGER_SCHEMA,
    )
    got = {(r["target_name"], r["source_name"]): r["hwm_timestamp"] for r in wm.previous_marks(ledger).collect()}
    assert got == {("t", "s"): T(2024, 6, 1), ("u", "s"): wm.FLOOR}
    current = {(r["target_name"], r["source_name"]): r["hwm_timestamp"] for r in wm.staged_current(ledger).collect()}
    assert current == {("u", "s"): T(2024, 9, 1)}


def test_ledger_rejects_rows_with_missing_required_values(spark, workdir):
    bad = spark.createDataFrame([("t", None, "r", T(2025, 1, 1), True, T(2024, 1, 1))], wm.LEDGER_SCHEMA.simpleString())
    with pytest.raises(ValueError):
        wm.append_ledger_rows(spark, f"{workdir}/ledger", bad)


def test_bucketed_target_rewrites_only_touched_buckets_and_equals_unbucketed(spark, workdir):
    plain, bucketed = f"{workdir}/plain", f"{workdir}/bucketed"
    for rows in (ROWS_1, ROWS_2, ROWS_2 + [("e", 4, T(2024, 1, 4))]):
        _run(spark, plain, rows)
        result = _run(spark, bucketed, rows, buckets=4)
        assert "key_bucket" not in result.changes.columns
    stored = read_table(spark, f"{bucketed}/target")
    assert as_set(stored.drop("key_bucket")) == as_set(read_table(spark, f"{plain}/target"))
    assert stored.groupBy("vendor_id").count().where("count > 1").count() == 0


def test_replace_buckets_clears_buckets_left_empty(spark, workdir):
    path = f"{workdir}/t"
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k STRING, v BIGINT")
    replace_table(df, path, ["k"], 8)
    bucket_a = df.where("k = 'a'").select(key_bucket(["k"], 8)).first()[0]
    empty = spark.createDataFrame([], "k STRING, v BIGINT")
    replace_buckets(empty, path, ["k"], [bucket_a])
    assert sorted(r["k"] for r in read_table(spark, path).collect()) == ["b"]


def test_late_row_below_the_mark_counts_only_when_its_key_is_touched_again(spark, workdir):
    _run(spark, workdir, ROWS_1)
    late = ROWS_1 + [("a", 100, T(2023, 12, 1))]  # arrives after the run, stamped before the mark
    _run(spark, workdir, late)
    spend = {r["vendor_id"]: r["spend"] for r in read_table(spark, f"{workdir}/target").collect()}
    assert spend["a"] == 1
    touched = late + [("a", 1000, T(2024, 1, 5))]
    _run(spark, workdir, touched)
    spend = {r["vendor_id"]: r["spend"] for r in read_table(spark, f"{workdir}/target").collect()}
    assert spend["a"] == 1101


def test_moved_order_leaves_the_old_key_stale_until_a_full_refresh(spark, workdir):
    # Made-up keyed facts: an order row re-delivered under another vendor.
    rows = [("a", 5, T(2024, 1, 1)), ("b", 7, T(2024, 1, 1))]
    _run(spark, workdir, rows)
    moved = [("b", 5, T(2024, 1, 2)), ("b", 7, T(2024, 1, 1))]  # a's row is gone, b got it
    _run(spark, workdir, moved)
    spend = {r["vendor_id"]: r["spend"] for r in read_table(spark, f"{workdir}/target").collect()}
    assert spend == {"a": 5, "b": 12}
    _run(spark, workdir, moved, full_refresh=True)
    spend = {r["vendor_id"]: r["spend"] for r in read_table(spark, f"{workdir}/target").collect()}
    assert spend == {"b": 12}


def test_narrowed_order_summary_equals_the_full_summary_of_touched_vendors(spark, small):
    from tidemark.plans import marts, warehouse

    vendors, orders = warehouse.vendors_dim(spark, small), warehouse.orders_fct(spark, small)
    whole = {marts.DIM_VENDORS: vendors, marts.FCT_ORDERS: orders}
    windowed = {
        marts.DIM_VENDORS: changed_rows(vendors, "meta_last_touch_dtm", T(2025, 1, 1), T(2025, 12, 31)),
        marts.FCT_ORDERS: changed_rows(orders, "meta_last_touch_dtm", T(2025, 1, 1), T(2025, 12, 31)),
    }
    out = marts.orders_by_vendor_changes(windowed, whole)
    full = marts.orders_by_vendor(vendors, orders).join(out.scope, "vendor_id", "left_semi")
    cols = ["vendor_id", "name", "first_order_date", "last_order_date", "num_orders"]
    assert out.scope.count() > 0
    assert as_set(out.rows, *cols) == as_set(full, *cols)


@pytest.mark.parametrize("folder", ["plain", "with a space"])
@pytest.mark.parametrize("buckets", [None, 4])
def test_target_at_a_relative_path_survives_later_runs(spark, workdir, monkeypatch, folder, buckets):
    import os

    root = os.path.relpath(f"{workdir}/{folder}")
    for rows in (ROWS_1, ROWS_2, ROWS_2):
        _run(spark, root, rows, buckets=buckets)
    assert as_set(read_table(spark, f"{root}/target")) == as_set(_full(spark, ROWS_2))


@pytest.mark.parametrize("buckets,stopped", [(None, "replace_table"), (4, "clear_partitions")])
def test_run_that_stops_in_its_write_loses_no_row(spark, workdir, monkeypatch, buckets, stopped):
    from tidemark.sources import tables

    _run(spark, workdir, ROWS_1, buckets=buckets)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, stopped, stop)
        with pytest.raises(RuntimeError):
            _run(spark, workdir, ROWS_2, buckets=buckets)
    _run(spark, workdir, ROWS_2, buckets=buckets)
    assert as_set(read_table(spark, f"{workdir}/target")) == as_set(_full(spark, ROWS_2))


def test_a_failed_target_keeps_its_marks_and_the_others_go_on(spark, workdir):
    """Spend per vendor, the orders per day, and a target whose transform fails in its second run."""
    at = "TIMESTAMP_NTZ"
    frame = lambda rows: spark.createDataFrame(rows, f"vendor_id STRING, spend BIGINT, loaded {at}")
    broken = []

    def total(key):
        def transform(windowed, whole):
            if key == "loaded" and broken:
                raise RuntimeError("broken")
            touched = windowed["s"].select(key).distinct()
            return whole["s"].join(touched, key, "left_semi").groupBy(key).agg(F.sum("spend").alias("spend"))

        return transform

    targets = [
        Target("by_day", f"{workdir}/by_day", ["s"], total("loaded"), ["loaded"]),
        Target("by_vendor", f"{workdir}/by_vendor", ["s", "none"], total("vendor_id"), ["vendor_id"], 4),
    ]
    first = [("a", 1, T(2024, 1, 1)), ("b", 2, T(2024, 1, 2)), ("c", 3, T(2024, 1, 2))]
    second = [*first, ("a", 10, T(2024, 1, 3)), ("a", 10, T(2024, 1, 3))]
    for rows in (first, second, second):
        sources = [Source("s", frame(rows), "loaded"), Source("none", frame([]), "loaded")]
        results, brought = refresh_all(spark, targets, sources, f"{workdir}/ledger")
        broken.append(True)
    assert isinstance(results["by_day"], RuntimeError) and results["by_vendor"].mode == "incremental"
    spend = lambda name, key: {r[key]: r["spend"] for r in read_table(spark, f"{workdir}/{name}").collect()}
    assert spend("by_vendor", "vendor_id") == {"a": 21, "b": 2, "c": 3}
    assert spend("by_day", "loaded") == {T(2024, 1, 1): 1, T(2024, 1, 2): 5}
    marks = {r["target_name"]: r["hwm_timestamp"] for r in wm.previous_marks(wm.open_ledger(spark, f"{workdir}/ledger")).collect()}
    assert marks == {"by_day": T(2024, 1, 2), "by_vendor": T(2024, 1, 3)}
    log = {(r["target_name"], r["source_name"]): (r["lo"], r["hi"], r["n_rows"], r["n_keys"]) for r in brought.collect()}
    assert log == {("by_day", "s"): (T(2024, 1, 2), T(2024, 1, 3), 4, 2), ("by_vendor", "s"): (T(2024, 1, 3), T(2024, 1, 3), 2, 1)}


def test_imported_ledger_rows_are_written_in_parallel(spark, workdir):
    at = "TIMESTAMP_NTZ '2024-01-01 00:00:00'"
    rows = spark.range(0, 400, 1, 4).selectExpr(
        "'t' AS target_name", "concat('s', id) AS source_name", "'r' AS invocation_id", f"{at} AS invocation_time", "true AS complete", f"{at} AS hwm_timestamp"
    )
    wm.append_ledger_rows(spark, f"{workdir}/ledger", rows)
    stored = wm.open_ledger(spark, f"{workdir}/ledger")
    assert stored.count() == 400 and len(stored.inputFiles()) == 4


@pytest.mark.parametrize("n", [0, 20])
def test_rows_stored_by_key_are_computed_once(spark, workdir, n):
    computed = spark.sparkContext.accumulator(0)

    def count(row):
        computed.add(1)
        return (row % 5, row)

    replace_table(spark.createDataFrame([(1, 1)], "k BIGINT, v BIGINT"), workdir, ["k"], 4)
    rows = spark.createDataFrame(spark.sparkContext.range(n, numSlices=2).map(count), "k BIGINT, v BIGINT")
    stored = replace_table(rows, workdir, ["k"], 4)
    assert stored.count() == n and stored.columns == ["k", "v"]
    assert computed.value == n
