"""Jobs run again at one location, table sizes, and audits on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from row_sets import as_set

from tidemark.operators.checks import outcome, passed
from tidemark.operators.merge import apply_history
from tidemark.plans import audits, refresh, reports, warehouse
from tidemark.sources.tables import read_table, renew_keys, replace_table, table_buckets

D = dt.date
ORDERS = "id STRING, customer STRING, ordered_at STRING, store_id STRING, subtotal BIGINT, tax_paid BIGINT, order_total BIGINT, load_dts DATE"


def test_a_second_run_at_one_location_is_incremental(spark, small, workdir):
    built = as_set(warehouse.vendor_lifetime_value(spark, small, workdir))
    again = as_set(warehouse.vendor_lifetime_value(spark, small, workdir))
    assert 0 < len(again) < len(built) and not again - built
    assert as_set(read_table(spark, f"{workdir}/target")) == built


@pytest.mark.parametrize("name", ["vendor_lifetime_value", "orders_by_vendor", "store_daily_revenue"])
def test_incremental_jobs_leave_a_complete_target(spark, small, workdir, name):
    """Also at a new location, where the stored marks speak of rows that the target never had."""
    full = getattr(warehouse, name)(spark, small, f"{workdir}/full")
    columns = [c for c in full.columns if c != "last_model_run"]
    for _ in range(2):
        getattr(warehouse, f"{name}_incremental")(spark, small, f"{workdir}/kept")
        assert as_set(read_table(spark, f"{workdir}/kept/target"), *columns) == as_set(full, *columns)


def test_a_warehouse_run_that_stopped_can_be_repeated(spark, small, workdir, monkeypatch):
    tables = {t: warehouse.raw(spark, small, t) for t in ("csv_lines", "erp_vendors", "pilot_vendors", "erp_orders")}
    counts = lambda home: {r["relation"]: (r["n_written"], r["n_rows"]) for r in warehouse.run_warehouse(spark, tables, f"{workdir}/{home}").collect()}

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "commit_marks", stop)
        with pytest.raises(RuntimeError):
            counts("stopped")
    expected = counts("whole")
    again = counts("stopped")
    assert {k: v[1] for k, v in again.items()} == {k: v[1] for k, v in expected.items()}
    assert expected["seed_products"][0] == expected["seed_products"][1] > 0
    # No mark was committed, so all keys are done again; the snapshot was taken before.
    assert again["vendor_lifetime_value"] == expected["vendor_lifetime_value"] and again["customer_history"][0] == 0


def test_a_second_run_over_the_same_feed_changes_nothing(spark, small, workdir):
    for job in (warehouse.customer_history, warehouse.orders_upsert, warehouse.dim_vendors):
        first = as_set(job(spark, small, f"{workdir}/{job.__name__}"))
        assert as_set(job(spark, small, f"{workdir}/{job.__name__}")) == first


def test_a_change_renews_only_the_buckets_of_its_keys(spark, workdir):
    path = f"{workdir}/table"
    rows = spark.range(300).selectExpr("id AS k", "0 AS v")
    replace_table(rows, path, ["k"], 60)
    files = lambda: {f for f in glob.glob(f"{path}/*/key_bucket=*/*.parquet")}
    before = files()
    renew_keys(path, rows.where("k < 2"), ["k"], lambda stored: stored.selectExpr("k", "IF(k < 2, 1, v) AS v"))
    assert 1 <= len(before - files()) <= 2
    assert read_table(spark, path).where("v = 1").count() == 2 and read_table(spark, path).count() == 300


def test_a_check_that_cannot_run_does_not_stop_the_others(spark):
    def broken():
        raise RuntimeError("no such table")

    checks = {"broken": broken, "clean": lambda: spark.range(0), "faulty": lambda: spark.range(3)}
    assert [tuple(r) for r in warehouse.run_checks(spark, checks).collect()] == [("broken", None, False), ("clean", 0, True), ("faulty", 3, False)]


def test_an_unfinished_build_is_ignored(spark, workdir):
    path = f"{workdir}/table"
    replace_table(spark.range(5), path)
    spark.range(9).write.parquet(f"{path}/build-000002")
    assert read_table(spark, path).count() == 9
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/build-000003")
    assert read_table(spark, path).count() == 9
    assert replace_table(read_table(spark, path).where("id < 3"), path, ["id"], 4).count() == 3


def test_a_table_without_rows_can_be_filled_by_key(spark, workdir):
    path = f"{workdir}/table"
    replace_table(spark.range(0), path, ["id"], 4)
    renew_keys(path, spark.range(3), ["id"], lambda stored: stored.union(spark.range(3)), 4)
    assert as_set(read_table(spark, path)) == as_set(spark.range(3)) and table_buckets(spark, path) == 4


def test_history_can_ignore_late_versions(spark):
    schema, columns = "id STRING, name STRING, load_dts DATE", ("id", "name", "load_dts")
    stored = apply_history(None, spark.createDataFrame([("1", "new", D(2024, 2, 1))], schema), ["id"], "load_dts", ("name",), columns)
    late = spark.createDataFrame([("1", "old", D(2024, 1, 1)), ("2", "other", D(2024, 1, 1))], schema)
    names = lambda keep: sorted(r["name"] for r in apply_history(stored, late, ["id"], "load_dts", ("name",), columns, keep_late=keep).collect())
    assert names(True) == ["new", "old", "other"] and names(False) == ["new", "other"]


def test_order_audits(spark):
    day = D(2024, 1, 20)
    rows = [
        ("right", "v1", "2024-01-19", "s1", 100, 6, 106, day),
        ("total", "v2", "2024-01-01T10:00:00", "s1", 100, 6, 107, day),
        ("tax", None, "soon", "s1", 150, 8, 158, day),  # 5.5 % of 150 is 8.25, so 8 is right
        ("tax2", "v9", None, "s1", 100, 5, 105, day),  # 5.5 rounds up to 6
        ("tax2", "v9", None, "s1", 100, 5, 106, day),
        ("none", "v1", None, "s2", None, 5, None, None),
    ]
    orders = spark.createDataFrame(rows, ORDERS)
    ids = lambda found: sorted(r["id"] for r in found.collect())
    stores = spark.createDataFrame([("s1", Decimal("0.055"))] * 2, "id STRING, tax_rate DECIMAL(10,4)")
    vendors = spark.createDataFrame([("v1",), (None,)], "id STRING")
    assert ids(audits.order_total_mismatch(orders)) == ["tax2", "total"]
    assert ids(audits.order_tax_mismatch(orders, stores)) == ["tax2", "tax2"]
    assert ids(audits.unknown_vendor_orders(orders, vendors, spark.createDataFrame([("v2",)], "id STRING"))) == ["tax2", "tax2"]
    assert [tuple(r)[:3] for r in audits.order_versions(orders).collect()] == [("tax2", 2, 2)]
    assert [(r["id"], r["delay_days"]) for r in audits.late_orders(orders).collect()] == [("total", 19)]


def test_item_audits(spark):
    items = spark.createDataFrame([("i1", "o1", "A-1"), ("i2", "o2", " a-1"), ("i3", None, "x"), ("i4", "o1", None)], "id STRING, order_id STRING, sku STRING")
    orders, products = spark.createDataFrame([("o1",)], "id STRING"), spark.createDataFrame([("A-1",)], "sku STRING")
    assert sorted(r["id"] for r in audits.orphan_items(items, orders).collect()) == ["i2", "i3"]
    assert sorted((r["id"], r["cleaned_sku"]) for r in audits.item_sku_mismatch(items, products).collect()) == [("i2", "A-1"), ("i3", None)]


def test_checks_pass_without_rows_and_fail_with_some(spark, caplog):
    caplog.set_level("INFO")
    for rows, good in ((spark.range(0), True), (spark.range(3), False)):
        found = warehouse.reported(spark, "ids", rows)
        assert passed(found) is good
        assert tuple(outcome("ids", found).first()) == ("ids", rows.count(), good)
    assert [r.getMessage() for r in caplog.records if "ids" in r.getMessage()] == ["ids: passed", "ids: failed"]


def test_marks_are_the_newest_load_of_each_source(spark, small):
    newest = {t: spark.read.parquet(f"{small}/{t}.parquet").agg({"load_dts": "max"}).first()[0] for t in ("erp_orders", "order_items", "erp_vendors", "pilot_vendors")}
    at = dt.datetime(2025, 1, 1)
    loaded = warehouse.marks_loaded_at(spark, small, "t", "run", at).collect()
    assert {r["source_name"]: r["hwm_timestamp"].date() for r in loaded} == newest
    captured = warehouse.marks_capture(spark, small, "run", at).collect()
    assert sorted(r["hwm_timestamp"].date() for r in captured) == sorted(newest[t] for t in ("erp_orders", "erp_vendors", "pilot_vendors"))
    assert {(r["invocation_id"], r["invocation_time"], r["complete"]) for r in [*loaded, *captured]} == {("run", at, False)}


def test_seed_views_and_incremental_summary(spark, small):
    for view, seed in ((warehouse.stg_products, warehouse.PRODUCTS), (warehouse.stg_stores, warehouse.STORES), (warehouse.stg_supplies, warehouse.SUPPLIES)):
        assert view(spark, small).count() == warehouse.seed_rows(spark, small, seed).count() > 0
    changed = as_set(warehouse.orders_by_vendor_incremental(spark, small).drop("last_model_run"))
    assert changed and not changed - as_set(warehouse.orders_by_vendor(spark, small).drop("last_model_run"))


def test_orders_can_be_enriched_from_all_vendor_rows(spark, small):
    some, every = (warehouse.enrich_changes(spark, small, scope=scope) for scope in ("changed", "all"))
    orders = lambda rows: set(as_set(rows, "order_id"))
    assert orders(some) == orders(every) and every.where("name IS NOT NULL").count() >= some.where("name IS NOT NULL").count()


def test_late_and_repeated_deliveries_restate_earlier_months(spark):
    at = dt.datetime
    january, march = at(2024, 1, 5), at(2024, 3, 1)
    rows = [
        ("a", january, "s", 10, at(2024, 1, 6)),
        ("b", january, "s", 5, at(2024, 1, 7)), ("b", march, "s", 5, at(2024, 1, 8)),  # moved before the first close
        ("a", january, "s", 12, at(2024, 3, 2)), ("a", january, "s", 12, at(2024, 3, 2)),
        ("late", january, "s", 3, at(2024, 4, 1)), ("late", january, "s", 4, at(2024, 4, 2)),
        ("unclear", january, "s", 1, at(2024, 5, 1)), ("unclear", january, "s", 2, at(2024, 5, 1)),
        ("a", march, "s", None, at(2024, 5, 2)), ("late", None, "s", 4, at(2024, 5, 3)), ("undated", january, "s", 9, None),
    ]
    orders = spark.createDataFrame(rows, "order_id STRING, order_timestamp TIMESTAMP_NTZ, store_id STRING, order_total BIGINT, meta_last_touch_dtm TIMESTAMP_NTZ")
    first, closes = D(2024, 1, 1), [D(2024, m, 1) for m in (1, 3, 4, 5)]
    assert sorted(map(tuple, reports.revenue_restatements(orders).where("order_month IS NOT NULL").collect()), key=str) == sorted([
        (first, closes[0], 1, 10, None), (first, closes[1], 1, 12, 2), (first, closes[2], 2, 16, 4), (first, closes[3], 0, 0, -16),
        (D(2024, 3, 1), closes[0], 1, 5, None), (D(2024, 3, 1), closes[1], 1, 5, 0), (D(2024, 3, 1), closes[2], 1, 5, 0), (D(2024, 3, 1), closes[3], 2, 5, 0),
    ], key=str)
    assert [tuple(r) for r in reports.revenue_restatements(orders).where("order_month IS NULL").collect()] == [(None, closes[3], 1, 4, None)]
    assert reports.revenue_restatements(orders.limit(0)).count() == 0

    items = [("1", "a", "x"), ("1", "a", "x"), ("2", "a", "x"), ("3", None, "x"), ("4", "gone", "y"), ("5", "b", None), ("6", "b", "none")]
    supplies = spark.createDataFrame([("cup", 2, "x"), ("cup", 3, "x"), ("lid", None, "x"), ("cup", 1, "y")], "id STRING, cost BIGINT, sku STRING")
    used = reports.supply_usage(spark.createDataFrame(items, "id STRING, order_id STRING, sku STRING"), orders, supplies)
    assert as_set(used) == {("s", D(2024, 3, 1), "cup", 4, 10): 1, ("s", D(2024, 3, 1), "lid", 2, 0): 1, (None, None, "cup", 3, 6): 1, (None, None, "lid", 1, 0): 1}


def test_products_of_one_order_make_pairs(spark):
    items = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "b"), ("2", "a"), ("2", "c"), ("3", "a"), ("4", None), ("5", "other"), (None, "a"), (None, "c")]
    products = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "sku STRING")
    found = reports.products_bought_together(spark.createDataFrame(items, "order_id STRING, sku STRING"), products)
    assert as_set(found) == {("a", "b", 2, 3, 2, 1.0): 1, ("a", "c", 1, 3, 1, 1.0): 1, ("b", "c", 1, 2, 1, 1.5): 1}


def test_rows_between_two_windows_are_never_read(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    runs = [("t", "S", day(5), True, day(4)), ("t", "s", day(9), True, day(8)), ("t", "s", day(9), True, day(6)), ("t", "s", day(10), False, day(20)), ("t", "s", day(11), True, day(2)), ("u", "s", day(5), True, day(1)), ("t", "other", day(5), True, day(4))]
    ledger = spark.createDataFrame(runs, "target_name STRING, source_name STRING, invocation_time TIMESTAMP_NTZ, complete BOOLEAN, hwm_timestamp TIMESTAMP_NTZ")
    rows = spark.createDataFrame([(D(2024, 1, n),) for n in (1, 4, 4, 5, 7, 9)] + [(None,)], "load_dts DATE")
    found = as_set(audits.window_coverage(ledger, {"s": rows, "unread": rows}))
    assert found == {("t", "s", 0, 2): 1, ("t", "s", 1, 2): 1, ("t", "s", 2, 1): 1, ("t", "s", 3, 2): 1, ("u", "s", 0, 6): 1, ("u", "s", 1, 1): 1}
