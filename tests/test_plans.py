"""Physical plans: window filters reach the scan, columns are pruned, small
dimensions are broadcast and facts are aggregated before they are joined."""

from __future__ import annotations

import datetime as dt

from tidemark.operators.changes import changed_rows
from tidemark.plans import audits, marts, warehouse
from tidemark.sources.seeds import STORES


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_window_bounds_are_pushed_to_the_scan_as_date_filters(spark, small, capsys):
    facts = warehouse.orders_fct(spark, small)
    window = changed_rows(facts, "meta_last_touch_dtm", dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 30))
    plan = _plan(window.select("order_id", "order_total"), capsys)
    assert "GreaterThanOrEqual(load_dts,2024-06-01)" in plan
    assert "LessThanOrEqual(load_dts,2024-06-30)" in plan
    assert "ReadSchema: struct<id:string,order_total:bigint,load_dts:date>" in plan


def test_store_rates_are_broadcast_without_a_size_probe(spark, small, capsys):
    rates = warehouse.seed_rows(spark, small, STORES)
    plan = _plan(audits.order_tax_mismatch(warehouse.raw(spark, small, "erp_orders"), rates), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Limit" not in plan and "SinglePartition" not in plan


def test_spend_is_aggregated_before_the_join(spark, small, capsys):
    vendors = warehouse.vendors_dim(spark, small)
    pilot = warehouse.pilot_dim(spark, small)
    orders = warehouse.orders_fct(spark, small)
    from tidemark.plans import marts

    plan = _plan(marts.lifetime_value(vendors, pilot, orders), capsys)
    assert "partial_sum" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_orders_of_unknown_vendors_are_picked_without_sorting_them(spark, capsys):
    orders = spark.range(10).selectExpr("CAST(id AS STRING) AS id", "CAST(id % 3 AS STRING) AS customer")
    vendors = spark.createDataFrame([("1",)], "id STRING")
    plan = _plan(audits.unknown_vendor_orders(orders, vendors, vendors), capsys)
    assert "ShuffledHashJoin LeftSemi" in plan


def test_items_are_joined_to_orders_without_sorting_them(spark, small, capsys):
    orders, items = warehouse.raw(spark, small, "erp_orders"), warehouse.raw(spark, small, "order_items")
    facts = warehouse.orders_fct(spark, small), warehouse.items_fct(spark, small)
    for found in (audits.orphan_items(items, orders), marts.store_daily_items(*facts)):
        plan = _plan(found, capsys)
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
