"""Items and distinct skus per store day, built whole and kept up to date by runs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tidemark.plans import marts
from tidemark.plans.warehouse import refresh_store_daily_items
from tidemark.sources.tables import read_table

T = dt.datetime
ORDER = "order_id STRING, store_id STRING, order_timestamp TIMESTAMP_NTZ, meta_last_touch_dtm TIMESTAMP_NTZ"
ITEM = "item_id STRING, order_id STRING, product_id STRING, meta_last_touch_dtm TIMESTAMP_NTZ"

ORDERS = [
    ("o1", "s1", T(2024, 1, 1, 9), T(2024, 1, 1)),
    ("o1", "s1", T(2024, 1, 1, 9), T(2024, 1, 3)),  # reloaded on the same store day
    ("o2", "s1", T(2024, 1, 1, 17), T(2024, 1, 2)),
    ("o3", None, T(2024, 1, 2, 8), T(2024, 1, 2)),  # null store is a group
    ("o4", "s2", None, T(2024, 1, 2)),  # no order time: left out
    ("o5", "s2", T(2024, 1, 2, 8), T(2024, 1, 2)),  # no items
    ("o6", "s1", T(2024, 1, 1, 10), T(2024, 1, 2)),
    ("o6", "s2", T(2024, 1, 5, 10), T(2024, 1, 6)),  # delivered again on another store day
]
ITEMS = [
    ("i1", "o1", "PRD-1", T(2024, 1, 1)),
    ("i1", "o1", "PRD-1", T(2024, 1, 1)),  # exact repeat counts
    ("i2", "o1", "prd-1", T(2024, 1, 1)),  # other text, other sku
    ("i3", "o2", "PRD-1", T(2024, 1, 2)),
    ("i4", "o2", None, T(2024, 1, 2)),  # null sku: an item, not a sku
    ("i5", "o3", "PRD-2", T(2024, 1, 2)),
    ("i6", "o4", "PRD-3", T(2024, 1, 2)),
    ("i7", "oX", "PRD-4", T(2024, 1, 2)),  # unknown order
    ("i8", "o6", "PRD-5", T(2024, 1, 7)),
    ("i9", None, "PRD-6", T(2024, 1, 2)),
]


def brute_force(orders, items):
    days = {(o[0], o[1], o[2].date()) for o in orders if o[2] is not None}
    n, skus = defaultdict(int), defaultdict(set)
    for order_id, store, day in days:
        n[(store, day)] += 0
        for it in items:
            if it[1] == order_id:
                n[(store, day)] += 1
                if it[2] is not None:
                    skus[(store, day)].add(it[2])
    return {k: (v, len(skus[k])) for k, v in n.items()}


def as_dict(df):
    return {(r["store_id"], r["order_day"]): (r["n_items"], r["n_skus"]) for r in df.collect()}


def test_counts_equal_a_brute_force_count(spark):
    got = marts.store_daily_items(spark.createDataFrame(ORDERS, ORDER), spark.createDataFrame(ITEMS, ITEM))
    assert got.columns == ["store_id", "order_day", "n_items", "n_skus"]
    assert got.count() == len(as_dict(got))
    want = brute_force(ORDERS, ITEMS)
    assert as_dict(got) == want
    assert want[("s1", dt.date(2024, 1, 1))] == (6, 3)
    assert want[("s2", dt.date(2024, 1, 2))] == (0, 0)


def test_runs_split_by_load_day_equal_a_full_build(spark, workdir):
    cuts = [T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 6), None]
    modes = []
    for cut in cuts:
        orders = [o for o in ORDERS if cut is None or o[3] <= cut]
        items = [i for i in ITEMS if cut is None or i[3] <= cut]
        result = refresh_store_daily_items(
            spark,
            spark.createDataFrame(orders, ORDER),
            spark.createDataFrame(items, ITEM),
            f"{workdir}/target",
            f"{workdir}/ledger",
        )
        modes.append(result.mode)
    assert modes == ["full", "incremental", "incremental", "incremental"]
    stored = read_table(spark, f"{workdir}/target").drop("key_bucket")
    assert stored.count() == len(as_dict(stored))
    assert as_dict(stored) == brute_force(ORDERS, ITEMS)


def test_a_late_item_recounts_every_store_day_of_its_order(spark, workdir):
    orders = spark.createDataFrame(ORDERS, ORDER)
    early = spark.createDataFrame([i for i in ITEMS if i[0] != "i8"], ITEM)
    refresh_store_daily_items(spark, orders, early, f"{workdir}/target", f"{workdir}/ledger")
    result = refresh_store_daily_items(
        spark, orders, spark.createDataFrame(ITEMS, ITEM), f"{workdir}/target", f"{workdir}/ledger"
    )
    changed = set(as_dict(result.changes))
    assert {("s1", dt.date(2024, 1, 1)), ("s2", dt.date(2024, 1, 5))} <= changed
    stored = read_table(spark, f"{workdir}/target").drop("key_bucket")
    assert as_dict(stored) == brute_force(ORDERS, ITEMS)
