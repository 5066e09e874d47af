"""Marts of the supply-chain warehouse and their incremental transforms.

Every aggregate is computed before it is joined: facts are reduced to one row
per key with partial aggregation on each partition, so a hot vendor or store
never lands whole in one task and joins pair one row per key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import changed_keys, recompute
from tidemark.plans.refresh import Changes

# Ledger names of the sources of the marts.
DIM_VENDORS = "analytics.supply_chain.dim_vendors"
DIM_VENDORS_PILOT = "analytics.supply_chain.dim_vendors_pilot"
FCT_ORDERS = "analytics.supply_chain.fct_orders"
FCT_ITEMS = "analytics.supply_chain.fct_items"


def orders_by_vendor(vendors: DataFrame, orders: DataFrame) -> DataFrame:
    """First and last order time and order count per ``(vendor_id, name)``.

    Pairs every vendor row with every order row of the same ``vendor_id``
    (exact text; null ids pair with nothing).  Vendors without orders and
    orders without a vendor row are absent.  ``num_orders`` counts pairs with
    a non-null order time, so repeated vendor rows multiply it.  Computed as
    orders per vendor times vendor rows per name, which equals the pair
    count without materialising the pairs.
    """
    per_vendor = (
        orders.where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(
            F.min("order_timestamp").alias("first_order_date"),
            F.max("order_timestamp").alias("last_order_date"),
            F.count("order_timestamp").alias("_n"),
        )
    )
    names = (
        vendors.where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", "name")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return names.join(per_vendor, "vendor_id").select(
        "vendor_id",
        "name",
        "first_order_date",
        "last_order_date",
        (F.col("_copies") * F.col("_n")).alias("num_orders"),
        F.current_timestamp().alias("last_model_run"),
    )


def orders_by_vendor_changes(windowed: Mapping[str, DataFrame], whole: Mapping[str, DataFrame]) -> Changes:
    """Rows of ``orders_by_vendor`` for vendors touched in either window.

    The stored rows of every touched vendor are replaced, including vendors
    that no longer have a row.
    """
    touched = changed_keys([windowed[FCT_ORDERS], windowed[DIM_VENDORS]], ["vendor_id"])
    vendors, orders = whole[DIM_VENDORS], whole[FCT_ORDERS]
    if windowed is not whole:
        # Stored once, read three times; both inputs are narrowed before aggregating.
        touched = touched.checkpoint(eager=True)
        vendors = vendors.join(touched, "vendor_id", "left_semi")
        orders = orders.join(touched, "vendor_id", "left_semi")
    rows = orders_by_vendor(vendors, orders).join(touched, "vendor_id", "left_semi")
    return Changes(rows, touched)


def lifetime_value(vendors: DataFrame, pilot: DataFrame, orders: DataFrame) -> DataFrame:
    """Total spend per vendor seen in either vendor feed or in the orders.

    ``lifetime_spend`` sums ``order_total`` over all order rows of the
    vendor (nulls ignored, repeats counted), 0 when there is none.  A null
    vendor id is one key and matches no order.
    """
    keys = changed_keys([vendors, pilot, orders], ["vendor_id"])
    return spend_of(keys, orders)


def spend_of(keys: DataFrame, orders: DataFrame, narrow: bool = False) -> DataFrame:
    """Whole-history spend of the given vendor keys (0 when they have no orders)."""
    return recompute(
        keys,
        orders.select("vendor_id", "order_total"),
        ["vendor_id"],
        [F.sum("order_total").alias("lifetime_spend")],
        {"lifetime_spend": 0},
        narrow=narrow,
    )


def lifetime_value_changes(windowed: Mapping[str, DataFrame], whole: Mapping[str, DataFrame]) -> DataFrame:
    """Spend recomputed for the vendors touched in any source's window."""
    keys = changed_keys([windowed[DIM_VENDORS], windowed[DIM_VENDORS_PILOT], windowed[FCT_ORDERS]], ["vendor_id"])
    # A full build passes the whole sources as the windows: nothing to narrow.
    return spend_of(keys, whole[FCT_ORDERS], narrow=windowed is not whole)


def store_daily_revenue(orders: DataFrame) -> DataFrame:
    """Order count and revenue per store and order day.

    Rows without an order time are left out; a null store id is a group.
    ``revenue`` is null when every total of the group is null.
    """
    return (
        orders.where(F.col("order_timestamp").isNotNull())
        .groupBy("store_id", F.to_date("order_timestamp").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("order_total").alias("revenue"))
    )


def store_daily_revenue_changes(windowed: Mapping[str, DataFrame], whole: Mapping[str, DataFrame]) -> DataFrame:
    """Store days touched in the window, recomputed over all orders."""
    touched = changed_keys(
        [
            windowed[FCT_ORDERS]
            .where(F.col("order_timestamp").isNotNull())
            .select("store_id", F.to_date("order_timestamp").alias("order_day"))
        ],
        ["store_id", "order_day"],
    )
    facts = whole[FCT_ORDERS].where(F.col("order_timestamp").isNotNull())
    facts = facts.select("store_id", F.to_date("order_timestamp").alias("order_day"), "order_total")
    return recompute(
        touched,
        facts,
        ["store_id", "order_day"],
        [F.count(F.lit(1)).alias("n_orders"), F.sum("order_total").alias("revenue")],
        {"n_orders": 0},
        null_keys_match=True,
        narrow=windowed is not whole,
    )


def _dated_orders(orders: DataFrame) -> DataFrame:
    """``(order_id, store_id, order_day)`` of each order row with an order time."""
    return orders.where(F.col("order_timestamp").isNotNull()).select(
        "order_id", "store_id", F.to_date("order_timestamp").alias("order_day")
    )


def _renamed_days(df: DataFrame) -> DataFrame:
    """``df`` with its store day renamed, so a join with a frame of the same lineage is unambiguous."""
    return df.withColumnRenamed("store_id", "_store").withColumnRenamed("order_day", "_day")


def _same_day(df: DataFrame) -> list:
    return [df["store_id"].eqNullSafe(F.col("_store")), df["order_day"] == F.col("_day")]


def _items_per_day(dated: DataFrame, items: DataFrame) -> DataFrame:
    """Item and distinct-sku counts per store day of the ``dated`` orders (0 when it has no items).

    Items pair with the distinct store days their order was delivered on, by
    exact order id, in an inner hash join: items are never sorted, and adaptive
    execution may split hot order ids.  Every dated order also adds one zero
    row, so store days without items keep a row without a second join; these
    rows collapse where they are read.  The rows are counted per
    ``(store, day, sku)`` with partial aggregation, then per store day, so
    no store day or sku gathers its rows in one task.
    """
    days = dated.distinct().hint("shuffle_hash")
    pairs = items.select("order_id", "product_id").join(days, "order_id")
    counted = pairs.select("store_id", "order_day", "product_id", F.lit(1).alias("_n")).unionByName(
        dated.select("store_id", "order_day", F.lit(None).cast("string").alias("product_id"), F.lit(0).alias("_n"))
    )
    per_sku = counted.groupBy("store_id", "order_day", "product_id").agg(F.sum("_n").alias("_n"))
    return per_sku.groupBy("store_id", "order_day").agg(
        F.sum("_n").cast("bigint").alias("n_items"), F.count("product_id").alias("n_skus")
    )


def order_store_days(orders: DataFrame, whole: Mapping[str, DataFrame]) -> DataFrame:
    """The store days that changed orders touch: their own."""
    return _dated_orders(orders).select("store_id", "order_day")


def item_store_days(items: DataFrame, whole: Mapping[str, DataFrame]) -> DataFrame:
    """The store days that changed items touch: all those their orders were delivered on."""
    orders = whole[FCT_ORDERS].join(items.select("order_id").distinct(), "order_id", "left_semi")
    return order_store_days(orders, whole)


def store_daily_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items and distinct skus per store and order day.

    One row per ``(store_id, order_day)`` of the orders with an order time
    (a null store id is a group).  ``n_items`` counts the item rows whose
    ``order_id`` is an order delivered on that store day, repeated item rows
    included; an item whose order was delivered on two store days counts on
    both, and once on each.  ``n_skus`` counts the distinct non-null skus
    among them, as exact text.  Items of unknown orders are not counted.
    """
    return _items_per_day(_dated_orders(orders), items)


def store_daily_items_changes(windowed: Mapping[str, DataFrame], whole: Mapping[str, DataFrame]) -> Changes:
    """Store days touched by windowed orders or items, recomputed over all rows.

    A windowed order touches its own store day; a windowed item touches
    every store day its order was delivered on.  Only the order days of the
    touched store days, and only their items, are counted again.
    """
    orders, items = whole[FCT_ORDERS], whole[FCT_ITEMS]
    if windowed is whole:
        return Changes(_items_per_day(_dated_orders(orders), items))
    # Orders are narrowed before they are de-duplicated, so no run shuffles
    # the order days of the whole history.
    # One de-duplication, on the store day only.
    touched = changed_keys(
        [order_store_days(windowed[FCT_ORDERS], whole), item_store_days(windowed[FCT_ITEMS], whole)], ["store_id", "order_day"]
    )
    touched = touched.checkpoint(eager=True)
    # The order days of the touched store days follow the change in size; they
    # are stored once and read twice.
    dated = _dated_orders(orders)
    days = dated.join(_renamed_days(touched), _same_day(dated), "left_semi")
    days = days.checkpoint(eager=True)
    return Changes(_items_per_day(days, items), touched)
