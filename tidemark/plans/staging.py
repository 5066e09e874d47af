"""Staging and intermediate models of the supply-chain warehouse.

Staging renames and types raw columns; it never filters, de-duplicates or
trims, so every raw row, repeat and dirty value stays visible downstream.
"Audit" columns carry the time of evaluation (``last_model_run``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import iso_timestamp_ntz, midnight


def _audit():
    return F.current_timestamp().alias("last_model_run")


def stg_vendors(raw: DataFrame) -> DataFrame:
    """A vendor feed (``id, name, signup_date, load_dts``) with typed columns.

    Serves both ERP feeds, which share one shape.
    """
    return raw.select(
        F.col("id").alias("vendor_id"),
        "name",
        iso_timestamp_ntz("signup_date").alias("signup_date"),
        midnight("load_dts").alias("meta_last_touch_dtm"),
        _audit(),
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """Raw orders with renamed and typed columns (no audit column)."""
    return raw.select(
        F.col("id").alias("order_id"),
        F.col("customer").alias("vendor_id"),
        iso_timestamp_ntz("ordered_at").alias("order_timestamp"),
        "store_id",
        "subtotal",
        "tax_paid",
        "order_total",
        midnight("load_dts").alias("meta_last_touch_dtm"),
    )


def bad_order_times(raw: DataFrame) -> DataFrame:
    """Raw order rows whose ``ordered_at`` text is present but unreadable."""
    return raw.where(F.col("ordered_at").isNotNull() & iso_timestamp_ntz("ordered_at").isNull())


def stg_items(raw: DataFrame) -> DataFrame:
    """Raw order items with renamed columns; the sku is kept exactly as written."""
    return raw.select(
        F.col("id").alias("item_id"),
        "order_id",
        F.col("sku").alias("product_id"),
        midnight("load_dts").alias("meta_last_touch_dtm"),
        _audit(),
    )


def fct_items(stg: DataFrame) -> DataFrame:
    """Order-item facts: the staged item columns without the audit column."""
    return stg.select("item_id", "order_id", "product_id", "meta_last_touch_dtm")


def stg_products(products: DataFrame) -> DataFrame:
    """The loaded products seed with renamed columns."""
    return products.select(
        F.col("sku").alias("product_id"),
        "name",
        "type",
        "price",
        "description",
        midnight("load_dts").alias("meta_last_touch_dtm"),
        _audit(),
    )


def stg_stores(stores: DataFrame) -> DataFrame:
    """The loaded stores seed with renamed columns; ``opened_at`` keeps its type."""
    return stores.select(
        F.col("id").alias("store_id"),
        "name",
        F.col("opened_at").alias("opened_on"),
        "tax_rate",
        midnight("load_dts").alias("meta_last_touch_dtm"),
        _audit(),
    )


def stg_supplies(supplies: DataFrame) -> DataFrame:
    """The loaded supplies seed with renamed columns, without the perishable flag."""
    return supplies.select(
        F.col("id").alias("supply_id"),
        "name",
        "cost",
        F.col("sku").alias("product_id"),
        midnight("load_dts").alias("meta_last_touch_dtm"),
        _audit(),
    )


def dim_vendors(staged_vendors: DataFrame) -> DataFrame:
    """Vendor dimension: the four data columns of a staged vendor feed."""
    return staged_vendors.select("vendor_id", "name", "signup_date", "meta_last_touch_dtm")


def fct_orders(staged_orders: DataFrame) -> DataFrame:
    """Order facts: all eight staged order columns."""
    return staged_orders.select(
        "order_id",
        "vendor_id",
        "order_timestamp",
        "store_id",
        "subtotal",
        "tax_paid",
        "order_total",
        "meta_last_touch_dtm",
    )
