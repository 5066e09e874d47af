"""Warehouse jobs against their reference SQL, run by DuckDB on the same tables.

Each job is run on the smallest generated table set and on the odd set
(nulls, repeated rows and repeated keys); its rows must equal the SQL's as
a multiset.  Columns that carry a build time or a generated id are left out
of the comparison and checked for shape instead.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from tidemark.plans import reference_sql as sql
from tidemark.plans import warehouse

TABLES = ["erp_vendors", "pilot_vendors", "erp_orders", "order_items", "csv_lines", "hwm_ledger", "hwm_ledger_items"]

JOBS = {
    "products_bought_together": sql.PRODUCTS_BOUGHT_TOGETHER,
    "revenue_restatements": sql.REVENUE_RESTATEMENTS,
    "supply_usage": sql.SUPPLY_USAGE,
    "window_coverage": sql.WINDOW_COVERAGE,
    "orders_with_vendor_version": sql.ORDERS_WITH_VENDOR_VERSION,
    "vendor_growth": sql.VENDOR_GROWTH,
    "product_margins": sql.PRODUCT_MARGINS,
    "vendor_cohorts": sql.VENDOR_COHORTS,
    "source_freshness": sql.SOURCE_FRESHNESS,
    "warehouse_nightly": sql.WAREHOUSE_NIGHTLY,
    "seed_products": sql.SEED_PRODUCTS,
    "seed_stores": sql.SEED_STORES,
    "seed_supplies": sql.SEED_SUPPLIES,
    "dim_vendors": sql.DIM_VENDORS,
    "dim_vendors_pilot": sql.DIM_VENDORS_PILOT,
    "fct_orders": sql.FCT_ORDERS,
    "stg_orders": sql.STG_ORDERS,
    "vendor_lifetime_value": sql.VENDOR_LIFETIME_VALUE,
    "vendor_lifetime_value_full_refresh": sql.VENDOR_LIFETIME_VALUE_FULL_REFRESH,
    "vendor_lifetime_value_incremental": sql.VENDOR_LIFETIME_VALUE_INCREMENTAL,
    "source_windows": sql.SOURCE_WINDOWS,
    "changed_keys": sql.CHANGED_KEYS,
    "recompute_changed": sql.RECOMPUTE_CHANGED,
    "changed_rows": sql.CHANGED_ROWS,
    "changed_rows_exclusive": sql.CHANGED_ROWS_EXCLUSIVE,
    "enrich_changes": sql.ENRICH_CHANGES,
    "store_daily_revenue": sql.STORE_DAILY_REVENUE,
    "store_daily_revenue_incremental": sql.STORE_DAILY_REVENUE_INCREMENTAL,
    "orders_upsert": sql.ORDERS_UPSERT,
    "order_items_current": sql.ORDER_ITEMS_CURRENT,
    "store_daily_items": sql.STORE_DAILY_ITEMS,
    "vendor_current": sql.VENDOR_CURRENT,
    "vendor_name_changes": sql.VENDOR_NAME_CHANGES,
    "check_not_null": sql.CHECK_NOT_NULL,
    "check_unique": sql.CHECK_UNIQUE,
    "data_check_results": sql.DATA_CHECK_RESULTS,
    "order_total_mismatch": sql.ORDER_TOTAL_MISMATCH,
    "order_tax_mismatch": sql.ORDER_TAX_MISMATCH,
    "item_sku_mismatch": sql.ITEM_SKU_MISMATCH,
    "vendor_feed_overlap": sql.VENDOR_FEED_OVERLAP,
    "order_item_counts": sql.ORDER_ITEM_COUNTS,
    "watermark_lag": sql.WATERMARK_LAG,
    "ledger_anomalies": sql.LEDGER_ANOMALIES,
    "orphan_items": sql.ORPHAN_ITEMS,
    "unknown_vendor_orders": sql.UNKNOWN_VENDOR_ORDERS,
    "order_versions": sql.ORDER_VERSIONS,
    "late_orders": sql.LATE_ORDERS,
    "product_item_counts": sql.PRODUCT_ITEM_COUNTS,
    "product_supply_cost": sql.PRODUCT_SUPPLY_COST,
    "ledger_history": sql.LEDGER_HISTORY,
    "mark_current": sql.MARK_CURRENT,
    "mark_previous": sql.MARK_PREVIOUS,
    "marks_reset": sql.MARKS_RESET,
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _compare(df, con, query, drop=()):
    cols = [c for c in df.columns if c not in drop]
    res = con.execute(query)
    names = [d[0] for d in res.description]
    assert set(cols) <= set(names), (cols, names)
    want = Counter(tuple(_norm(r[names.index(c)]) for c in cols) for r in res.fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, con, name):
    _compare(getattr(warehouse, name)(spark, folder), con, JOBS[name])


def test_orders_by_vendor_matches_sql_and_has_one_build_time(spark, folder, con):
    df = warehouse.orders_by_vendor(spark, folder)
    _compare(df, con, sql.ORDERS_BY_VENDOR_DATA, drop=("last_model_run",))
    assert df.select("last_model_run").distinct().count() == 1


def test_customer_history_matches_sql_with_one_open_version_per_id(spark, folder, con):
    df = warehouse.customer_history(spark, folder)
    _compare(df, con, sql.CUSTOMER_HISTORY_VERSIONS, drop=("version_id",))
    assert df.where("valid_to IS NULL").groupBy("id").count().where("count <> 1").count() == 0
    assert df.select("version_id").distinct().count() == df.count()


def test_staging_views_keep_every_raw_row(spark, folder, con):
    for name, table in [
        ("stg_erp1_vendors", "erp_vendors"),
        ("stg_erp2_vendors", "pilot_vendors"),
        ("stg_items", "order_items"),
    ]:
        df = getattr(warehouse, name)(spark, folder)
        assert df.count() == con.execute(f"SELECT COUNT(*) FROM {table}").fetchall()[0][0]
        assert spark.table(name).count() == df.count()
