"""The supply-chain warehouse as runnable jobs.

Each job takes a Spark session and the folder holding the raw tables
(``<folder>/<table>.parquet``: ``erp_vendors``, ``pilot_vendors``,
``erp_orders``, ``order_items``, ``csv_lines``, ``hwm_ledger``) and returns
its result as a DataFrame.

Jobs that store a table take its ``location``, a folder that also holds the
table's ledger or quarantine. A later run at the same location builds on what
is there: it replaces the table, or brings it up to date. Without a location, a
run gets a fresh folder below the cluster's shared folder (see
:mod:`tidemark.session`).

Data checks store the offending rows, log whether the check passed and return
the rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ledger as wm
from tidemark.operators.changes import changed_keys as _changed_keys
from tidemark.operators.changes import changed_rows as _changed_rows
from tidemark.operators.changes import enrich_changes as _enrich_changes
from tidemark.operators.checks import duplicate_keys, null_rows, outcome, passed
from tidemark.operators.merge import apply_history, history, latest_versions, snapshot, versions_at
from tidemark.plans import audits, marts, reports, staging
from tidemark.plans.refresh import RefreshResult, Target, Transform, build_table, refresh, refresh_all
from tidemark.session import new_run_dir
from tidemark.sources.seeds import PRODUCTS, STORES, SUPPLIES, SeedSpec, load_seed, parse_seed
from tidemark.sources.tables import Declaration, Source, publish_view, read_source, read_table, replace_table, table_exists
from tidemark.streaming.targets import BucketedTarget, merge_deliveries

log = logging.getLogger(__name__)

LIFETIME_VALUE = "vendor_lifetime_value"
ORDERS_BY_VENDOR = "orders_by_vendor"
STORE_DAILY_REVENUE = "store_daily_revenue"
LIFETIME_VALUE_COLUMNS = "vendor_id STRING, lifetime_spend BIGINT"
STORE_DAILY_ITEMS = "store_daily_items"
STORE_DAY = ["store_id", "order_day"]
HISTORY_TIES = ("name", "signup_date")
# Incremental targets are stored in at least this many key buckets, so a run
# rewrites only the buckets holding touched keys.
TARGET_BUCKETS = 16
VENDOR_COLUMNS = ("id", "name", "signup_date", "load_dts")
# The raw feeds and the seeds, with the column that says when a row was loaded.
ERP_VENDORS = Declaration("erp_vendors", loaded_at="load_dts")
PILOT_VENDORS = Declaration("pilot_vendors", loaded_at="load_dts")
ERP_ORDERS = Declaration("erp_orders", loaded_at="load_dts")
ORDER_ITEMS = Declaration("order_items", loaded_at="load_dts")
SEEDS = {
    Declaration("products", loaded_at="load_dts"): PRODUCTS,
    Declaration("stores", loaded_at="load_dts"): STORES,
    Declaration("supplies", loaded_at="load_dts"): SUPPLIES,
}


# ------------------------------------------------------------ raw inputs


def raw(spark: SparkSession, folder: str, table: str | Declaration) -> DataFrame:
    return read_source(spark, folder, table)


def place(spark: SparkSession, name: str, location: str | None) -> str:
    """The folder of a job's tables: ``location``, or a fresh one."""
    return location.rstrip("/") if location else new_run_dir(spark, name)


def vendors_dim(spark: SparkSession, folder: str) -> DataFrame:
    return staging.dim_vendors(staging.stg_vendors(raw(spark, folder, "erp_vendors")))


def pilot_dim(spark: SparkSession, folder: str) -> DataFrame:
    return staging.dim_vendors(staging.stg_vendors(raw(spark, folder, "pilot_vendors")))


def orders_fct(spark: SparkSession, folder: str) -> DataFrame:
    return staging.fct_orders(staging.stg_orders(raw(spark, folder, "erp_orders")))


def items_fct(spark: SparkSession, folder: str) -> DataFrame:
    return staging.fct_items(staging.stg_items(raw(spark, folder, "order_items")))


def seed_rows(spark: SparkSession, folder: str, spec: SeedSpec) -> DataFrame:
    rows, _ = parse_seed(raw(spark, folder, "csv_lines"), spec)
    return rows


def lifetime_value_sources(vendors: DataFrame, pilot: DataFrame, orders: DataFrame) -> list[Source]:
    """The three sources of the lifetime-value target, by ledger name."""
    return [
        Source(marts.DIM_VENDORS, vendors, "meta_last_touch_dtm", "vendor_id"),
        Source(marts.DIM_VENDORS_PILOT, pilot, "meta_last_touch_dtm", "vendor_id"),
        Source(marts.FCT_ORDERS, orders, "meta_last_touch_dtm", "vendor_id"),
    ]


def store_daily_items_sources(orders: DataFrame, items: DataFrame) -> list[Source]:
    """The two sources of the store-day item counts, by ledger name."""
    return [
        Source(marts.FCT_ORDERS, orders, "meta_last_touch_dtm", "order_id"),
        Source(marts.FCT_ITEMS, items, "meta_last_touch_dtm", "order_id"),
    ]


def warehouse_sources(spark: SparkSession, folder: str) -> list[Source]:
    return lifetime_value_sources(vendors_dim(spark, folder), pilot_dim(spark, folder), orders_fct(spark, folder))


def import_ledger(spark: SparkSession, folder: str, location: str, tables: Sequence[str] = ("hwm_ledger",)) -> DataFrame:
    """Open a ledger at ``location`` holding the rows of the stored ledger tables."""
    wm.open_ledger(spark, location)
    wm.append_ledger_rows(spark, location, reduce(DataFrame.unionByName, (raw(spark, folder, t) for t in tables)))
    return wm.open_ledger(spark, location)


def _source_bounds(spark: SparkSession, folder: str, ledger: DataFrame, target: str, sources: list[Source]):
    staged = wm.capture_marks(target, sources)
    return staged, wm.window_bounds(ledger, staged)


# ------------------------------------------------------------ seeds and staging


def _seed(spark: SparkSession, folder: str, spec: SeedSpec, name: str) -> DataFrame:
    run = new_run_dir(spark, name)
    return load_seed(raw(spark, folder, "csv_lines"), spec, f"{run}/table", f"{run}/rejects")


def seed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products seed as a typed table (rejected lines stored beside it)."""
    return _seed(spark, folder, PRODUCTS, "seed_products")


def seed_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores seed as a typed table (rejected lines stored beside it)."""
    return _seed(spark, folder, STORES, "seed_stores")


def seed_supplies(spark: SparkSession, folder: str) -> DataFrame:
    """Supplies seed as a typed table, one row per supply and product."""
    return _seed(spark, folder, SUPPLIES, "seed_supplies")


def stg_erp1_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """View of the main ERP vendor feed with renamed and typed columns."""
    return publish_view(staging.stg_vendors(raw(spark, folder, "erp_vendors")), "stg_erp1_vendors")


def stg_erp2_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """View of the pilot ERP vendor feed, same shape as the main one."""
    return publish_view(staging.stg_vendors(raw(spark, folder, "pilot_vendors")), "stg_erp2_vendors")


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """View of raw orders; unreadable order times are also published as
    ``stg_orders_bad_times``."""
    orders = raw(spark, folder, "erp_orders")
    publish_view(staging.bad_order_times(orders), "stg_orders_bad_times")
    return publish_view(staging.stg_orders(orders), "stg_orders")


def stg_items(spark: SparkSession, folder: str) -> DataFrame:
    """View of raw order items with renamed columns."""
    return publish_view(staging.stg_items(raw(spark, folder, "order_items")), "stg_items")


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """View of the loaded products seed."""
    return publish_view(staging.stg_products(seed_rows(spark, folder, PRODUCTS)), "stg_products")


def stg_stores(spark: SparkSession, folder: str) -> DataFrame:
    """View of the loaded stores seed."""
    return publish_view(staging.stg_stores(seed_rows(spark, folder, STORES)), "stg_stores")


def stg_supplies(spark: SparkSession, folder: str) -> DataFrame:
    """View of the loaded supplies seed without the perishable flag."""
    return publish_view(staging.stg_supplies(seed_rows(spark, folder, SUPPLIES)), "stg_supplies")


# ------------------------------------------------------------ stored models


def dim_vendors(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stored vendor dimension of the main ERP."""
    return replace_table(vendors_dim(spark, folder), f"{place(spark, 'dim_vendors', location)}/table")


def dim_vendors_pilot(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stored vendor dimension of the pilot ERP."""
    return replace_table(pilot_dim(spark, folder), f"{place(spark, 'dim_vendors_pilot', location)}/table")


def fct_orders(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stored order facts."""
    return replace_table(orders_fct(spark, folder), f"{place(spark, 'fct_orders', location)}/table")


def orders_by_vendor(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stored per-vendor order summary of the main ERP."""
    built = marts.orders_by_vendor(vendors_dim(spark, folder), orders_fct(spark, folder))
    return replace_table(built, f"{place(spark, ORDERS_BY_VENDOR, location)}/table")


def store_daily_revenue(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stored order count and revenue per store and order day."""
    built = marts.store_daily_revenue(orders_fct(spark, folder))
    return replace_table(built, f"{place(spark, STORE_DAILY_REVENUE, location)}/table")


def customer_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stored type-2 history of main-ERP vendors keyed by id, timed by load date.

    The feed is applied to the history stored at ``location``; versions that it
    holds already stay as they are.
    """
    target = f"{place(spark, 'customer_history', location)}/table"
    stored = read_table(spark, target) if table_exists(spark, target) else None
    feed = raw(spark, folder, "erp_vendors")
    return replace_table(apply_history(stored, feed, ["id"], "load_dts", HISTORY_TIES, VENDOR_COLUMNS), target)


def take_snapshot(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Merge the current row of every vendor in ``feed`` onto the history stored at ``path``."""
    stored = read_table(spark, path) if table_exists(spark, path) else None
    return replace_table(snapshot(stored, feed, ["id"], "load_dts", HISTORY_TIES, VENDOR_COLUMNS), path)


def orders_with_vendor_version(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row with its vendor's name as it was when the order was placed."""
    orders = orders_fct(spark, folder).select("order_id", "vendor_id", "order_timestamp", "order_total")
    versions = history(raw(spark, folder, ERP_VENDORS), ["id"], "load_dts", HISTORY_TIES, VENDOR_COLUMNS)
    return versions_at(orders, versions, "vendor_id", "order_timestamp", "id", ["name"])


def vendor_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Main-ERP vendor versions whose name differs from the previous version's."""
    versions = history(raw(spark, folder, "erp_vendors"), ["id"], "load_dts", HISTORY_TIES, VENDOR_COLUMNS)
    return audits.vendor_name_changes(versions)


def vendor_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each main-ERP vendor."""
    return latest_versions(raw(spark, folder, "erp_vendors"), ["id"], "load_dts", HISTORY_TIES, VENDOR_COLUMNS)


def _merged(spark: SparkSession, name: str, location: str | None, deliveries: DataFrame, key: str) -> DataFrame:
    """Merge deliveries into the table at a location, its quarantine and the rows delivered so far."""
    home = place(spark, name, location)
    seen, table, quarantine = (
        BucketedTarget(spark, f"{home}/{part}", [key], deliveries.schema, TARGET_BUCKETS) for part in ("deliveries", "table", "quarantine")
    )
    merge_deliveries(deliveries, seen, table, quarantine, "meta_last_touch_dtm")
    return table.read()


def orders_upsert(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Order deliveries merged day by day into a keyed order table.

    Conflicting and undated rows are stored in a quarantine table beside it.
    """
    return _merged(spark, "orders_upsert", location, orders_fct(spark, folder), "order_id")


def order_items_current(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Order items merged day by day into a table keyed by item id.

    The latest delivery of an item wins; conflicting and undated rows are
    stored in a quarantine table beside it.
    """
    return _merged(spark, "order_items_current", location, items_fct(spark, folder), "item_id")


# ------------------------------------------------------------ incremental targets


def _refreshed(
    spark: SparkSession,
    folder: str,
    target: Target,
    sources: list[Source],
    home: str,
    incremental: bool = False,
    full_refresh: bool = False,
) -> DataFrame:
    """Refresh the target at a location and return the rows written.

    A new ledger starts with the rows of the stored ledger table. With ``incremental``, a
    missing target is first built in full and then brought up to date from those marks, so
    that it is complete and the returned rows are those of the windows.
    """
    ledger = f"{home}/ledger"
    if wm.open_ledger(spark, ledger).isEmpty():
        import_ledger(spark, folder, ledger)
    if incremental and not table_exists(spark, target.path):
        build_table(target, {s.name: s.frame for s in sources})
    result = refresh(
        spark,
        target_name=target.name,
        target_path=target.path,
        ledger_path=ledger,
        sources=sources,
        transform=target.transform,
        keys=target.keys,
        full_refresh=full_refresh,
        buckets=target.buckets,
    )
    return result.changes


def lifetime_value_target(path: str) -> Target:
    sources = [marts.DIM_VENDORS, marts.DIM_VENDORS_PILOT, marts.FCT_ORDERS]
    return Target(LIFETIME_VALUE, path, sources, marts.lifetime_value_changes, ["vendor_id"], TARGET_BUCKETS)


def orders_by_vendor_target(path: str) -> Target:
    sources = [marts.DIM_VENDORS, marts.FCT_ORDERS]
    return Target(ORDERS_BY_VENDOR, path, sources, marts.orders_by_vendor_changes, ["vendor_id"], TARGET_BUCKETS)


def store_daily_revenue_target(path: str) -> Target:
    touched = {marts.FCT_ORDERS: marts.order_store_days}
    return Target(STORE_DAILY_REVENUE, path, [marts.FCT_ORDERS], marts.store_daily_revenue_changes, STORE_DAY, TARGET_BUCKETS, touched)


def store_daily_items_target(path: str) -> Target:
    touched = {marts.FCT_ORDERS: marts.order_store_days, marts.FCT_ITEMS: marts.item_store_days}
    return Target(STORE_DAILY_ITEMS, path, list(touched), marts.store_daily_items_changes, STORE_DAY, TARGET_BUCKETS, touched)


def _lifetime_value_run(spark: SparkSession, folder: str, location: str | None, **how) -> DataFrame:
    home = place(spark, LIFETIME_VALUE, location)
    return _refreshed(spark, folder, lifetime_value_target(f"{home}/target"), warehouse_sources(spark, folder), home, **how)


def vendor_lifetime_value(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Total spend per vendor: built in full, then kept incrementally by later runs at the location."""
    return _lifetime_value_run(spark, folder, location)


def vendor_lifetime_value_full_refresh(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Forced rebuild of total spend per vendor, resetting the target's marks."""
    return _lifetime_value_run(spark, folder, location, full_refresh=True)


def vendor_lifetime_value_incremental(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Incremental run against the stored ledger: the rows upserted."""
    return _lifetime_value_run(spark, folder, location, incremental=True)


def orders_by_vendor_incremental(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Incremental run of the per-vendor order summary: the rows upserted."""
    home = place(spark, ORDERS_BY_VENDOR, location)
    vendors, _, orders = warehouse_sources(spark, folder)
    return _refreshed(spark, folder, orders_by_vendor_target(f"{home}/target"), [vendors, orders], home, incremental=True)


def store_daily_revenue_incremental(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Incremental run of store-day revenue: the store days upserted."""
    home = place(spark, STORE_DAILY_REVENUE, location)
    orders = warehouse_sources(spark, folder)[-1:]
    return _refreshed(spark, folder, store_daily_revenue_target(f"{home}/target"), orders, home, incremental=True)


def warehouse_nightly(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Bring all marts with marks up to date in one run; what each source brought to each of them.

    The marts lie below the location, with one ledger that starts with the rows of the stored
    ledger tables. Marts that are missing are first built in full. A mart that fails keeps
    its old marks and is reported in the log; the others go on.
    """
    home = place(spark, "warehouse_nightly", location)
    items = Source(marts.FCT_ITEMS, items_fct(spark, folder), "meta_last_touch_dtm", "order_id")
    sources = [*warehouse_sources(spark, folder), items]
    makers = (lifetime_value_target, orders_by_vendor_target, store_daily_revenue_target, store_daily_items_target)
    names = (LIFETIME_VALUE, ORDERS_BY_VENDOR, STORE_DAILY_REVENUE, STORE_DAILY_ITEMS)
    targets = [make(f"{home}/{name}") for make, name in zip(makers, names)]
    if wm.open_ledger(spark, f"{home}/ledger").isEmpty():
        import_ledger(spark, folder, f"{home}/ledger", ("hwm_ledger", "hwm_ledger_items"))
    for target in targets:
        if not table_exists(spark, target.path):
            build_table(target, {s.name: s.frame for s in sources if s.name in target.sources})
    _, brought = refresh_all(spark, targets, sources, f"{home}/ledger")
    return replace_table(brought, f"{home}/log")


def _counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Replace a table; its stored rows, and their number as counted while they were written."""
    written = Observation()
    stored = replace_table(df.observe(written, F.count(F.lit(1)).alias("n")), path)
    return stored, written.get["n"]


def run_warehouse(spark: SparkSession, tables: Mapping[str, DataFrame], home: str) -> DataFrame:
    """Run the whole warehouse once at a lasting location, on top of what earlier runs stored there.

    ``tables`` holds the raw feeds ``csv_lines``, ``erp_vendors``, ``pilot_vendors`` and
    ``erp_orders`` as they are now. Seeds, dimensions, facts and the order summary are replaced,
    the vendor history takes a snapshot of the current vendors, and total spend per vendor is
    refreshed. The staging views are published for other users of the session. A run
    that stopped early can be repeated: each step replaces its table, or changes nothing twice.

    Returns ``relation, n_written, n_rows``: rows written in this run, and rows stored after it.
    """
    counts: list[tuple[str, int, int]] = []

    def stored(name: str, df: DataFrame) -> DataFrame:
        table, n = _counted(df, f"{home}/{name}")
        counts.append((name, n, n))
        return table

    seeds = {}
    for declared, spec in SEEDS.items():
        rows, rejects = parse_seed(tables["csv_lines"], spec)
        replace_table(rejects, f"{home}/rejects_{declared.name}")
        seeds[declared.name] = stored(f"seed_{declared.name}", rows)
    views = {
        "stg_erp1_vendors": staging.stg_vendors(tables["erp_vendors"]),
        "stg_erp2_vendors": staging.stg_vendors(tables["pilot_vendors"]),
        "stg_orders": staging.stg_orders(tables["erp_orders"]),
        "stg_products": staging.stg_products(seeds["products"]),
        "stg_stores": staging.stg_stores(seeds["stores"]),
        "stg_supplies": staging.stg_supplies(seeds["supplies"]),
    }
    if "order_items" in tables:
        views["stg_items"] = staging.stg_items(tables["order_items"])
    staged = {name: publish_view(df, name) for name, df in views.items()}
    vendors = stored("dim_vendors", staging.dim_vendors(staged["stg_erp1_vendors"]))
    pilot = stored("dim_vendors_pilot", staging.dim_vendors(staged["stg_erp2_vendors"]))
    orders = stored("fct_orders", staging.fct_orders(staged["stg_orders"]))
    stored(ORDERS_BY_VENDOR, marts.orders_by_vendor(vendors, orders))

    before = read_table(spark, f"{home}/customer_history").count() if table_exists(spark, f"{home}/customer_history") else 0
    after = take_snapshot(spark, tables["erp_vendors"], f"{home}/customer_history").count()
    counts.append(("customer_history", after - before, after))

    target = lifetime_value_target(f"{home}/{LIFETIME_VALUE}")
    result = refresh(
        spark,
        target_name=target.name,
        target_path=target.path,
        ledger_path=f"{home}/ledger",
        sources=lifetime_value_sources(vendors, pilot, orders),
        transform=target.transform,
        keys=target.keys,
        buckets=target.buckets,
    )
    counts.append((LIFETIME_VALUE, result.changes.count(), read_table(spark, target.path).count()))
    return spark.createDataFrame(counts, "relation STRING, n_written BIGINT, n_rows BIGINT")


def refresh_store_daily_items(
    spark: SparkSession, orders: DataFrame, items: DataFrame, target_path: str, ledger_path: str
) -> RefreshResult:
    """Bring the store-day item counts at ``target_path`` up to date.

    The first run builds every store day; later runs recompute only the
    store days touched by orders or items inside their windows.
    """
    target = store_daily_items_target(target_path)
    return refresh(
        spark,
        target_name=target.name,
        target_path=target.path,
        ledger_path=ledger_path,
        sources=store_daily_items_sources(orders, items),
        transform=target.transform,
        keys=target.keys,
        buckets=target.buckets,
    )


def store_daily_items(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Items and distinct skus per store and order day, with their marks: built in full, then kept incrementally."""
    home = place(spark, STORE_DAILY_ITEMS, location)
    result = refresh_store_daily_items(
        spark, orders_fct(spark, folder), items_fct(spark, folder), f"{home}/target", f"{home}/ledger"
    )
    return result.changes


# ------------------------------------------------------------ ledger and windows


def ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger opened at a fresh location (created, then filled)."""
    return import_ledger(spark, folder, f"{new_run_dir(spark, 'ledger')}/ledger")


def marks_capture(
    spark: SparkSession, folder: str, invocation_id: str | None = None, invocation_time: dt.datetime | None = None
) -> DataFrame:
    """This run's staged upper bounds of the lifetime-value sources."""
    staged = wm.capture_marks(LIFETIME_VALUE, warehouse_sources(spark, folder), invocation_id, invocation_time)
    return staged.frame(spark)


def marks_loaded_at(
    spark: SparkSession,
    folder: str,
    target_name: str = LIFETIME_VALUE,
    invocation_id: str | None = None,
    invocation_time: dt.datetime | None = None,
) -> DataFrame:
    """Staged upper bounds of the raw feeds by their load-time column."""
    sources = [d.source(raw(spark, folder, d)) for d in (ERP_ORDERS, ORDER_ITEMS, ERP_VENDORS, PILOT_VENDORS)]
    return wm.capture_marks(target_name, sources, invocation_id, invocation_time).frame(spark)


def mark_current(spark: SparkSession, folder: str) -> DataFrame:
    """Upper bound per pair: the highest staged mark of the stored ledger."""
    return wm.staged_current(raw(spark, folder, "hwm_ledger"))


def mark_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Lower bound per pair: the highest committed mark, else 1900-01-01."""
    return wm.previous_marks(raw(spark, folder, "hwm_ledger"))


def marks_commit(
    spark: SparkSession, folder: str, invocation_id: str | None = None, invocation_time: dt.datetime | None = None
) -> DataFrame:
    """The ledger after a successful run committed its captured marks."""
    location = f"{new_run_dir(spark, 'ledger')}/ledger"
    import_ledger(spark, folder, location)
    staged = wm.capture_marks(LIFETIME_VALUE, warehouse_sources(spark, folder), invocation_id, invocation_time)
    wm.commit_marks(spark, location, staged)
    return wm.open_ledger(spark, location)


def marks_reset(spark: SparkSession, folder: str, target_name: str = LIFETIME_VALUE) -> DataFrame:
    """The ledger after a forced rebuild of ``target_name`` cleared its marks."""
    location = f"{new_run_dir(spark, 'ledger')}/ledger"
    import_ledger(spark, folder, location)
    wm.reset_marks(spark, location, target_name)
    return wm.open_ledger(spark, location)


def source_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source window ``[lo, hi]`` of one lifetime-value run."""
    ledger = raw(spark, folder, "hwm_ledger")
    _, bounds = _source_bounds(spark, folder, ledger, LIFETIME_VALUE, warehouse_sources(spark, folder))
    return wm.windows_frame(spark, bounds)


def _windowed(spark: SparkSession, folder: str, target: str, sources: list[Source], exclusive_lo: bool = False):
    ledger = raw(spark, folder, "hwm_ledger")
    _, bounds = _source_bounds(spark, folder, ledger, target, sources)
    out = {}
    for s in sources:
        lo, hi = bounds.get(s.name, (None, None))
        out[s.name] = _changed_rows(s.frame, s.change_col, lo, hi, exclusive_lo=exclusive_lo)
    return out


def changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vendor ids touched in any lifetime-value source window."""
    windowed = _windowed(spark, folder, LIFETIME_VALUE, warehouse_sources(spark, folder))
    return _changed_keys(list(windowed.values()), ["vendor_id"])


def recompute_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-history spend of the touched vendors (0 for those without orders)."""
    sources = warehouse_sources(spark, folder)
    windowed = _windowed(spark, folder, LIFETIME_VALUE, sources)
    return marts.lifetime_value_changes(windowed, {s.name: s.frame for s in sources})


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts inside this run's window, both ends included."""
    source = Source(marts.FCT_ORDERS, orders_fct(spark, folder), "meta_last_touch_dtm")
    return _windowed(spark, folder, LIFETIME_VALUE, [source])[marts.FCT_ORDERS]


def changed_rows_exclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts inside this run's window, the previous mark excluded."""
    source = Source(marts.FCT_ORDERS, orders_fct(spark, folder), "meta_last_touch_dtm")
    return _windowed(spark, folder, LIFETIME_VALUE, [source], exclusive_lo=True)[marts.FCT_ORDERS]


def enrich_changes(
    spark: SparkSession, folder: str, lo: dt.date | str = "2024-12-01", scope: str = "changed"
) -> DataFrame:
    """Orders loaded since ``lo`` with the vendor name from the vendor feed.

    ``scope='changed'`` joins only vendor rows loaded in their own window
    (from ``lo`` to the vendors' newest load); ``'all'`` joins every vendor row.
    """
    if scope not in ("changed", "all"):
        raise ValueError("scope is 'changed' or 'all'")
    orders = orders_fct(spark, folder)
    vendors = vendors_dim(spark, folder)
    low = dt.datetime.fromisoformat(str(lo))
    hi_orders = orders.agg(F.max("meta_last_touch_dtm")).first()[0]
    windowed_orders = _changed_rows(orders, "meta_last_touch_dtm", low, hi_orders)
    if scope == "changed":
        hi_vendors = vendors.agg(F.max("meta_last_touch_dtm")).first()[0]
        vendors = _changed_rows(vendors, "meta_last_touch_dtm", low, hi_vendors)
    return _enrich_changes(
        windowed_orders,
        vendors,
        "vendor_id",
        "name",
        ["order_id", "vendor_id", "order_total", "meta_last_touch_dtm"],
    )


def watermark_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each committed mark trails the current maximum of its source."""
    sources = warehouse_sources(spark, folder)
    maxima = wm.capture_marks("watermark_lag", sources).marks
    rows = [(name, maxima.get(name)) for name in (s.name for s in sources)]
    current = spark.createDataFrame(rows, "source_name STRING, source_max TIMESTAMP_NTZ")
    return audits.watermark_lag(raw(spark, folder, "hwm_ledger"), current)


def ledger_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Committed marks below an earlier committed mark of the same pair."""
    return audits.ledger_anomalies(raw(spark, folder, "hwm_ledger"))


def window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each source that the committed runs of each target read never, once or repeatedly."""
    ledger = raw(spark, folder, "hwm_ledger").unionByName(raw(spark, folder, "hwm_ledger_items"))
    feeds = {marts.DIM_VENDORS: ERP_VENDORS, marts.DIM_VENDORS_PILOT: PILOT_VENDORS, marts.FCT_ORDERS: ERP_ORDERS, marts.FCT_ITEMS: ORDER_ITEMS}
    return audits.window_coverage(ledger, {name: raw(spark, folder, feed) for name, feed in feeds.items()})


# ------------------------------------------------------------ data checks


def reported(spark: SparkSession, name: str, offending: DataFrame) -> DataFrame:
    """Store the rows that a check found, log whether it passed, and return them."""
    stored = replace_table(offending, f"{new_run_dir(spark, name)}/table")
    if passed(stored):
        log.info("%s: passed", name)
    else:
        log.warning("%s: failed", name)
    return stored


def data_check_results(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data check of the raw tables: the rows it found, and whether it passed."""
    checks = [
        check_not_null,
        check_unique,
        item_sku_mismatch,
        order_tax_mismatch,
        order_total_mismatch,
        orphan_items,
        unknown_vendor_orders,
    ]
    return reduce(DataFrame.union, (outcome(check.__name__, check(spark, folder)) for check in checks))


def warehouse_checks(spark: SparkSession, folder: str) -> dict[str, Callable[[], DataFrame]]:
    """Every data check of the warehouse by name; each returns the rows that it finds at fault."""
    feeds = {"erp1": raw(spark, folder, ERP_VENDORS), "erp2": raw(spark, folder, PILOT_VENDORS)}
    vendors = {name: staging.stg_vendors(feed) for name, feed in feeds.items()}
    named = (check_not_null, check_unique, order_total_mismatch, order_tax_mismatch, item_sku_mismatch, orphan_items, unknown_vendor_orders)
    return {check.__name__: partial(check, spark, folder) for check in named} | {
        "erp1_vendor_id_not_null": lambda: null_rows(vendors["erp1"], "vendor_id"),
        "erp2_vendor_id_not_null": lambda: null_rows(vendors["erp2"], "vendor_id"),
        "erp2_vendor_id_unique": lambda: duplicate_keys(vendors["erp2"], ["vendor_id"]),
        "orders_by_vendor_id_not_null": lambda: null_rows(orders_by_vendor(spark, folder), "vendor_id"),
    }


def run_checks(spark: SparkSession, checks: Mapping[str, Callable[[], DataFrame]]) -> DataFrame:
    """Run all checks and report each: ``check_name, n_failures`` (rows found) and ``passed``.

    A check that can't run is logged, has no ``n_failures`` and doesn't pass; the others go on.
    One line in the log says whether all of them passed.
    """
    rows = []
    for name, check in checks.items():
        try:
            n = check().count()
        except Exception:
            log.exception("%s: could not run", name)
            n = None
        rows.append((name, n, n == 0))
    failed = [name for name, _, good in rows if not good]
    log.log(logging.WARNING if failed else logging.INFO, "%d of %d checks failed: %s", len(failed), len(rows), ", ".join(failed))
    return spark.createDataFrame(rows, "check_name STRING, n_failures BIGINT, passed BOOLEAN")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts whose vendor id is null."""
    offending = null_rows(orders_fct(spark, folder), "vendor_id")
    return reported(spark, "check_not_null", offending)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor ids occurring more than once in the main vendor staging view."""
    offending = duplicate_keys(staging.stg_vendors(raw(spark, folder, "erp_vendors")), ["vendor_id"])
    return reported(spark, "check_unique", offending)


def order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose total is not subtotal plus tax."""
    offending = audits.order_total_mismatch(raw(spark, folder, "erp_orders"))
    return reported(spark, "order_total_mismatch", offending)


def order_tax_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose tax differs from the store's rate applied to the subtotal."""
    offending = audits.order_tax_mismatch(raw(spark, folder, "erp_orders"), seed_rows(spark, folder, STORES))
    return reported(spark, "order_tax_mismatch", offending)


def item_sku_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose sku matches no product exactly, with the cleaned match."""
    offending = audits.item_sku_mismatch(raw(spark, folder, "order_items"), seed_rows(spark, folder, PRODUCTS))
    return reported(spark, "item_sku_mismatch", offending)


def vendor_feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor ids present in both ERP feeds."""
    return audits.vendor_feed_overlap(raw(spark, folder, "erp_vendors"), raw(spark, folder, "pilot_vendors"))


def order_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per order, orders without items included."""
    return audits.order_item_counts(raw(spark, folder, "erp_orders"), raw(spark, folder, "order_items"))


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items that point to no order."""
    offending = audits.orphan_items(raw(spark, folder, "order_items"), raw(spark, folder, "erp_orders"))
    return reported(spark, "orphan_items", offending)


def unknown_vendor_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer is in neither vendor feed."""
    orders, erp, pilot = (raw(spark, folder, t) for t in ("erp_orders", "erp_vendors", "pilot_vendors"))
    offending = audits.unknown_vendor_orders(orders, erp, pilot)
    return reported(spark, "unknown_vendor_orders", offending)


def order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered in more than one distinct version."""
    return audits.order_versions(raw(spark, folder, "erp_orders"))


def late_orders(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Orders loaded more than ``days`` days after they were placed."""
    return audits.late_orders(raw(spark, folder, "erp_orders"), days)


def product_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Order items per product of the products seed."""
    return audits.product_item_counts(seed_rows(spark, folder, PRODUCTS), raw(spark, folder, "order_items"))


def product_supply_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Supplies and their total cost per product of the products seed."""
    return audits.product_supply_cost(seed_rows(spark, folder, PRODUCTS), seed_rows(spark, folder, SUPPLIES))


# ------------------------------------------------------------ reports


def vendor_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New vendors, last-seen vendors and growth per month."""
    return reports.vendor_growth(marts.orders_by_vendor(vendors_dim(spark, folder), orders_fct(spark, folder)))


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold, revenue, supply cost and margin per product and order month."""
    products, supplies = seed_rows(spark, folder, PRODUCTS), seed_rows(spark, folder, SUPPLIES)
    return reports.product_margins(raw(spark, folder, ORDER_ITEMS), orders_fct(spark, folder), products, supplies)


def vendor_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Spend of main-ERP vendors by signup month and months since."""
    return reports.vendor_cohorts(staging.stg_vendors(vendor_current(spark, folder)), orders_fct(spark, folder))


def source_freshness(spark: SparkSession, folder: str, as_of: str = "2025-06-30") -> DataFrame:
    """Age, gaps and undated rows of every raw source's deliveries on the day ``as_of``."""
    feeds = {d: raw(spark, folder, d) for d in (ERP_VENDORS, PILOT_VENDORS, ERP_ORDERS, ORDER_ITEMS)}
    return reports.source_freshness(feeds | {d: seed_rows(spark, folder, spec) for d, spec in SEEDS.items()}, as_of)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance."""
    return reports.products_bought_together(raw(spark, folder, ORDER_ITEMS), seed_rows(spark, folder, PRODUCTS))


def supply_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Supplies used up by the items sold, and their cost, per store and order month."""
    return reports.supply_usage(raw(spark, folder, ORDER_ITEMS), orders_fct(spark, folder), seed_rows(spark, folder, SUPPLIES))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each order month as it stood at every month-end close."""
    return reports.revenue_restatements(orders_fct(spark, folder))
