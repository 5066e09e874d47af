"""Data-quality reports over the raw feeds and the ledger.

Each report returns the offending (or requested) rows; an empty result of a
check is a pass.  Joins against small dimensions are left to Spark, whose
adaptive execution broadcasts a side only after measuring it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.parsing import iso_datetime_ntz
from tidemark.operators.ledger import FLOOR, ntz_literal, source_key


def order_total_mismatch(orders: DataFrame) -> DataFrame:
    """Order rows whose non-null total is not subtotal plus tax."""
    expected = F.col("subtotal") + F.col("tax_paid")
    return orders.where(F.col("order_total").isNotNull() & ~F.col("order_total").eqNullSafe(expected))


def order_tax_mismatch(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders of known stores whose tax differs from the store's rate.

    ``expected_tax`` is subtotal times the rate, rounded half away from zero
    to whole cents.
    """
    rates = stores.select(F.col("id").alias("_store"), "tax_rate").distinct()
    joined = orders.join(rates, orders["store_id"] == rates["_store"])
    expected = F.round(F.col("subtotal").cast("decimal(20,0)") * F.col("tax_rate"), 0).cast("bigint")
    return (
        joined.select("id", "store_id", "subtotal", "tax_paid", expected.alias("expected_tax"))
        .where(~F.col("tax_paid").eqNullSafe(F.col("expected_tax")))
    )


def _clean_sku(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def item_sku_mismatch(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items whose sku equals no product exactly, with the product it matches
    after trimming blanks and ignoring case (the smallest if several)."""
    exact = products.select(F.col("sku").alias("_sku")).distinct()
    unmatched = items.where(F.col("sku").isNotNull()).join(exact, items["sku"] == exact["_sku"], "left_anti")
    cleaned = products.groupBy(_clean_sku(F.col("sku")).alias("_clean")).agg(F.min("sku").alias("cleaned_sku"))
    return unmatched.join(cleaned, _clean_sku(unmatched["sku"]) == cleaned["_clean"], "left").select(
        "id", "order_id", "sku", "cleaned_sku"
    )


def vendor_feed_overlap(erp: DataFrame, pilot: DataFrame) -> DataFrame:
    """Ids in both vendor feeds, with row counts per feed and whether some
    non-null name occurs for the id in both."""
    e = erp.groupBy("id").agg(F.count(F.lit(1)).alias("erp_rows"))
    p = pilot.groupBy("id").agg(F.count(F.lit(1)).alias("pilot_rows"))
    e_names = erp.where(F.col("name").isNotNull()).select("id", "name").distinct()
    p_names = pilot.where(F.col("name").isNotNull()).select("id", "name").distinct()
    shared = e_names.join(p_names, ["id", "name"], "left_semi").select("id").distinct()
    shared = shared.withColumn("same_name", F.lit(True))
    return (
        e.join(p, "id")
        .join(shared, "id", "left")
        .select("id", "erp_rows", "pilot_rows", F.coalesce("same_name", F.lit(False)).alias("same_name"))
    )


def order_item_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items and distinct skus per order; orders without items get zeros."""
    per_sku = items.groupBy("order_id", "sku").agg(F.count(F.lit(1)).alias("_n"))
    per_order = per_sku.groupBy("order_id").agg(F.sum("_n").alias("n_items"), F.count("sku").alias("n_skus"))
    ids = orders.select(F.col("id").alias("order_id")).distinct()
    return ids.join(per_order, "order_id", "left").select(
        "order_id",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("n_skus", F.lit(0)).cast("bigint").alias("n_skus"),
    )


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items whose order id equals no order id (null ids included).

    The missing order ids are found among distinct item order ids first, so
    an order with a huge number of items is one row per partition before
    any shuffle; the items of the missing ids are then picked. Both are hash
    joins: items stream past the missing ids and are never sorted.
    """
    ids = orders.select(F.col("id").alias("_oid")).distinct()
    referenced = items.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_ref")).distinct()
    missing = referenced.join(ids.hint("shuffle_hash"), referenced["_ref"] == ids["_oid"], "left_anti")
    linked = items.join(missing.hint("shuffle_hash"), items["order_id"] == missing["_ref"], "left_semi")
    return linked.unionByName(items.where(F.col("order_id").isNull()))


def unknown_vendor_orders(orders: DataFrame, erp: DataFrame, pilot: DataFrame) -> DataFrame:
    """Orders whose non-null customer is in neither vendor feed.

    The unknown customers are found among distinct customer ids first (a
    hot vendor collapses to one row on each partition), then the orders of
    those customers are picked by a hash join: orders stream past the unknown
    customers and are never sorted, however many of them one vendor has.
    """
    known = erp.select(F.col("id").alias("_vid")).unionByName(pilot.select(F.col("id").alias("_vid"))).distinct()
    placed = orders.where(F.col("customer").isNotNull())
    customers = placed.select(F.col("customer").alias("_cid")).distinct()
    unknown = customers.join(known, customers["_cid"] == known["_vid"], "left_anti")
    return placed.join(unknown.hint("shuffle_hash"), placed["customer"] == unknown["_cid"], "left_semi")


def order_versions(orders: DataFrame) -> DataFrame:
    """Orders delivered in two or more distinct versions (exact repeats count once)."""
    versions = orders.distinct()
    return (
        versions.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count_distinct("order_total").alias("n_totals"),
            F.count_distinct("customer").alias("n_customers"),
            F.min("load_dts").alias("first_load"),
            F.max("load_dts").alias("last_load"),
        )
        .where(F.col("n_versions") >= 2)
    )


def late_orders(orders: DataFrame, days: int = 7) -> DataFrame:
    """Orders loaded more than ``days`` days after the day they were placed."""
    order_day = F.to_date(iso_datetime_ntz("ordered_at"))
    out = orders.select(
        "id",
        "customer",
        order_day.alias("order_day"),
        "load_dts",
        F.datediff("load_dts", order_day).alias("delay_days"),
    )
    return out.where(F.col("delay_days") > F.lit(days))


def product_item_counts(products: DataFrame, items: DataFrame) -> DataFrame:
    """Items per product sku of the seed (exact text), 0 when none."""
    per_sku = items.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n_items"))
    skus = products.where(F.col("sku").isNotNull()).select("sku").distinct()
    return skus.join(per_sku, "sku", "left").select(
        "sku", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items")
    )


def product_supply_cost(products: DataFrame, supplies: DataFrame) -> DataFrame:
    """Supplies, their total cost and the perishable ones per product sku."""
    per_sku = (
        supplies.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("n_supplies"),
            F.sum("cost").alias("total_cost"),
            F.count(F.when(F.col("perishable"), F.lit(1))).alias("n_perishable"),
        )
    )
    skus = products.where(F.col("sku").isNotNull()).select("sku").distinct()
    return skus.join(per_sku, "sku", "left").select(
        "sku",
        F.coalesce("n_supplies", F.lit(0)).cast("bigint").alias("n_supplies"),
        F.coalesce("total_cost", F.lit(0)).cast("bigint").alias("total_cost"),
        F.coalesce("n_perishable", F.lit(0)).cast("bigint").alias("n_perishable"),
    )


def watermark_lag(ledger: DataFrame, source_max: DataFrame) -> DataFrame:
    """How far each committed mark trails its source's current maximum.

    ``source_max`` holds ``source_name, source_max`` for the known sources;
    names are matched ignoring case, unknown names get nulls.
    """
    committed = (
        ledger.where(F.col("complete") == F.lit(True))
        .groupBy("target_name", source_key("source_name").alias("source_name"))
        .agg(F.max("hwm_timestamp").alias("committed"))
    )
    maxima = source_max.select(source_key("source_name").alias("_src"), "source_max")
    joined = committed.join(maxima, committed["source_name"] == maxima["_src"], "left")
    return joined.select(
        "target_name",
        "source_name",
        "committed",
        "source_max",
        F.datediff(F.to_date("source_max"), F.to_date("committed")).alias("lag_days"),
    )


def ledger_anomalies(ledger: DataFrame) -> DataFrame:
    """Committed marks below an earlier committed mark of the same pair.

    ``prior_max`` is the highest mark of committed rows of the pair with a
    strictly earlier invocation time.  Marks are first reduced to one row
    per pair and invocation time, so rows sharing a time never see each other.
    """
    done = ledger.where(F.col("complete") == F.lit(True)).withColumn("_pair", source_key("source_name"))
    per_time = done.groupBy("target_name", "_pair", "invocation_time").agg(F.max("hwm_timestamp").alias("_m"))
    w = Window.partitionBy("target_name", "_pair").orderBy("invocation_time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = per_time.select("target_name", "_pair", "invocation_time", F.max("_m").over(w).alias("prior_max"))
    return (
        done.join(prior, ["target_name", "_pair", "invocation_time"])
        .where(F.col("hwm_timestamp") < F.col("prior_max"))
        .select(
            "target_name",
            "source_name",
            "invocation_id",
            "invocation_time",
            "complete",
            "hwm_timestamp",
            "prior_max",
        )
    )


def window_coverage(ledger: DataFrame, loads: Mapping[str, DataFrame], loaded_at: str = "load_dts") -> DataFrame:
    """How many rows of each source the committed runs of each target read never, once or repeatedly.

    ``loads`` has the rows of every source by its name. A run read the rows from the highest mark that
    runs before it had committed up to its own, both ends included. Rows without a load time are never read.
    Rows are counted by load time first; windows then open and close along that time, so runs and rows are
    never paired.
    """
    pair = ["target_name", "_source"]
    done = ledger.where("complete").select("target_name", source_key("source_name").alias("_source"), "invocation_time", "hwm_timestamp")
    per_time = done.groupBy(*pair, "invocation_time").agg(F.max("hwm_timestamp").alias("_mark"))
    earlier = Window.partitionBy(*pair).orderBy("invocation_time").rowsBetween(Window.unboundedPreceding, -1)
    lo = F.coalesce(F.max("_mark").over(earlier), ntz_literal(FLOOR))
    runs = done.join(per_time.select(*pair, "invocation_time", lo.alias("_lo")), [*pair, "invocation_time"]).where("_lo <= hwm_timestamp")

    days = reduce(
        DataFrame.union,
        (
            rows.groupBy(F.col(loaded_at).cast("timestamp_ntz").alias("at")).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("source_name"), "at", "n_rows")
            for name, rows in loads.items()
        ),
    ).withColumn("_source", source_key("source_name"))
    # At one time, windows open (0) before rows are read (1), and close after it (2).
    edge = lambda at, order, step: runs.groupBy(*pair, F.col(at).alias("at")).agg(F.sum(F.lit(step)).alias("step")).withColumn("order", F.lit(order))
    read = done.select(*pair).distinct().join(days, "_source").withColumn("order", F.lit(1))
    events = read.unionByName(edge("_lo", 0, 1), True).unionByName(edge("hwm_timestamp", 2, -1), True)
    so_far = Window.partitionBy(*pair).orderBy("at", "order").rowsBetween(Window.unboundedPreceding, 0)
    times = events.withColumn("times_read", F.coalesce(F.sum("step").over(so_far), F.lit(0))).where("order = 1")
    return times.groupBy("target_name", "source_name", "times_read").agg(F.sum("n_rows").alias("n_rows"))


def lifetime_value_drift(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Vendors whose incrementally kept total differs from a full rebuild.

    Keys compare null-safely; a key missing on one side counts as differing.
    """
    a = kept.select(F.col("vendor_id").alias("_a"), F.col("lifetime_spend").alias("incremental"))
    b = rebuilt.select(F.col("vendor_id").alias("_b"), F.col("lifetime_spend").alias("full"))
    j = a.join(b, a["_a"].eqNullSafe(b["_b"]), "full")
    return j.where(~F.col("incremental").eqNullSafe(F.col("full"))).select(
        F.coalesce("_a", "_b").alias("vendor_id"), "incremental", "full"
    )


def vendor_name_changes(history_rows: DataFrame) -> DataFrame:
    """Versions of a type-2 vendor history whose name differs from the previous version's.

    ``history_rows`` has ``id, name, valid_from`` (one row per version).  A
    change to or from a null name counts; the first version of an id is no
    change.  Versions of one id are few (one per load day), so the window
    per id stays small even for a vendor with very many delivered rows.
    """
    w = Window.partitionBy("id").orderBy("valid_from")
    prev = history_rows.select(
        "id", "valid_from", F.lag("name").over(w).alias("old_name"), F.col("name").alias("new_name"),
        F.row_number().over(w).alias("_n"),
    )
    return prev.where((F.col("_n") > 1) & ~F.col("old_name").eqNullSafe(F.col("new_name"))).drop("_n")
