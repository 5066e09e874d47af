"""Reports over the supply-chain warehouse: growth, margins, cohorts, baskets, restatements and freshness.

Facts are aggregated by key before anything is joined to them, so a hot product or
vendor is one row for each partition by the time it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ledger import ntz_literal
from tidemark.operators.merge import apply_deliveries, delivery_days
from tidemark.sources.tables import Declaration


def month(moment: str | Column) -> Column:
    """First day of a date's or timestamp's month."""
    return F.trunc(F.to_date(moment), "month")


def _month_number(first_day: Column) -> Column:
    return F.year(first_day) * 12 + F.month(first_day)


def vendor_growth(summary: DataFrame) -> DataFrame:
    """New and last-seen vendors per month, from the per-vendor order summary.

    ``summary`` has ``vendor_id, first_order_date, last_order_date``, possibly in several rows
    a vendor; vendors without any order time are left out. Every month from the first
    order to the last one has a row, also if nothing happened in it. ``growth`` is
    ``new_vendors`` divided by ``vendors_to_date`` of the month before.
    """
    vendors = (
        summary.groupBy("vendor_id")
        .agg(month(F.min("first_order_date")).alias("first"), month(F.max("last_order_date")).alias("last"))
        .where(F.col("first").isNotNull())
    )
    # One row for each pair of months, however many vendors there are.
    spans = vendors.groupBy("first", "last").count()
    calendar = spans.agg(F.min("first").alias("from"), F.max("last").alias("to")).where(F.col("from").isNotNull())
    calendar = calendar.select(F.explode(F.sequence("from", "to", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    per_month = lambda column, name: spans.groupBy(F.col(column).alias("month")).agg(F.sum("count").alias(name))
    months = calendar.join(per_month("first", "new_vendors"), "month", "left").join(per_month("last", "last_seen"), "month", "left").fillna(0)
    in_order = Window.orderBy("month")  # a few hundred rows
    to_date = months.withColumn("vendors_to_date", F.sum("new_vendors").over(in_order))
    return to_date.withColumn("growth", F.col("new_vendors") / F.lag("vendors_to_date").over(in_order))


def product_margins(items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame) -> DataFrame:
    """Items sold, revenue, supply cost and margin per product and order month.

    ``items`` are raw order items, of which exact repeats count once; ``orders`` are order
    facts. An order's month is that of its earliest known time. Items of no known product
    share the null ``sku``, whose amounts are null. A product on several lines of the seed
    has its highest price, and costs what all its supplies cost together.
    """
    months = orders.groupBy("order_id").agg(month(F.min("order_timestamp")).alias("order_month"))
    sold = items.distinct().join(months, "order_id", "left").groupBy("sku", "order_month").agg(F.count(F.lit(1)).alias("n"))
    prices = products.where(F.col("sku").isNotNull()).groupBy(F.col("sku").alias("product")).agg(F.max("price").alias("price"))
    costs = supplies.groupBy(F.col("sku").alias("supplied")).agg(F.sum("cost").alias("cost"))
    known = sold.join(prices, F.col("sku") == F.col("product"), "left").groupBy("product", "order_month", "price").agg(F.sum("n").alias("n_items"))
    revenue = F.col("n_items") * F.col("price")
    cost = F.when(F.col("product").isNotNull(), F.col("n_items") * F.coalesce("cost", F.lit(0)))
    return known.join(costs, F.col("product") == F.col("supplied"), "left").select(
        F.col("product").alias("sku"), "order_month", "n_items", revenue.alias("revenue"), cost.alias("supply_cost"), (revenue - cost).alias("margin")
    )


def vendor_cohorts(vendors: DataFrame, orders: DataFrame) -> DataFrame:
    """Spend by the month in which vendors signed up, and by the months since.

    ``vendors`` has one row a vendor with its ``signup_date``, ``orders`` are order facts;
    those of other vendors are left out. Unknown months are a group of their own.
    ``cohort_size`` counts all vendors of the cohort, with or without orders.
    """
    cohorts = vendors.select("vendor_id", month("signup_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    bought = orders.groupBy("vendor_id", month("order_timestamp").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_total").alias("total")
    )
    since = (_month_number(F.col("order_month")) - _month_number(F.col("cohort_month"))).alias("months_since")
    spent = (
        cohorts.join(bought, "vendor_id")
        .select("vendor_id", "cohort_month", since, "n", "total")
        .groupBy("cohort_month", "months_since")
        .agg(F.count_distinct("vendor_id").alias("n_vendors"), F.sum("n").alias("n_orders"), F.coalesce(F.sum("total"), F.lit(0)).alias("spend"))
    )
    sizes = sizes.withColumnRenamed("cohort_month", "signed_up")
    return spent.join(sizes, spent["cohort_month"].eqNullSafe(sizes["signed_up"])).select(
        "cohort_month", "months_since", "cohort_size", "n_vendors", "n_orders", "spend"
    )


def source_freshness(sources: Mapping[Declaration, DataFrame], as_of: str) -> DataFrame:
    """How fresh and how complete the deliveries of each source are, by its change column.

    Returns a row for every source, also an empty one: ``n_rows``, ``n_undated`` (rows without
    a load time), ``last_load``, ``age_days`` from then to ``as_of``, and ``longest_gap``, the
    most days between two successive load days.
    """
    spark = next(iter(sources.values())).sparkSession
    # One row for each source and load day.
    loads = reduce(
        DataFrame.unionByName,
        (
            frame.groupBy(F.to_date(declared.change_column()).alias("day")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(declared.name).alias("source_name"), "day", "n")
            for declared, frame in sources.items()
        ),
    )
    before = F.lag("day").over(Window.partitionBy("source_name").orderBy("day"))  # nulls come first
    found = (
        loads.withColumn("gap", F.date_diff("day", before))
        .groupBy("source_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("day").isNull(), F.col("n")).otherwise(0)).alias("n_undated"),
            F.max("day").alias("last_load"),
            F.max("gap").alias("longest_gap"),
        )
    )
    names = spark.createDataFrame([(declared.name,) for declared in sources], "source_name STRING")
    return names.join(found, "source_name", "left").select(
        "source_name",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_undated", F.lit(0)).alias("n_undated"),
        "last_load",
        F.date_diff(ntz_literal(as_of), "last_load").alias("age_days"),
        "longest_gap",
    )


def products_bought_together(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that occur in the same order, with how much more often than by chance.

    ``items`` are raw order items; those without an order or of no known product are ignored.
    ``lift`` is 1 if orders hold the two products independently of each other. Orders with the same
    products are counted first, so each such basket is split into pairs only once.
    """
    known = products.select("sku").distinct()
    sold = items.where("order_id IS NOT NULL").join(known, "sku", "left_semi")
    baskets = sold.groupBy("order_id").agg(F.sort_array(F.collect_set("sku")).alias("basket")).groupBy("basket").count()
    held = baskets.select(F.explode("basket").alias("sku"), "count").groupBy("sku").agg(F.sum("count").alias("n"))
    first = baskets.select("basket", "count", F.posexplode("basket").alias("at", "sku_a"))
    later = F.slice("basket", F.col("at") + 2, F.size("basket"))
    pairs = first.select("sku_a", F.explode(later).alias("sku_b"), "count").groupBy("sku_a", "sku_b").agg(F.sum("count").alias("n_orders"))
    for side in "ab":
        pairs = pairs.join(held.select(F.col("sku").alias(f"sku_{side}"), F.col("n").alias(f"n_{side}")), f"sku_{side}")
    orders = baskets.agg(F.sum("count").cast("double")).scalar()
    lift = F.col("n_orders") * orders / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("sku_a", "sku_b", "n_orders", "n_a", "n_b", lift.alias("lift"))


def supply_usage(items: DataFrame, orders: DataFrame, supplies: DataFrame) -> DataFrame:
    """Supplies used up by the items sold, with their cost, per store and order month.

    ``items`` are raw order items, of which exact repeats count once, ``orders`` are order
    facts as delivered. An item uses one unit of every supply listed for its sku. Items without a
    known order have no store and no month, which are a group of their own.
    """
    current, _ = apply_deliveries(None, orders, ["order_id"], "meta_last_touch_dtm")
    placed = current.select("order_id", "store_id", month("order_timestamp").alias("order_month"))
    sold = items.distinct().where("sku IS NOT NULL").groupBy("order_id", "sku").agg(F.count(F.lit(1)).alias("n"))
    sold = sold.join(placed, "order_id", "left").groupBy("store_id", "order_month", "sku").agg(F.sum("n").alias("n"))
    needed = supplies.groupBy("sku", F.col("id").alias("supply_id")).agg(F.count(F.lit(1)).alias("units"), F.sum("cost").alias("cost"))
    return (
        sold.join(needed, "sku")
        .groupBy("store_id", "order_month", "supply_id")
        .agg(F.sum(F.col("n") * F.col("units")).alias("n_used"), F.coalesce(F.sum(F.col("n") * F.col("cost")), F.lit(0)).alias("cost"))
    )


def revenue_restatements(orders: DataFrame) -> DataFrame:
    """Revenue of each order month as the books stood at the end of every month with deliveries.

    ``orders`` are order facts as delivered. The books hold each order's latest row, as
    :func:`apply_deliveries` keeps it. ``restated`` is what late and redelivered orders
    changed since the close before. A row enters the books at the close after its delivery and leaves them when
    a later one replaces it, so all closes come from one pass over the deliveries.
    """
    day = "meta_last_touch_dtm"
    rows = delivery_days(orders, ["order_id"], day).where("_clear")
    rows = rows.select("order_id", "_day", month("_lo.order_timestamp").alias("order_month"), F.col("_lo.order_total").alias("total"))
    replaced = F.lead("_day").over(Window.partitionBy("order_id").orderBy("_day"))
    rows = rows.select("order_month", "total", month("_day").alias("enters"), month(replaced).alias("leaves")).where("leaves IS NULL OR leaves > enters")
    change = lambda at, sign: F.struct(F.col(at).alias("close_month"), F.lit(sign).alias("n"), (F.col("total") * sign).alias("total"))
    changes = (
        rows.select("order_month", F.inline(F.array(change("enters", 1), change("leaves", -1))))
        .where("close_month IS NOT NULL")
        .groupBy("order_month", "close_month")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    # From here on, there is one row for each pair of months.
    closes = orders.select(month(day).alias("close_month")).where("close_month IS NOT NULL").distinct()
    spans = changes.groupBy("order_month").agg(F.min("close_month").alias("since")).withColumn("until", closes.agg(F.max("close_month")).scalar())
    calendar = spans.select("order_month", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("close_month"))
    blank = calendar.join(closes, "close_month", "left_semi").select("order_month", "close_month", F.lit(0).alias("n"), F.lit(0).alias("total"))
    so_far = Window.partitionBy("order_month").orderBy("close_month")
    books = blank.union(changes).groupBy("order_month", "close_month").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    books = books.select("order_month", "close_month", F.sum("n").over(so_far).alias("n_orders"), F.sum("total").over(so_far).alias("revenue"))
    return books.withColumn("restated", F.col("revenue") - F.lag("revenue").over(so_far))
