"""URL lists with dates: was a page listed on the day it was fetched?

Lists change, and a page should be judged by the lists of its own time. Dated
changes become validity intervals, and every capture is joined with the entries that
were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the pages under one pattern are split when they meet the lists.
PARTS = 16
_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)(?::[0-9]*)?([^?#]*)"


def validity(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals.

    ``changes`` has ``list``, ``pattern``, ``effect`` (``block`` or ``allow``), ``action`` (``add`` or
    ``remove``) and ``changed_at``. An entry holds from an ``add`` up to, but not at, the next
    ``remove``; at the same time, ``remove`` wins. Entries that are listed again while they
    hold, as in daily editions, don't start a new interval. Rows with a null are
    passed over. Returns ``list``, ``pattern``, ``effect``, ``valid_from`` and ``valid_to`` (null: still valid).
    """
    rows = changes.select("list", F.lower("pattern").alias("pattern"), "effect", "action", "changed_at").na.drop()
    # One action per entry and time, the last by name; then only those that change something.
    keys = ["list", "pattern", "effect"]
    once = rows.groupBy(*keys, "changed_at").agg(F.max("action").alias("action"))
    order = Window.partitionBy(*keys).orderBy("changed_at")
    turns = once.withColumn("before", F.lag("action", 1, "remove").over(order)).filter("action <> before")
    spans = turns.withColumn("valid_to", F.lead("changed_at").over(order)).filter("action = 'add'")
    return spans.select(*keys, F.col("changed_at").alias("valid_from"), "valid_to")


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host, the domains above it, and its host with each leading part of the path.

    A leading ``www.`` doesn't count. Text that is no absolute URL has none.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _URL, 1)), r"^www\.|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    parts = F.filter(F.split(F.lower(F.regexp_extract(url, _URL, 2)), "/"), lambda p: p != "")
    paths = F.transform(parts, lambda _, n: F.concat_ws("/", host, F.array_join(F.slice(parts, F.lit(1), n + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def judge_captures(captures: DataFrame, intervals: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Judge every capture by the entries that were active when it was fetched.

    ``captures`` needs ``url`` and ``fetched_at``. Of the active entries that cover the URL, the
    longest pattern decides, and ``allow`` comes before ``block``. Returns for every row ``row``
    (the ``keep`` columns), ``url``, ``fetched_at``, ``blocked``, ``decided_by`` (the pattern, or null) and
    ``lists`` (the lists with an active entry, in order). A capture without a URL or time is
    covered by nothing and isn't blocked. Equal captures are looked up once.
    """
    rows = captures.select(F.struct(*keep).alias("row"), F.col("url").cast("string").alias("url"), "fetched_at")
    asked = rows.select("url", "fetched_at").na.drop().distinct()
    # Most pages may lie under one domain, so every entry is there for each part of them.
    part = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(PARTS)).cast("int").alias("part")
    asked = asked.select("url", "fetched_at", part, F.explode(url_patterns(F.col("url"))).alias("pattern"))
    entries = intervals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).alias("e")
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = asked.join(entries, (asked["pattern"] == F.col("e.pattern")) & (asked["part"] == F.col("e.part")) & active).select("url", "fetched_at", asked["pattern"], "effect", "list")
    # Among the patterns of one URL, no two of the same length differ unless one is a path.
    rank = F.struct(F.length("pattern"), F.col("effect") == "allow", "pattern")
    verdicts = hits.groupBy("url", "fetched_at").agg(F.max_by(F.struct("effect", "pattern"), rank).alias("best"), F.array_sort(F.collect_set("list")).alias("lists"))
    return rows.join(verdicts, ["url", "fetched_at"], "left").select(
        "row",
        "url",
        "fetched_at",
        F.coalesce(F.col("best.effect") == "block", F.lit(False)).alias("blocked"),
        F.col("best.pattern").alias("decided_by"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
    )
