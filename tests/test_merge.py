"""Keyed merges: null-safe upsert, day-by-day deliveries and type-2 history."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from row_sets import as_set

from tidemark.operators.merge import apply_deliveries, apply_history, history, latest_versions, snapshot, upsert, versions_at

D = dt.date


def test_upsert_replaces_matched_inserts_new_and_keeps_rest(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k STRING, v BIGINT")
    changes = spark.createDataFrame([("b", 20), ("c", 30), (None, 33)], "k STRING, v BIGINT")
    out = upsert(current, changes, ["k"])
    assert as_set(out) == as_set(spark.createDataFrame([("a", 1), ("b", 20), ("c", 30), (None, 33)], "k STRING, v BIGINT"))


def test_upsert_twice_is_the_same_as_once(spark):
    current = spark.createDataFrame([("a", 1)], "k STRING, v BIGINT")
    changes = spark.createDataFrame([("a", 5), ("z", 9)], "k STRING, v BIGINT")
    once = upsert(current, changes, ["k"])
    assert as_set(upsert(once, changes, ["k"])) == as_set(once)


ORDER = "order_id STRING, total BIGINT, day DATE"


def test_deliveries_latest_day_wins_and_conflicts_go_to_quarantine(spark):
    rows = [
        ("o1", 10, D(2024, 1, 1)),
        ("o1", 11, D(2024, 1, 3)),
        ("o2", 20, D(2024, 1, 1)),
        ("o2", 21, D(2024, 1, 2)),  # two different rows of o2 on one day: a conflict
        ("o2", 22, D(2024, 1, 2)),
        ("o3", 30, D(2024, 1, 2)),
        ("o3", 30, D(2024, 1, 2)),  # an exact repeat counts once
        ("o4", 40, None),  # undated
    ]
    table, quarantine = apply_deliveries(None, spark.createDataFrame(rows, ORDER), ["order_id"], "day")
    assert sorted(table.collect()) == sorted(
        [("o1", 11, D(2024, 1, 3)), ("o2", 20, D(2024, 1, 1)), ("o3", 30, D(2024, 1, 2))]
    )
    assert sorted(r["total"] for r in quarantine.collect()) == [21, 22, 40]


def test_deliveries_split_in_days_equal_one_delivery(spark):
    rows = [
        ("o1", 10, D(2024, 1, 1)),
        ("o1", 12, D(2024, 1, 2)),
        ("o2", 20, D(2024, 1, 2)),
        ("o2", 25, D(2024, 1, 2)),
        ("o3", 30, D(2024, 1, 1)),
    ]
    whole, _ = apply_deliveries(None, spark.createDataFrame(rows, ORDER), ["order_id"], "day")
    table = None
    for day in (D(2024, 1, 2), D(2024, 1, 1)):  # even out of order
        batch = spark.createDataFrame([r for r in rows if r[2] == day], ORDER)
        table, _ = apply_deliveries(table, batch, ["order_id"], "day")
        table = spark.createDataFrame(table.collect(), ORDER)
    assert as_set(table) == as_set(whole)


VENDOR = "id STRING, name STRING, signup_date STRING, load_dts DATE"
VENDOR_ROWS = [
    ("1", "Acme", "2023-01-01", D(2024, 1, 1)),
    ("1", "ACME", "2023-01-01", D(2024, 2, 1)),
    ("1", "Acme Ltd", None, D(2024, 2, 1)),  # same day: smallest name wins ('ACME')
    ("2", None, "n/a", D(2024, 1, 5)),
    ("2", None, "n/a", D(2024, 1, 5)),  # exact repeat
    ("3", "Solo", None, D(2024, 3, 1)),
]
COLS = ("id", "name", "signup_date", "load_dts")


def _history(spark):
    return history(spark.createDataFrame(VENDOR_ROWS, VENDOR), ["id"], "load_dts", ("name", "signup_date"), COLS)


def test_history_versions_and_one_open_version_per_key(spark):
    h = _history(spark)
    got = sorted((r["id"], r["name"], r["valid_from"], r["valid_to"]) for r in h.collect())
    assert got == sorted(
        [
            ("1", "Acme", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
            ("1", "ACME", dt.datetime(2024, 2, 1), None),
            ("2", None, dt.datetime(2024, 1, 5), None),
            ("3", "Solo", dt.datetime(2024, 3, 1), None),
        ]
    )
    assert h.where("valid_to IS NULL").groupBy("id").count().where("count > 1").count() == 0
    assert h.select("version_id").distinct().count() == h.count()


def test_apply_history_in_batches_equals_history_and_is_idempotent(spark):
    whole = _history(spark)
    current = None
    # Deliver the days out of order: the late older day is inserted in place.
    for day in (D(2024, 2, 1), D(2024, 1, 5), D(2024, 1, 1), D(2024, 3, 1)):
        batch = spark.createDataFrame([r for r in VENDOR_ROWS if r[3] == day], VENDOR)
        current = apply_history(current, batch, ["id"], "load_dts", ("name", "signup_date"), COLS)
        current = spark.createDataFrame(current.collect(), current.schema)
    assert as_set(current) == as_set(whole)
    again = apply_history(current, spark.createDataFrame(VENDOR_ROWS, VENDOR), ["id"], "load_dts", ("name", "signup_date"), COLS)
    assert as_set(again) == as_set(whole)


def test_latest_versions_picks_greatest_time_then_smallest_ties(spark):
    latest = latest_versions(spark.createDataFrame(VENDOR_ROWS, VENDOR), ["id"], "load_dts", ("name", "signup_date"), COLS)
    assert sorted(latest.collect()) == sorted(
        [
            ("1", "ACME", "2023-01-01", D(2024, 2, 1)),
            ("2", None, "n/a", D(2024, 1, 5)),
            ("3", "Solo", None, D(2024, 3, 1)),
        ]
    )


VENDOR = "id STRING, name STRING, signup_date STRING, load_dts DATE"
VENDOR_COLUMNS = ("id", "name", "signup_date", "load_dts")


@pytest.mark.parametrize("seed", range(2))
def test_history_is_the_same_for_any_split_of_the_feed(spark, seed):
    """Parts may divide the rows of one id and day, in any order."""
    draw = random.Random(seed)
    rows = [(draw.choice("123"), draw.choice(["amy", "zed", None]), draw.choice(["2020-01-01", None]), D(2024, 1, draw.randint(1, 4))) for _ in range(24)]
    stored = None
    for k in range(0, 24, 8):
        part = spark.createDataFrame(rows[k : k + 8], VENDOR)
        stored = apply_history(stored, part, ["id"], "load_dts", ("name", "signup_date"), VENDOR_COLUMNS).checkpoint()
    assert as_set(stored) == as_set(history(spark.createDataFrame(rows, VENDOR), ["id"], "load_dts", ("name", "signup_date"), VENDOR_COLUMNS))


def test_snapshots_record_only_what_they_see(spark):
    take = lambda stored, rows: snapshot(stored, spark.createDataFrame(rows, VENDOR), ["id"], "load_dts", ("name",), VENDOR_COLUMNS).checkpoint()
    first = [("1", "a", None, D(2024, 1, 1)), ("2", "x", None, D(2024, 1, 1))]
    missed = [("1", "b", None, D(2024, 1, 2)), ("1", "c", None, D(2024, 1, 3)), ("2", "w", None, D(2024, 1, 1)), ("2", "old", None, D(2023, 1, 1))]
    stored = take(take(None, first), first + missed)
    assert as_set(take(stored, first + missed)) == as_set(stored)
    found = sorted((r["id"], r["name"], r["valid_to"]) for r in stored.collect())
    assert found == [("1", "a", dt.datetime(2024, 1, 3)), ("1", "c", None), ("2", "x", None)]


def test_facts_get_the_version_of_their_time(spark):
    versions = history(
        spark.createDataFrame([("1", "a", None, D(2024, 1, 1)), ("1", "b", None, D(2024, 2, 1)), ("2", None, None, D(2024, 1, 1))], VENDOR),
        ["id"], "load_dts", ("name",), VENDOR_COLUMNS,
    )
    at = dt.datetime
    facts = [("1", at(2023, 12, 31, 23)), ("1", at(2024, 1, 1)), ("1", at(2024, 1, 31, 23)), ("1", at(2024, 2, 1)), ("1", None), ("2", at(2025, 1, 1)), ("3", at(2025, 1, 1)), (None, at(2025, 1, 1))]
    found = versions_at(spark.createDataFrame(facts * 2, "id STRING, name_at TIMESTAMP_NTZ"), versions, "id", "name_at", "id", ["name"])
    names = {(r["id"], r["name_at"]): (r["name"], r["valid_from"]) for r in found.collect()}
    expected = [(None, None), ("a", at(2024, 1, 1)), ("a", at(2024, 1, 1)), ("b", at(2024, 2, 1)), (None, None), (None, at(2024, 1, 1)), (None, None), (None, None)]
    assert found.count() == 16 and names == dict(zip(facts, expected))


def test_rows_partitioned_by_key_are_not_moved_again(spark):
    rows = spark.range(100).selectExpr("CAST(id % 7 AS STRING) AS order_id", "id AS total", "DATE'2024-01-01' AS day")
    for frame in apply_deliveries(None, rows.repartition(4, "order_id"), ["order_id"], "day"):
        assert frame._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
