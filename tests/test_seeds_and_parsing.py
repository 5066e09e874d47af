"""Strict ISO parsing and typed loading of CSV seed lines."""

from __future__ import annotations

import datetime as dt
import decimal

from tidemark.functions.parsing import csv_fields, csv_line_is_wellformed, iso_date, iso_timestamp_ntz
from tidemark.sources.seeds import PRODUCTS, STORES, SUPPLIES, parse_seed


def test_iso_timestamp_accepts_dates_and_both_separators_only(spark):
    values = ["2024-01-02", "2024-01-02T03:04:05", "2024-01-02 03:04:05", "2024-02-30", " 2024-01-02", "n/a", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = [r[0] for r in df.select(iso_timestamp_ntz("s")).collect()]
    assert got == [
        dt.datetime(2024, 1, 2),
        dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2024, 1, 2, 3, 4, 5),
        None,
        None,
        None,
        None,
        None,
    ]
    assert [r[0] for r in df.select(iso_date("s")).collect()][:2] == [dt.date(2024, 1, 2), None]


def test_csv_fields_handle_quotes_commas_and_blanks(spark):
    lines = ['a,"b, c",d', '"x ""y""", z ,', '"unclosed,1', "p,,q"]
    df = spark.createDataFrame([(v,) for v in lines], "line STRING")
    rows = df.select(csv_line_is_wellformed("line").alias("ok"), csv_fields("line").alias("f")).collect()
    assert [r["ok"] for r in rows] == [True, True, False, True]
    assert rows[0]["f"] == ["a", "b, c", "d"]
    assert rows[1]["f"] == ['x "y"', " z ", None]
    assert rows[3]["f"] == ["p", None, "q"]


# Made-up seed lines: upper-case header, quoted commas, trailing blanks,
# an empty description, a bad price and a line with too few fields.
PRODUCT_LINES = [
    (1, "sku,name,type,price,description,LOAD_DTS"),
    (2, 'PRD-0001,"Tea, green",beverage,450,"Leaf tea ",2025-01-01'),
    (3, "PRD-0002,Scone ,food,300,,2025-01-01"),
    (4, "PRD-0003,Mug,goods,12.5,cup,2025-01-01"),
    (5, "PRD-0004,Spoon,goods"),
]


def test_products_seed_types_rows_and_rejects_the_rest(spark):
    lines = spark.createDataFrame([("products.csv", n, t) for n, t in PRODUCT_LINES], "file STRING, line_no INT, line STRING")
    rows, rejects = parse_seed(lines, PRODUCTS)
    assert sorted(rows.collect()) == [
        ("PRD-0001", "Tea, green", "beverage", 450, "Leaf tea ", dt.date(2025, 1, 1)),
        ("PRD-0002", "Scone ", "food", 300, None, dt.date(2025, 1, 1)),
    ]
    assert sorted((r["line_no"], r["reason"]) for r in rejects.collect()) == [(4, "value type"), (5, "field count")]


def test_stores_and_supplies_seeds_parse_rates_times_and_flags(spark):
    lines = spark.createDataFrame(
        [
            ("stores.csv", 1, "id,name,opened_at,tax_rate,LOAD_DTS"),
            ("stores.csv", 2, "s-1,Harbour,2022-05-01T09:30:00,0.0825,2025-01-01"),
            ("supplies.csv", 1, "id,name,cost,perishable,sku,LOAD_DTS"),
            ("supplies.csv", 2, "SUP-1,Milk,120,TRUE,PRD-0001,2025-01-01"),
            ("supplies.csv", 3, "SUP-1,Milk,120,FALSE,PRD-0002,2025-01-01"),
        ],
        "file STRING, line_no INT, line STRING",
    )
    stores, _ = parse_seed(lines, STORES)
    assert stores.collect() == [
        ("s-1", "Harbour", dt.datetime(2022, 5, 1, 9, 30), decimal.Decimal("0.0825"), dt.date(2025, 1, 1))
    ]
    supplies, _ = parse_seed(lines, SUPPLIES)
    assert sorted((r["sku"], r["perishable"]) for r in supplies.collect()) == [("PRD-0001", True), ("PRD-0002", False)]


def test_seed_csv_files_read_like_seed_lines(spark, tmp_path):
    (tmp_path / "products.csv").write_text("\n".join(t for _, t in PRODUCT_LINES[:4]) + "\n")
    from tidemark.sources.seeds import read_seed_csv

    rows, rejects = read_seed_csv(spark, str(tmp_path / "products.csv"), PRODUCTS)
    assert sorted(rows.collect()) == [
        ("PRD-0001", "Tea, green", "beverage", 450, "Leaf tea ", dt.date(2025, 1, 1)),
        ("PRD-0002", "Scone ", "food", 300, None, dt.date(2025, 1, 1)),
    ]
    assert rejects.count() == 1


def test_long_quoted_fields_and_wide_numbers_load(spark):
    # Made-up product lines at the edges of what a field may hold.
    header = "sku,name,type,price,description,LOAD_DTS"
    long, quotes = "x, " * 33_000, '""' * 5_000
    lines = [header, f'a,"{long}",t,9223372036854775807,,2024-01-01', f'b,"{quotes}",t,1,,2024-01-01', "c,n,t,1,,2024-01-01\n"]
    frame = spark.createDataFrame([("products.csv", k + 1, line) for k, line in enumerate(lines)], "file STRING, line_no INT, line STRING")
    rows, rejects = parse_seed(frame, PRODUCTS)
    found = {r["sku"]: r for r in rows.collect()}
    assert found["a"]["name"] == long and found["a"]["price"] == 2**63 - 1
    assert found["b"]["name"] == '"' * 5_000
    assert [r["line_no"] for r in rejects.collect()] == [4]
