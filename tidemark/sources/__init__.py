"""Scans and sinks: named sources, stored tables, views and CSV seeds."""

from tidemark.sources.seeds import PRODUCTS, STORES, SUPPLIES, SeedSpec, load_seed, parse_seed, read_seed_csv
from tidemark.sources.tables import (
    Declaration,
    Source,
    create_table,
    publish_view,
    read_source,
    read_table,
    replace_table,
    table_exists,
)

__all__ = [
    "Declaration",
    "PRODUCTS",
    "STORES",
    "SUPPLIES",
    "SeedSpec",
    "Source",
    "create_table",
    "load_seed",
    "parse_seed",
    "publish_view",
    "read_seed_csv",
    "read_source",
    "read_table",
    "replace_table",
    "table_exists",
]
