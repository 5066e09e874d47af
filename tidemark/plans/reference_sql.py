"""Reference SQL for the warehouse jobs, written for DuckDB.

Each constant states, as one plain SQL query over the raw tables (registered
as views under their own names), what the job of the same name returns.  The
tests run both and compare the rows; the SQL is a specification, not the
execution path.  Shared pieces (strict ISO parsing, the staged models, CSV
seed parsing) are spelled out once below and composed into the queries.
"""

from __future__ import annotations

# Strict ISO date / date-time text, as in tidemark.functions.parsing.
_ISO_DATE_OR_DATETIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
_CSV_LINE = r'^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$'
_CSV_FIELD = r',("(?:[^"]|"")*"|[^,"]*)'


def _ts(col: str, pattern: str = _ISO_DATE_OR_DATETIME) -> str:
    return f"CASE WHEN regexp_matches({col}, '{pattern}') THEN TRY_CAST({col} AS TIMESTAMP) END"


FCT_ORDERS = f"""
SELECT id AS order_id, customer AS vendor_id, {_ts('ordered_at')} AS order_timestamp, store_id,
       subtotal, tax_paid, order_total, CAST(load_dts AS TIMESTAMP) AS meta_last_touch_dtm
FROM erp_orders
"""

STG_ORDERS = FCT_ORDERS


def _dim(table: str) -> str:
    return f"""
SELECT id AS vendor_id, name, {_ts('signup_date')} AS signup_date,
       CAST(load_dts AS TIMESTAMP) AS meta_last_touch_dtm
FROM {table}
"""


DIM_VENDORS = _dim("erp_vendors")
DIM_VENDORS_PILOT = _dim("pilot_vendors")

_TYPES = {
    "text": ("{f}", None),
    "bigint": ("CASE WHEN regexp_matches({f}, '^-?\\d{{1,18}}$') THEN TRY_CAST({f} AS BIGINT) END", None),
    "date": ("CASE WHEN regexp_matches({f}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({f} AS DATE) END", None),
    "ts_t": (
        "CASE WHEN regexp_matches({f}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}$') "
        "THEN TRY_CAST({f} AS TIMESTAMP) END",
        None,
    ),
    "rate": (
        "CASE WHEN regexp_matches({f}, '^-?\\d{{1,2}}(\\.\\d{{1,4}})?$') THEN TRY_CAST({f} AS DECIMAL(6,4)) END",
        None,
    ),
    "flag": ("CASE WHEN lower({f}) = 'true' THEN true WHEN lower({f}) = 'false' THEN false END", None),
}


def _seed(file: str, columns: list[tuple[str, str]]) -> str:
    """Accepted, typed rows of one seed file (header in the documented order)."""
    fields = [f"f[{i + 1}]" for i in range(len(columns))]
    typed = [_TYPES[kind][0].format(f=fields[i]) for i, (_, kind) in enumerate(columns)]
    fits = " AND ".join(f"({fields[i]} IS NULL OR ({typed[i]}) IS NOT NULL)" for i in range(len(columns)))
    select = ", ".join(f"{typed[i]} AS {name}" for i, (name, _) in enumerate(columns))
    return f"""
SELECT {select}
FROM (
  SELECT line_no, list_transform(regexp_extract_all(',' || line, '{_CSV_FIELD}', 1),
           lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"')
                     WHEN x = '' THEN NULL ELSE x END) AS f
  FROM csv_lines
  WHERE file = '{file}' AND line_no > 1 AND regexp_matches(line, '{_CSV_LINE}')
)
WHERE len(f) = {len(columns)} AND {fits}
"""


SEED_PRODUCTS = _seed(
    "products.csv",
    [("sku", "text"), ("name", "text"), ("type", "text"), ("price", "bigint"), ("description", "text"), ("load_dts", "date")],
)
SEED_STORES = _seed(
    "stores.csv", [("id", "text"), ("name", "text"), ("opened_at", "ts_t"), ("tax_rate", "rate"), ("load_dts", "date")]
)
SEED_SUPPLIES = _seed(
    "supplies.csv",
    [("id", "text"), ("name", "text"), ("cost", "bigint"), ("perishable", "flag"), ("sku", "text"), ("load_dts", "date")],
)

_LTV_SOURCES = f"""
v AS ({DIM_VENDORS}),
p AS ({DIM_VENDORS_PILOT}),
o AS ({FCT_ORDERS}),
spend AS (SELECT vendor_id, SUM(order_total) AS s FROM o WHERE vendor_id IS NOT NULL GROUP BY vendor_id)
"""

VENDOR_LIFETIME_VALUE = f"""
WITH {_LTV_SOURCES},
keys AS (SELECT vendor_id FROM v UNION SELECT vendor_id FROM p UNION SELECT vendor_id FROM o)
SELECT k.vendor_id, CAST(COALESCE(spend.s, 0) AS BIGINT) AS lifetime_spend
FROM keys k LEFT JOIN spend ON k.vendor_id = spend.vendor_id
"""

VENDOR_LIFETIME_VALUE_FULL_REFRESH = VENDOR_LIFETIME_VALUE


def _windows(target: str, sources: list[tuple[str, str]]) -> str:
    """CTE ``w(src, lo, hi)``: per source (ledger name, CTE holding it)."""
    highs = " UNION ALL ".join(
        f"SELECT '{name}' AS src, (SELECT MAX(meta_last_touch_dtm) FROM {cte}) AS hi" for name, cte in sources
    )
    return f"""
lows AS (SELECT lower(source_name) AS src, MAX(hwm_timestamp) AS lo FROM hwm_ledger
         WHERE target_name = '{target}' AND complete GROUP BY lower(source_name)),
highs AS ({highs}),
w AS (SELECT h.src, COALESCE(l.lo, TIMESTAMP '1900-01-01 00:00:00') AS lo, h.hi
      FROM highs h LEFT JOIN lows l ON l.src = lower(h.src) WHERE h.hi IS NOT NULL)
"""


def _in_window(cte: str, name: str, cols: str = "*", exclusive: bool = False) -> str:
    low = ">" if exclusive else ">="
    return (
        f"SELECT {cols} FROM {cte}, w WHERE w.src = '{name}' "
        f"AND {cte}.meta_last_touch_dtm {low} w.lo AND {cte}.meta_last_touch_dtm <= w.hi"
    )


_LTV = [
    ("analytics.supply_chain.dim_vendors", "v"),
    ("analytics.supply_chain.dim_vendors_pilot", "p"),
    ("analytics.supply_chain.fct_orders", "o"),
]

_CHANGED = f"""
WITH {_LTV_SOURCES}, {_windows('vendor_lifetime_value', _LTV)},
changed AS (
  {_in_window('v', _LTV[0][0], 'v.vendor_id')}
  UNION {_in_window('p', _LTV[1][0], 'p.vendor_id')}
  UNION {_in_window('o', _LTV[2][0], 'o.vendor_id')}
)
"""

CHANGED_KEYS = _CHANGED + "SELECT vendor_id FROM changed"

RECOMPUTE_CHANGED = (
    _CHANGED
    + """
SELECT c.vendor_id, CAST(COALESCE(spend.s, 0) AS BIGINT) AS lifetime_spend
FROM changed c LEFT JOIN spend ON c.vendor_id = spend.vendor_id
"""
)

VENDOR_LIFETIME_VALUE_INCREMENTAL = RECOMPUTE_CHANGED

SOURCE_WINDOWS = f"""
WITH {_LTV_SOURCES}, {_windows('vendor_lifetime_value', _LTV)}
SELECT src AS source_name, lo, hi FROM w
"""

_ORDER_COLS = (
    "o.order_id, o.vendor_id, o.order_timestamp, o.store_id, o.subtotal, o.tax_paid, o.order_total, "
    "o.meta_last_touch_dtm"
)

CHANGED_ROWS = f"""
WITH o AS ({FCT_ORDERS}), {_windows('vendor_lifetime_value', [_LTV[2]])}
{_in_window('o', _LTV[2][0], _ORDER_COLS)}
"""

CHANGED_ROWS_EXCLUSIVE = f"""
WITH o AS ({FCT_ORDERS}), {_windows('vendor_lifetime_value', [_LTV[2]])}
{_in_window('o', _LTV[2][0], _ORDER_COLS, exclusive=True)}
"""

ENRICH_CHANGES = f"""
WITH o AS ({FCT_ORDERS}), v AS ({DIM_VENDORS}),
wo AS (SELECT * FROM o WHERE meta_last_touch_dtm >= TIMESTAMP '2024-12-01 00:00:00'
       AND meta_last_touch_dtm <= (SELECT MAX(meta_last_touch_dtm) FROM o)),
wv AS (SELECT * FROM v WHERE meta_last_touch_dtm >= TIMESTAMP '2024-12-01 00:00:00'
       AND meta_last_touch_dtm <= (SELECT MAX(meta_last_touch_dtm) FROM v))
SELECT wo.order_id, wo.vendor_id, wo.order_total, wo.meta_last_touch_dtm, wv.name
FROM wo LEFT JOIN wv ON wo.vendor_id = wv.vendor_id
"""

_STORE_DAY = f"""
o AS ({FCT_ORDERS}),
agg AS (SELECT store_id, CAST(order_timestamp AS DATE) AS order_day, COUNT(*) AS n_orders,
               CAST(SUM(order_total) AS BIGINT) AS revenue
        FROM o WHERE order_timestamp IS NOT NULL GROUP BY 1, 2)
"""

STORE_DAILY_REVENUE = f"WITH {_STORE_DAY} SELECT * FROM agg"

STORE_DAILY_REVENUE_INCREMENTAL = f"""
WITH {_STORE_DAY}, {_windows('store_daily_revenue', [_LTV[2]])},
touched AS (SELECT DISTINCT o.store_id, CAST(o.order_timestamp AS DATE) AS order_day FROM o, w
            WHERE o.meta_last_touch_dtm >= w.lo AND o.meta_last_touch_dtm <= w.hi
              AND o.order_timestamp IS NOT NULL)
SELECT agg.* FROM agg JOIN touched t ON agg.store_id IS NOT DISTINCT FROM t.store_id AND agg.order_day = t.order_day
"""

ORDERS_UPSERT = f"""
WITH o AS ({FCT_ORDERS}),
d AS (SELECT DISTINCT * FROM o WHERE meta_last_touch_dtm IS NOT NULL),
clear AS (SELECT * FROM d QUALIFY COUNT(*) OVER (PARTITION BY order_id, meta_last_touch_dtm) = 1)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY meta_last_touch_dtm DESC) AS rn FROM clear
) WHERE rn = 1
"""

CHECK_NOT_NULL = f"SELECT * FROM ({FCT_ORDERS}) WHERE vendor_id IS NULL"

CHECK_UNIQUE = """
SELECT id AS vendor_id, COUNT(*) AS n_records FROM erp_vendors
WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""

ORDER_TOTAL_MISMATCH = """
SELECT * FROM erp_orders
WHERE order_total IS NOT NULL AND order_total IS DISTINCT FROM subtotal + tax_paid
"""

ORDER_TAX_MISMATCH = f"""
WITH s AS ({SEED_STORES}),
t AS (SELECT o.id, o.store_id, o.subtotal, o.tax_paid,
             CAST(round(CAST(o.subtotal AS DECIMAL(20,0)) * s.tax_rate, 0) AS BIGINT) AS expected_tax
      FROM erp_orders o JOIN s ON o.store_id = s.id)
SELECT * FROM t WHERE tax_paid IS DISTINCT FROM expected_tax
"""

ITEM_SKU_MISMATCH = f"""
WITH p AS ({SEED_PRODUCTS}),
c AS (SELECT lower(regexp_replace(sku, '^\\s+|\\s+$', '', 'g')) AS k, MIN(sku) AS cleaned_sku FROM p GROUP BY 1)
SELECT i.id, i.order_id, i.sku, c.cleaned_sku
FROM order_items i LEFT JOIN c ON lower(regexp_replace(i.sku, '^\\s+|\\s+$', '', 'g')) = c.k
WHERE i.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p WHERE p.sku = i.sku)
"""

VENDOR_FEED_OVERLAP = """
WITH e AS (SELECT id, COUNT(*) AS erp_rows FROM erp_vendors GROUP BY id),
p AS (SELECT id, COUNT(*) AS pilot_rows FROM pilot_vendors GROUP BY id)
SELECT e.id, e.erp_rows, p.pilot_rows,
       EXISTS (SELECT 1 FROM erp_vendors a JOIN pilot_vendors b ON a.id = b.id AND a.name = b.name
               WHERE a.id = e.id) AS same_name
FROM e JOIN p ON e.id = p.id
"""

ORDER_ITEM_COUNTS = """
SELECT o.id AS order_id, COUNT(i.order_id) AS n_items, COUNT(DISTINCT i.sku) AS n_skus
FROM (SELECT DISTINCT id FROM erp_orders) o LEFT JOIN order_items i ON i.order_id = o.id
GROUP BY o.id
"""

WATERMARK_LAG = f"""
WITH v AS ({DIM_VENDORS}), p AS ({DIM_VENDORS_PILOT}), o AS ({FCT_ORDERS}),
m AS (SELECT 'analytics.supply_chain.fct_orders' AS src, (SELECT MAX(meta_last_touch_dtm) FROM o) AS source_max
      UNION ALL SELECT 'analytics.supply_chain.dim_vendors', (SELECT MAX(meta_last_touch_dtm) FROM v)
      UNION ALL SELECT 'analytics.supply_chain.dim_vendors_pilot', (SELECT MAX(meta_last_touch_dtm) FROM p)),
c AS (SELECT target_name, lower(source_name) AS source_name, MAX(hwm_timestamp) AS committed
      FROM hwm_ledger WHERE complete GROUP BY 1, 2)
SELECT c.target_name, c.source_name, c.committed, m.source_max,
       CAST(date_diff('day', CAST(c.committed AS DATE), CAST(m.source_max AS DATE)) AS INTEGER) AS lag_days
FROM c LEFT JOIN m ON c.source_name = m.src
"""

LEDGER_ANOMALIES = """
WITH d AS (SELECT * FROM hwm_ledger WHERE complete)
SELECT d.*, (SELECT MAX(e.hwm_timestamp) FROM d e
             WHERE e.target_name = d.target_name AND lower(e.source_name) = lower(d.source_name)
               AND e.invocation_time < d.invocation_time) AS prior_max
FROM d
WHERE d.hwm_timestamp < (SELECT MAX(e.hwm_timestamp) FROM d e
                         WHERE e.target_name = d.target_name AND lower(e.source_name) = lower(d.source_name)
                           AND e.invocation_time < d.invocation_time)
"""

ORPHAN_ITEMS = """
SELECT * FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM erp_orders o WHERE o.id = i.order_id)
"""

UNKNOWN_VENDOR_ORDERS = """
SELECT * FROM erp_orders o
WHERE o.customer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM erp_vendors v WHERE v.id = o.customer)
  AND NOT EXISTS (SELECT 1 FROM pilot_vendors p WHERE p.id = o.customer)
"""

ORDER_VERSIONS = """
SELECT id, COUNT(*) AS n_versions, COUNT(DISTINCT order_total) AS n_totals,
       COUNT(DISTINCT customer) AS n_customers, MIN(load_dts) AS first_load, MAX(load_dts) AS last_load
FROM (SELECT DISTINCT * FROM erp_orders) GROUP BY id HAVING COUNT(*) >= 2
"""

LATE_ORDERS = f"""
SELECT * FROM (
  SELECT id, customer, CAST({_ts('ordered_at', _ISO_DATETIME)} AS DATE) AS order_day, load_dts,
         CAST(date_diff('day', CAST({_ts('ordered_at', _ISO_DATETIME)} AS DATE), load_dts) AS INTEGER) AS delay_days
  FROM erp_orders
) WHERE delay_days > 7
"""

PRODUCT_ITEM_COUNTS = f"""
WITH p AS ({SEED_PRODUCTS})
SELECT s.sku, (SELECT COUNT(*) FROM order_items i WHERE i.sku = s.sku) AS n_items
FROM (SELECT DISTINCT sku FROM p WHERE sku IS NOT NULL) s
"""

PRODUCT_SUPPLY_COST = f"""
WITH p AS ({SEED_PRODUCTS}), s AS ({SEED_SUPPLIES})
SELECT k.sku, COUNT(s.sku) AS n_supplies, CAST(COALESCE(SUM(s.cost), 0) AS BIGINT) AS total_cost,
       COUNT(*) FILTER (WHERE s.perishable) AS n_perishable
FROM (SELECT DISTINCT sku FROM p WHERE sku IS NOT NULL) k LEFT JOIN s ON s.sku = k.sku
GROUP BY k.sku
"""

VENDOR_CURRENT = """
SELECT id, name, signup_date, load_dts FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY load_dts DESC, name ASC NULLS LAST,
                                                 signup_date ASC NULLS LAST) AS rn
  FROM erp_vendors
) WHERE rn = 1
"""

CUSTOMER_HISTORY_VERSIONS = """
SELECT id, name, signup_date, load_dts, CAST(load_dts AS TIMESTAMP) AS valid_from,
       CAST(LEAD(load_dts) OVER (PARTITION BY id ORDER BY load_dts) AS TIMESTAMP) AS valid_to
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id, load_dts ORDER BY name ASC NULLS LAST,
                                                          signup_date ASC NULLS LAST) AS rn
  FROM erp_vendors WHERE load_dts IS NOT NULL
) WHERE rn = 1
"""

LEDGER_HISTORY = "SELECT * FROM hwm_ledger"

MARK_CURRENT = """
SELECT target_name, lower(source_name) AS source_name, MAX(hwm_timestamp) AS hwm_timestamp
FROM hwm_ledger WHERE complete = false GROUP BY 1, 2
"""

MARK_PREVIOUS = """
SELECT target_name, lower(source_name) AS source_name,
       COALESCE(MAX(hwm_timestamp) FILTER (WHERE complete), TIMESTAMP '1900-01-01 00:00:00') AS hwm_timestamp
FROM hwm_ledger GROUP BY 1, 2
"""

MARKS_RESET = "SELECT * FROM hwm_ledger WHERE target_name <> 'vendor_lifetime_value'"

ORDERS_BY_VENDOR_DATA = f"""
WITH v AS ({DIM_VENDORS}), o AS ({FCT_ORDERS})
SELECT v.vendor_id, v.name, MIN(o.order_timestamp) AS first_order_date, MAX(o.order_timestamp) AS last_order_date,
       COUNT(o.order_timestamp) AS num_orders
FROM v JOIN o ON v.vendor_id = o.vendor_id
GROUP BY v.vendor_id, v.name
"""

VENDOR_NAME_CHANGES = f"""
WITH h AS ({CUSTOMER_HISTORY_VERSIONS}),
l AS (SELECT id, valid_from, LAG(name) OVER (PARTITION BY id ORDER BY valid_from) AS old_name, name AS new_name,
             ROW_NUMBER() OVER (PARTITION BY id ORDER BY valid_from) AS n
      FROM h)
SELECT id, valid_from, old_name, new_name FROM l WHERE n > 1 AND old_name IS DISTINCT FROM new_name
"""

ORDER_ITEMS_CURRENT = """
WITH i AS (SELECT id AS item_id, order_id, sku AS product_id, CAST(load_dts AS TIMESTAMP) AS meta_last_touch_dtm
           FROM order_items),
d AS (SELECT DISTINCT * FROM i WHERE meta_last_touch_dtm IS NOT NULL),
clear AS (SELECT * FROM d QUALIFY COUNT(*) OVER (PARTITION BY item_id, meta_last_touch_dtm) = 1)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY meta_last_touch_dtm DESC) AS rn FROM clear
) WHERE rn = 1
"""


def store_daily_items_query(orders: str, items: str) -> str:
    """Items and distinct skus per store day of ``orders`` (0 when none), as a query."""
    return f"""
SELECT days.store_id, days.order_day,
       CAST(COALESCE(c.n_items, 0) AS BIGINT) AS n_items, CAST(COALESCE(c.n_skus, 0) AS BIGINT) AS n_skus
FROM (SELECT DISTINCT store_id, CAST(order_timestamp AS DATE) AS order_day
      FROM {orders} WHERE order_timestamp IS NOT NULL) days
LEFT JOIN (
  SELECT d.store_id, d.order_day, COUNT(*) AS n_items, COUNT(DISTINCT i.product_id) AS n_skus
  FROM (SELECT DISTINCT order_id, store_id, CAST(order_timestamp AS DATE) AS order_day
        FROM {orders} WHERE order_timestamp IS NOT NULL) d
  JOIN {items} i ON i.order_id = d.order_id
  GROUP BY 1, 2
) c ON days.store_id IS NOT DISTINCT FROM c.store_id AND days.order_day = c.order_day
"""


FCT_ITEMS = """
SELECT id AS item_id, order_id, sku AS product_id, CAST(load_dts AS TIMESTAMP) AS meta_last_touch_dtm
FROM order_items
"""

STORE_DAILY_ITEMS = f"WITH o AS ({FCT_ORDERS}), i AS ({FCT_ITEMS}) {store_daily_items_query('o', 'i')}"

DATA_CHECK_RESULTS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, COUNT(*) AS n_rows, COUNT(*) = 0 AS passed FROM ({found}) AS found"
    for name, found in {
        "check_not_null": CHECK_NOT_NULL,
        "check_unique": CHECK_UNIQUE,
        "item_sku_mismatch": ITEM_SKU_MISMATCH,
        "order_tax_mismatch": ORDER_TAX_MISMATCH,
        "order_total_mismatch": ORDER_TOTAL_MISMATCH,
        "orphan_items": ORPHAN_ITEMS,
        "unknown_vendor_orders": UNKNOWN_VENDOR_ORDERS,
    }.items()
)

ORDERS_WITH_VENDOR_VERSION = f"""
WITH o AS ({FCT_ORDERS}),
v AS (SELECT id, name, CAST(load_dts AS TIMESTAMP) AS valid_from,
             LEAD(CAST(load_dts AS TIMESTAMP)) OVER (PARTITION BY id ORDER BY load_dts) AS valid_to
      FROM (SELECT * FROM erp_vendors QUALIFY ROW_NUMBER() OVER (PARTITION BY id, load_dts ORDER BY name NULLS LAST, signup_date NULLS LAST) = 1))
SELECT order_id, vendor_id, order_timestamp, order_total, name, valid_from
FROM o LEFT JOIN v ON id = vendor_id AND valid_from <= order_timestamp AND (valid_to IS NULL OR order_timestamp < valid_to)
"""

VENDOR_GROWTH = f"""
WITH o AS ({FCT_ORDERS}),
v AS (SELECT vendor_id, DATE_TRUNC('month', MIN(order_timestamp)) AS a, DATE_TRUNC('month', MAX(order_timestamp)) AS z
      FROM o WHERE vendor_id IN (SELECT id FROM erp_vendors) AND order_timestamp IS NOT NULL GROUP BY vendor_id),
m AS (SELECT UNNEST(GENERATE_SERIES((SELECT MIN(a) FROM v), (SELECT MAX(z) FROM v), INTERVAL 1 MONTH)) AS month),
c AS (SELECT month, (SELECT COUNT(*) FROM v WHERE a = month) AS new_vendors, (SELECT COUNT(*) FROM v WHERE z = month) AS last_seen,
             (SELECT COUNT(*) FROM v WHERE a <= month) AS vendors_to_date FROM m)
SELECT CAST(month AS DATE) AS month, new_vendors, last_seen, vendors_to_date,
       new_vendors / CAST(LAG(vendors_to_date) OVER (ORDER BY month) AS DOUBLE) AS growth
FROM c
"""

PRODUCT_MARGINS = f"""
WITH o AS (SELECT order_id, DATE_TRUNC('month', MIN(order_timestamp)) AS order_month FROM ({FCT_ORDERS}) GROUP BY order_id),
p AS (SELECT sku, MAX(price) AS price FROM ({SEED_PRODUCTS}) WHERE sku IS NOT NULL GROUP BY sku),
s AS (SELECT sku, SUM(cost) AS cost FROM ({SEED_SUPPLIES}) GROUP BY sku),
g AS (SELECT p.sku, CAST(o.order_month AS DATE) AS order_month, ANY_VALUE(p.price) AS price, COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN p ON i.sku = p.sku GROUP BY ALL)
SELECT g.sku, order_month, n AS n_items, n * price AS revenue,
       CAST(CASE WHEN g.sku IS NOT NULL THEN n * COALESCE(cost, 0) END AS BIGINT) AS supply_cost,
       CAST(n * price - n * COALESCE(cost, 0) AS BIGINT) AS margin
FROM g LEFT JOIN s ON g.sku = s.sku
"""

VENDOR_COHORTS = f"""
WITH o AS ({FCT_ORDERS}),
c AS (SELECT id, DATE_TRUNC('month', {_ts('signup_date')}) AS cohort_month FROM ({VENDOR_CURRENT})),
n AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
g AS (SELECT cohort_month, DATE_DIFF('month', cohort_month, DATE_TRUNC('month', order_timestamp)) AS months_since,
             COUNT(DISTINCT id) AS n_vendors, COUNT(*) AS n_orders, COALESCE(SUM(order_total), 0) AS spend
      FROM c JOIN o ON id = vendor_id GROUP BY ALL)
SELECT CAST(g.cohort_month AS DATE) AS cohort_month, months_since, cohort_size, n_vendors, n_orders, CAST(spend AS BIGINT) AS spend
FROM g JOIN n ON g.cohort_month IS NOT DISTINCT FROM n.cohort_month
"""


def _freshness(name: str, rows: str, as_of: str = "2025-06-30") -> str:
    return f"""
SELECT '{name}' AS source_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(load_dts) AS n_undated, MAX(load_dts) AS last_load,
       DATE_DIFF('day', MAX(load_dts), DATE '{as_of}') AS age_days,
       (SELECT MAX(gap) FROM (SELECT DATE_DIFF('day', LAG(d) OVER (ORDER BY d), d) AS gap
                              FROM (SELECT DISTINCT load_dts AS d FROM {rows} WHERE load_dts IS NOT NULL))) AS longest_gap
FROM {rows}
"""


SOURCE_FRESHNESS = " UNION ALL ".join(
    [_freshness(t, t) for t in ("erp_vendors", "pilot_vendors", "erp_orders", "order_items")]
    + [_freshness(t, f"({q})") for t, q in (("products", SEED_PRODUCTS), ("stores", SEED_STORES), ("supplies", SEED_SUPPLIES))]
)

_STORE_DAYS = "store_id, CAST(order_timestamp AS DATE) AS order_day"
_NIGHTLY = [
    ("vendor_lifetime_value", "dim_vendors", "v", "vendor_id FROM {w}"),
    ("vendor_lifetime_value", "dim_vendors_pilot", "p", "vendor_id FROM {w}"),
    ("vendor_lifetime_value", "fct_orders", "o", "vendor_id FROM {w}"),
    ("orders_by_vendor", "dim_vendors", "v", "vendor_id FROM {w}"),
    ("orders_by_vendor", "fct_orders", "o", "vendor_id FROM {w}"),
    ("store_daily_revenue", "fct_orders", "o", f"{_STORE_DAYS} FROM {{w}} WHERE order_timestamp IS NOT NULL"),
    ("store_daily_items", "fct_orders", "o", f"{_STORE_DAYS} FROM {{w}} WHERE order_timestamp IS NOT NULL"),
    ("store_daily_items", "fct_items", "i", f"{_STORE_DAYS} FROM o WHERE order_timestamp IS NOT NULL AND order_id IN (SELECT order_id FROM {{w}})"),
]


def _brought(target: str, source: str, rows: str, keys: str) -> str:
    name = f"analytics.supply_chain.{source}"
    lo = f"""COALESCE((SELECT MAX(hwm_timestamp) FROM ledger WHERE target_name = '{target}' AND lower(source_name) = '{name}' AND complete),
                  TIMESTAMP '1900-01-01 00:00:00')"""
    window = f"(SELECT * FROM {rows} WHERE meta_last_touch_dtm >= {lo})"
    return f"""
SELECT '{target}' AS target_name, '{name}' AS source_name, {lo} AS lo, (SELECT MAX(meta_last_touch_dtm) FROM {rows}) AS hi,
       (SELECT COUNT(*) FROM {window}) AS n_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT {keys.format(w=window)})) AS n_keys
"""


WAREHOUSE_NIGHTLY = f"""
WITH {_LTV_SOURCES}, i AS ({FCT_ITEMS}), ledger AS (SELECT * FROM hwm_ledger UNION ALL SELECT * FROM hwm_ledger_items)
SELECT * FROM ({" UNION ALL ".join(_brought(*pair) for pair in _NIGHTLY)}) WHERE hi IS NOT NULL
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH h AS (SELECT DISTINCT order_id, sku FROM order_items WHERE order_id IS NOT NULL AND sku IN (SELECT sku FROM ({SEED_PRODUCTS}))),
n AS (SELECT sku, COUNT(*) AS n FROM h GROUP BY sku),
p AS (SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS n_orders FROM h a JOIN h b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL)
SELECT sku_a, sku_b, n_orders, a.n AS n_a, b.n AS n_b,
       CAST(n_orders * (SELECT COUNT(DISTINCT order_id) FROM h) AS DOUBLE) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.sku = sku_a JOIN n b ON b.sku = sku_b
"""

SUPPLY_USAGE = f"""
WITH o AS ({ORDERS_UPSERT})
SELECT store_id, CAST(DATE_TRUNC('month', order_timestamp) AS DATE) AS order_month, s.id AS supply_id,
       COUNT(*) AS n_used, CAST(COALESCE(SUM(s.cost), 0) AS BIGINT) AS cost
FROM (SELECT DISTINCT * FROM order_items) i JOIN ({SEED_SUPPLIES}) s ON s.sku = i.sku LEFT JOIN o ON o.order_id = i.order_id
GROUP BY ALL
"""

REVENUE_RESTATEMENTS = f"""
WITH o AS ({FCT_ORDERS}),
c AS (SELECT DISTINCT LAST_DAY(CAST(meta_last_touch_dtm AS DATE)) AS close FROM o WHERE meta_last_touch_dtm IS NOT NULL),
d AS (SELECT * FROM (SELECT DISTINCT * FROM o WHERE meta_last_touch_dtm IS NOT NULL) QUALIFY COUNT(*) OVER (PARTITION BY order_id, meta_last_touch_dtm) = 1),
b AS (SELECT close, order_id, CAST(DATE_TRUNC('month', order_timestamp) AS DATE) AS order_month, order_total
      FROM c JOIN d ON CAST(meta_last_touch_dtm AS DATE) <= close
      QUALIFY ROW_NUMBER() OVER (PARTITION BY close, order_id ORDER BY meta_last_touch_dtm DESC) = 1),
m AS (SELECT order_month, MIN(close) AS since FROM b GROUP BY order_month),
g AS (SELECT m.order_month, c.close, COUNT(b.order_id) AS n_orders, CAST(COALESCE(SUM(b.order_total), 0) AS BIGINT) AS revenue
      FROM m JOIN c ON c.close >= since LEFT JOIN b ON b.close = c.close AND b.order_month IS NOT DISTINCT FROM m.order_month
      GROUP BY m.order_month, c.close)
SELECT order_month, CAST(DATE_TRUNC('month', close) AS DATE) AS close_month, n_orders, revenue,
       revenue - LAG(revenue) OVER (PARTITION BY order_month ORDER BY close) AS restated
FROM g
"""

_LOADS = " UNION ALL ".join(
    f"SELECT 'analytics.supply_chain.{name}' AS source_name, CAST(load_dts AS TIMESTAMP) AS loaded FROM {feed}"
    for name, feed in (("dim_vendors", "erp_vendors"), ("dim_vendors_pilot", "pilot_vendors"), ("fct_orders", "erp_orders"), ("fct_items", "order_items"))
)

WINDOW_COVERAGE = f"""
WITH l AS (SELECT target_name, LOWER(source_name) AS source_name, invocation_time AS t, hwm_timestamp AS hi
           FROM (SELECT * FROM hwm_ledger UNION ALL SELECT * FROM hwm_ledger_items) WHERE complete),
w AS (SELECT a.target_name, a.source_name, a.hi, COALESCE(MAX(b.hi), TIMESTAMP '1900-01-01 00:00:00') AS lo
      FROM (SELECT *, ROW_NUMBER() OVER () AS run FROM l) a
      LEFT JOIN l b ON a.target_name = b.target_name AND a.source_name = b.source_name AND b.t < a.t
      GROUP BY a.run, a.target_name, a.source_name, a.hi),
d AS (SELECT source_name, loaded, COUNT(*) AS n FROM ({_LOADS}) GROUP BY ALL),
r AS (SELECT p.target_name, d.source_name, d.loaded, ANY_VALUE(n) AS n, COUNT(w.hi) AS times_read
      FROM (SELECT DISTINCT target_name, source_name FROM l) p JOIN d ON d.source_name = p.source_name
      LEFT JOIN w ON w.target_name = p.target_name AND w.source_name = p.source_name AND d.loaded BETWEEN w.lo AND w.hi
      GROUP BY p.target_name, d.source_name, d.loaded)
SELECT target_name, source_name, times_read, CAST(SUM(n) AS BIGINT) AS n_rows FROM r GROUP BY ALL
"""
