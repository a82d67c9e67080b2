"""SQL restatements of the ledger-level queries, for DuckDB over the sources."""

from __future__ import annotations

# The deduplicated ledger: one row per transaction with a known customer.
LOAD_CLEAN_LEDGER_SQL = """
SELECT DISTINCT txn_id, customer_id, ts, points
FROM point_txns WHERE customer_id IS NOT NULL
"""

# Ledger rows at line grain with catalog names.
ENRICH_LEDGER_SQL = """
WITH ledger AS (
  SELECT DISTINCT txn_id, customer_id, ts, points FROM point_txns WHERE customer_id IS NOT NULL
), lines AS (SELECT DISTINCT item_id, txn_id, product_id FROM point_txn_products)
SELECT l.txn_id, l.customer_id, l.ts, l.points, i.item_id, i.product_id, p.product_name
FROM ledger l
LEFT JOIN lines i ON l.txn_id = i.txn_id
LEFT JOIN point_products p ON i.product_id = p.product_id
"""

# Per customer-day transaction count and engaged minutes over all time.
DAILY_ACTIVITY_SQL = """
WITH ledger AS (
  SELECT DISTINCT txn_id, customer_id, ts, points FROM point_txns WHERE customer_id IS NOT NULL
)
SELECT customer_id, CAST(ts AS DATE) AS day, COUNT(*) AS txn_count,
       (MAX(FLOOR(EPOCH(ts))) - MIN(FLOOR(EPOCH(ts)))) / 60.0 + 1 AS engaged_minutes
FROM ledger GROUP BY 1, 2
"""

# Distinct customer-days with any transaction, over all time.
ACTIVE_DAYS_SQL = """
SELECT DISTINCT customer_id, CAST(ts AS DATE) AS day
FROM point_txns WHERE customer_id IS NOT NULL
"""

# Previous active day and the gap to it.
ACTIVITY_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT customer_id, CAST(ts AS DATE) AS day
  FROM point_txns WHERE customer_id IS NOT NULL
)
SELECT customer_id, day,
       LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS prev_day,
       CAST(day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS gap_days
FROM d
"""

# Rule violations per source table.
VALIDATE_LEDGER_SOURCES_SQL = """
WITH t AS (SELECT * FROM point_txns),
i AS (SELECT * FROM point_txn_products),
p AS (SELECT * FROM point_products),
shared AS (
  SELECT product_name FROM p WHERE product_name IS NOT NULL
  GROUP BY 1 HAVING COUNT(DISTINCT product_id) > 1
)
SELECT 'point_txns' AS table_name, 'repeated_row' AS rule,
       (SELECT COUNT(*) FROM t) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM t)) AS violations,
       (SELECT COUNT(*) FROM t) AS rows_checked
UNION ALL SELECT 'point_txns', 'null_customer_id',
       (SELECT COUNT(*) FROM t WHERE customer_id IS NULL), (SELECT COUNT(*) FROM t)
UNION ALL SELECT 'point_txns', 'null_points',
       (SELECT COUNT(*) FROM t WHERE points IS NULL), (SELECT COUNT(*) FROM t)
UNION ALL SELECT 'point_txn_products', 'repeated_row',
       (SELECT COUNT(*) FROM i) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM i)), (SELECT COUNT(*) FROM i)
UNION ALL SELECT 'point_txn_products', 'orphan_txn_id',
       (SELECT COUNT(*) FROM i WHERE txn_id NOT IN (SELECT txn_id FROM t WHERE txn_id IS NOT NULL)),
       (SELECT COUNT(*) FROM i)
UNION ALL SELECT 'point_txn_products', 'null_product_id',
       (SELECT COUNT(*) FROM i WHERE product_id IS NULL), (SELECT COUNT(*) FROM i)
UNION ALL SELECT 'point_txn_products', 'unknown_product_id',
       (SELECT COUNT(*) FROM i WHERE product_id IS NOT NULL
          AND product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL)),
       (SELECT COUNT(*) FROM i)
UNION ALL SELECT 'point_products', 'repeated_row',
       (SELECT COUNT(*) FROM p) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM p)), (SELECT COUNT(*) FROM p)
UNION ALL SELECT 'point_products', 'null_product_name',
       (SELECT COUNT(*) FROM p WHERE product_name IS NULL), (SELECT COUNT(*) FROM p)
UNION ALL SELECT 'point_products', 'shared_product_name',
       (SELECT COUNT(*) FROM p WHERE product_name IN (SELECT product_name FROM shared)),
       (SELECT COUNT(*) FROM p)
"""

# Dates whose history gained transactions ingested after {built_at}.
STALE_SNAPSHOT_DATES_SQL = """
WITH spine AS (SELECT CAST(d AS DATE) AS as_of FROM (VALUES {dates}) t(d)),
late AS (
  SELECT DISTINCT txn_id, CAST(ts AS DATE) AS day FROM point_txns
  WHERE customer_id IS NOT NULL AND ingested_at > TIMESTAMP '{built_at}'
)
SELECT s.as_of, COUNT(*) AS late_txns FROM spine s JOIN late l ON l.day < s.as_of GROUP BY 1
"""
