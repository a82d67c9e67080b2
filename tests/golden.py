"""A small hand-made ledger whose feature values are worked out by hand.

The rows are invented for the tests.  The snapshot date is 2024-03-01 (a
leap year); the listed products are ``chat`` (id 1) and ``checkin`` (id 2);
id 9 is missing from the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from streakline.config import FeatureConfig
from streakline.plans.features import LedgerSources
from streakline.sources.ledger import CATALOG_SCHEMA, LINE_SCHEMA, TRANSACTION_SCHEMA

AS_OF = dt.date(2024, 3, 1)
CONFIG = FeatureConfig(product_names=("chat", "checkin"))

# (txn_id, customer, time, points, product ids of its lines)
LEDGER = [
    ("t01", "A", "2024-01-05 00:00:00", 10, [1]),
    ("t02", "A", "2024-02-22 23:59:59", 20, [1]),
    ("t03", "A", "2024-02-23 06:00:00", 5, [1, 2]),
    ("t04", "A", "2024-02-23 06:30:30", -8, [2]),
    ("t05", "A", "2024-02-29 12:00:00", 1, [9]),
    ("t06", "A", "2024-02-29 12:10:00", 0, []),
    ("t07", "A", "2024-03-01 00:00:00", 100, []),
    ("t08", "B", "2024-02-26 18:00:00", 7, []),
    ("t09", "B", "2024-03-29 10:00:00", 1, []),
    ("t10", "C", "2023-12-01 05:59:59", 3, [1]),
    ("t11", "C", "2023-12-08 11:59:59", 3, [1]),
    ("t12", "C", "2024-03-30 10:00:00", 1, []),
    ("t13", "D", "2023-12-07 17:59:59", 2, [2]),
    ("t14", "E", "2024-02-29 09:00:00", 4, [1]),
    ("t15", "F", "2024-03-05 09:00:00", 1, []),
]


def sources(spark: SparkSession, drop: tuple[str, ...] = ()) -> LedgerSources:
    txns, lines = [], []
    item = 100
    for txn_id, cust, ts, pts, products in LEDGER:
        if txn_id in drop:
            continue
        when = dt.datetime.fromisoformat(ts)
        txns.append((txn_id, cust, when, pts, "chat_bot", when))
        for p in products:
            item += 1
            lines.append((item, txn_id, p, 1))
    catalog = [(1, "chat", "earn", None, None), (2, "checkin", "earn", None, None)]
    return LedgerSources(
        spark.createDataFrame(txns, TRANSACTION_SCHEMA),
        spark.createDataFrame(lines, LINE_SCHEMA),
        spark.createDataFrame(catalog, CATALOG_SCHEMA),
    )
