"""Spark jobs against their SQL restatements on the test tables.

Each job's result must equal, row for row (doubles to 6 places), the same
definition written directly as SQL and run by DuckDB.  The odd-row tables
add NULL keys and points, repeated rows and repeated ids.
"""

from __future__ import annotations

import pytest

from streakline.plans import jobs, ledger_sql
from tests.conftest import duck, rows_of, sql_rows

CASES = {
    "load_clean_ledger": (jobs.load_clean_ledger_job, ledger_sql.LOAD_CLEAN_LEDGER_SQL),
    "validate_ledger_sources": (jobs.validate_ledger_sources_job, ledger_sql.VALIDATE_LEDGER_SOURCES_SQL),
    "enrich_ledger": (jobs.enrich_ledger_job, ledger_sql.ENRICH_LEDGER_SQL),
    "daily_activity": (jobs.daily_activity_job, ledger_sql.DAILY_ACTIVITY_SQL),
    "active_days": (jobs.active_days_job, ledger_sql.ACTIVE_DAYS_SQL),
    "activity_gaps": (jobs.activity_gaps_job, ledger_sql.ACTIVITY_GAPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_sf001(spark, sf001, name):
    job, sql = CASES[name]
    got = job(spark, sf001)
    assert rows_of(got) == sql_rows(duck(sf001), sql, got.columns)


@pytest.mark.parametrize("name", ["load_clean_ledger", "validate_ledger_sources", "enrich_ledger"])
def test_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    got = job(spark, odd_dir)
    assert rows_of(got) == sql_rows(duck(odd_dir), sql, got.columns)
