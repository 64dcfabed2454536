"""Every job with an expected-result SQL file beside it returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

from pathlib import Path

import pytest

from nimbus.plans import attribution, history, tables, telemetry
from nimbus.streaming import attribution_refresh, landing, windows
from tests.compare import assert_same_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "nimbus" / "plans" / "sql"
MODULES = [telemetry, history, tables, attribution, landing, windows, attribution_refresh]


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
def test_job_matches_expected_sql(spark, sf001, sql_file):
    result = job(sql_file.stem)(spark, sf001)
    assert_same_rows(result, sf001, sql_file.read_text())
