"""Every job that has a DuckDB SQL file beside it returns what that SQL returns."""

from __future__ import annotations

from pathlib import Path

import pytest

from cinestar.plans import catalogue_jobs, dashboard_jobs, load_jobs, prepare_jobs, refresh_jobs, star_jobs
from sql_check import compare

SQL_DIR = Path(__file__).resolve().parents[1] / "cinestar" / "plans"
MODULES = [star_jobs, dashboard_jobs, prepare_jobs, load_jobs, refresh_jobs, catalogue_jobs]


def _job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_its_sql(spark, sf001, sql_file):
    df = _job(sql_file.stem)(spark, sf001)
    problems = compare(df.collect(), df.columns, sql_file.read_text(), sf001)
    assert not problems, problems
