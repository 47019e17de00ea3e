"""Physical plans stay on the JVM and avoid all-pairs joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from cinestar.operators.dashboards import inputs_from_star
from cinestar.operators.star import build_star
from cinestar.plans import dashboard_jobs, load_jobs, prepare_jobs, star_jobs
from cinestar.plans.inputs import prepared_staging

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

JOBS = [dashboard_jobs.avg_rating_by_release_year, dashboard_jobs.hourly_activity,
        dashboard_jobs.top_regional_series, dashboard_jobs.most_prolific_actors,
        dashboard_jobs.top_directors, star_jobs.fact_ratings, star_jobs.bridge_title_names,
        star_jobs.foreign_key_audit, prepare_jobs.expand_ratings, load_jobs.typed_load]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cross_product(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in text, f"{node} in plan of {job.__name__}"


def test_dashboard_scans_prune_columns(spark, sf0001):
    text = plan_text(dashboard_jobs.avg_rating_by_release_year(spark, sf0001))
    assert "ReadSchema: struct<tconst:string,rating:double,timestamp:timestamp_ntz>" in text
    assert "characters" not in text


def test_staged_lines_scanned_once_for_verdicts(spark, sf0001):
    text = plan_text(load_jobs.typed_load(spark, sf0001))
    assert text.count("staged_lines.parquet") == 1


def test_dashboards_on_a_star_share_stored_title_sums(spark, sf0001):
    built = build_star(prepared_staging(spark, sf0001))
    text = plan_text(inputs_from_star(built).title_facts)
    assert "Scan parquet" in text and "Join" not in text and "Aggregate" not in text
