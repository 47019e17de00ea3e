"""Zone-less values: results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from cinestar.plans import dashboard_jobs, load_jobs, prepare_jobs, star_jobs

JOBS = [star_jobs.dim_posted_time, star_jobs.dim_posted_date, dashboard_jobs.hourly_activity,
        dashboard_jobs.ratings_by_posting_quarter, prepare_jobs.enrich_titles,
        prepare_jobs.expand_ratings, load_jobs.load_title_ratings, load_jobs.tsv_sink]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_zone(spark, sf0001, job):
    before = sorted(tuple(r) for r in job(spark, sf0001).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = sorted(tuple(r) for r in job(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
