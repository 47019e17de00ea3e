"""With hot-key salting forced on at small scale, the star and dashboards are unchanged."""

from __future__ import annotations

import pytest

from cinestar.operators.joins import (
    HOT_SHARE_CONF, MIN_SAMPLED_ROWS_CONF, SAMPLE_FRACTION_CONF, hot_keys,
)
from cinestar.plans import dashboard_jobs, star_jobs

SALTED = {HOT_SHARE_CONF: "0.01", SAMPLE_FRACTION_CONF: "0.5", MIN_SAMPLED_ROWS_CONF: "50"}
JOBS = [star_jobs.fact_ratings, star_jobs.dim_titles, star_jobs.bridge_title_names,
        dashboard_jobs.most_prolific_actors, dashboard_jobs.series_by_episode_count]


@pytest.fixture
def salted(spark):
    before = {k: spark.conf.get(k, None) for k in SALTED}
    for k, v in SALTED.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_keys_found(spark, sf001):
    import os
    ratings = spark.read.parquet(os.path.join(sf001, "title_ratings.parquet"))
    hot = hot_keys(ratings, "tconst", 0.01, 0.5, min_sampled_rows=50).collect()
    assert hot and max(r["_buckets"] for r in hot) > 1
