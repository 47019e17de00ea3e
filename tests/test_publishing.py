"""A star goes live only once it has passed its checks."""

from __future__ import annotations

import pytest

from cinestar.operators import star
from cinestar.plans import refresh_jobs
from cinestar.plans.inputs import prepared_staging
from cinestar.sources import catalog

BREAKS = {
    "a missing title": ("dim_titles", lambda df: df.where("dim_title_id <> 1"), "dense:dim_titles=1"),
    "a repeated person": ("dim_names", lambda df: df.union(df.where("dim_name_id = 1")), "dense:dim_names=2"),
    "a fact without its title": ("fact_ratings", lambda df: df.withColumn("dim_title_id", df["dim_title_id"] + 10**9),
                                 "resolves:fact_ratings.dim_title_id="),
    "too few facts": ("fact_ratings", lambda df: df.where("fact_rating_id <= 5"), "checks: fact_count="),
}


@pytest.fixture(scope="module")
def published(spark, sf0001):
    tables = refresh_jobs.publish_star(prepared_staging(spark, sf0001), "checked_star")
    return {name: df.count() for name, df in tables.items()}


@pytest.mark.parametrize("fault", BREAKS)
def test_failed_check_leaves_the_previous_star(spark, sf0001, published, fault, monkeypatch):
    broken, change, message = BREAKS[fault]
    build = star.StarBuilder.table
    monkeypatch.setattr(star.StarBuilder, "table", lambda self, name: change(build(self, name)) if name == broken else build(self, name))
    with pytest.raises(Exception, match=message):
        refresh_jobs.publish_star(prepared_staging(spark, sf0001), "checked_star")
    assert {name: spark.table(f"checked_star.{name}").count() for name in published} == published


def test_tables_switch_together_or_not_at_all(spark, monkeypatch):
    """Two made-up tables; a stop after their rows are written, at any point before the switch, leaves both as they were."""
    write = lambda n: {name: catalog.write_version(spark.range(n).toDF(name), "pair", name) for name in ("a", "b")}
    counts = lambda: [spark.table(f"pair.{name}").count() for name in ("a", "b")]
    catalog.publish_together(spark, "pair", write(3))
    assert counts() == [3, 3]
    for stop in ("_versioned_view", "publish"):
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(catalog, stop, lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
            catalog.publish_together(spark, "pair", write(5))
        assert counts() == [3, 3]
    catalog.publish_together(spark, "pair", {"b": write(7)["b"]})
    assert counts() == [3, 7]
    catalog.publish_together(spark, "pair", write(2), append=True)
    assert counts() == [5, 9] and spark.table("pair.a").columns == ["a"]
