"""Degrees of separation: how many shared titles lie between every actor and the busiest one.

People and titles form a graph.  A breadth-first search starts at the person with the
most titles: each round looks up the titles of the people found last, then the people
of these titles, and keeps those not found before.  There are as many rounds as the
greatest distance, which is small where most people are connected at all.

The credits are stored once, as distinct pairs of ids, and only read afterwards.  The
people found by a round are written to the shared checkpoint folder, so a round never
depends on the plans of earlier ones.  Only ids travel.  Rounds that find few people
broadcast them, by the size that Spark measures at run time, and then do not shuffle
the credits; in the others Spark splits people with very many credits over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.operators.keys import stored
from cinestar.sources.catalog import work_folder

ACTING = ("actor", "actress")


def acting_credits(principals: DataFrame) -> DataFrame:
    """Credits of known people as actor or actress."""
    return principals.where(F.col("category").isin(*ACTING) & F.col("nconst").isNotNull())


def degrees_of_separation(principals: DataFrame, names: DataFrame) -> DataFrame:
    """nconst, name and distance of everybody connected with the person who acted in the most titles.

    Among equally busy people the search starts at the smallest id.  ``names`` has one row per
    person.  Without credits the result is empty.
    """
    spark = principals.sparkSession
    credits = stored(acting_credits(principals).where("tconst is not null").select("tconst", "nconst").distinct())
    folder, distance = work_folder(spark, "separation"), 0
    found = credits.groupBy("nconst").count().orderBy(F.desc("count"), "nconst").limit(1).select("nconst")
    reached = spark.read.schema("nconst string, distance bigint")
    while True:
        place = f"{folder}/distance={distance}"
        found.write.parquet(place)
        last = spark.read.schema("nconst string").parquet(place)
        if last.isEmpty():
            break
        titles = credits.join(last, "nconst", "left_semi").select("tconst").distinct()
        people = credits.join(titles, "tconst", "left_semi").select("nconst").distinct()
        found = people.join(reached.parquet(folder), "nconst", "left_anti")
        distance += 1
    return reached.parquet(folder).join(names.select("nconst", F.col("primaryName").alias("name")), "nconst", "left").select(
        "nconst", "name", "distance")
