"""The catalogue as one nested document per title, for a search index or an API.

Everything that belongs to a title is first brought to one row per title (its people, its
regions, the number of its episodes) and then joined, so no join multiplies rows.  Ids that a
great many rows refer to, such as a person with very many credits or a series with very many
episodes, are spread over several tasks when their names are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.operators.joins import lookup_join
from cinestar.operators.separation import acting_credits

DIRECTOR, ACTOR = "director", "actor"


def pieces(column: str) -> Column:
    """The different pieces of a comma-joined text in their order, without outer spaces and empty ones."""
    trimmed = F.transform(F.split(column, ","), lambda piece: F.trim(piece))
    return F.coalesce(F.array_distinct(F.filter(trimmed, lambda piece: piece != "")), F.array().cast("array<string>"))


def _people(crew: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Per title its directors, in listed order, and its actors, by their lowest ordering."""
    directors = crew.select("tconst", F.posexplode(pieces("directors")).alias("place", "nconst"))
    actors = acting_credits(principals).groupBy("tconst", "nconst").agg(F.min("ordering").alias("place"))
    credits = directors.withColumn("role", F.lit(DIRECTOR)).unionByName(actors.withColumn("role", F.lit(ACTOR)))
    named = lookup_join(credits, names.select("nconst", F.col("primaryName").alias("name")), "nconst", "left", heat=principals)
    entry = F.struct(F.col("place").isNull().alias("last"), "place", "nconst", "name")

    def listed(role: str) -> Column:
        ordered = F.array_sort(F.collect_list(F.when(F.col("role") == role, entry)))
        return F.transform(ordered, lambda person: F.struct(person["nconst"].alias("nconst"), person["name"].alias("name")))

    return named.groupBy("tconst").agg(listed(DIRECTOR).alias("directors"), listed(ACTOR).alias("actors"))


def title_documents(titles: DataFrame, akas: DataFrame, crew: DataFrame, episodes: DataFrame, principals: DataFrame,
                    means: DataFrame, names: DataFrame) -> DataFrame:
    """One document per row of ``titles``.

    Titles, crews, episodes, means and names have one row per id.  Lists without entries are
    empty; people, means and series that are not known are null.
    """
    regions = akas.groupBy(F.col("titleId").alias("tconst")).agg(F.sort_array(F.collect_set("region")).alias("regions"))
    series = lookup_join(episodes.select("tconst", F.col("parentTconst").alias("parent")),
                         titles.select(F.col("tconst").alias("parent"), F.col("primaryTitle").alias("series_title")), "parent")
    counts = episodes.groupBy(F.col("parentTconst").alias("tconst")).agg(F.count("*").alias("episodes"))
    rated = means.select("tconst", F.col("averageRating").alias("average_rating"), F.col("numVotes").alias("votes"))
    documents = titles.select("tconst", F.col("primaryTitle").alias("title"), pieces("genres").alias("genres"))
    for part in (_people(crew, principals, names), regions, rated, series.drop("parent"), counts):
        documents = documents.join(part, "tconst", "left")
    people = "array<struct<nconst:string,name:string>>"
    or_empty = lambda name, kind: F.coalesce(name, F.array().cast(kind)).alias(name)
    return documents.select(
        "tconst", "title", "genres", or_empty("directors", people), or_empty("actors", people), or_empty("regions", "array<string>"),
        "average_rating", "votes", "series_title", F.coalesce("episodes", F.lit(0)).cast("long").alias("episodes"))


def write_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write ``documents`` as JSON, one per line with all fields, to the new ``folder``; returns them as written."""
    documents.write.option("ignoreNullFields", "false").json(folder)
    return documents.sparkSession.read.schema(documents.schema).json(folder)
