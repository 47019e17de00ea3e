"""Preparation of the two raw files that do not have their staging layout.

Raw titles carry start and end *years*; the staging table wants dates and a
last-update timestamp.  Raw ratings carry one *mean* per title; the staging
table wants individual timestamped ratings.  These operators derive both,
repeatably: every draw depends only on ``seed`` and the title id (see
``cinestar.functions.draws``), so a rerun or a different partitioning gives
identical rows.

All operators are narrow (filter, project, explode), so they scale with the
input and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.functions.calendar import (
    with_imputed_date,
    with_imputed_time_text,
    with_imputed_timestamp,
)
from cinestar.functions.draws import draw_hex, draw_slot, uniform_int

DEFAULT_SEED = 42
DEFAULT_AS_OF_YEAR = 2024
# Individual ratings are stamped in a window that opens in this year (and is
# then clamped to the last ten years by ``with_imputed_timestamp``).
RATING_WINDOW_START = 2004
MIN_RATINGS, MAX_RATINGS = 5, 10
MAX_RATING = 10

RAW_TITLE_COLUMNS = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                     "startYear", "endYear", "runtimeMinutes", "genres"]


def valid_years(start_year: Column, end_year: Column) -> Column:
    """A start year is present and no end year precedes it."""
    return start_year.isNotNull() & (end_year.isNull() | (end_year >= start_year))


def filter_valid_years(titles: DataFrame) -> DataFrame:
    """Keep raw titles with a start year and no end year before it; rows unchanged."""
    return titles.where(valid_years(F.col("startYear"), F.col("endYear")))


def year_to_date(titles: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Imputed start date of every title with a start year.

    The same draw as ``enrich_titles`` uses for ``startDate``.
    """
    base = titles.where(F.col("startYear").isNotNull()).select(
        "tconst", F.col("startYear").cast("long").alias("start_year"))
    return with_imputed_date(base, "start_date", "start_year", seed, "tconst", "start_date")


def impute_time_of_day(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A uniform whole-second time of day per row, keyed by ``tconst``."""
    return with_imputed_time_text(rows.select("tconst"), "time_of_day", seed, "tconst",
                                  "time_of_day")


def bounded_timestamp(titles: DataFrame, seed: int = DEFAULT_SEED,
                      as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Imputed last-update timestamp of every title with a start year."""
    base = titles.where(F.col("startYear").isNotNull()).select(
        "tconst",
        F.col("startYear").cast("long").alias("start_year"),
        F.col("endYear").cast("long").alias("end_year"))
    return with_imputed_timestamp(base, "last_update", "start_year", "end_year",
                                  seed, "tconst", as_of_year, "last_update")


def enrich_titles(titles: DataFrame, seed: int = DEFAULT_SEED,
                  as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Raw nine-column titles -> prepared ten-column titles.

    Drops rows failing the year filter, turns start and end years into dates
    (a NULL end year stays NULL) and adds ``lastUpdate``.  One filter and a
    few narrow projections: no shuffle.
    """
    kept = filter_valid_years(titles).select(*RAW_TITLE_COLUMNS)
    dated = with_imputed_date(kept, "startDate", "startYear", seed, "tconst", "start_date")
    dated = with_imputed_date(dated, "endDate", "endYear", seed, "tconst", "end_date")
    stamped = with_imputed_timestamp(dated, "lastUpdate", "startYear", "endYear",
                                     seed, "tconst", as_of_year, "last_update")
    return stamped.select(
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startDate",
        "endDate", F.col("runtimeMinutes").cast("long").alias("runtimeMinutes"), "genres",
        "lastUpdate")


def mean_in_tenths(mean: Column) -> Column:
    """The mean as whole tenths, or NULL when it is not on the 0.1 grid in 0..10."""
    in_range = mean.isNotNull() & (mean >= 0) & (mean <= MAX_RATING)
    tenths = F.when(in_range, F.round(mean * 10).cast("long"))
    return F.when(in_range & (tenths / F.lit(10.0) == mean), tenths)


def expand_ratings(means: DataFrame, seed: int = DEFAULT_SEED,
                   as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Each title's mean rating -> 5..10 whole ratings in 0..10 with exactly that mean.

    With ``T`` the mean in tenths: the count ``n`` is drawn among 5..10 with
    ``T * n`` divisible by 10 (10 always qualifies) and ``S = T * n / 10`` is
    the sum to reach.  Row ``i`` first gets ``S div n`` (+1 for the first
    ``S mod n`` rows); then each pair of rows (2j, 2j+1) moves a drawn amount
    ``d`` from the second to the first, within 0..10.  The sum, and so the
    mean, is exact.  A mean off the grid, outside 0..10 or NULL gives a single
    row holding it unchanged.  ``numVotes`` is ignored.

    Every row is stamped with a timestamp in the window that opens in 2004
    (``with_imputed_timestamp``), drawn from the title id and the row index.
    The expansion is a narrow ``explode``: at most ten rows per input row.
    """
    tconst = F.col("tconst")
    tenths = F.col("_tenths")
    choices = F.filter(
        F.sequence(F.lit(MIN_RATINGS), F.lit(MAX_RATINGS)),
        lambda n: (n * tenths) % 10 == 0,
    )
    pick = draw_slot(draw_hex(seed, tconst, "rating_count"), 0)
    sized = (
        means.select(tconst, F.col("averageRating").alias("_mean"))
        .withColumn("_tenths", mean_in_tenths(F.col("_mean")))
        .withColumn("_n", F.when(
            tenths.isNotNull(),
            F.element_at(choices, (pick % F.size(choices) + 1).cast("int")),
        ).otherwise(F.lit(1)).cast("long"))
        .withColumn("_sum", (tenths * F.col("_n") / 10).cast("long"))
    )
    n, s = F.col("_n"), F.col("_sum")
    rows = sized.select(
        "tconst", "_mean", "_tenths", "_n",
        F.floor(s / n).cast("long").alias("_q"),
        (s - F.floor(s / n).cast("long") * n).alias("_r"),
        F.posexplode(F.sequence(F.lit(0), (n - 1).cast("int"))).alias("_i", "_unused"),
    ).drop("_unused").withColumn("_i", F.col("_i").cast("long"))

    q, r, i = F.col("_q"), F.col("_r"), F.col("_i")

    def base(idx: Column) -> Column:
        return q + F.when(idx < r, F.lit(1)).otherwise(F.lit(0))

    j = F.floor(i / 2).cast("long")
    paired = rows.withColumns({
        "_a": base(2 * j),
        "_b": base(2 * j + 1),
        "_paired": 2 * j + 1 < n,
        "_pair_draw": draw_slot(
            draw_hex(seed, F.concat_ws("|", tconst, j.cast("string")), "rating_pair"), 0),
    })
    a, b = F.col("_a"), F.col("_b")
    shift = uniform_int(F.col("_pair_draw"), F.lit(0), F.least(F.lit(MAX_RATING) - a, b))
    value = (
        F.when(~F.col("_paired"), base(i))
        .when(i % 2 == 0, a + shift)
        .otherwise(b - shift)
    )
    rated = paired.withColumn(
        "rating", F.when(tenths.isNull(), F.col("_mean")).otherwise(value.cast("double")))
    stamped = with_imputed_timestamp(
        rated.select("tconst", "_i", "rating"), "timestamp", str(RATING_WINDOW_START),
        "CAST(NULL AS BIGINT)", seed, "concat_ws('|', tconst, CAST(_i AS STRING))", as_of_year,
        "rating")
    return stamped.select("tconst", "rating", "timestamp")


def prep_counts(raw_titles: DataFrame, means: DataFrame) -> DataFrame:
    """What preparation did: titles read and kept, means read and fallbacks.

    Two single-pass aggregates (no shuffle beyond the final one-row merge).
    """
    titles = raw_titles.agg(
        F.lit("titles").alias("step"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(valid_years(F.col("startYear"), F.col("endYear"))).alias("rows_kept"),
        F.lit(0).cast("long").alias("fallbacks"),
    )
    ratings = means.agg(
        F.lit("ratings").alias("step"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_if(mean_in_tenths(F.col("averageRating")).isNull()).alias("fallbacks"),
    )
    return titles.unionByName(ratings)
