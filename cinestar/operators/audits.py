"""Data-quality audits of staging tables and of a built star.

Declared keys and references of the staging layout are not enforced, so the
audits measure them.  Every audit first reduces a table to one row per key
value (map-side combined, so a hot key costs one row per task), and only
then joins or counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.operators.star import StagingTables, credit_counts, title_rows

# Declared primary keys of the staging layout.
DECLARED_KEYS = [
    ("title_basics", "tconst"),
    ("title_akas", "titleId"),
    ("title_crew", "tconst"),
    ("title_episode", "tconst"),
    ("title_principals", "tconst"),
    ("name_basics", "nconst"),
]

# Declared references: (child table, child column, parent table, parent column).
DECLARED_REFERENCES = [
    ("title_akas", "titleId", "title_basics", "tconst"),
    ("title_crew", "tconst", "title_basics", "tconst"),
    ("title_episode", "tconst", "title_basics", "tconst"),
    ("title_episode", "parentTconst", "title_basics", "tconst"),
    ("title_ratings", "tconst", "title_basics", "tconst"),
    ("title_principals", "nconst", "name_basics", "nconst"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_profile(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """rows, distinct_keys, repeated_keys, null_keys of one declared key."""
    per_key = table.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    k, n = F.col("_k"), F.col("_n")
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        F.count(k).cast("long").alias("distinct_keys"),
        F.count_if(k.isNotNull() & (n > 1)).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), n)), F.lit(0)).cast("long").alias("null_keys"),
    )


def duplicate_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared primary key (see ``DECLARED_KEYS``)."""
    return _union([key_profile(tables[t], t, k) for t, k in DECLARED_KEYS])


def reference_profile(child: DataFrame, child_table: str, child_col: str,
                      parent: DataFrame, parent_table: str, parent_col: str) -> DataFrame:
    """child_rows, null_rows, orphan_rows, orphan_keys of one declared reference."""
    values = child.groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    found = values.join(keys.select("_v", F.lit(True).alias("_found")), "_v", "left")
    v, n, orphan = F.col("_v"), F.col("_n"), F.col("_v").isNotNull() & F.col("_found").isNull()
    return found.agg(
        F.lit(child_table).alias("child_table"),
        F.lit(child_col).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        F.lit(parent_col).alias("parent_column"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, n)), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_keys"),
    )


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared reference (see ``DECLARED_REFERENCES``)."""
    return _union([reference_profile(tables[c], c, cc, tables[p], p, pc)
                   for c, cc, p, pc in DECLARED_REFERENCES])


def rated_titles_without_credits(ratings: DataFrame, principals: DataFrame) -> DataFrame:
    """Rated titles with no credit row: tconst, rating_rows (all rating rows)."""
    rated = ratings.groupBy("tconst").agg(F.count(F.lit(1)).alias("rating_rows"))
    credited = principals.select("tconst").distinct()
    return rated.join(credited, "tconst", "left_anti").select("tconst", "rating_rows")


def fact_fanout(fact_title_rows: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title with facts: rating_rows (timestamped), credit_rows, fact_rows.

    ``fact_title_rows`` are the eligible titles with their credit count ``p``.
    """
    stamped = ratings.where(F.col("timestamp").isNotNull()).groupBy("tconst").agg(
        F.count(F.lit(1)).alias("rating_rows"))
    return fact_title_rows.select("tconst", "p").join(stamped, "tconst").select(
        "tconst", "rating_rows", F.col("p").alias("credit_rows"),
        (F.col("rating_rows") * F.col("p")).alias("fact_rows"))


def eligible_fact_titles(title_rows_df: DataFrame, principals: DataFrame) -> DataFrame:
    """Titles that can have facts (runtime and start date known) with credit count ``p``."""
    return (title_rows_df.where(F.col("runtimeMinutes").isNotNull() & F.col("startDate").isNotNull())
            .select("tconst").join(credit_counts(principals), "tconst"))


def expected_fact_rows(s: StagingTables) -> DataFrame:
    """``fact_rows`` per title id: the product of how often the id stands in each table that the fact joins.

    Timestamped ratings, credits, title rows with a runtime and a start date, rows of
    the title dimension, and episode rows, if there are any.
    """
    rows_of = lambda df, name: df.groupBy("tconst").agg(F.count(F.lit(1)).alias(name))
    dated = s.titles.where(F.col("runtimeMinutes").isNotNull() & F.col("startDate").isNotNull())
    counted = (rows_of(s.ratings.where(F.col("timestamp").isNotNull()), "_ratings")
               .join(rows_of(s.principals, "_credits"), "tconst").join(rows_of(dated, "_titles"), "tconst")
               .join(rows_of(title_rows(s.titles, s.episodes), "_dims"), "tconst")
               .join(rows_of(s.episodes, "_episodes"), "tconst", "left"))
    return counted.select("tconst", (F.col("_ratings") * F.col("_credits") * F.col("_titles") * F.col("_dims")
                                     * F.coalesce("_episodes", F.lit(1))).alias("fact_rows"))


# ---------------------------------------------------------------------------
# Star checks
# ---------------------------------------------------------------------------

DENSE_KEYS = [
    ("dim_postedDate", "dim_postedDate_id"),
    ("dim_postedTime", "dim_postedTime_id"),
    ("dim_titleStartDate", "dim_titleStartDate_id"),
    ("dim_titles", "dim_title_id"),
    ("dim_akas", "dim_akas_id"),
    ("dim_names", "dim_name_id"),
    ("fact_ratings", "fact_rating_id"),
]

RESOLVING_KEYS = [
    ("fact_ratings", "dim_title_id", "dim_titles"),
    ("fact_ratings", "dim_postedTime_id", "dim_postedTime"),
    ("fact_ratings", "dim_postedDate_id", "dim_postedDate"),
    ("fact_ratings", "dim_titleStartDate_id", "dim_titleStartDate"),
    ("bridge_title_akas", "dim_title_id", "dim_titles"),
    ("bridge_title_akas", "dim_akas_id", "dim_akas"),
    ("bridge_title_names", "dim_name_id", "dim_names"),
    ("bridge_title_names", "dim_title_id", "dim_titles"),
]


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables, fetched in one job (one small row per table)."""
    parts = [df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows"))
             for name, df in tables.items()]
    return {r["name"]: r["rows"] for r in _union(parts).collect()}


def key_violations(table: DataFrame, name: str, rows: int, key: str | None, resolved: dict[str, int]) -> DataFrame:
    """Checks of one table in one scan: its own dense ``key``, and foreign keys that must lie in ``1..resolved[column]``.

    Each row sets a bit in a bitmap of the 32,768 keys around its own.  Tasks combine
    their bitmaps before the shuffle, so a table stored in key order sends four
    kilobytes per 32,768 rows.  A dense key is charged with the keys missing from 1..N
    and with the repeated ones; a foreign key with each row that lies outside its range.
    """
    outside = [F.count_if(F.col(c).isNull() | (F.col(c) < 1) | (F.col(c) > top)).alias(f"resolves:{name}.{c}")
               for c, top in resolved.items()]
    if key is None:
        found = table.agg(*outside)
    else:
        k = F.col(key)
        per_range = table.groupBy(F.bitmap_bucket_number(k).alias("_range"), k.between(1, rows).alias("_inside")).agg(
            F.bitmap_count(F.bitmap_construct_agg(F.coalesce(F.bitmap_bit_position(k), F.lit(0)))).alias("_keys"), *outside)
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        missing, repeated = rows - total(F.when(F.col("_inside"), F.col("_keys"))), rows - total("_keys")
        found = per_range.agg((missing + repeated).alias(f"dense:{name}"),
                              *(total(f"`resolves:{name}.{c}`").alias(f"resolves:{name}.{c}") for c in resolved))
    named = [F.struct(F.lit(c).alias("check"), F.col(f"`{c}`").cast("long").alias("violations")) for c in found.columns]
    return found.select(F.inline(F.array(*named)))


def resolve_violations(child: DataFrame, child_name: str, col: str, parent: DataFrame) -> DataFrame:
    """Child rows whose key matches no parent row."""
    per_key = child.groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(col).alias("_k")).distinct()
    missing = per_key.join(keys, "_k", "left_anti")
    return missing.agg(
        F.lit(f"resolves:{child_name}.{col}").alias("check"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))


def star_key_check(star: dict[str, DataFrame], expected_facts: DataFrame) -> DataFrame:
    """The 16 star checks; ``expected_facts`` has one column ``fact_rows`` per title.

    Dimensions are checked first.  A key of a dimension that holds exactly 1..N
    resolves if it lies in that range, so facts and bridges are then checked without
    a join, each in one scan; only the keys of a faulty dimension are looked up.
    """
    own_key, counts = dict(DENSE_KEYS), row_counts({t: star[t] for t, _ in DENSE_KEYS})
    dims = [t for t in own_key if t != "fact_ratings"]
    checked = _union([key_violations(star[t], t, counts[t], own_key[t], {}) for t in dims]).collect()
    sound = {t for t in dims if (f"dense:{t}", 0) in map(tuple, checked)}
    parts = [star["dim_titles"].sparkSession.createDataFrame(checked, "check string, violations bigint")]
    for child in ("fact_ratings", "bridge_title_akas", "bridge_title_names"):
        keys = {col: parent for c, col, parent in RESOLVING_KEYS if c == child}
        in_range = {col: counts[parent] for col, parent in keys.items() if parent in sound}
        if child in own_key or in_range:
            parts.append(key_violations(star[child], child, counts.get(child, 0), own_key.get(child), in_range))
        parts += [resolve_violations(star[child], child, col, star[parent])
                  for col, parent in keys.items() if parent not in sound]
    expected = expected_facts.agg(F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("_e"))
    parts.append(expected.select(
        F.lit("fact_count").alias("check"),
        F.abs(F.lit(counts["fact_ratings"]) - F.col("_e")).cast("long").alias("violations")))
    return _union(parts)


def assert_star_valid(checks: DataFrame) -> None:
    """Raise when any star check reports a violation (the checks are tiny)."""
    bad = checks.where(F.col("violations") != 0).collect()
    if bad:
        details = ", ".join(f"{r['check']}={r['violations']}" for r in bad)
        raise RuntimeError(f"star schema failed its key checks: {details}")
