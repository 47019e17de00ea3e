"""Run a query's DuckDB SQL over the same Parquet tables and compare the results."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import duckdb

TABLES = ["title_basics", "title_akas", "title_crew", "title_episode", "title_principals",
          "title_ratings", "rating_means", "name_basics", "staged_lines"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def is_ordered(sql: str) -> bool:
    tail = sql.strip().rsplit(")", 1)[-1]
    return re.search(r"\bORDER\s+BY\b", tail, re.IGNORECASE) is not None


def compare(spark_rows, spark_cols, sql: str, data_dir: str, ignore=()) -> list[str]:
    """Differences between Spark rows and the SQL result (empty when they agree)."""
    cols, ref = duckdb_rows(sql, data_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        problems.append(f"columns differ: spark {spark_cols} sql {cols}")
        return problems
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    a = [tuple(_norm(r[i]) for i in keep) for r in spark_rows]
    b = [tuple(_norm(r[i]) for i in keep) for r in ref]
    if is_ordered(sql):
        if a != b:
            for i, (x, y) in enumerate(zip(a, b)):
                if x != y:
                    problems.append(f"row {i}: spark {x} sql {y}")
                    break
            if len(a) != len(b):
                problems.append(f"row count: spark {len(a)} sql {len(b)}")
    else:
        ca, cb = Counter(a), Counter(b)
        if ca != cb:
            only_a = list((ca - cb).elements())[:3]
            only_b = list((cb - ca).elements())[:3]
            problems.append(f"rows: spark {len(a)} sql {len(b)}; only spark {only_a}; only sql {only_b}")
    return problems
