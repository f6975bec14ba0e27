"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "odi_matches_data", "odi_batting_card", "odi_bowling_card", "odi_fow_card",
    "odi_partnership_card", "players_info", "landing_files", "odi_deliveries",
)


def duckdb_rows(folder: str, sql: str, models: str | None = None):
    """Run ``sql`` over the tables of ``folder``, and over the models stored in the folder ``models``."""
    con = duckdb.connect()
    for name in os.listdir(models) if models else ():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{models}/{name}/*.parquet')")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10] if type(v).__name__ == "date" else v.isoformat()
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, folder: str, sql: str, limit: int = 5, models: str | None = None):
    """Return a list of differences (empty when the results are equal as multisets)."""
    spark_cols = df.columns
    cols, expected = duckdb_rows(folder, sql, models)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        problems.append(f"columns differ: spark={spark_cols} sql={cols}")
        return problems
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        problems.append(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                        f"only in spark {extra}; only in sql {missing}")
    return problems
