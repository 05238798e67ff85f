"""Compare a Spark DataFrame with the rows a DuckDB statement returns over the source tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = (
    "feed_catalog teams players games plays player_weeks injuries snap_counts "
    "qbr_ratings rosters depth_charts draft_picks"
).split()


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(spark_df, con, sql: str) -> tuple[bool, str]:
    """Multiset comparison, columns matched by name (order is free)."""
    rel = con.sql(sql)
    cols = rel.columns
    missing = [c for c in cols if c not in spark_df.columns]
    extra = [c for c in spark_df.columns if c not in cols]
    if missing or extra:
        return False, f"columns differ: missing {missing}, extra {extra}"
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()), key=_key)
    if expected == got:
        return True, f"{len(got)} rows"
    if len(expected) != len(got):
        return False, f"row counts differ: expected {len(expected)}, got {len(got)}"
    diffs = [(e, g) for e, g in zip(expected, got) if e != g][:2]
    return False, f"values differ, first: {diffs}"
