"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["crawl_pages", "recipe_docs", "chat_events", "rating_log", "profiles", "detector_logs",
          "recipe_groups", "ingredient_codes", "lexicon"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=cols) if cols else pd.DataFrame()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: repr(t))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    rows = [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]
    return cols, sorted(rows, key=lambda t: repr(t))


def assert_same(sdf, expected: pd.DataFrame, show: int = 5) -> None:
    cols, got = spark_rows(sdf)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    want = rows_of(expected, cols)
    if got != want:
        g, w = set(got), set(want)
        extra, missing = sorted(g - w, key=repr)[:show], sorted(w - g, key=repr)[:show]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
