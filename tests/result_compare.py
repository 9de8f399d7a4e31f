"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

SOURCE_TABLES = ("rating_log", "rating_lines", "movie_lines", "rating_sheets")


def duckdb_result(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> list[tuple]:
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for v in row:
            if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
                vals.append(None)
            elif isinstance(v, pd.Timestamp):
                ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
                vals.append(ts.value // 1000)
            elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
                vals.append(v.item())
            else:
                vals.append(v)
        out.append(tuple(vals))
    return out


def _key(row: tuple):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the expected rows (as multisets)."""
    got_pd = spark_df.toPandas()
    problems = []
    if list(got_pd.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got_pd.columns)} != {list(expected.columns)}")
        return problems
    got = sorted(_normalize(got_pd), key=_key)
    want = sorted(_normalize(expected), key=_key)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            problems.append(f"row differs: {g} != {w}")
            if len(problems) > 5:
                break
    return problems
