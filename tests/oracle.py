"""Compare a Spark job with a DuckDB query over the same Parquet tables."""

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None).astype("datetime64[us]")
        elif s.dtype == object and s.dropna().map(lambda v: hasattr(v, "year") and not isinstance(v, str)).all() \
                and s.notna().any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("int64")
        elif s.dtype == object and s.map(lambda v: isinstance(v, (list, tuple, np.ndarray))).any():
            out[c] = s.map(lambda v: None if v is None else tuple(round(float(x), 9) if isinstance(x, float) else x
                                                               for x in v))
    return out


def _sort_key(df: pd.DataFrame) -> list:
    keys = []
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keys.append(s.map(lambda v: None if pd.isna(v) else float(f"{v:.6g}")).astype(object).astype(str))
        else:
            keys.append(s.astype(str))
    return keys


def assert_frames_match(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    left, right = _normalise(left), _normalise(right)
    lk = pd.DataFrame({i: k for i, k in enumerate(_sort_key(left))})
    rk = pd.DataFrame({i: k for i, k in enumerate(_sort_key(right))})
    left = left.iloc[lk.sort_values(list(lk.columns)).index].reset_index(drop=True)
    right = right.iloc[rk.sort_values(list(rk.columns)).index].reset_index(drop=True)
    for c in left.columns:
        a, b = left[c], right[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rel, atol=abs_) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first {a[bad[0]]} vs {b[bad[0]]}"
        else:
            sa = a.astype(object).where(a.notna(), None)
            sb = b.astype(object).where(b.notna(), None)
            diff = [(x, y) for x, y in zip(sa, sb) if not (x == y or (x is None and y is None)
                                                             or (isinstance(x, float) and isinstance(y, float)
                                                                 and math.isnan(x) and math.isnan(y)))]
            assert not diff, f"column {c}: {len(diff)} mismatches, first {diff[0]}"


def assert_matches_sql(df, sql: str, data_dir: str, **tol):
    left = df.toPandas()
    right = duckdb_frame(sql, data_dir)
    assert_frames_match(left, right, **tol)
