"""Compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("raw_events", "late_events", "event_lines", "input_files")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        s = s.dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s
        return s.astype("datetime64[us]").astype("string")
    if s.dtype == object:
        sample = s.dropna()
        if len(sample) and hasattr(sample.iloc[0], "isoformat"):
            return pd.to_datetime(s).astype("datetime64[us]").astype("string")
        if len(sample) and isinstance(sample.iloc[0], (list, np.ndarray)):
            return s.map(lambda v: None if v is None else "|".join(map(str, v)))
    if pd.api.types.is_bool_dtype(s) or s.dtype == object:
        return s.astype("string")
    if pd.api.types.is_integer_dtype(s):
        return s.astype("Float64")
    if pd.api.types.is_float_dtype(s):
        return s.astype("Float64")
    return s


def assert_same(spark_df, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a = got.apply(_norm)
    b = expected.apply(_norm)
    floats = [c for c in a.columns if a[c].dtype == "Float64" and not _all_whole(a[c], b[c])]
    keys = [c for c in a.columns if c not in floats]
    a = a.sort_values(keys + floats, na_position="first").reset_index(drop=True)
    b = b.sort_values(keys + floats, na_position="first").reset_index(drop=True)
    for c in a.columns:
        if c in floats:
            x = a[c].to_numpy(dtype=float, na_value=np.nan)
            y = b[c].to_numpy(dtype=float, na_value=np.nan)
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {list(zip(x[~ok][:5], y[~ok][:5]))}"
        else:
            diff = ~((a[c] == b[c]).fillna(False) | (a[c].isna() & b[c].isna()))
            assert not diff.any(), f"{c}: {list(zip(a[c][diff][:5], b[c][diff][:5]))}"


def _all_whole(x: pd.Series, y: pd.Series) -> bool:
    v = pd.concat([x, y]).dropna().to_numpy(dtype=float)
    return bool(np.all(np.mod(v, 1) == 0))
