"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql.types import IntegralType

TABLES = ["meter_readings", "raw_messages", "power_points", "point_writes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _sort_text(v) -> str:
    """Text that sorts a whole number alike whether one side holds it as an integer or a float."""
    return str(float(v)) if isinstance(v, int) and not isinstance(v, bool) else str(v)


def _exact_integers(pdf: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    """Integer columns with nulls, which pandas holds as floats, as integers again."""
    for c in names:
        if pd.api.types.is_float_dtype(pdf[c].dtype):
            pdf[c] = pdf[c].astype("Int64")
    return pdf


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    pdf = _exact_integers(sdf.toPandas(), [f.name for f in sdf.schema if isinstance(f.dataType, IntegralType)])
    return list(pdf.columns), normalise(pdf)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    result = duck(folder).execute(sql)
    integers = [c[0] for c in result.description if str(c[1]) in ("BIGINT", "INTEGER")]
    pdf = _exact_integers(result.df(), integers)
    for c in pdf.columns:
        if isinstance(pdf[c].dtype, pd.DatetimeTZDtype):
            pdf[c] = pdf[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return list(pdf.columns), normalise(pdf)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    return False


def assert_same(sdf, folder: str, sql: str) -> None:
    scols, srows = spark_rows(sdf)
    dcols, drows = duck_rows(folder, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: {len(srows)} vs {len(drows)}"
    bad = [(a, b) for a, b in zip(srows, drows) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
