"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import pandas as pd


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def spark_rows(df) -> list:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(pdf: pd.DataFrame) -> list:
    return [tuple(norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]


def assert_same(spark_df, duck_pdf: pd.DataFrame, ordered: bool = False, rel: float = 1e-9):
    assert list(spark_df.columns) == list(duck_pdf.columns)
    a, b = spark_rows(spark_df), duck_rows(duck_pdf)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
