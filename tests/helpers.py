"""Comparison helpers: a Spark result against DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("invoice_events", "interventions", "subcontractors")


def duck_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 2)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalised_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in pdf.itertuples(index=False)]


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False) -> None:
    """Equal as multisets (money rounded to cents); also in order when ``ordered``."""
    got = spark_df.toPandas()
    want = duck_rows(sql, data_dir)
    assert list(got.columns) == list(want.columns)
    g, w = normalised_rows(got), normalised_rows(want)
    extra = list((Counter(g) - Counter(w)).elements())[:5]
    missing = list((Counter(w) - Counter(g)).elements())[:5]
    assert not extra and not missing, f"extra {extra} missing {missing}"
    if ordered:
        assert g == w
