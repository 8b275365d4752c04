"""Comparison helpers: Spark results against DuckDB reference SQL."""

import math
import os

import duckdb
import pandas as pd

def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


TABLES = ("host_log", "evtx_export", "playbook_capture", "apt_capture", "feature_feed", "intrusion_log")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, digits)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, digits=6):
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v, digits) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same_rows(spark_df, sql: str, data_dir: str, digits=6, columns=True):
    got_pdf = spark_df.toPandas()
    want_pdf = duck(data_dir).sql(sql).df()
    if columns:
        assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    got = sorted(rows_of(got_pdf, digits), key=_key)
    want = sorted(rows_of(want_pdf[list(want_pdf.columns)], digits), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
