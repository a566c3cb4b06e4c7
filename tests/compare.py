"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SHOP_TABLES = ["products", "customers", "zip_regions", "promotions", "shop_orders", "order_lines", "payments",
               "shipments", "order_returns", "reviews", "inventory", "web_traffic"]


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_path: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_path}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None = None, rel: float = 1e-6,
                abs_tol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows, doubles within tolerance."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs reference {len(expected)}"
    order = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    g = sorted(rows_of(got, cols), key=lambda r: _key([r[i] for i in order]))
    e = sorted(rows_of(expected, cols), key=lambda r: _key([r[i] for i in order]))
    for gr, er in zip(g, e):
        for c, a, b in zip(cols, gr, er):
            assert _close(a, b, rel, abs_tol), f"column {c}: spark {a!r} vs reference {b!r} in row {gr}"
