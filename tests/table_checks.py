"""Comparing Spark results with DuckDB over the same tables.

Test tables come from the folder named by the TEST_DATA_DIR environment
variable (holding sf0.001, sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["encounters", "diagnoses", "vitals", "source_files", "dispositions"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else list(v)
        return "|".join("" if x is None else str(x) for x in items)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat(sep=" ") if hasattr(v, "tzinfo") else v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalize(rows: list[tuple]) -> list[tuple]:
    normed = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = [tuple(r) for r in rel.fetchall()]
    con.close()
    return cols, normalize(rows)


def assert_same(df, sql: str, folder: str) -> None:
    cols, expected = duck_rows(sql, folder)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"first differing row:\n spark {a}\n sql   {b}"
