"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "order_facts",
    "order_feed",
    "territories",
    "product_catalog",
    "channel_terms",
    "rep_roster",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _key(row):
    return tuple((v is None, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck_rows, columns=None):
    a = normalise(spark_rows)
    b = normalise(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb), f"column counts differ at row {i}"
        for j, (x, y) in enumerate(zip(ra, rb)):
            name = columns[j] if columns else j
            if isinstance(x, float) and isinstance(y, (int, float)):
                assert math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-9), f"row {i} col {name}: {x} != {y}\n{ra}\n{rb}"
            else:
                assert x == y, f"row {i} col {name}: {x!r} != {y!r}\n{ra}\n{rb}"


def compare(df, sql: str, data_dir: str):
    con = duck(data_dir)
    duck_rows = con.execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], duck_rows, df.columns)
