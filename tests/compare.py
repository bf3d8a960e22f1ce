"""Order-insensitive comparison of query results with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("invoice_raw", "invoice_silver", "vehicle_gold", "gold_snapshots", "run_log", "cfop_codes", "ncm_codes",
          "dealer_stores", "payment_terms", "plant_codes", "order_types")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001")).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    columns, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns], (spark_df.columns, columns)
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(expected)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing, e.g. {missing}; "
                             f"{sum((got - want).values())} unexpected, e.g. {extra}")
