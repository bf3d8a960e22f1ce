"""Column functions on odd values: tabs, no-break spaces, trailing
newlines, padded years, accented letters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vinlake import functions as vf

NBSP = " "


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value, want", [
    ("  a b  ", "a b"), ("\ta\t", "\ta\t"), (f"{NBSP}x{NBSP}", f"{NBSP}x{NBSP}"), ("   ", ""), (None, None),
])
def test_trim_strips_spaces_only(spark, value, want):
    assert one(spark, vf.trim_spaces, value) == want


@pytest.mark.parametrize("value, want", [("  ", None), ("", None), (" x ", "x"), (None, None), ("\t", "\t")])
def test_blank_to_null(spark, value, want):
    assert one(spark, vf.blank_to_null, value) == want


@pytest.mark.parametrize("value, want", [
    (" 8703.80.00 ", "87038000"), ("87038000", "87038000"), (" . ", None), ("...", None), (None, None),
])
def test_normalize_code(spark, value, want):
    assert one(spark, vf.normalize_code, value) == want


@pytest.mark.parametrize("value, want", [
    (" 2024 ", 2024), ("0999", 999), ("24", None), ("2O24", None), ("20245", None), ("2024\n", None),
    ("２０２４", None), (None, None),
])
def test_parse_year(spark, value, want):
    assert one(spark, vf.parse_year, value) == want


@pytest.mark.parametrize("value, want", [(2024, 2024), (999, None), (24, None), (None, None)])
def test_four_digit_year(spark, value, want):
    assert one(spark, vf.four_digit_year, value, "smallint") == want


@pytest.mark.parametrize("value, want", [
    ("1" * 44, True), (f" {'1' * 44} ", True), ("1" * 43, False), ("1" * 44 + "\n", False),
    ("1" * 43 + "a", False), (None, False), (f"\t{'1' * 44}", False),
])
def test_access_key(spark, value, want):
    assert one(spark, vf.is_access_key, value) is want


@pytest.mark.parametrize("value, want", [
    ("L123", "Importado"), ("a123", "Importado"), ("9123", "Nacional"), ("  9", "Nacional"),
    ("#123", None), ("É123", None), ("", None), (None, None), (f"{NBSP}9", None),
])
def test_chassis_origin(spark, value, want):
    assert one(spark, vf.chassis_origin, value) == want


@pytest.mark.parametrize("value, want", [(123, "0000000123"), (12345678901, "1234567890"), (None, None)])
def test_pad_code(spark, value, want):
    assert one(spark, lambda c: vf.pad_code(c, 10), value, "bigint") == want


def test_changed_is_null_safe(spark):
    df = spark.createDataFrame([(None, None), ("a", None), ("a", "a")], "a string, b string")
    assert [r.c for r in df.select(vf.changed("a", "b").alias("c")).collect()] == [False, True, False]
