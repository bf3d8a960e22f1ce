"""Packed rows come back as they were, and wide rows are shuffled packed."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.operators.dedup import latest_per_key
from vinlake.operators.diff import snapshot_changes
from vinlake.operators.merge import presence_merge
from vinlake.operators.packing import packed, unpacked
from vinlake.plans.silver import keyed_batch
from vinlake.sources.tables import literal_frame

# Made-up texts that hold the marks of the packed form.
ODD = [None, "", " ", "a", "\x01", "\x02", "\x02a", "\x02b", "\x01\x02", "\x02\x01b", "\x02\x02", "ação\n\t,\"'\\", "1|2"]


def test_every_value_comes_back(spark):
    rows = [(i, a, b, Decimal("1.50"), datetime.date(2024, 1, 2), None) for i, (a, b) in enumerate((a, b) for a in ODD for b in ODD)]
    df = spark.createDataFrame(rows, "id long, a string, b string, c decimal(5,2), d date, e string")
    values = ["a", "c", "b", "d", "e"]
    some = df.select("id", F.when(F.col("id") > 0, packed(df, values)).alias("row")).repartition(3, "id")
    got = {r.id: r.row for r in unpacked(some, {"row": (df.schema, values)}).collect()}
    assert got.pop(0) is None
    assert {i: tuple(r) for i, r in got.items()} == {i: (a, c, b, d, e) for i, a, b, c, d, e in rows if i}


def shuffled(df, at: str) -> str:
    """The part of a plan below the step that shuffles."""
    return df._jdf.queryExecution().analyzed().toString().partition(at)[2]


def test_merges_shuffle_packed_rows(spark):
    silver, raw = (literal_frame(spark, s, []) for s in (schemas.SILVER_SCHEMA, schemas.RAW_SCHEMA))
    assert "_texts" in shuffled(presence_merge(silver, silver, "chave_de_acesso"), "Join FullOuter")
    assert "_texts" in shuffled(keyed_batch(raw.withColumn("is_valid", F.col("id") > 0)), "Aggregate")


def test_comparisons_of_snapshots_shuffle_packed_rows(spark):
    gold = literal_frame(spark, schemas.GOLD_SCHEMA, [])
    assert "_texts" in shuffled(snapshot_changes(gold, gold, "id", ["material", "division"]), "Join FullOuter")


def test_the_latest_rows_of_keys_are_shuffled_packed(spark):
    wide = spark.range(2).select(F.lit("a").alias("key"), "id", *[F.lit("b").alias(f"text_{i}") for i in range(8)])
    latest = latest_per_key(wide, {"_k": F.col("key")}, [F.col("id")])
    assert "_texts" in shuffled(latest, "Aggregate")
    assert [tuple(r) for r in latest.collect()] == [("a", "a", 1, *"bbbbbbbb")]
