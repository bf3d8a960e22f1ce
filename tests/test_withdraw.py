"""Withdrawing an extract file: what must hold afterwards, and a replacement that must fail."""

import pytest
from compare import normalize
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.plans.gold import load_gold
from vinlake.plans.runs import RunContext, StageError
from vinlake.plans.silver import load_silver
from vinlake.plans.withdraw import withdraw_extract_file
from vinlake.sources.tables import TableStore

BAD, GOOD = "/extracts/bad.csv", "/extracts/good.csv"  # made up for the test
CONTEXT = RunContext("tester")


def rows(df, *without):
    return normalize(map(tuple, df.select([c for c in df.columns if c not in without]).collect()))


@pytest.fixture
def store(spark, sf0001):
    """Silver and gold loaded from an extract whose last rows came twice: a
    good version of each invoice, then a bad one with another price."""
    source = TableStore.scratch(spark, seed_dir=sf0001)
    load_silver(source, CONTEXT)
    kept = source.read("invoice_silver").orderBy("id").select(F.col("id_bronze").alias("id")).limit(60)
    raw = source.read("invoice_raw").join(kept, "id", "left_semi").dropDuplicates(["id"]).select(schemas.RAW_SCHEMA.fieldNames())
    good = raw.withColumn("source_file", F.lit(GOOD))
    bad = good.where(F.col("id") % 3 != 0).withColumns({
        "id": F.col("id") + 10**6, "total_amount": F.lit(1).cast("decimal(15,2)"), "source_file": F.lit(BAD),
        "dt_carga": F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")})
    only_bad = bad.withColumns({"id": F.col("id") + 10**6, "chave_de_acesso": F.concat(F.lit("9"), F.substring(F.trim("chave_de_acesso"), 2, 43)),
                                "chassis_serial_number": F.concat(F.lit("Z"), F.substring(F.trim("chassis_serial_number"), 2, 16))})
    seeded = TableStore.scratch(spark, seed_dir=sf0001, seed_tables={
        "cfop_codes", "ncm_codes", "dealer_stores", "payment_terms", "plant_codes", "order_types"})
    seeded.publish("invoice_raw", good.unionByName(bad).unionByName(only_bad))
    load_silver(seeded, CONTEXT)
    load_gold(seeded, CONTEXT)
    return seeded


def test_nothing_of_the_file_is_left(spark, store):
    before = store.read("vehicle_gold").select("id", "chassis_serial_number")
    assert store.read("invoice_silver").where(F.col("source_file") == BAD).count() > 0
    withdraw_extract_file(store, BAD, CONTEXT)
    silver, gold = store.read("invoice_silver"), store.read("vehicle_gold")
    assert silver.where(F.col("source_file") == BAD).count() == gold.where(F.col("source_file") == BAD).count() == 0

    never = TableStore.scratch(spark, seed_dir=store.seed_dir, seed_tables=store.seed_tables)
    never.publish("invoice_raw", store.read("invoice_raw").where(F.col("source_file") == GOOD))
    load_silver(never, CONTEXT)
    load_gold(never, CONTEXT)
    stamps = ("id", "id_silver", "id_execucao", "dt_carga_gold")
    assert rows(silver, *stamps) == rows(never.read("invoice_silver"), *stamps)
    assert rows(gold, *stamps) == rows(never.read("vehicle_gold"), *stamps)
    assert gold.join(before, ["id", "chassis_serial_number"]).count() == gold.count()


def test_a_replacement_that_cannot_be_stored_changes_nothing(store):
    raw = store.read("invoice_raw")
    store.show_as("invoice_raw", raw.withColumn("material", F.when(F.col("source_file") == GOOD, F.repeat(F.lit("x"), F.lit(300)))
                                                .otherwise(F.col("material"))))
    before = [store.current_path(t) for t in ("invoice_silver", "vehicle_gold")]
    with pytest.raises(StageError, match="material width"):
        withdraw_extract_file(store, BAD, CONTEXT)
    assert [store.current_path(t) for t in ("invoice_silver", "vehicle_gold")] == before
    assert store.read_log().where("execution_status = 'ERROR'").count() == 1
