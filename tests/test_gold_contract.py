"""Declared widths of gold stop a stage as a whole, and user names are
stored as given."""

import pytest
from pyspark.sql import functions as F

from vinlake.plans.enrichment import enrich_gold
from vinlake.plans.gold import load_gold
from vinlake.plans.gold_reports import gold_contract_violations
from vinlake.plans.runs import RunContext, StageError
from vinlake.plans.silver import load_silver
from vinlake.sources.tables import TableStore

USER = "CORP\\nina o'hara"


def test_user_names_are_stored_as_given(spark, sf0001):
    store = TableStore.scratch(spark, seed_dir=sf0001)
    load_silver(store, RunContext(USER))
    load_gold(store, RunContext(USER))
    for table in ("invoice_silver", "vehicle_gold"):
        assert store.read(table).where(F.col("usuario") == USER).count() > 0


@pytest.mark.parametrize("stage, table, column", [
    (load_gold, "invoice_silver", "material"), (enrich_gold, "plant_codes", "plant_description")])
def test_too_wide_text_fails_the_stage(spark, sf0001, stage, table, column):
    store = TableStore.scratch(spark, seed_dir=sf0001)
    store.publish(table, store.read(table).withColumns({column: F.repeat(F.lit("x"), F.lit(300)),
                                                        **({"dt_carga": F.lit("2025-02-01").cast("timestamp_ntz")}
                                                           if table == "invoice_silver" else {})}))
    before = store.current_path("vehicle_gold")
    with pytest.raises(StageError):
        stage(store, RunContext("tester"))
    assert store.current_path("vehicle_gold") == before
    assert store.read_log().where("execution_status = 'ERROR' AND executed_by = 'tester'").count() == 1


def test_report_names_every_broken_rule(spark, sf0001, tmp_path):
    """A gold row too wide, one without its invoice and one stored twice, made
    up for the test, are reported, and nothing else is."""
    source = TableStore(spark, str(tmp_path / "unused"), sf0001)
    for name in ("invoice_silver", "dealer_stores", "payment_terms", "plant_codes", "order_types"):
        df = source.read(name)
        (df.limit(0) if name == "invoice_silver" else df).write.parquet(f"{tmp_path}/{name}.parquet")
    gold = source.read("vehicle_gold")
    wide, bare, twice = [r.id for r in gold.select("id").orderBy("id").limit(3).collect()]
    broken = gold.withColumns({
        "usuario": F.when(F.col("id") == wide, F.repeat(F.lit("u"), F.lit(101))).otherwise(F.col("usuario")),
        "invoice_number": F.when(F.col("id") != bare, F.col("invoice_number"))})
    twin = gold.where(F.col("id") == twice).withColumns({"id": F.lit(-1).cast("long"), "chassis_serial_number": F.lower("chassis_serial_number")})
    broken.unionByName(twin).write.parquet(f"{tmp_path}/vehicle_gold.parquet")
    assert {tuple(r) for r in gold_contract_violations(spark, str(tmp_path)).collect()} == {
        (wide, "usuario", "width", 101), (bare, "invoice_number", "not_null", None),
        (twice, "chassis_serial_number", "unique", None), (-1, "chassis_serial_number", "unique", None)}
    assert gold_contract_violations(spark, sf0001).count() == 0


def test_checks_add_no_scan_and_no_join(spark, sf0001, monkeypatch):
    """Enrichment counts and checks in one pass that joins each lookup once."""
    store, plans = TableStore.scratch(spark, seed_dir=sf0001), []
    frame = type(spark.range(1))
    first = frame.first
    monkeypatch.setattr(frame, "first", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or first(df))
    enrich_gold(store, RunContext("tester"))
    passes = [p for p in plans if "Join LeftOuter" in p]
    assert len(passes) == 1 and passes[0].count("Join LeftOuter") == 4
