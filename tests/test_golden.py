"""Hand-made scenario over three full refreshes, and single-rule cases.

All rows here are made up for the tests: access keys are zero-padded
numbers, chassis are short patterns, and the lookups are tiny.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.plans.runs import RunContext, StageError, fixed_clock
from vinlake.plans.silver import load_silver
from vinlake.sources.tables import TableStore

VA, VB, VC, VD = "L0000000000000001", "90000000000000002", "L0000000000000003", "#0000000000000004"
FIRST, SECOND = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
CLOCK = dt.datetime(2024, 3, 3)


def key(n: int) -> str:
    return str(n).zfill(44)


def raw_row(id_, chave, chassis, invoice, loaded=FIRST, **over):
    row = {c: None for c in schemas.RAW_SCHEMA.fieldNames()}
    row.update(id=id_, chave_de_acesso=chave, chassis_serial_number=chassis, invoice_number=invoice,
               cfop="5102", ncm="8703.80.00", ship_to_party_code="0000000123", payment_condition="Z001",
               plant_code="P1", division="F", total_amount=Decimal("100.00"),
               issuance_date=dt.date(2024, 1, 10), dt_carga=loaded)
    row.update(over)
    return row


SCENARIO = [
    raw_row(1, key(1), VA, "100"),
    raw_row(2, f"  {key(1)} ", VA, "100"),
    raw_row(3, key(2), VA, "99"),
    raw_row(4, key(3), VB, "200", issuance_date=dt.date(2024, 1, 5), payment_condition="-", division="O"),
    raw_row(5, key(4), VB, "201", issuance_date=dt.date(2024, 1, 20), ship_to_party_code="CBYDBR08"),
    raw_row(6, key(5), VC, "300", ship_to_party_code=" "),
    raw_row(7, key(6), VA[:16], "301"),
    raw_row(8, "1" * 43, VC, "1"),
    raw_row(9, key(10), VC, "1", cfop="5949"),
    raw_row(10, key(11), VC, "1", ncm="8708.99.90"),
    raw_row(11, key(12), "  ", "1"),
    raw_row(12, key(13), VC, "1", issuance_date=None),
    raw_row(13, key(14), VC, ""),
    raw_row(14, None, VC, "1"),
    raw_row(15, key(3), VB, "200", SECOND, issuance_date=dt.date(2024, 1, 5), ship_to_party_code="CBYDBR70"),
    raw_row(16, key(7), VA, "101", SECOND, issuance_date=dt.date(2024, 2, 1), ship_to_party_code="0000000999"),
    raw_row(17, key(8), VD, "400", SECOND),
    raw_row(18, key(1), VA, "100", SECOND, cfop="5949"),
]

LOOKUPS = {
    "cfop_codes": [("5102", 1, "Yes"), ("6102", 1, "Yes"), ("5949", 1, "No"), ("6108", 0, "Yes")],
    "ncm_codes": [("8703.80.00", 1), ("8708.99.90", 0)],
    "dealer_stores": [(123, "Opened Store", "Store A", "Group A"), (999, "Closed Store", "Store Z", "Group Z")],
    "payment_terms": [("Z001", "Cash"), ("Z002", "30 days"), ("Z003", "60 days"), ("Z004", "-"),
                      ("Z005", ""), ("-", "Unset")],
    "plant_codes": [(f"P{i}", f"NATION_{i}") for i in range(25)],
    "order_types": [("F", "Retail"), ("O", "-"), ("P", "")],
}


def new_store(spark, rows, lookups=None) -> TableStore:
    store = TableStore.scratch(spark, prefix="vinlake-test")
    store.publish("invoice_raw", spark.createDataFrame(rows, schemas.RAW_SCHEMA))
    for name, data in (lookups or LOOKUPS).items():
        store.publish(name, spark.createDataFrame(data, schemas.TABLE_SCHEMAS[name]))
    return store


def counters(summary, names):
    row = summary.first()
    return tuple(row[n] for n in names)


LOAD = ("source_rows", "selected_rows", "inserted_rows", "updated_rows", "rejected_rows")
ENRICH = ("dealer_updated_rows", "payment_updated_rows", "plant_updated_rows",
          "origem_chassi_updated_rows", "division_updated_rows")


def test_wide_winner_fails_the_whole_silver_load(spark):
    store = new_store(spark, SCENARIO[:14])
    ctx = RunContext("tester", fixed_clock(CLOCK))
    load_silver(store, ctx)
    before = store.current_path("invoice_silver")
    bad = SCENARIO[:14] + [raw_row(99, key(99), VA + "X", "1", SECOND)]
    store.publish("invoice_raw", spark.createDataFrame(bad, schemas.RAW_SCHEMA))
    with pytest.raises(StageError, match="silver contract"):
        load_silver(store, ctx)
    assert store.current_path("invoice_silver") == before
    last = store.read_log().orderBy(F.col("id_execution").desc(), F.col("execution_status")).first()
    assert last.execution_status == "ERROR" and last.selected_rows == 7 and last.inserted_rows == 1


def test_access_key_resent_with_other_chassis(spark, tmp_path):
    from vinlake.plans.silver_reports import access_key_chassis_changes
    rows = [raw_row(1, key(1), VA, "1"), raw_row(2, key(1), VB.lower(), "1", SECOND),
            raw_row(3, key(1), VB, "1", SECOND + dt.timedelta(hours=1)),
            raw_row(4, key(2), VC, "2"), raw_row(5, key(2), VC.lower(), "2", SECOND),
            raw_row(6, key(3), VA, "3"), raw_row(7, key(3), VD, "3", SECOND, cfop="5949")]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, schemas.RAW_SCHEMA).write.parquet(f"{folder}/invoice_raw.parquet")
    for name in ("cfop_codes", "ncm_codes"):
        spark.createDataFrame(LOOKUPS[name], schemas.TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    got = [(r.access_key, r.chassis_keys, r.chassis, r.versions) for r in access_key_chassis_changes(spark, folder).collect()]
    assert got == [(key(1), 2, sorted([VA, VB]), 3)]


def test_similar_names_of_common_words(spark):
    from vinlake.plans.enrichment_reports import _same_name
    # Names are made up for the test; every word of the first is in others too.
    names = ["Ipe Mobilidade Curitiba", "Ipe Sul", "Mobilidade Norte", "Curitiba Leste", None, "Ltda"]
    dealers = spark.createDataFrame(list(enumerate(names)), "dealer_key int, store_name_crm string")
    codes = spark.createDataFrame([("A", "Ipe Mobilidade Curitiba Centro"), ("B", "Ipe Norte"), ("C", None)],
                                  "ship_to_party_code string, ship_to_party_name string")
    assert [(r.ship_to_party_code, r.dealer_key, round(r.strength, 3)) for r in _same_name(codes, dealers).collect()] == [("A", 0, 0.525)]


def test_dealer_match_suggestions(spark, tmp_path):
    from vinlake.plans.enrichment_reports import dealer_match_suggestions
    gold_rows = []
    # Names and tax ids are made up for the test.
    for i, (ship_to, name, tax_id) in enumerate([
            ("123", None, None), ("00000000456", None, None), ("X9", "LOJA NÓRTE LTDA", None),
            ("0000000123", None, "11"), ("777", None, None), ("X8", "Outra Loja", "11"),
            ("0123", "Loja Centro S.A.", "11")], start=1):
        row = {c: None for c in schemas.GOLD_SCHEMA.fieldNames()}
        row.update(id=i, id_silver=i, chassis_serial_number=f"L{i:016d}", invoice_number=str(i),
                   chave_de_acesso=key(i), issuance_date=dt.date(2024, 1, 1), dt_carga_gold=CLOCK,
                   id_execucao=1, usuario="tester", ship_to_party_code=ship_to, ship_to_party_name=name,
                   ship_to_party_cnpj=tax_id)
        gold_rows.append(row)
    dealers = [(123, "Opened Store", "Loja Centro", "Grupo A"), (456, "Opened Store", "Loja Sul", "Grupo B"),
               (789, "Opened Store", "Loja Norte", "Grupo C"), (777, "Closed Store", "Loja Fechada", "Grupo D")]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(gold_rows, schemas.GOLD_SCHEMA).write.parquet(f"{folder}/vehicle_gold.parquet")
    spark.createDataFrame(dealers, schemas.DEALER_SCHEMA).write.parquet(f"{folder}/dealer_stores.parquet")
    for name in ("payment_terms", "plant_codes", "order_types"):
        spark.createDataFrame(LOOKUPS[name], schemas.TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    found = dealer_match_suggestions(spark, folder).collect()
    got = {(r.ship_to_party_code, r.dealer_key): (r.rules, r.score) for r in found}
    assert len(got) == len(found)
    assert got == {("123", "0000000123"): (["code"], 0.9), ("00000000456", "0000000456"): (["code"], 0.9),
                   ("X9", "0000000789"): (["name"], 0.7), ("X8", "0000000123"): (["tax_id"], 0.8),
                   ("0123", "0000000123"): (["code", "name", "tax_id"], 0.994)}
