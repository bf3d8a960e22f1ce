"""A silver load shuffles keys and ids of stored rows, and keeps the rows it does not replace."""

import datetime

import pytest
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.plans import silver
from vinlake.plans.runs import RunContext, fixed_clock
from vinlake.sources.tables import TableStore, literal_frame

DAY = datetime.datetime(2024, 1, 2)


def rows(spark, schema, values):
    return literal_frame(spark, schema, [tuple(v.get(f.name) for f in schema.fields) for v in values])


def invoice(key, **more):
    """A made-up invoice that passes every rule."""
    return {"chave_de_acesso": key, "chassis_serial_number": "9" * 17, "invoice_number": "1", "cfop": "5102", "ncm": "8703",
            "issuance_date": DAY.date(), "dt_carga": DAY, **more}


@pytest.mark.parametrize("replaced", [1, 3])
def test_rows_without_a_winner_stay(spark, tmp_path, monkeypatch, replaced):
    keys = [str(i) * 44 for i in range(1, 6)]
    store = TableStore(spark, str(tmp_path))
    stored = [invoice(k, id=i, id_bronze=i, id_execucao=7, usuario="before", material=f"old {i}")
              for i, k in enumerate([*keys[:4], None], 1)]
    store.publish("invoice_silver", rows(spark, schemas.SILVER_SCHEMA, stored))
    store.publish("invoice_raw", rows(spark, schemas.RAW_SCHEMA, [
        invoice(k, id=10 + i, material="new") for i, k in enumerate([*keys[:replaced], keys[4]])]))
    store.publish("cfop_codes", rows(spark, schemas.TABLE_SCHEMAS["cfop_codes"], [{"cfop": "5102", "cfop_car": "YES", "ativo": 1}]))
    store.publish("ncm_codes", rows(spark, schemas.TABLE_SCHEMAS["ncm_codes"], [{"ncm": "8703", "ativo": 1}]))
    merged_with, merge = [], silver.merge_with_prior
    monkeypatch.setattr(silver, "merge_with_prior", lambda batch, prior: merged_with.extend(prior.columns) or merge(batch, prior))

    silver.load_silver(store, RunContext("after", fixed_clock(DAY)))

    assert "material" not in merged_with
    got = {r.id: (r.chave_de_acesso, r.material, r.usuario, r.id_execucao == 7) for r in store.read("invoice_silver").collect()}
    new = {i: (keys[i - 1], "new", "after", False) for i in range(1, replaced + 1)}
    assert got == {**{r["id"]: (r["chave_de_acesso"], r["material"], "before", True) for r in stored}, **new,
                   6: (keys[4], "new", "after", False)}
    assert store.read("invoice_silver").where(F.col("id_execucao") == 7).count() == 5 - replaced
