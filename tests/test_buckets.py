"""Silver and gold are rewritten only where a load changes a row, and a load
that stops half-way changes nothing that readers see."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from compare import normalize
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.operators.merge import with_new_ids
from vinlake.plans.enrichment import enrich_gold
from vinlake.plans.gold import load_gold
from vinlake.plans.runs import RunContext, StageError
from vinlake.plans.silver import load_silver
from vinlake.sources.tables import BUCKET_LIST, TableStore

CONTEXT = RunContext("tester", run_id=900_000)


def local(path):
    return path.removeprefix("file:")


def folders(store, name):
    return json.loads(Path(local(store.current_path(name)), BUCKET_LIST).read_text())["folders"]


def rows(df):
    return normalize(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    store = TableStore.scratch(spark, seed_dir=sf0001)
    load_silver(store, RunContext("tester"))
    load_gold(store, RunContext("tester"))
    enrich_gold(store, RunContext("tester"))
    return store


def test_buckets_hold_the_whole_table(loaded):
    silver = loaded.read("invoice_silver")
    assert len(folders(loaded, "invoice_silver")) == loaded.buckets
    assert silver.columns == schemas.SILVER_SCHEMA.fieldNames()
    part = loaded.read("invoice_silver", buckets=[2, 5])
    assert rows(part) == rows(silver.where(loaded.bucket("chave_de_acesso").isin(2, 5)))
    assert loaded.top_id("invoice_silver") == silver.agg(F.max("id")).first()[0]
    assert loaded.top_id("vehicle_gold") == loaded.read("vehicle_gold").agg(F.max("id")).first()[0]


def test_unchanged_gold_is_not_written(loaded):
    load_gold(loaded, RunContext("tester"))
    enrich_gold(loaded, RunContext("tester"))
    before = loaded.current_path("vehicle_gold")
    load_gold(loaded, RunContext("tester"))
    enrich_gold(loaded, RunContext("tester"))
    assert loaded.current_path("vehicle_gold") == before


def test_a_write_that_stops_before_its_list_is_not_read(loaded, monkeypatch):
    before, content = loaded.current_path("invoice_silver"), rows(loaded.read("invoice_silver"))

    def stop(path, text):
        raise OSError("stopped on purpose")

    monkeypatch.setattr(loaded._fs, "commit_text", stop)
    with pytest.raises(OSError):
        load_silver(loaded, RunContext("tester"))
    monkeypatch.undo()
    assert loaded.current_path("invoice_silver") == before and rows(loaded.read("invoice_silver")) == content
    load_silver(loaded, RunContext("tester"))
    assert loaded.current_path("invoice_silver") != before


def test_superseded_folders_are_those_no_reader_needs(loaded):
    root = Path(local(loaded.root), "invoice_silver")
    used = {str(root / f) for f in folders(loaded, "invoice_silver").values()}
    old = [local(path) for path in loaded.superseded("invoice_silver")]
    assert old and not [o for o in old for u in used if u.startswith(o)]
    every = {str(p) for p in root.glob("v*/rows/bucket=*")}
    assert all(e in used or any(e.startswith(o) for o in old) for e in every)


@pytest.mark.parametrize("stage, table", [(load_silver, "invoice_silver"), (load_gold, "vehicle_gold"),
                                          (enrich_gold, "vehicle_gold")])
def test_a_repeated_key_fails_the_stage(spark, sf0001, stage, table):
    """A stored row is doubled under another id, its key in other case."""
    store = TableStore.scratch(spark, seed_dir=sf0001)
    stored = store.read(table)
    if table == "vehicle_gold":  # leave both stages something to write
        stored = stored.withColumns({"origem_chassi": F.lit(None).cast("string"), "id_silver": F.lit(0).cast("long")})
    twin = stored.orderBy("id").limit(1).withColumns(
        {"id": F.lit(10**9).cast("long"), "chassis_serial_number": F.lower("chassis_serial_number")})
    store.publish(table, stored.unionByName(twin))
    before = store.current_path(table)
    with pytest.raises(StageError, match="key|vehicles"):
        stage(store, RunContext("tester"))
    assert store.current_path(table) == before
    ended = store.read_log().where("execution_status = 'ERROR' AND executed_by = 'tester'").collect()
    assert len(ended) == 1 and ended[0].source_rows > 0


def test_only_new_rows_move_to_get_their_ids(spark):
    """Rows that the target holds stay in the partition where the merge left them."""
    at = F.spark_partition_id()
    rows = spark.range(300).selectExpr("string(id) AS k", "true AS _in_source", "id % 3 > 0 AS _in_target").repartition(5, "k")
    merged = rows.withColumn("was_at", at).persist()
    ids = merged.where("NOT _in_target").select("k", (F.col("k").cast("long") + 1000).alias("_new_id"))
    for hint in ("merge", "broadcast"):
        got = with_new_ids(merged, ids.hint(hint), "k").withColumn("is_at", at).collect()
        assert len(got) == 300
        assert all(r.is_at == r.was_at and r._new_id is None if r._in_target else r._new_id == int(r.k) + 1000 for r in got)
    merged.unpersist()
