"""Undo one extract file: loads never delete, so no rerun can.

Silver rows that came from the file go back to the best version that other
files hold, or go. Every vehicle this touches is chosen anew in gold. Only
keys and vehicles of the file are read from the history; all other rows
are copied as they are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.functions import compare_key
from vinlake.operators.merge import assign_ids
from vinlake.operators.quality import silver_rule_flags
from vinlake.operators.schema import add_missing_columns
from vinlake.plans.gold import chassis_key, gold_rows, keyed_vehicles, merge_gold
from vinlake.plans.runs import RunContext, load_summary, logged_run, require_gold_contract, require_silver_contract
from vinlake.plans.silver import access_key, merge_silver, silver_rows, standardized_winners
from vinlake.sources.scratch import written
from vinlake.sources.tables import TableStore


def most_used_file(silver: DataFrame) -> str | None:
    """The extract file that most silver rows carry; the first by name of several."""
    files = silver.where(F.col("source_file").isNotNull()).groupBy("source_file").count()
    row = files.orderBy(F.desc("count"), "source_file").first()
    return row and row.source_file


def withdraw_extract_file(store: TableStore, source_file: str, ctx: RunContext | None = None) -> DataFrame:
    """Take ``source_file`` out of silver and gold as one logged run; returns
    its summary: silver rows of the file, those restored, vehicles new to
    gold and vehicles written again.

    Restored rows and shown vehicles keep their ids, vehicles also their
    enrichment. A restored version that breaks the silver contract fails
    the run before either table changes. The raw history stays.
    """
    ctx = ctx or RunContext()
    with logged_run(store, schemas.WITHDRAW_PROCEDURE, schemas.BRONZE_TABLE, schemas.GOLD_TABLE, ctx) as run:
        silver, gold = store.read("invoice_silver"), add_missing_columns(store.read("vehicle_gold"))

        def from_file(column: str):
            return F.coalesce(F.trim(F.col(column)) == source_file, F.lit(False))

        withdrawn = silver.where(from_file("source_file"))
        keys = withdrawn.select(compare_key("chave_de_acesso").alias("_key")).distinct()
        others = (store.read("invoice_raw").where(~from_file("source_file"))
                  .join(keys, F.upper(access_key()) == F.col("_key"), "left_semi"))
        flagged = silver_rule_flags(others, store.read("cfop_codes"), store.read("ncm_codes"))
        restored = written(standardized_winners(flagged), "restored-versions")
        require_silver_contract(restored)
        merged = merge_silver(restored, silver).where(F.col("_in_source") | ~from_file("t.source_file"))
        corrected = silver_rows(merged, None, run.run_id, ctx.run_user)

        touched = written(withdrawn.select(chassis_key().alias("chassis_key"))
                          .union(restored.select(chassis_key())).union(gold.where(from_file("source_file")).select(chassis_key()))
                          .distinct(), "touched-vehicles")
        of_touched = corrected.join(touched, chassis_key() == F.col("chassis_key"), "left_semi")
        chosen = written(keyed_vehicles(of_touched), "chosen-invoices")
        require_gold_contract(chosen.where("_has_winner").withColumn("usuario", F.lit(ctx.run_user)),
                              schemas.GOLD_LOAD_WIDTHS, schemas.GOLD_LOAD_NOT_NULL)
        src, tgt = F.col("_in_source"), F.col("_in_target")
        silver_top, gold_top = store.top_id("invoice_silver"), store.top_id("vehicle_gold")
        vehicles = (merge_gold(chosen, gold).join(touched.withColumn("_touched", F.lit(True)), "chassis_key", "left")
                    .where(src | F.col("_touched").isNull()).withColumn("_write", src)
                    .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            new_ids = assign_ids(vehicles.where(src & ~tgt).select("chassis_key"), ["chassis_key"], gold_top, "_new_id")
            inserted = new_ids.count()
            run.counters.update(source_rows=withdrawn.count(), selected_rows=restored.count(), inserted_rows=inserted,
                                updated_rows=chosen.where("_has_winner").count() - inserted)
            for name, rows, key, changed, top_id in (
                    ("invoice_silver", corrected, compare_key("chave_de_acesso"), keys.select("_key"), silver_top),
                    ("vehicle_gold", gold_rows(vehicles, new_ids, run.run_id, ctx.run_user, run.started_at),
                     chassis_key(), touched, gold_top + inserted)):
                buckets = store.to_rewrite(name, [r[0] for r in changed.select(store.bucket(changed.columns[0]))
                                                  .distinct().collect()])
                store.publish_buckets(name, rows.where(store.bucket(key).isin(buckets)), buckets, top_id)
        finally:
            vehicles.unpersist()
    return load_summary(store.spark, run.event)
