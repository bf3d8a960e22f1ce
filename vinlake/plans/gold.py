"""Silver → gold: one current row per vehicle from its latest eligible
external invoice, written only where the winner changed.

Plan shape: one scan of silver, whose rows are dealt to many tasks (one
shuffle), one map-side-combined aggregate per chassis key (one shuffle), one full outer join with current gold on the
chassis key (one shuffle of gold), one write of the buckets that changed. Gold never deletes: vehicles without a current winner keep
their row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.functions import compare_key
from vinlake.operators.clean import project_gold
from vinlake.operators.dedup import latest_per_key
from vinlake.operators.merge import assign_ids, presence_merge, with_new_ids
from vinlake.operators.packing import packed, unpacked
from vinlake.operators.quality import gold_gate_flags
from vinlake.operators.schema import add_missing_columns, violation_flag
from vinlake.plans.runs import RunContext, load_summary, logged_run, require_gold_contract, require_unique_keys
from vinlake.sources.tables import TableStore

GOLD_COLUMNS = [f.name for f in schemas.GOLD_SCHEMA.fields]


def chassis_key(c: str = "chassis_serial_number") -> Column:
    """Vehicle identity: the trimmed chassis, case folded."""
    return compare_key(c)


def vehicle_order() -> list[Column]:
    """Latest issuance first, then the invoice number compared as text
    (so '99' beats '100'), then the greatest silver id."""
    return [F.col("issuance_date"), F.col("invoice_number"), F.col("id")]


def latest_eligible_invoices(silver: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per chassis key among eligible silver rows: ``chassis_key``,
    ``columns`` (by default all of silver) of the winner, and ``candidates``."""
    eligible = gold_gate_flags(silver).where("eligible").select(*silver.columns)
    return latest_per_key(eligible, {"chassis_key": chassis_key()}, vehicle_order(),
                          {"candidates": F.count("*")}, columns)


def change_flag() -> Column:
    """A winner is written when its vehicle is new to gold, or gold holds a
    different silver row, or a different silver load time (null-safe)."""
    return F.col("_in_source") & (
        ~F.col("_in_target")
        | ~F.col("t.id_silver").eqNullSafe(F.col("s.id_silver"))
        | ~F.col("t.dt_carga_silver").eqNullSafe(F.col("s.dt_carga_silver"))
    )


def keyed_vehicles(silver: DataFrame) -> DataFrame:
    """One row per chassis key over all silver rows, in one
    map-side-combined aggregate: ``_rows`` and ``_bad`` count the silver
    rows and the rejected ones, and the other columns are the winning
    eligible invoice projected to gold, all NULL when the vehicle has none
    (``_has_winner``). The rows are dealt to many tasks before the aggregate
    sorts them, as one task may have read a whole file."""
    eligible = F.col("eligible")
    dealt = gold_gate_flags(silver).select(
        chassis_key().alias("chassis_key"), "rejected", F.when(eligible, F.struct(*vehicle_order())).alias("_order"),
        F.when(eligible, packed(silver, silver.columns)).alias("_row"), "id").repartition("id", "chassis_key")
    keyed = dealt.groupBy("chassis_key").agg(
        F.count("*").alias("_rows"),
        F.count_if("rejected").alias("_bad"),
        F.max_by("_row", "_order").alias("_win"))
    flat = unpacked(keyed, {"_win": (silver.schema, silver.columns)}).select("chassis_key", "_rows", "_bad", "_win.*") \
        .withColumn("_has_winner", F.col("id").isNotNull())
    return project_gold(flat, keep=("chassis_key", "_rows", "_bad", "_has_winner"))


def merge_gold(winners: DataFrame, prior: DataFrame) -> DataFrame:
    """Presence-flagged full outer join of the keyed vehicles with the
    prior gold on the chassis key, plus the ``_write`` flag."""
    target = add_missing_columns(prior).withColumn("chassis_key", chassis_key())
    merged = presence_merge(winners, target, "chassis_key")
    merged = merged.withColumn("_in_source", F.coalesce(F.col("s._has_winner"), F.lit(False)))
    return merged.withColumn("_write", change_flag())


def gold_rows(merged: DataFrame, new_ids: DataFrame | None, run_id: int, run_user: str,
              run_clock) -> DataFrame:
    """The new gold snapshot: changed winners overwrite business and audit
    columns but keep their id and enrichment; new vehicles take their
    assigned id; every other row stays as it was."""
    joined = with_new_ids(merged, new_ids, "chassis_key")
    clock = run_clock.strftime("%Y-%m-%d %H:%M:%S")
    cols = []
    for c in GOLD_COLUMNS:
        if c == "id":
            value = "CASE WHEN _in_target THEN t.id ELSE _new_id END"
        elif c in schemas.ENRICHMENT_COLUMNS:
            value = f"t.`{c}`"
        elif c == "dt_carga_gold":
            value = f"CASE WHEN _write THEN TIMESTAMP_NTZ '{clock}' ELSE t.dt_carga_gold END"
        elif c == "id_execucao":
            value = f"CASE WHEN _write THEN CAST({int(run_id)} AS BIGINT) ELSE t.id_execucao END"
        elif c == "usuario":
            cols.append(F.when(F.col("_write"), F.lit(run_user)).otherwise(F.col("t.usuario")).alias(c))
            continue
        else:
            value = f"CASE WHEN _write THEN s.`{c}` ELSE t.`{c}` END"
        cols.append(F.expr(f"CAST({value} AS {schemas.GOLD_SCHEMA[c].dataType.simpleString()}) AS `{c}`"))
    return joined.where("_in_source OR _in_target").select(*cols)


def load_gold(store: TableStore, ctx: RunContext | None = None):
    """Run one logged gold load on ``store`` and return its summary row.

    Fails as a whole, keeping the stored gold, when a row it would write
    breaks a declared width or lacks a required value, or when a vehicle is
    stored more than once."""
    ctx = ctx or RunContext()
    store.ensure("run_log", schemas.RUN_LOG_SCHEMA)
    store.ensure("vehicle_gold", schemas.GOLD_SCHEMA)
    with logged_run(store, schemas.GOLD_PROCEDURE, schemas.SILVER_TABLE,
                    schemas.GOLD_TABLE, ctx) as run:
        run_clock = run.started_at
        merged = merge_gold(keyed_vehicles(store.read("invoice_silver")), store.read("vehicle_gold")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            src, tgt, write = F.col("_in_source"), F.col("_in_target"), F.col("_write")
            stored = {c: w for c, w in schemas.GOLD_LOAD_WIDTHS.items() if c != "usuario"}
            required = tuple(c for c in schemas.GOLD_LOAD_NOT_NULL if c != "usuario")
            bad_user = len(ctx.run_user) > schemas.GOLD_LOAD_WIDTHS["usuario"]
            broken = violation_flag(stored, required, prefix="s.") | F.lit(bad_user)
            stats = merged.agg(
                F.coalesce(F.sum("s._rows"), F.lit(0)), F.coalesce(F.sum("s._bad"), F.lit(0)),
                F.count_if(src), F.count_if(src & ~tgt), F.count_if(write & tgt), F.max("t.id"),
                F.count_if(write & broken), F.count_if("_repeated"),
                F.collect_set(F.when(write, store.bucket("chassis_key"))),
            ).first()
            run.counters.update(source_rows=stats[0], rejected_rows=stats[1], selected_rows=stats[2],
                                inserted_rows=stats[3], updated_rows=stats[4])
            if stats[3] or stats[4]:
                if stats[6]:
                    require_gold_contract(merged.where(write).select("s.*", F.lit(ctx.run_user).alias("usuario")),
                                          schemas.GOLD_LOAD_WIDTHS, schemas.GOLD_LOAD_NOT_NULL)
                require_unique_keys(stats[7], merged, "gold", "chassis_key")
                new_ids, top_id = None, int(stats[5] or 0)
                if stats[3]:
                    new_ids = assign_ids(merged.where(src & ~tgt).select("chassis_key"), ["chassis_key"],
                                         top_id, "_new_id")
                buckets = store.to_rewrite("vehicle_gold", stats[8])
                rows = merged.where(store.bucket("chassis_key").isin(buckets))
                store.publish_buckets("vehicle_gold", gold_rows(rows, new_ids, run.run_id, ctx.run_user, run_clock),
                                      buckets, top_id + stats[3])
        finally:
            merged.unpersist()
    return load_summary(store.spark, run.event)
