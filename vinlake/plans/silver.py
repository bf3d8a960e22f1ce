"""Bronze → silver: validate, keep the latest valid version per access
key, clean and type, then upsert into the current silver snapshot.

Plan shape: one scan of the extract with two broadcast lookups, whose rows
are dealt to many tasks (one shuffle), one map-side-combined aggregate per access key (one shuffle),
one full outer join with the keys and ids of current silver (one shuffle of
these), then one write. Stored rows that no winner replaces are read again. New keys get ids from a range-partitioned,
checkpointed sort of the new keys only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.functions import compare_key
from vinlake.operators.clean import standardize_raw
from vinlake.operators.dedup import latest_per_key
from vinlake.operators.merge import assign_ids, presence_merge, with_new_ids
from vinlake.operators.packing import join_packed, packed, unpacked
from vinlake.operators.quality import silver_rule_flags
from vinlake.operators.schema import contract_violations, violation_flag
from vinlake.plans.runs import RunContext, StageError, StageRun, load_summary, logged_run, require_unique_keys
from vinlake.sources.scratch import written
from vinlake.sources.tables import TableStore

SILVER_COLUMNS = [f.name for f in schemas.SILVER_SCHEMA.fields]


def access_key() -> Column:
    """Grouping key of the extract: the access key trimmed of spaces."""
    return F.trim(F.col("chave_de_acesso"))


def winner_order() -> list[Column]:
    """Latest load first, then the greatest load sequence number; a NULL
    load time sorts lowest."""
    return [F.col("dt_carga"), F.col("id")]


def latest_valid_versions(flagged: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per trimmed access key among valid rows: ``access_key``,
    ``columns`` (by default all raw ones) of the winning version, and ``valid_versions`` (the
    distinct ids of valid rows with that key)."""
    valid = flagged.where("is_valid").drop(*[c for c in flagged.columns
                                              if c not in schemas.RAW_SCHEMA.fieldNames()])
    return latest_per_key(valid, {"access_key": access_key()}, winner_order(),
                          {"valid_versions": F.count_distinct("id")}, columns)


def standardized_winners(flagged: DataFrame, business: Sequence[str] | None = None) -> DataFrame:
    """Cleaned silver values of each winning version; ``business`` names the
    business columns wanted, by default all."""
    columns = None if business is None else ["id", "dt_carga", "source_file", *[
        schemas.RAW_ITEM_CATEGORY if c == "item_category" else c for c in business]]
    return standardize_raw(latest_valid_versions(flagged, columns), business=business)


@dataclass
class SilverInputs:
    raw: DataFrame
    cfop_codes: DataFrame
    ncm_codes: DataFrame
    silver: DataFrame


def read_inputs(store: TableStore) -> SilverInputs:
    return SilverInputs(store.read("invoice_raw"), store.read("cfop_codes"),
                        store.read("ncm_codes"), store.read("invoice_silver"))


def keyed_batch(flagged: DataFrame) -> DataFrame:
    """One row per access key (trimmed, case folded) over all raw rows, in
    one map-side-combined aggregate: ``_rows`` and ``_bad`` count the raw
    and the invalid rows, and the other columns are the cleaned winning
    valid version, all NULL when the key has none (``_has_winner``).
    Counting here spares the load a second scan of the extract. The rows are
    dealt to many tasks before the aggregate sorts them, as one task may have
    read a whole file."""
    raw_cols = schemas.RAW_SCHEMA.fieldNames()
    valid = F.col("is_valid")
    dealt = flagged.select(
        F.upper(access_key()).alias("_k"), "is_valid", F.when(valid, F.struct(*winner_order())).alias("_order"),
        F.when(valid, packed(flagged, raw_cols)).alias("_row"), "id").repartition("id", "_k")
    keyed = dealt.groupBy("_k").agg(
        F.count("*").alias("_rows"),
        F.count_if(~valid).alias("_bad"),
        F.max_by("_row", "_order").alias("_win"))
    flat = unpacked(keyed, {"_win": (flagged.schema, raw_cols)}).select("_k", "_rows", "_bad", "_win.*") \
        .withColumn("_has_winner", F.col("id").isNotNull())
    return standardize_raw(flat, keep=("_k", "_rows", "_bad", "_has_winner"))


def merge_with_prior(batch: DataFrame, prior: DataFrame) -> DataFrame:
    """Presence-flagged full outer join of the keyed batch with the prior
    snapshot on the access key compared ignoring case; ``_in_source`` is
    true only for keys with a winning version."""
    merged = presence_merge(batch, prior.withColumn("_k", compare_key("chave_de_acesso")), "_k")
    return merged.withColumn("_in_source", F.coalesce(F.col("s._has_winner"), F.lit(False)))


def merge_silver(winners: DataFrame, prior: DataFrame) -> DataFrame:
    """Presence-flagged full outer join of cleaned winners with the prior
    snapshot on the access key, compared ignoring case."""
    return presence_merge(winners.withColumn("_k", F.upper(F.col("chave_de_acesso"))),
                          prior.withColumn("_k", compare_key("chave_de_acesso")), "_k")


def silver_rows(merged: DataFrame, new_ids: DataFrame | None, run_id: int, run_user: str) -> DataFrame:
    """The new snapshot: winners take every value (NULLs included) and keep
    an existing id, new keys take their assigned id, other rows stay. A merge
    with less than the whole stored rows must hold no rows but winners."""
    joined = with_new_ids(merged, new_ids, "_k")
    stored = merged.schema["t"].dataType.fieldNames()
    cols = []
    for c in SILVER_COLUMNS:
        if c == "id":
            value = "CASE WHEN _in_target THEN t.id ELSE _new_id END"
        elif c == "id_execucao":
            value = f"CASE WHEN _in_source THEN CAST({int(run_id)} AS BIGINT) {'ELSE t.id_execucao ' * (c in stored)}END"
        elif c == "usuario":
            kept = F.col("t.usuario") if c in stored else F.lit(None)
            cols.append(F.when(F.col("_in_source"), F.lit(run_user)).otherwise(kept).alias(c))
            continue
        else:
            value = f"CASE WHEN _in_source THEN s.`{c}` ELSE t.`{c}` END" if c in stored else f"s.`{c}`"
        cols.append(F.expr(f"CAST({value} AS {schemas.SILVER_SCHEMA[c].dataType.simpleString()}) AS `{c}`"))
    return joined.where("_in_source OR _in_target").select(*cols)


def kept_rows(merged: DataFrame, prior: DataFrame, few: bool) -> DataFrame:
    """The rows of ``prior`` that a merge leaves as they are. They are found by
    their keys where they are ``few``, else by the keys that are written, so
    that Spark can broadcast the keys and need not shuffle the stored rows."""
    def key(k: Column) -> Column:
        return F.struct(k.alias("k")).alias("_key")  # as a struct, NULL keys match each other

    found = merged.where(F.col("_in_target") & (~F.col("_in_source") if few else F.col("_in_source")))
    keys = written(found.select(key(F.col("_k"))).distinct(), "kept-keys" if few else "replaced-keys")
    keyed = prior.select(key(compare_key("chave_de_acesso")), *SILVER_COLUMNS)
    return join_packed(keyed, keys, ["_key"], "left_semi" if few else "left_anti").select(*SILVER_COLUMNS)


def load_silver(store: TableStore, ctx: RunContext | None = None):
    """Run one logged silver load on ``store`` and return its summary row.

    Fails as a whole, leaving the current snapshot in place and logging
    ERROR, when a winner breaks a declared width or lacks a value silver
    requires (such as its load time), or when stored rows share a key.
    """
    ctx = ctx or RunContext()
    store.ensure("run_log", schemas.RUN_LOG_SCHEMA)
    store.ensure("invoice_silver", schemas.SILVER_SCHEMA)
    with logged_run(store, schemas.SILVER_PROCEDURE, schemas.BRONZE_TABLE,
                    schemas.SILVER_TABLE, ctx) as run:
        inp = read_inputs(store)
        batch = keyed_batch(silver_rule_flags(inp.raw, inp.cfop_codes, inp.ncm_codes))
        publish_merged(store, run, ctx, merge_with_prior(batch, inp.silver.select("id", "chave_de_acesso")))
    return load_summary(store.spark, run.event)


def publish_merged(store: TableStore, run: StageRun, ctx: RunContext, merged: DataFrame,
                   top_id: int | None = None) -> None:
    """Count, check and publish a merge of a keyed batch with silver. ``top_id``
    is the greatest silver id where the merge does not hold all of silver.
    The merge may hold only the ids of stored rows: those that stay are then
    read from where they are."""
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        broken = violation_flag(schemas.SILVER_WIDTHS, schemas.SILVER_NOT_NULL, prefix="s.")
        src, tgt = F.col("_in_source"), F.col("_in_target")
        stats = merged.agg(
            F.coalesce(F.sum("s._rows"), F.lit(0)), F.coalesce(F.sum("s._bad"), F.lit(0)),
            F.count_if(src), F.count_if(src & ~tgt), F.count_if(src & tgt),
            F.max("t.id"), F.count_if(src & broken), F.count_if("_repeated"),
            F.collect_set(F.when(src, store.bucket("_k"))), F.count_if(tgt & ~src),
        ).first()
        run.counters.update(source_rows=stats[0], rejected_rows=stats[1], selected_rows=stats[2],
                            inserted_rows=stats[3], updated_rows=stats[4])
        if stats[6]:
            sample = contract_violations(merged.where(src).select("s.*"), "chave_de_acesso",
                                         schemas.SILVER_WIDTHS, schemas.SILVER_NOT_NULL).limit(3)
            detail = "; ".join(f"{r.access_key} {r.column_name} {r.rule}" for r in sample.collect())
            raise StageError("SILVER_CONTRACT_VIOLATION-23000",
                             f"{stats[6]} winning rows break the silver contract: {detail}")
        require_unique_keys(stats[7], merged, "silver", "_k")
        new_ids, top_id = None, int(stats[5] or 0) if top_id is None else top_id
        if stats[3]:
            new_ids = assign_ids(merged.where(src & ~tgt).select("_k"), ["_k"], top_id, "_new_id")
        buckets = store.to_rewrite("invoice_silver", stats[8])
        if buckets:
            rows = merged.where(store.bucket("_k").isin(buckets))
            if set(SILVER_COLUMNS) <= set(merged.schema["t"].dataType.fieldNames()):
                rows = silver_rows(rows, new_ids, run.run_id, ctx.run_user)
            else:
                rows = silver_rows(rows.where(src), new_ids, run.run_id, ctx.run_user)
                if stats[9]:
                    prior = store.read("invoice_silver", buckets=buckets)
                    rows = rows.unionByName(kept_rows(merged, prior, few=stats[9] <= stats[4]))
            store.publish_buckets("invoice_silver", rows, buckets, top_id + stats[3])
    finally:
        merged.unpersist()
