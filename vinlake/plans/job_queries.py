"""The jobs as queries over a folder of tables.

Each function seeds a new snapshot store in the session's shared
checkpoint folder with the tables in ``tables_dir`` (read-only, never
copied), runs the job there with a pinned user and clock, and returns
the published result. The source folder is never written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.functions import timestamp_ntz
from vinlake.operators.diff import snapshot_changes
from vinlake.plans.delta import load_silver_delta
from vinlake.plans.enrichment import enrich_gold as run_enrich_gold
from vinlake.plans.gold import load_gold as run_load_gold
from vinlake.plans.gold_copies import restore_gold
from vinlake.plans.refresh import refresh_all_layers as run_refresh
from vinlake.plans.runs import RunContext, fixed_clock
from vinlake.plans.silver import load_silver as run_load_silver
from vinlake.plans.withdraw import most_used_file
from vinlake.plans.withdraw import withdraw_extract_file as run_withdraw
from vinlake.sources.folder import TableFolder
from vinlake.sources.tables import TableStore

# Pinned run parameters of the query forms, so that results are
# reproducible: the user recorded in the audit columns and the run clock.
QUERY_USER = "vinlake"
QUERY_CLOCK = datetime(2025, 2, 1, 0, 0, 0)


def _ctx(run_user: str, run_clock: datetime) -> RunContext:
    return RunContext(run_user=run_user, clock=fixed_clock(run_clock))


def _store(spark: SparkSession, tables_dir: str) -> TableStore:
    return TableStore.scratch(spark, seed_dir=tables_dir)


def load_silver(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """Silver after one silver load of the extract into the given silver."""
    store = _store(spark, tables_dir)
    run_load_silver(store, _ctx(run_user, run_clock))
    return store.read("invoice_silver")


def silver_load_summary(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                        run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """The summary row of one silver load."""
    return run_load_silver(_store(spark, tables_dir), _ctx(run_user, run_clock))


def load_gold(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
              run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """Gold after one gold load of the given silver into the given gold."""
    store = _store(spark, tables_dir)
    run_load_gold(store, _ctx(run_user, run_clock))
    return store.read("vehicle_gold")


def gold_load_summary(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                      run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """The summary row of one gold load."""
    return run_load_gold(_store(spark, tables_dir), _ctx(run_user, run_clock))


def enrich_gold(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """Gold after one enrichment run."""
    store = _store(spark, tables_dir)
    run_enrich_gold(store, _ctx(run_user, run_clock))
    return store.read("vehicle_gold")


def enrich_summary(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                   run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """The summary row of one enrichment run."""
    return run_enrich_gold(_store(spark, tables_dir), _ctx(run_user, run_clock))


def refresh_all_layers(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                       run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """Final gold after one full refresh (silver, gold, enrichment)."""
    store = _store(spark, tables_dir)
    run_refresh(store, _ctx(run_user, run_clock))
    return store.read("vehicle_gold")


def withdraw_extract_file(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                          run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """Gold after the extract file that most silver rows carry is withdrawn."""
    store = _store(spark, tables_dir)
    source_file = most_used_file(store.read("invoice_silver"))
    if source_file is not None:
        run_withdraw(store, source_file, _ctx(run_user, run_clock))
    return store.read("vehicle_gold")


#: From when on rows count as a new delivery in the query below.
DELIVERY_START = datetime(2024, 10, 1)


def silver_delta_load(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                      run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """Silver after a full load of the earlier raw rows and a load of the
    later ones alone."""
    store, ctx = _store(spark, tables_dir), _ctx(run_user, run_clock)
    raw = store.read("invoice_raw")
    late = F.coalesce(F.col("dt_carga") >= timestamp_ntz(DELIVERY_START), F.lit(False))
    store.show_as("invoice_raw", raw.where(~late))
    load_silver_delta(store, raw.where(~late), ctx)
    store.show_as("invoice_raw", raw)
    load_silver_delta(store, raw.where(late), ctx)
    return store.read("invoice_silver")


def restore_gold_from_copies(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                             run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """Gold rebuilt from its kept copies, the stored gold being lost."""
    store = TableStore.scratch(spark, seed_dir=tables_dir, seed_tables={
        "gold_snapshots", "run_log", "invoice_silver", "dealer_stores", "payment_terms", "plant_codes", "order_types"})
    restore_gold(store, _ctx(run_user, run_clock))
    return store.read("vehicle_gold")


STAGE_COUNTER_COLUMNS = ["source_rows", "selected_rows", "inserted_rows", "updated_rows", "rejected_rows"]


def rerun_unchanged_input(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                          run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """Stage counters of a second full refresh on the first one's output;
    an unchanged rerun inserts and changes nothing in gold."""
    store = _store(spark, tables_dir)
    ctx = _ctx(run_user, run_clock)
    run_refresh(store, ctx, raise_on_error=True)
    second = run_refresh(store, ctx, raise_on_error=True)
    rows = []
    for stage, summary in second.summaries.items():
        if stage == "enrichment":
            summary = summary.select(
                "source_rows", F.col("source_rows").alias("selected_rows"),
                F.lit(0).cast("long").alias("inserted_rows"),
                F.col("total_updated_rows").alias("updated_rows"),
                F.lit(0).cast("long").alias("rejected_rows"))
        rows.append(summary.select(F.lit(stage).alias("stage"), *STAGE_COUNTER_COLUMNS))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


class InjectedStageFailure(RuntimeError):
    """Raised on purpose to stop a refresh at a chosen stage."""


def resume_after_failed_stage(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                              run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """Gold after a refresh stopped at its gold stage is rerun from the
    start on the state it left behind."""
    store = _store(spark, tables_dir)

    def fail_gold(procedure: str) -> None:
        if procedure == schemas.GOLD_PROCEDURE:
            raise InjectedStageFailure("gold stage stopped on purpose")

    stopped = run_refresh(store, RunContext(run_user, fixed_clock(run_clock), on_start=fail_gold))
    if stopped.status != "ERROR":
        raise RuntimeError("the first refresh was expected to stop at its gold stage")
    run_refresh(store, _ctx(run_user, run_clock), raise_on_error=True)
    return store.read("vehicle_gold")


def silver_change_feed(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                       run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """What one silver load does to each access key."""
    store = _store(spark, tables_dir)
    summary = run_load_silver(store, _ctx(run_user, run_clock))
    run_id = summary.first()["execution_id"]
    before = TableFolder(spark, tables_dir).read("invoice_silver")
    after = store.read("invoice_silver")
    compared = [c for c in schemas.SILVER_SCHEMA.fieldNames() if c not in ("id", "id_execucao", "usuario")]
    changes = snapshot_changes(before, after, "chave_de_acesso", compared)
    written = F.col("_after_run") == F.lit(run_id)
    change = (F.when(F.col("_before_missing"), F.lit("insert"))
              .when(~written, F.lit("untouched"))
              .when(F.size("changed_columns") > 0, F.lit("update"))
              .otherwise(F.lit("restamp")))
    return changes.select(
        "chave_de_acesso", change.alias("change"),
        F.when(change == "update", F.col("changed_columns"))
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def gold_change_feed(spark: SparkSession, tables_dir: str, run_user: str = QUERY_USER,
                     run_clock: datetime = QUERY_CLOCK) -> DataFrame:
    """What one gold load does to each gold row."""
    store = _store(spark, tables_dir)
    summary = run_load_gold(store, _ctx(run_user, run_clock))
    run_id = summary.first()["execution_id"]
    before = TableFolder(spark, tables_dir).read("vehicle_gold")
    after = store.read("vehicle_gold")
    compared = [c for c in schemas.GOLD_SCHEMA.fieldNames()
                if c not in ("id", "dt_carga_gold", "id_execucao", "usuario")]
    changes = snapshot_changes(before, after, "id", compared, run_col="id_execucao")
    written = F.col("_after_run") == F.lit(run_id)
    change = (F.when(F.col("_before_missing"), F.lit("insert"))
              .when(written, F.lit("update")).otherwise(F.lit("untouched")))
    return changes.select(
        "id", change.alias("change"),
        F.when(change == "update", F.col("changed_columns"))
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
