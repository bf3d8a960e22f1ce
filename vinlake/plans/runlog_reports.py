"""Views of the run log: current run states, failures, runs that never
ended, duration statistics, counter identities, refresh groups and
repeated events.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.operators.merge import running_max
from vinlake.operators.runlog import ERROR, LOG_COLUMNS, RUNNING, SUCCESS, RunEvent, next_run_id, run_states
from vinlake.sources.folder import TableFolder
from vinlake.sources.tables import TableStore


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).read("run_log")


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per run: its latest event."""
    return run_states(_log(spark, tables_dir))


def failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose state is ERROR, with their error code and message."""
    return (run_states(_log(spark, tables_dir)).where(F.col("execution_status") == ERROR)
            .select("id_execution", "procedure_name", "started_at", "finished_at",
                    "execution_duration_seconds", "error_code", "error_message"))


def unfinished_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that logged a start but never an end."""
    return (_log(spark, tables_dir).groupBy("id_execution")
            .agg(F.count_if(F.col("execution_status") != RUNNING).alias("_ends"),
                 F.min_by("procedure_name", "started_at").alias("procedure_name"),
                 F.min("started_at").alias("started_at"))
            .where(F.col("_ends") == 0)
            .select("id_execution", "procedure_name", "started_at"))


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes and durations per procedure over run states."""
    states = run_states(_log(spark, tables_dir))
    status = F.col("execution_status")
    finished_duration = F.when(status != RUNNING, F.col("execution_duration_seconds"))
    return states.groupBy("procedure_name").agg(
        F.count("*").alias("runs"),
        F.count_if(status == SUCCESS).alias("succeeded"),
        F.count_if(status == ERROR).alias("failed"),
        F.count_if(status == RUNNING).alias("unfinished"),
        F.avg(finished_duration.cast("double")).alias("avg_duration_seconds"),
        F.max(finished_duration).alias("max_duration_seconds"),
        F.sum(F.when(status == SUCCESS, F.col("source_rows"))).cast("long").alias("total_source_rows"),
    )


def run_counter_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful runs whose logged counters break their stage's identities."""
    ok = run_states(_log(spark, tables_dir)).where(F.col("execution_status") == SUCCESS)
    src, tgt = F.col("source_table"), F.col("target_table")
    silver = (src == schemas.BRONZE_TABLE) & (tgt == schemas.SILVER_TABLE)
    gold = (src == schemas.SILVER_TABLE) & (tgt == schemas.GOLD_TABLE)
    enrich = (src == schemas.GOLD_TABLE) & (tgt == schemas.GOLD_TABLE)
    ins, upd, sel = F.col("inserted_rows"), F.col("updated_rows"), F.col("selected_rows")
    rej, source = F.col("rejected_rows"), F.col("source_rows")
    checks = {
        "silver_sum": silver & (ins + upd != sel),
        "silver_total": silver & (sel + rej > source),
        "gold_sum": gold & (ins + upd > sel),
        "gold_total": gold & (sel + rej > source),
        "enrichment_shape": enrich & ((sel != source) | (ins != 0) | (rej != 0)),
    }
    failed = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]), lambda x: x.isNotNull())
    return (ok.select("id_execution", "procedure_name", F.explode(failed).alias("check_name")))


def refresh_run_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each full-refresh run with the stage runs that follow it up to the
    next refresh, and where it stopped."""
    states = run_states(_log(spark, tables_dir))
    is_refresh = (F.col("source_table") == schemas.BRONZE_TABLE) & (F.col("target_table") == schemas.GOLD_TABLE)
    marked = states.withColumn("_refresh", F.when(is_refresh, F.col("id_execution")))
    grouped = running_max(marked, "id_execution", "_refresh", "refresh_id")
    stages = grouped.where(F.col("_refresh").isNull() & F.col("refresh_id").isNotNull())
    per_refresh = stages.groupBy("refresh_id").agg(
        F.count("*").alias("stages"),
        F.min_by(F.when(F.col("execution_status") == ERROR, F.col("procedure_name")),
                 F.when(F.col("execution_status") == ERROR, F.col("id_execution"))).alias("failed_stage"),
        F.max_by("procedure_name", "id_execution").alias("last_stage"))
    refreshes = states.where(is_refresh).select(F.col("id_execution").alias("refresh_id"),
                                                F.col("execution_status").alias("status"))
    return (refreshes.join(per_refresh, "refresh_id", "left")
            .select("refresh_id", "status", F.coalesce("stages", F.lit(0)).cast("long").alias("stages"),
                    "failed_stage", "last_stage"))


def duplicate_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once (all 17 columns equal, NULLs equal)."""
    return (_log(spark, tables_dir).groupBy(*LOG_COLUMNS).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2)
            .select("id_execution", "execution_status", "copies"))


def open_run_record(spark: SparkSession, tables_dir: str, procedure_name: str = schemas.REFRESH_PROCEDURE,
                    source_table: str = schemas.BRONZE_TABLE, target_table: str = schemas.GOLD_TABLE,
                    run_user: str = "vinlake", run_clock: datetime = datetime(2025, 2, 1),
                    store: TableStore | None = None) -> DataFrame:
    """Append the start event of a new run to the run log (in a new store
    on top of ``tables_dir`` unless one is given) and return that event."""
    store = store or TableStore.scratch(spark, seed_dir=tables_dir)
    store.ensure("run_log", schemas.RUN_LOG_SCHEMA)
    event = RunEvent(next_run_id(store.read_log()), procedure_name, source_table, target_table,
                     RUNNING, run_clock.replace(microsecond=0), run_user)
    store.append_events(event.to_frame(spark))
    return store.read_log().where(F.col("id_execution") == event.id_execution)
