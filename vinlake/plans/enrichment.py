"""Gold → gold: dealer, payment, plant and division descriptions from
lookups, and the chassis origin, applied in place.

Plan shape: the lookups are reduced to one row per key and broadcast after
a size check; the five steps are fused into one projection. One aggregate
over gold yields the counters of all steps and checks widths and unique
vehicles; then only the buckets with a changed row are read again and written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinlake import schemas
from vinlake.functions import width_exceeded
from vinlake.operators.enrich import (
    DEALER, DIVISION, PAYMENT, PLANT, STEP_COUNTERS, apply_lookups, enrich_columns,
    origin_changed, resolve_lookups, step_changed,
)
from vinlake.operators.runlog import RunEvent
from vinlake.operators.schema import add_missing_columns
from vinlake.plans.gold import chassis_key
from vinlake.plans.runs import RunContext, StageError, logged_run, require_gold_contract
from vinlake.sources.tables import TableStore, literal_frame

GOLD_COLUMNS = [f.name for f in schemas.GOLD_SCHEMA.fields]

ENRICH_SUMMARY_SCHEMA = T.StructType([
    T.StructField("id_execution", T.LongType()),
    T.StructField("execution_status", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("execution_duration_seconds", T.LongType()),
    T.StructField("source_rows", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in STEP_COUNTERS.values()],
    T.StructField("total_updated_rows", T.LongType()),
])


def lookups_from(store_or_reader) -> DataFrame:
    """Resolved lookups from a store (or anything with ``read(name)``)."""
    r = store_or_reader.read
    return resolve_lookups(r("dealer_stores"), r("payment_terms"), r("plant_codes"), r("order_types"))


def enrichment_frame(gold: DataFrame, resolved: DataFrame) -> DataFrame:
    """Gold in the enriched shape with every step's match columns and
    per-step change flags added."""
    applied = apply_lookups(add_missing_columns(gold), resolved)
    return applied.withColumns({
        "dealer_changed": step_changed(DEALER),
        "payment_changed": step_changed(PAYMENT),
        "plant_changed": step_changed(PLANT),
        "origin_changed": origin_changed(),
        "division_changed": step_changed(DIVISION),
    })


def enriched_gold(gold: DataFrame, resolved: DataFrame) -> DataFrame:
    """The enriched gold table: one row per gold row, all 60 columns."""
    return enrichment_frame(gold, resolved).select(*enrich_columns(GOLD_COLUMNS))


_STEPS = ("dealer", "payment", "plant", "origin", "division")


def step_counts(frame: DataFrame, *more: Column) -> tuple[dict[str, int], list]:
    """Changed rows per step, and the values of ``more`` aggregates, from
    one pass over the enrichment frame."""
    row = frame.agg(F.count("*"), *[F.count_if(f"{n}_changed") for n in _STEPS], *more).first()
    counts = {"source_rows": int(row[0])}
    counts.update({STEP_COUNTERS[n]: int(v) for n, v in zip(_STEPS, row[1:])})
    return counts, list(row[len(_STEPS) + 1:])


def too_wide(columns: Sequence[str]) -> Column:
    """True for a row of the enrichment frame whose enriched values break a declared width."""
    values = enrich_columns(list(columns))
    return reduce(Column.__or__, [width_exceeded(v, schemas.ENRICHMENT_WIDTHS[c]) for c, v in zip(columns, values)])


def enrich_summary(spark: SparkSession, event: RunEvent, steps: dict[str, int]) -> DataFrame:
    """The single result row of an enrichment run."""
    per_step = [steps.get(c, 0) for c in STEP_COUNTERS.values()]
    row = (event.id_execution, event.execution_status, event.started_at, event.finished_at,
           event.execution_duration_seconds, steps.get("source_rows", 0), *per_step, sum(per_step))
    return literal_frame(spark, ENRICH_SUMMARY_SCHEMA, [row])


def enrich_gold(store: TableStore, ctx: RunContext | None = None):
    """Run one logged enrichment of gold on ``store``; returns its summary.
    Audit columns and run ids of gold rows are left unchanged."""
    ctx = ctx or RunContext()
    store.ensure("run_log", schemas.RUN_LOG_SCHEMA)
    store.ensure("vehicle_gold", schemas.GOLD_SCHEMA)
    with logged_run(store, schemas.ENRICH_PROCEDURE, schemas.GOLD_TABLE,
                    schemas.GOLD_TABLE, ctx) as run:
        gold = store.read("vehicle_gold")
        lookups = lookups_from(store)
        frame = enrichment_frame(gold, lookups)
        key = chassis_key()
        changed = reduce(Column.__or__, [F.col(f"{n}_changed") for n in _STEPS])
        steps, (wide, rows, vehicles, buckets, top_id) = step_counts(
            frame, F.count_if(too_wide(list(schemas.ENRICHMENT_WIDTHS))), F.count(key), F.count_distinct(key),
            F.collect_set(F.when(changed, store.bucket(key))), F.max("id"))
        total = sum(v for k, v in steps.items() if k != "source_rows")
        run.counters.update(source_rows=steps["source_rows"], selected_rows=steps["source_rows"],
                            inserted_rows=0, rejected_rows=0, updated_rows=total)
        if total or gold.columns != GOLD_COLUMNS:
            if wide:
                require_gold_contract(frame.select(*enrich_columns(GOLD_COLUMNS)), schemas.ENRICHMENT_WIDTHS, ())
            if rows > vehicles:
                raise StageError("GOLD_CONTRACT_VIOLATION-23000",
                                 f"{rows} gold rows hold only {vehicles} different vehicles")
            buckets = store.to_rewrite("vehicle_gold", buckets)
            touched = enrichment_frame(store.read("vehicle_gold", buckets=buckets), lookups)
            store.publish_buckets("vehicle_gold", touched.select(*enrich_columns(GOLD_COLUMNS)), buckets, top_id or 0)
    return enrich_summary(store.spark, run.event, steps)
