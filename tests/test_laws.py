"""Laws the jobs promise: an unchanged rerun changes nothing in gold, a
refresh resumed after a failed gold stage ends where an uninterrupted one
does, and each load's counters add up."""

from __future__ import annotations

from compare import normalize
from vinlake import schemas
from vinlake.plans import job_queries
from vinlake.plans.runs import RunContext
from vinlake.sources.tables import TableStore


def test_unchanged_rerun_changes_nothing_in_gold(spark, sf0001):
    stages = {r.stage: r for r in job_queries.rerun_unchanged_input(spark, sf0001).collect()}
    silver, gold, enrich = stages["silver"], stages["gold"], stages["enrichment"]
    assert silver.inserted_rows == 0 and silver.updated_rows == silver.selected_rows
    assert (gold.inserted_rows, gold.updated_rows) == (0, 0)
    assert enrich.updated_rows == 0 and enrich.selected_rows == enrich.source_rows


def test_resume_after_failed_gold_stage_equals_one_refresh(spark, sf0001):
    resumed = job_queries.resume_after_failed_stage(spark, sf0001)
    single = job_queries.refresh_all_layers(spark, sf0001)
    cols = [c for c in schemas.GOLD_SCHEMA.fieldNames() if c not in ("id_execucao", "dt_carga_gold")]
    assert normalize(tuple(r) for r in resumed.select(*cols).collect()) == \
        normalize(tuple(r) for r in single.select(*cols).collect())


def test_load_counters_add_up(spark, sf001):
    silver = job_queries.silver_load_summary(spark, sf001).first()
    assert silver.inserted_rows + silver.updated_rows == silver.selected_rows
    assert silver.selected_rows + silver.rejected_rows <= silver.source_rows
    gold = job_queries.gold_load_summary(spark, sf001).first()
    assert gold.inserted_rows + gold.updated_rows <= gold.selected_rows
    assert gold.selected_rows + gold.rejected_rows <= gold.source_rows


def test_load_does_not_depend_on_row_order_or_partitions(spark, sf0001):
    from pyspark.sql import functions as F

    from vinlake.plans.runs import RunContext, fixed_clock
    from vinlake.plans.silver import load_silver
    from vinlake.sources.tables import TableStore

    ctx = RunContext("tester", fixed_clock(job_queries.QUERY_CLOCK))
    as_given = TableStore.scratch(spark, seed_dir=sf0001)
    load_silver(as_given, ctx)
    shuffled = TableStore.scratch(spark, seed_dir=sf0001)
    raw = shuffled.read("invoice_raw")
    shuffled.publish("invoice_raw", raw.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(5)))
    load_silver(shuffled, ctx)
    cols = schemas.SILVER_SCHEMA.fieldNames()
    assert normalize(tuple(r) for r in as_given.read("invoice_silver").select(*cols).collect()) == \
        normalize(tuple(r) for r in shuffled.read("invoice_silver").select(*cols).collect())
