"""Plan shape: no Python in the hot path, no nested-loop or cartesian
joins, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from vinlake.plans import enrichment_reports, gold_reports, runlog_reports, silver_reports
from vinlake.plans.silver import keyed_batch, merge_with_prior
from vinlake.operators.quality import silver_rule_flags
from vinlake.sources.folder import TableFolder

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    silver_reports.silver_rejected_rows, silver_reports.latest_per_access_key,
    silver_reports.superseded_versions, gold_reports.latest_invoice_per_vehicle,
    gold_reports.vehicle_invoice_history, gold_reports.stale_gold_vehicles,
    enrichment_reports.dealer_enrichment, enrichment_reports.unmatched_dealer_codes,
    runlog_reports.run_history, runlog_reports.refresh_run_groups,
    gold_reports.layer_freshness, silver_reports.silver_count_reconciliation,
])
def test_no_python_or_nested_loops(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    assert not [f for f in FORBIDDEN if f in plan]


def test_silver_load_plan_broadcasts_lookups_and_scans_once(spark, sf0001):
    t = TableFolder(spark, sf0001)
    merged = merge_with_prior(keyed_batch(silver_rule_flags(
        t.read("invoice_raw"), t.read("cfop_codes"), t.read("ncm_codes"))), t.read("invoice_silver"))
    plan = plan_of(merged)
    assert plan.count("BroadcastHashJoin") >= 2
    assert plan.count("invoice_raw.parquet") == 1
    assert not [f for f in FORBIDDEN if f in plan]


def test_time_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(silver_reports.silver_as_of(spark, sf0001))
    assert "PushedFilters: [IsNotNull(dt_carga), LessThanOrEqual(dt_carga" in plan


def test_narrow_report_reads_narrow_columns(spark, sf0001):
    plan = plan_of(silver_reports.approx_top_ship_to(spark, sf0001))
    assert "ReadSchema: struct<ship_to_party_code:string>" in plan


@pytest.mark.parametrize("query", [
    silver_reports.silver_rejected_rows, silver_reports.latest_per_access_key,
    silver_reports.superseded_versions, gold_reports.latest_invoice_per_vehicle,
    enrichment_reports.dealer_enrichment, gold_reports.stale_gold_vehicles,
])
def test_fact_rows_never_meet_in_one_partition(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    assert "SinglePartition" not in plan


def test_gold_load_plan_scans_silver_once(spark, sf0001):
    from vinlake.plans.gold import keyed_vehicles, merge_gold
    t = TableFolder(spark, sf0001)
    plan = plan_of(merge_gold(keyed_vehicles(t.read("invoice_silver")), t.read("vehicle_gold")))
    assert plan.count("invoice_silver.parquet") == 1
    assert plan.count("vehicle_gold.parquet") == 1
    assert ("SortMergeJoin" in plan or "ShuffledHashJoin" in plan) and "FullOuter" in plan
    assert not [f for f in FORBIDDEN if f in plan]


def test_enrichment_never_shuffles_gold(spark, sf0001):
    from vinlake.plans.enrichment import enriched_gold, lookups_from
    t = TableFolder(spark, sf0001)
    plan = plan_of(enriched_gold(t.read("vehicle_gold"), lookups_from(t)))
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("query, table, unread", [
    (silver_reports.latest_per_access_key, "invoice_raw", "descricao_do_produto"),
    (gold_reports.latest_invoice_per_vehicle, "invoice_silver", "descricao_do_produto"),
    (gold_reports.latest_invoice_per_vehicle_from_raw, "invoice_raw", "descricao_do_produto"),
])
def test_latest_rows_read_only_the_columns_they_return(spark, sf0001, query, table, unread):
    assert unread not in plan_of(query(spark, sf0001))


def test_year_report_scans_raw_once_and_a_step_report_joins_one_lookup(spark, sf0001):
    assert plan_of(silver_reports.invalid_year_values(spark, sf0001)).count("invoice_raw.parquet") == 1
    assert plan_of(enrichment_reports.dealer_enrichment(spark, sf0001)).count("BroadcastHashJoin") == 1
