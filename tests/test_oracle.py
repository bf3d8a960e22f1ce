"""Every query that has DuckDB SQL of its result must return the same
rows, on the scaled tables and on the small copy with NULLs, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from vinlake.plans.runs import StageError
from vinlake.plans import enrichment_reports, gold_reports, job_queries, outcomes, runlog_reports, silver_reports
from vinlake.plans.duckdb_sql import ORACLE_SQL

QUERIES = {
    "silver_quality_gate": silver_reports.silver_quality_gate,
    "silver_rejected_rows": silver_reports.silver_rejected_rows,
    "rejection_reason_counts": silver_reports.rejection_reason_counts,
    "latest_per_access_key": silver_reports.latest_per_access_key,
    "superseded_versions": silver_reports.superseded_versions,
    "standardize_silver_rows": silver_reports.standardize_silver_rows,
    "silver_as_of": silver_reports.silver_as_of,
    "new_access_keys": silver_reports.new_access_keys,
    "existing_access_keys": silver_reports.existing_access_keys,
    "assign_silver_ids": silver_reports.assign_silver_ids,
    "silver_contract_violations": silver_reports.silver_contract_violations,
    "silver_count_reconciliation": silver_reports.silver_count_reconciliation,
    "active_fiscal_codes": silver_reports.active_fiscal_codes,
    "load_batch_quality": silver_reports.load_batch_quality,
    "invalid_year_values": silver_reports.invalid_year_values,
    "approx_top_ship_to": silver_reports.approx_top_ship_to,
    "approx_vehicles_per_dealer": silver_reports.approx_vehicles_per_dealer,
    "access_key_chassis_changes": silver_reports.access_key_chassis_changes,
    "latest_invoice_per_vehicle_from_raw": gold_reports.latest_invoice_per_vehicle_from_raw,
    "gold_quality_gate": gold_reports.gold_quality_gate,
    "gold_rejected_rows": gold_reports.gold_rejected_rows,
    "internal_destination_rows": gold_reports.internal_destination_rows,
    "latest_invoice_per_vehicle": gold_reports.latest_invoice_per_vehicle,
    "gold_change_set": gold_reports.gold_change_set,
    "assign_gold_ids": gold_reports.assign_gold_ids,
    "stale_gold_vehicles": gold_reports.stale_gold_vehicles,
    "gold_shared_access_keys": gold_reports.gold_shared_access_keys,
    "chassis_case_collisions": gold_reports.chassis_case_collisions,
    "vehicle_invoice_history": gold_reports.vehicle_invoice_history,
    "rebilled_vehicles": gold_reports.rebilled_vehicles,
    "gold_sales_by_dealer_month": gold_reports.gold_sales_by_dealer_month,
    "gold_vehicles_by_origin_model_year": gold_reports.gold_vehicles_by_origin_model_year,
    "layer_freshness": gold_reports.layer_freshness,
    "gold_lineage_trace": gold_reports.gold_lineage_trace,
    "lineage_orphans": gold_reports.lineage_orphans,
    "resolved_lookups": enrichment_reports.resolved_lookups,
    "duplicate_lookup_keys": enrichment_reports.duplicate_lookup_keys,
    "dealer_enrichment": enrichment_reports.dealer_enrichment,
    "payment_enrichment": enrichment_reports.payment_enrichment,
    "plant_enrichment": enrichment_reports.plant_enrichment,
    "division_enrichment": enrichment_reports.division_enrichment,
    "chassis_origin": enrichment_reports.chassis_origin_report,
    "unmatched_dealer_codes": enrichment_reports.unmatched_dealer_codes,
    "enrichment_coverage": enrichment_reports.enrichment_coverage,
    "enrich_gold": job_queries.enrich_gold,
    "enrich_summary": job_queries.enrich_summary,
    "run_history": runlog_reports.run_history,
    "failed_runs": runlog_reports.failed_runs,
    "unfinished_runs": runlog_reports.unfinished_runs,
    "run_duration_stats": runlog_reports.run_duration_stats,
    "run_counter_checks": runlog_reports.run_counter_checks,
    "refresh_run_groups": runlog_reports.refresh_run_groups,
    "duplicate_log_events": runlog_reports.duplicate_log_events,
    "open_run_record": runlog_reports.open_run_record,
    "load_silver": job_queries.load_silver,
    "silver_load_summary": job_queries.silver_load_summary,
    "load_gold": job_queries.load_gold,
    "gold_load_summary": job_queries.gold_load_summary,
    "refresh_all_layers": job_queries.refresh_all_layers,
    "silver_change_feed": job_queries.silver_change_feed,
    "gold_change_feed": job_queries.gold_change_feed,
    "withdraw_extract_file": job_queries.withdraw_extract_file,
    "invoice_outcomes": outcomes.invoice_outcomes,
    "vehicles_missing_from_gold": outcomes.vehicles_missing_from_gold,
    "resume_after_failed_stage": job_queries.resume_after_failed_stage,
}


def test_every_statement_has_a_query():
    assert set(ORACLE_SQL) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_on_scaled_tables(spark, sf001, name):
    assert_same_rows(QUERIES[name](spark, sf001), sf001, ORACLE_SQL[name])


# Queries that run a silver load, which fails as a whole when a winner
# breaks the silver contract.
SILVER_LOADS = {"load_silver", "silver_load_summary", "silver_change_feed", "resume_after_failed_stage"}
# A refresh that stops at its silver stage delivers gold as last published.
STOPPED_REFRESH_SQL = "SELECT * FROM vehicle_gold"


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_on_odd_tables(spark, odd, name):
    silver_fails = bool(duckdb_rows(odd, ORACLE_SQL["silver_contract_violations"])[1])
    if name in SILVER_LOADS and silver_fails:
        with pytest.raises(StageError, match="silver contract"):
            QUERIES[name](spark, odd)
        return
    if name == "refresh_all_layers" and silver_fails:
        assert_same_rows(QUERIES[name](spark, odd), odd, STOPPED_REFRESH_SQL)
        return
    assert_same_rows(QUERIES[name](spark, odd), odd, ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["silver_as_of", "layer_freshness", "load_gold", "refresh_all_layers",
                                  "open_run_record", "enrich_summary"])
def test_results_do_not_depend_on_the_session_zone(spark, sf001, name):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    other.conf.set("spark.sql.ansi.enabled", "false")
    assert_same_rows(QUERIES[name](other, sf001), sf001, ORACLE_SQL[name])
