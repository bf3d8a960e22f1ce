"""Sketch-based reports stay within their promised error of the exact
answers computed by brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from vinlake.plans import enrichment_reports, silver_reports
from vinlake.sources.folder import TableFolder


def test_vehicles_per_dealer_within_five_percent(spark, sf001):
    valid = silver_reports.flagged_raw(spark, sf001).where("is_valid")
    exact = {r.code: r.n for r in valid.groupBy(
        F.nullif(F.trim("ship_to_party_code"), F.lit("")).alias("code")).agg(
        F.count_distinct(F.upper(F.trim("chassis_serial_number"))).alias("n")).collect()}
    est = {r.ship_to_party_code: r.est_vehicles
           for r in silver_reports.approx_vehicles_per_dealer(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_keys_per_load_month_within_two_percent(spark, sf001):
    valid = silver_reports.flagged_raw(spark, sf001).where(F.col("is_valid") & F.col("dt_carga").isNotNull())
    exact = {r.m: r.n for r in valid.groupBy(F.trunc(F.to_date("dt_carga"), "month").alias("m")).agg(
        F.count_distinct(F.trim("chave_de_acesso")).alias("n")).collect()}
    est = {r.load_month: r.est_keys for r in silver_reports.approx_keys_per_load_month(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_percentiles_within_one_percent(spark, sf001):
    rows = (TableFolder(spark, sf001).read("vehicle_gold").where(F.col("total_amount").isNotNull())
            .select(F.trim("description").alias("d"), F.col("total_amount").cast("double").alias("a")).collect())
    groups = defaultdict(list)
    for r in rows:
        groups[r.d].append(r.a)

    def nearest_rank(values, p):
        values = sorted(values)
        return values[max(1, math.ceil(p * len(values))) - 1]

    got = {r.description: r for r in enrichment_reports.approx_amount_percentiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for d, values in groups.items():
        r = got[d]
        assert r.n == len(values)
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = nearest_rank(values, p)
            assert abs(est - exact) <= 0.01 * abs(exact), (d, p, est, exact)
