"""Periods of rejection rates against every possible division of a few days."""

from itertools import combinations
from math import log

import numpy as np
from pyspark.sql import functions as F

from vinlake.plans.rate_shifts import periods, rejection_rate_shifts
from vinlake.plans.silver_reports import flagged_raw, rejection_reason_counts


def plain(rows, failed):
    def cost(start, end):
        n, k = sum(rows[start:end]), sum(failed[start:end])
        return log(sum(rows)) - sum(x * log(x / n) for x in (k, n - k) if x)

    days = range(1, len(rows))
    divisions = [[0, *cuts] for size in range(len(rows)) for cuts in combinations(days, size)]
    costs = [sum(cost(a, b) for a, b in zip(d, [*d[1:], len(rows)])) for d in divisions]
    return min((len(d), d) for d, c in zip(divisions, costs) if c <= min(costs) + 1e-9)[1]


def test_every_division_of_a_few_days():
    draw = np.random.default_rng(4)
    shifts = 0
    for _ in range(300):
        rows = draw.integers(1, 60, draw.integers(1, 9))
        failed = draw.binomial(rows, draw.choice([0.0, 0.1, 0.9, 1.0], len(rows)))
        want = plain(rows.tolist(), failed.tolist())
        assert periods(rows, failed, np.log(rows.sum())) == want
        shifts += len(want) > 1
    assert shifts > 100


def test_periods_cover_every_load_day_once(spark, sf001):
    got = rejection_rate_shifts(spark, sf001).collect()
    days = sorted(r[0] for r in flagged_raw(spark, sf001).where("dt_carga IS NOT NULL")
                  .select(F.to_date("dt_carga")).distinct().collect())
    for reason in {r.reason for r in rejection_reason_counts(spark, sf001).collect()}:
        parts = sorted((r.first_day, r.last_day) for r in got if r.reason == reason)
        assert (parts[0][0], parts[-1][1]) == (days[0], days[-1])
        assert all(days.index(b[0]) == days.index(a[1]) + 1 for a, b in zip(parts, parts[1:]))
    assert all(r.share == r.failed_rows / r.raw_rows for r in got)
