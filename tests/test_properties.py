"""Properties on generated rows, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vinlake.operators.dedup import latest_per_key
from vinlake.operators.merge import assign_ids, rank_within_key, running_max

KEYS = st.sampled_from(["a", "b", "c", "hot", None])
TIMES = st.one_of(st.none(), st.integers(0, 5).map(lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)))
ROWS = st.lists(st.tuples(KEYS, TIMES, st.integers(0, 10_000)), min_size=0, max_size=40, unique_by=lambda r: r[2])
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(ROWS, st.integers(1, 5))
def test_latest_per_key_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id long").repartition(parts)
    got = {r.key: (r.t, r.id) for r in latest_per_key(df, {"key": F.col("k")}, [F.col("t"), F.col("id")]).collect()}
    want = {}
    for k, t, i in rows:
        rank = (t is not None, t or dt.datetime.min, i)
        if k not in want or rank > want[k][0]:
            want[k] = (rank, (t, i))
    assert got == {k: v for k, (_, v) in want.items()}


@SETTINGS
@given(st.lists(st.text(alphabet="abcxyz019", min_size=1, max_size=4), unique=True, max_size=40),
       st.integers(0, 1000), st.integers(1, 6))
def test_assign_ids_are_consecutive_in_key_order(spark, keys, start, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = {r.k: r.id for r in assign_ids(df, ["k"], start).collect()}
    assert got == {k: start + i + 1 for i, k in enumerate(sorted(keys))}


@SETTINGS
@given(ROWS, st.integers(1, 5))
def test_rank_within_key_matches_brute_force(spark, rows, parts):
    rows = [r for r in rows if r[0] is not None]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id long").repartition(parts)
    ranked = rank_within_key(df, "k", [F.col("t").desc_nulls_last(), F.col("id").desc()])
    got = {r.id: r["rank"] for r in ranked.collect()}
    want = {}
    for k in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == k),
                       key=lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[2]), reverse=True)
        want.update({r[2]: i + 1 for i, r in enumerate(group)})
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 500), st.one_of(st.none(), st.integers(0, 500))),
                unique_by=lambda r: r[0], max_size=40), st.integers(1, 5))
def test_running_max_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "o long, v long").repartition(parts)
    got = {r.o: r.m for r in running_max(df, "o", "v", "m").collect()}
    want, best = {}, None
    for o, v in sorted(rows):
        if v is not None and (best is None or v > best):
            best = v
        want[o] = best
    assert got == want
