"""Vehicle identity components equal a brute-force union-find over the
same edges."""

from __future__ import annotations

from pyspark.sql import functions as F

from vinlake.plans.gold import chassis_key
from vinlake.plans.identity import chassis_labels, vehicle_identity_components
from vinlake.plans.silver import access_key
from vinlake.plans.silver_reports import flagged_raw


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, a in edges:
        rc, ra = find(("c", c)), find(("a", a))
        if rc != ra:
            parent[max(rc, ra)] = min(rc, ra)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    out = {}
    for members in groups.values():
        chassis = sorted(n[1] for n in members if n[0] == "c")
        keys = {n[1] for n in members if n[0] == "a"}
        for c in chassis:
            out[c] = (chassis[0], len(keys), len(chassis))
    return out


def test_components_match_union_find(spark, sf001):
    valid = flagged_raw(spark, sf001).where("is_valid")
    edges = [(r.c, r.a) for r in valid.select(chassis_key().alias("c"), access_key().alias("a")).collect()]
    got = {r.chassis_key: (r.component_id, r.access_keys, r.chassis_keys)
           for r in vehicle_identity_components(spark, sf001).collect()}
    assert got == union_find(edges)


def test_long_chain_is_one_vehicle(spark):
    # Access key i joins neighbours of a chain whose two smallest chassis are its ends.
    chain = [0, *range(2, 1000), 1]
    rows = [(f"c{c:04d}", f"a{i:04d}") for i, pair in enumerate(zip(chain, chain[1:])) for c in pair]
    labels = chassis_labels(spark.createDataFrame(rows, "c string, a string"))
    assert labels.count() == 1000
    assert labels.where(F.col("label") != "c0000").count() == 0
