"""Mixtures against a plain hierarchical allocation."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vinlake.llm.mixing import mix

NAMES = ("domain", "language", "origin")


def levels():
    return {"domain": F.substring("source", 1, 1), "language": F.col("lang"), "origin": F.col("source")}


def fill(budget, children):
    """Share a budget among {name: (capacity, weight)} by weight and capacity."""
    got, open_ = {}, dict(children)
    while open_:
        unit = budget / sum(w for _, w in open_.values())
        full = {k: c for k, (c, w) in open_.items() if c <= unit * w + 1e-9}
        if not full:
            return got | {k: unit * w for k, (_, w) in open_.items()}
        got |= full
        budget -= sum(full.values())
        open_ = {k: v for k, v in open_.items() if k not in full}
    return got


def plain_targets(supply, weights, budget, epochs):
    """Targets of the leaves {(a, b, c): tokens}, level by level."""
    supply = {leaf: n for leaf, n in supply.items() if all(weights.get(k, {}).get(v, 1.0) for k, v in zip(NAMES, leaf))}
    targets = {(): budget}
    for depth, level in enumerate(NAMES):
        below = {}
        for parent, given in targets.items():
            children = defaultdict(float)
            for leaf, tokens in supply.items():
                if leaf[:depth] == parent:
                    children[leaf[:depth + 1]] += tokens * epochs
            weighed = {k: (c, weights.get(level, {}).get(k[-1], 1.0)) for k, c in children.items() if c}
            below |= fill(given, {k: v for k, v in weighed.items() if v[1] > 0})
        targets = below
    return targets


def corpus(spark):
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), ["en", "de", None][i % 3], f"{'ab'[i % 11 == 0]}{i % 4 if i % 2 else 0}", 1)
            for i in range(3000)]
    rows += [(9001, None, "en", "a0", 1), (9002, "", "zz", "c9", 1), (None, "x", "en", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch_of int")


@pytest.mark.parametrize("budget", [None, 3000, 10**6])
def test_leaves_meet_their_targets(spark, budget):
    docs = corpus(spark).cache()
    weights = {"domain": {"b": 3.0, "a": 2.0}, "language": {"en": 0.5, None: 0.0}}
    tokens = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), " "), lambda w: w != ""))
    by_leaf = lambda df: {tuple(r)[:3]: r.n for r in df.groupBy(*[v.alias(k) for k, v in levels().items()])
                          .agg(F.sum(tokens).alias("n")).collect()}
    supply = by_leaf(docs)
    mixed = mix(docs, levels(), weights, budget=budget, max_epochs=3).cache()
    got = by_leaf(mixed)
    want = plain_targets(supply, weights, sum(supply.values()) if budget is None else budget, 3)
    for leaf in supply:
        assert want.get(leaf, 0) - 8 <= got.get(leaf, 0) <= want.get(leaf, 0) + 1e-6, leaf
    assert mixed.columns == [*docs.columns, "epoch"]
    times = mixed.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"), F.max("epoch").alias("e"))
    assert times.where("n > 3 OR e <> n - 1").count() == 0


def test_partitioning_does_not_matter(spark):
    docs = corpus(spark)
    pick = lambda df: sorted((r.doc_id or -1, r.epoch) for r in mix(df, levels(), {}, budget=2000, seed=4).collect())
    assert pick(docs) == pick(docs.repartition(7))


def test_branches_without_weight_are_no_capacity(spark):
    """Half of the first domain is left out; what it lacks goes to the second."""
    rows = [(i, "w " * 10, "en" if i % 2 else "de", "a0") for i in range(20)] + [(100 + i, "w " * 10, "en", "b0") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix(docs, levels(), {"language": {"de": 0.0}}, budget=1000, max_epochs=1)
    assert {r[0]: r[1] for r in mixed.groupBy("source").count().collect()} == {"a0": 10, "b0": 90}


def test_clashing_columns(spark):
    docs = corpus(spark).withColumns({c: F.lit(c) for c in ("epoch", "_leaf", "_plan", "_times", "tokens", "leaf")})
    assert mix(docs, levels(), {}).columns == [*[c for c in docs.columns if c != "epoch"], "epoch"]
    kept = mix(docs, levels(), {}, epoch_col="turn").where("doc_id = 5").first()
    assert (kept.epoch, kept._leaf, kept.turn) == ("epoch", "_leaf", 0)


def test_no_documents(spark):
    assert mix(corpus(spark).limit(0), levels(), {}).count() == 0
