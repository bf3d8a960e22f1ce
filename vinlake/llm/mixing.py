"""Mixing a corpus to target weights over a tree of sources.

The leaves are the distinct values of the level columns (for example
domain, language, source). A token budget is handed down level by level:
the children of a node share its budget by weight, and what a child cannot
use, because all its texts together have fewer tokens, goes to its siblings
before anything is left for other branches. Each leaf then takes whole
seeded epochs of its texts and a prefix of the next epoch.

Only sums per node and hash keys are shuffled, never texts. The prefix is
found from sums over ranges of the hash, refined within the one range that
the budget ends in, so that no leaf is ever sorted in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinlake.llm.names import unused
from vinlake.sources.scratch import written

#: Each leaf's hashes are first summed in 2 ** RANGE_BITS ranges.
RANGE_BITS = 16
_LOW = -(1 << 63)


def share(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Add ``given``: each child's part of its parent's ``budget``, by
    ``weight`` but at most its ``capacity``. What full children leave goes
    to the others by weight.

    Children fill up in the order of capacity over weight. If all before a
    child were full, it and the later ones would share the rest at some rate
    per weight; that rate rises up to the first child that does not fill up
    and falls after it, so the greatest rate is the one that holds."""
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), *[c for c in children.columns if c[0] == "_"])
    full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (children.withColumn("rate", (F.col("budget") - full) / onward)
            .withColumn("given", F.least("capacity", F.max("rate").over(siblings) * F.col("weight"))))


def leaf_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str | None, float]],
                 budget: int | None, max_epochs: int) -> DataFrame:
    """``supply`` (one row per leaf with its ``tokens``) with the ``target``
    tokens of every leaf; see ``mix``."""
    nodes = supply.withColumns({"capacity": F.col("tokens") * float(max_epochs)})
    total = Window.partitionBy()
    nodes = nodes.withColumn("target", F.lit(float(budget)) if budget is not None
                             else F.sum("tokens").over(total).cast("double"))
    weight_of = {}
    for level in levels:
        weight_of[level] = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight_of[level] = F.when(F.col(level).eqNullSafe(F.lit(value)), F.lit(float(w))).otherwise(weight_of[level])
    # What no budget may reach is no capacity of the branches above it either.
    nodes = nodes.where(reduce(Column.__and__, [w > 0 for w in weight_of.values()]))
    for depth, level in enumerate(levels):
        parent, node = list(levels[:depth]), list(levels[:depth + 1])
        down = (nodes.groupBy(*node).agg(F.sum("capacity").alias("capacity"), F.max("target").alias("budget"))
                .withColumn("weight", weight_of[level]).where("capacity > 0")
                .withColumnsRenamed({c: f"_{c}" for c in node}))
        down = share(down, [f"_{c}" for c in parent]).select(*[f"_{c}" for c in node], "given")
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in node]
        nodes = (nodes.join(down, same).drop("target", *[f"_{c}" for c in node])
                 .withColumnRenamed("given", "target"))
    return nodes.drop("capacity")


def _prefix_ends(keys: DataFrame, rest: DataFrame) -> DataFrame:
    """``leaf`` and ``last``: the greatest hash of the longest prefix, in
    hash order, whose tokens stay within each leaf's ``rest``."""
    left, ends = rest.select("leaf", F.lit(0).cast("long").alias("within"), "rest"), None
    for above, below in ((64, 64 - RANGE_BITS), (64 - RANGE_BITS, 0)):
        within = F.shiftrightunsigned("hash", above) if above < 64 else F.lit(0)
        sums = (keys.join(left, "leaf").where(F.col("within") == within)
                .groupBy("leaf", F.shiftrightunsigned("hash", below).alias("range"))
                .agg(F.sum("tokens").alias("tokens"), F.max("rest").alias("rest")))
        # The second pass covers one range only and keeps single hashes apart.
        order = F.col("range").bitwiseXOR(F.lit(0 if below else _LOW).cast("long"))
        upto = Window.partitionBy("leaf").orderBy(order)
        sums = written(sums.withColumns({"upto": F.sum("tokens").over(upto), "order": order}), "mix-ranges")
        fits = sums.where("upto <= rest").groupBy("leaf").agg(F.max_by("range", "order").alias("range")).select(
            "leaf", F.shiftleft("range", below).bitwiseOR(F.lit((1 << below) - 1).cast("long")).alias("last"),
            F.lit(64 - below).alias("depth"))
        ends = fits if ends is None else ends.unionAll(fits)
        left = sums.where("upto > rest").groupBy("leaf").agg(F.min_by(F.struct(
            F.col("range").alias("within"), (F.col("rest") - F.col("upto") + F.col("tokens")).alias("rest")),
            "order").alias("next")).select("leaf", "next.within", "next.rest")
    return ends.groupBy("leaf").agg(F.max_by("last", "depth").alias("last"))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str | None, float]],
        budget: int | None = None, max_epochs: int = 4, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", epoch_col: str = "epoch") -> DataFrame:
    """Select texts so that the tokens of every branch follow its weight.

    ``levels`` names the tree's levels from the top and gives each one's
    value for a row; ``weights`` gives the weight of values by level, 1 for
    those it omits, and 0 leaves a branch out. Tokens are runs of characters
    other than white space. ``budget`` is the number of tokens wanted, by
    default as many as ``docs`` has. No text is taken more than
    ``max_epochs`` times; if all branches together cannot fill the budget,
    every text is taken that often.

    Returns the columns of ``docs`` and ``epoch_col`` (from 0), one row per time
    a text is taken; a column of that name in ``docs`` is replaced. The last epoch of a leaf stops at its budget, before
    the text that would pass it. Rows equal in id and text are taken or left
    together. NULL is a value like any other in a level; NULL and empty
    texts have no tokens, and each leaf takes them with the texts around
    them. The result does not depend on how ``docs`` is partitioned.
    """
    names = list(levels)
    row_hash = F.xxhash64(F.lit(seed), F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    leaf = F.xxhash64(*[F.struct(F.coalesce(v.cast("string"), F.lit("")), v.isNull()) for v in levels.values()])
    keys = written(docs.select(
        *[v.cast("string").alias(n) for n, v in levels.items()], leaf.alias("leaf"), row_hash.alias("row_hash"),
        F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"\S+")).cast("long").alias("tokens")), "mix-keys")
    supply = written(keys.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens")), "mix-supply")
    targets = written(leaf_budgets(supply, names, weights, budget, max_epochs).select(
        "leaf", F.least(F.floor(F.col("target") / F.col("tokens") + 1e-9), F.lit(max_epochs)).cast("int").alias("epochs"),
        F.greatest(F.lit(0), F.col("target") - F.floor(F.col("target") / F.col("tokens") + 1e-9) * F.col("tokens"))
        .cast("long").alias("rest")), "mix-targets")
    turn = F.xxhash64("row_hash", "epochs")
    ends = _prefix_ends(keys.join(targets.where("rest > 0"), "leaf").select("leaf", turn.alias("hash"), "tokens"),
                        targets.where("rest > 0"))
    plan = written(targets.join(ends, "leaf", "left")
                   .select(F.col("leaf").alias(unused("_leaf", docs)), F.struct("epochs", "last").alias(unused("_plan", docs))),
                   "mix-plan")
    planned, chosen, count = *plan.columns, unused("_times", docs)
    # Hashes compare as unsigned numbers.
    low = F.lit(_LOW).cast("long")
    in_last = (F.xxhash64(row_hash, F.col(chosen)["epochs"]).bitwiseXOR(low) <= F.col(chosen)["last"].bitwiseXOR(low))
    times = F.col(chosen)["epochs"] + F.coalesce(in_last, F.lit(False)).cast("int")
    return (docs.join(plan, leaf == F.col(planned))
            .withColumn(count, times).where(F.col(count) > 0)
            .select(*[c for c in docs.columns if c.lower() != epoch_col.lower()],
                    F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias(epoch_col)))
