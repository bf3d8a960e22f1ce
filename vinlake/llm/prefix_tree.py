"""What conversations share from their start, as a tree of turns.

Conversations that open alike cost a trainer the same work again. Each
distinct sequence of first turns is a node of the tree; the report tells how
many conversations pass it, where they end and how many words packing them
by their common openings would save.

Whole conversations are compared first: equal ones collapse into one sequence
with a weight. Only the prefixes of one conversation per sequence are then
aggregated, with these weights. A sequence that is a proper prefix of another
one is no leaf. A prefix is known by two 64-bit numbers, which combine the
hashes of its turns and their places, so texts are never sorted or compared,
and one conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinlake.operators.merge import rank_within_key
from vinlake.sources.scratch import written

#: Turns of a conversation that are combined in one step.
BLOCK = 1024
_NODE = ["depth", "a", "b"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: its conversation, ``depth`` (from 1), the numbers
    ``a`` and ``b`` of the prefix that it ends, those of the prefix before
    it, its ``words`` and those ``upto`` it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    ranked = rank_within_key(hashed, "conv_id", [F.col("turn").asc(), F.col("a").asc(), F.col("b").asc()], "depth")
    marks = ranked.select("conv_id", "depth", F.expr(f"(depth - 1) DIV {BLOCK}").alias("block"), "words",
                          F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (marks.groupBy("conv_id", "block")
              .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("words"))
              .select("conv_id", "block", *[F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"_{c}")
                                            for c, f in (("a", F.bit_xor), ("b", F.bit_xor), ("words", F.sum))]))
    upto = Window.partitionBy("conv_id", "block").orderBy("depth")
    inner = marks.select("*", F.bit_xor("a").over(upto).alias("to_a"), F.bit_xor("b").over(upto).alias("to_b"),
                         F.sum("words").over(upto).alias("upto"))
    to_a, to_b = F.col("to_a").bitwiseXOR(F.col("_a")), F.col("to_b").bitwiseXOR(F.col("_b"))
    return written(inner.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "depth", to_a.alias("a"), to_b.alias("b"), to_a.bitwiseXOR(F.col("a")).alias("from_a"),
        to_b.bitwiseXOR(F.col("b")).alias("from_b"), "words", (F.col("upto") + F.col("_words")).alias("upto")),
        "conversation-prefixes")


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per sequence, the digest of its conversations' ids in ascending order.
    Ids are joined in pieces of one range of ids each, so what the ordered
    step reads in one task is text of bounded pieces, not rows."""
    pieces = (ends.groupBy(*_NODE, F.shiftright("conv_id", 12).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*[batch[c] for c in (*_NODE, "ids")]))
        done = []
        for node, members in groupby(rows, key=lambda row: row[:3]):
            digest = hashlib.sha256(next(members)[3].encode())
            for row in members:
                digest.update(b"," + row[3].encode())
            done.append((*node, digest.hexdigest()))
            if len(done) == 10_000:
                yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
                done = []
        yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])

    return (pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "range")
            .mapInPandas(run, "depth int, a long, b long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the conversations' common openings.

    ``turns`` has rows ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; ``conversations`` may name further ``conv_id`` that have no turn.
    Turns are ordered by ``turn``, NULL first, and by the hash of role and
    text where they tie; a repeated row is a repeated turn. NULL roles and
    texts are empty. Rows without a ``conv_id`` and other columns are ignored.

    One row per node, the empty opening (``depth`` 0) included: ``conv_id``,
    the smallest conversation that starts with it; ``depth``, its turns;
    ``parent_conv_id``, the ``conv_id`` of the node one turn shorter (NULL at
    the top); ``n_convs``, the conversations that start with it;
    ``n_children``; ``n_leaves``, the nodes without children below it, or
    itself; ``saved_tokens``, the words that need no second pass in it and
    below; ``ends_sha256``, the digest of the ids of conversations that end
    here, ascending and joined by commas. Without conversations there is no node.
    """
    prefixes = _prefixes(turns)
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b", "upto")).alias("end")).select(
        "conv_id", "end.*")
    if conversations is not None:
        rest = (conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
                .join(ends, "conv_id", "left_anti"))
        none = F.lit(0).cast("long")
        ends = ends.unionByName(rest.select("conv_id", F.lit(0).alias("depth"), none.alias("a"), none.alias("b"),
                                            none.alias("upto")))
    ends = written(ends, "conversation-ends")
    sequences = written(ends.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("upto").alias("total")), "sequences")

    # One conversation stands for each sequence; ``rest`` are its words from this turn on.
    chosen = sequences.select("conv_id", "weight", "total", F.col("depth").alias("last"))
    top = chosen.select("conv_id", "weight", F.col("last") == 0, F.lit(0).alias("depth"),
                        *[F.lit(v).cast("long") for v in (0, 0, None, None, 0)], "total")
    paths = written(prefixes.join(chosen, "conv_id").select(
        "conv_id", "weight", (F.col("depth") == F.col("last")).alias("ends"), *_NODE, "from_a", "from_b", "words",
        (F.col("total") - F.col("upto") + F.col("words")).alias("rest")).unionAll(top), "sequence-prefixes")
    leaves = sequences.join(paths.where("NOT ends").select(*_NODE).distinct(), _NODE, "left_anti").select(
        "conv_id", F.lit(1).alias("leaf"))

    # Each node's words count once: for the sequence whose conversation names the node.
    named = paths.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.max("words").alias("words"))
    own = named.groupBy("conv_id").agg(F.sum("words").alias("own"))
    once = F.least("rest", F.coalesce("own", F.lit(0)))
    nodes = written(paths.join(own.join(leaves, "conv_id", "full"), "conv_id", "left").groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("from_a").alias("from_a"), F.first("from_b").alias("from_b"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        (F.sum(F.col("weight") * F.col("rest")) - F.sum(once)).alias("saved_tokens")), "prefix-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("from_a").alias("a"),
                                                F.col("from_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("from_a"), F.col("b").alias("from_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, _NODE, "left").join(_end_digests(ends), _NODE, "left")
            .join(parents, ["depth", "from_a", "from_b"], "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
