"""Near-duplicate texts by SimHash fingerprints and a binary trie self-join.

Every text gets a 64-bit fingerprint; fingerprints that differ in at most
``max_bits`` bits link their texts. Equal fingerprints are reduced to one
row first, so copies cost nothing further.

The join walks pairs of trie nodes together, adds up the bits in which
their paths differ and drops a pair once it passes ``max_bits``. To spread
it over the cluster, the bits are cut into ``max_bits + 1`` blocks: linked
fingerprints agree on at least one block, so each block value is a trie of
its own, reached with no error spent. A block value shared by more than
``group_size`` fingerprints is cut again by blocks of its remaining bits;
no fingerprint is left out. Each task returns a spanning forest of the
links it finds instead of all pairs, and the forests join into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.llm.names import unused
from vinlake.llm.words import word_lists
from vinlake.operators.components import component_labels
from vinlake.sources.scratch import written

SEED = 42
BITS = 64
#: Fingerprints or node pairs of a trie held as arrays at once.
TRIE_BLOCK = 1 << 18
_SIGN = np.uint64(1 << 63)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of one text, from 0 to 2**64 - 1.

    Letters A-Z count as lower case and words end at ASCII white space. A
    bit is 1 if it is set in over half of the XXH64 hashes of all shingles,
    repeats included. A text of fewer words is one shingle; one without
    words has fingerprint 0.
    """
    ones, total, carry = np.zeros(BITS, dtype=np.int64), 0, []
    for words in word_lists((text or "").encode().lower()):
        words = carry + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        carry = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not total and carry:
        return xxhash.xxh64_intdigest(b" ".join(carry), SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``_id``, ``text_hash`` and ``print`` (the fingerprint's bits as a signed long) per row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                ["_id", "text_hash", "print"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col), F.xxhash64(text_col).alias("text_hash"))
            .mapInArrow(run, "_id long, text_hash long, print long"))


def _merge(top: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each linked pair in ``top``, where every entry
    names the smallest member of its tree."""
    while True:
        a, b = top[a], top[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(top, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := top[top], top):
            top[:] = up


def link_groups(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct fingerprints, the position of the first one
    it is connected to within its group.

    ``prints`` holds whole groups one after another, each in ascending
    order; ``starts`` are the groups' first positions. All groups are
    walked at once, one bit of depth at a time.
    """
    top = np.arange(len(prints))
    ends = np.append(starts[1:], len(prints))
    some = ends - starts > 1
    lo, hi = starts[some], ends[some]
    # Node pairs: [a, a_end) and [b, b_end) with the bits that differ so far.
    stack = [(BITS - 1, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > TRIE_BLOCK:
            stack += [(bit, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        if bit < 0:
            _merge(top, pairs[0], pairs[2])
            continue
        a, a_end, b, b_end, spent = pairs
        a_mid, b_mid = (_first_one(prints, x, y, bit) for x, y in ((a, a_end), (b, b_end)))
        down = np.concatenate([
            [a, a_mid, b, b_mid, spent], [a_mid, a_end, b_mid, b_end, spent],
            [a, a_mid, b_mid, b_end, spent + 1],
            # of a node paired with itself, the crossing counts once
            np.array([a_mid, a_end, b, b_mid, spent + 1])[:, a != b],
        ], axis=1)
        a, a_end, b, b_end, spent = down
        live = (a < a_end) & (b < b_end) & (spent <= max_bits) & ((a != b) | (a_end - a > 1))
        if live.any():
            stack.append((bit - 1, down[:, live]))
    return top


def _first_one(prints: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where in each sorted range [lo, hi), equal above ``bit``, that bit turns 1."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        one = (prints[np.minimum(mid, len(prints) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)
    return lo


def _blocks(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` blocks of the bits it lacks."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _grouped(prints: DataFrame, max_bits: int, group_size: int) -> DataFrame:
    """Rows (``mask``, ``print``): fingerprints that agree on the bits of
    ``mask`` form a group of at most ``group_size``, and linked ones share
    at least one group."""
    done, masks = None, _blocks(0, max_bits + 1)
    items = prints.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks])))
    key = F.col("mask").bitwiseAND(F.col("print"))
    while True:
        large = written(items.groupBy("mask", key.alias("key")).count()
                        .where(F.col("count") > group_size).select("mask", "key"), "large-blocks")
        if not large.head(1):
            return items if done is None else done.unionAll(items)
        items = items.withColumn("key", key)
        small = items.join(large, ["mask", "key"], "left_anti").select("print", "mask")
        done = small if done is None else done.unionAll(small)
        finer = {m: _blocks(m, max_bits + 1) for m in masks}
        table = F.create_map(*[x for m, down in finer.items() for x in (
            F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(d)).cast("long") for d in down]))])
        items = written(items.join(large, ["mask", "key"], "left_semi")
                        .select("print", F.explode(table[F.col("mask")]).alias("mask")), "large-blocks")
        masks = [d for down in finer.values() for d in down]


def _links(prints: DataFrame, max_bits: int, group_size: int) -> DataFrame:
    """A spanning forest (``a``, ``b``) of the links in every group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def forest(rows: np.ndarray) -> pa.RecordBatch:
            mask, key, own = rows
            starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])))
            # The sign bit is turned over so that the signed order is the trie's.
            top = link_groups(own.view(np.uint64) ^ _SIGN, starts, max_bits)
            tied = top != np.arange(len(top))
            return pa.RecordBatch.from_arrays([pa.array(own[tied]), pa.array(own[top[tied]])], ["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            if sum(x.shape[1] for x in held) < TRIE_BLOCK:
                continue
            rows = np.concatenate(held, axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            cut = last[-1] + 1 if len(last) else 0  # the last group may go on
            held = [rows[:, cut:]]
            if cut:
                yield forest(rows[:, :cut])
        if held and held[0].shape[1]:
            yield forest(np.concatenate(held, axis=1))

    return (_grouped(prints, max_bits, group_size)
            .select("mask", F.col("mask").bitwiseAND(F.col("print")).alias("key"), "print")
            .repartition("mask", "key").sortWithinPartitions("mask", "key", "print")
            .mapInArrow(run, "a long, b long"))


def _labels(prints: DataFrame, max_bits: int, group_size: int) -> DataFrame:
    """``print`` and ``label`` (the same within a group) of all linked fingerprints."""
    return written(component_labels(_links(prints, max_bits, group_size), "a", "b")
                   .withColumnRenamed("node", "print"), "fingerprint-labels")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2, group_size: int = 20_000) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or in a chain.

    Returns one row per input row, repeats included: ``id_col``,
    ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest id of the row's group. NULL and empty texts have fingerprint 0
    and link like any other. A NULL id never names a group unless all ids
    of the group are NULL. Other columns are ignored.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = written(prints.groupBy("print").agg(F.min("_id").alias("least")), "fingerprint-groups")
    labels = _labels(groups.select("print"), max_bits, group_size)
    tops = groups.join(labels, "print").groupBy("label").agg(F.min("least").alias("top"))
    owners = written(
        groups.join(labels.join(tops, "label").select("print", "top"), "print", "left")
        .select("print", F.coalesce("top", "least").alias("component_id")), "fingerprint-owners")
    return (prints.join(owners, "print")
            .select(F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                       max_bits: int = 2, group_size: int = 20_000) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that of the smallest id.

    Rows that share an id but not a group are texts of their own. A row
    without an id stays only if its group has no row with one.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    row = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "text_hash")
    groups = written(prints.groupBy("print").agg(F.min(row).alias("row")), "fingerprint-groups")
    stay = written(groups.join(_labels(groups.select("print"), max_bits, group_size), "print", "left")
                   .groupBy(F.coalesce("label", "print")).agg(F.min("row").alias("row")).select("row._id", "row.text_hash"), "kept-rows")
    repeated = written(prints.groupBy("_id", "text_hash").count().where("count > 1").select("_id", "text_hash"), "repeated-rows")
    names = [unused("_kept_id", docs), unused("_kept_hash", docs)]
    stay, repeated = stay.toDF(*names), repeated.toDF(*names)
    same = F.col(id_col).eqNullSafe(F.col(names[0])) & (F.xxhash64(text_col) == F.col(names[1]))
    # The rows' keys are hashed and the texts stream past them unsorted.
    kept = docs.join(stay.hint("shuffle_hash"), same, "left_semi")
    if not repeated.head(1):
        return kept
    return (kept.join(repeated, same, "left_anti")
            .unionAll(kept.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col])))
