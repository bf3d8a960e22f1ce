"""Texts that contain benchmark items, edited copies included.

Every word n-gram of the items is a seed, however common it is: which of
them an edited copy keeps is not known beforehand. Passages around seeds are
joined to the items they may come from and scored by Smith-Waterman
alignment over words. Pairs that share too few words to reach the least
score are not aligned.

An n-gram that many items share, such as a common opening of questions, would
pair each of them with every passage that holds it. Such a seed counts only
together with one of the item's rarest words: an alignable copy lacks at most
a known number of the item's words, so of one word more it has at least one.

Texts are read once. Bit maps of fixed size, one for items of each length
scale, tell which places of a text can hold an item's n-gram; an exact join
follows. So a long item makes only the passages around its own n-grams long.
Only those passages leave the scan, and equal passages are aligned once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinlake.sources.scratch import written

#: Bits of a map of item n-grams: 1 MB, whatever the number of items.
MAP_BITS = 23
#: An n-gram of more items than this needs a rare word beside it.
COMMON_ITEMS = 16
_WORD = re.compile(r"\w+")
_TEXT_BLOCK = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Words in lower case, without punctuation."""
    return _WORD.findall((text or "").lower())


def gram_hashes(words: list[str], n: int) -> np.ndarray:
    """A hash for every run of ``n`` words."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    out = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = (out ^ each[i:len(words) - n + 1 + i]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def alignment(item: list[str], passage: list[str]) -> float:
    """Smith-Waterman score of the best local alignment, as a share of the
    item's length: 1 per equal word, -0.5 per replaced, added or left-out one."""
    if not item or not passage:
        return 0.0
    codes = {w: i for i, w in enumerate(dict.fromkeys(item))}
    text = np.array([codes.get(w, -1) for w in passage])
    slope = 0.5 * np.arange(len(text) + 1)
    above, best = np.zeros(len(text) + 1), 0.0
    for word in item:
        here = np.zeros(len(text) + 1)
        here[1:] = np.maximum(0, np.maximum(above[:-1] + np.where(text == codes[word], 1.0, -0.5), above[1:] - 0.5))
        # Gaps along the passage: the best earlier cell less its distance.
        here = np.maximum.accumulate(here + slope) - slope
        best, above = max(best, float(here.max())), here
    return best / len(item)


def most_possible(item: list[str], passage: list[str]) -> float:
    """A bound that ``alignment`` never exceeds: the share of the item's words
    that the passage holds, in any order."""
    return (Counter(item) & Counter(passage)).total() / len(item) if item else 0.0


def _scale(words: int) -> int:
    """0 for items of up to 64 words, then one more for every four times as many."""
    return max(0, ((words - 1).bit_length() - 5) // 2)


class _Map(NamedTuple):
    """Where n-grams of the items of one length scale may be."""

    scale: int
    bits: np.ndarray
    sizes: list[int]  # lengths of the n-grams
    reach: int        # words of the longest item


def _maps(grams: DataFrame) -> list[_Map]:
    """One map per length scale of the items: a few, as scales are powers."""
    slot = F.shiftrightunsigned("gram", 64 - MAP_BITS)
    # At most 2 ** MAP_BITS / 8 rows of one byte for each scale, however many items there are.
    filled = (grams.groupBy("scale", F.shiftrightunsigned(slot, 3).alias("byte"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), slot.bitwiseAND(F.lit(7)).cast("int"))).alias("bits")).toPandas())
    maps = []
    for scale, sizes, reach in grams.groupBy("scale").agg(F.sort_array(F.collect_set("size")), F.max("item_words")).collect():
        own = filled[filled["scale"] == scale]
        bits = np.zeros(1 << (MAP_BITS - 3), dtype=np.uint8)
        bits[own["byte"].to_numpy(dtype=np.int64)] = own["bits"].to_numpy(dtype=np.uint8)
        maps.append(_Map(scale, bits, [s for s in sizes if s], reach))
    return maps


def _item_grams(items: DataFrame, n: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                words = words_of(text)
                # An item shorter than n words is one gram of its own length.
                grams = gram_hashes(words, min(n, len(words)) or 1).view(np.int64)
                yield pd.DataFrame({"item": item, "place": np.arange(len(grams)), "gram": grams,
                                    "item_words": len(words), "size": min(n, len(words)), "scale": _scale(len(words))})

    return items.mapInPandas(run, "item long, place int, gram long, item_words int, size int, scale int")


def _passages(docs: DataFrame, maps: list[_Map]) -> DataFrame:
    """Passages of ``docs`` around possible item n-grams: ``id``, ``scale``
    of the items, ``passage`` (its words, joined by spaces) and ``grams``
    (the possible ones)."""
    lengths = sorted({size for m in maps for size in m.sizes})
    overlap = 4 * max((m.reach for m in maps), default=0)

    def places(hashes: dict[int, np.ndarray], m: _Map) -> tuple[np.ndarray, np.ndarray]:
        at, grams = [], []
        for size in m.sizes:
            slot = hashes[size] >> np.uint64(64 - MAP_BITS)
            hit = np.flatnonzero(m.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
            at.append(hit)
            grams.append(hashes[size][hit])
        at, grams = np.concatenate(at), np.concatenate(grams)
        order = np.argsort(at, kind="stable")
        return at[order], grams[order].view(np.int64)

    def around(words: list[str], hashes: dict[int, np.ndarray], m: _Map) -> Iterator[tuple[int, str, list[int]]]:
        at, grams = places(hashes, m)
        # Hits less than two reaches apart share a passage.
        for group in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 2 * m.reach) + 1):
            # A passage of at most some reaches at a time, overlapping by two.
            for piece in np.split(group, np.flatnonzero(np.diff(at[group] // (8 * m.reach))) + 1) if len(group) else ():
                low, high = max(0, at[piece[0]] - 2 * m.reach), at[piece[-1]] + 2 * m.reach
                yield m.scale, " ".join(words[low:high]), np.unique(grams[piece]).tolist()

    def of(text: str) -> Iterator[tuple[int, str, list[int]]]:
        carry, start = [], 0
        while start < len(text):
            cut = text.find(" ", start + _TEXT_BLOCK)
            end = len(text) if cut < 0 else cut
            words = carry + words_of(text[start:end])
            hashes = {size: gram_hashes(words, size) for size in lengths}
            for m in maps:
                if m.sizes:
                    yield from around(words, hashes, m)
            carry, start = words[max(0, len(words) - overlap):], end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *found) for i, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for found in of(text.as_py() or "")]
            ids, scales, passages, grams = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(scales, pa.int32()), pa.array(passages, pa.string()),
                                              pa.array(grams, pa.list_(pa.int64()))], ["id", "scale", "passage", "grams"])

    return docs.mapInArrow(run, "id long, scale int, passage string, grams array<long>")


def _numbered_words(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``word`` and ``words`` (their number) for every word of the
    texts; the word is a hash that tells its first use from its second."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                uses: Counter = Counter()
                hashes = []
                for word in words_of(text):
                    uses[word] += 1
                    hashes.append(xxhash.xxh3_64_intdigest(word, seed=uses[word]))
                yield pd.DataFrame({key: name, "word": np.array(hashes, dtype=np.uint64).view(np.int64), "words": len(hashes)})

    return texts.mapInPandas(run, f"{key} long, word long, words int")


def _pairs(hits: DataFrame, grams: DataFrame, passages: DataFrame, items: DataFrame, least: Column) -> DataFrame:
    """``place`` and ``item`` of all passages and items that share an n-gram
    and may share the ``least`` number of words of the item."""
    shared = written(grams.select("item", "gram").distinct(), "item-seeds")
    common = written(shared.groupBy("gram").count().where(F.col("count") > COMMON_ITEMS).select("gram"), "common-seeds")
    pairs = hits.join(shared.join(common, "gram", "left_anti"), "gram").select("place", "item")
    if common.head(1):
        holders = shared.join(common, "gram")
        words = holders.join(_numbered_words(items, "item"), "item")
        use = words.groupBy("gram", "word").agg(F.count("*").alias("use"))
        rarest = Window.partitionBy("gram", "item").orderBy("use", "word")  # the words of one item
        keys = (words.join(use, ["gram", "word"]).withColumn("rank", F.row_number().over(rarest))
                .where(F.col("rank") <= F.col("words") - least + 1).select("gram", "word", "item"))
        held = hits.join(common, "gram")
        texts = passages.join(held.select("place").distinct(), "place", "left_semi")
        pairs = pairs.unionAll(held.join(_numbered_words(texts, "place"), "place").join(keys, ["gram", "word"])
                               .select("place", "item"))
    return pairs.distinct()


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", n: int = 5,
               min_score: float = 0.6, min_words: int = 40) -> DataFrame:
    """Pairs of a text and a benchmark item it contains.

    A copy that keeps ``n`` words in a row anywhere is aligned. Pairs whose
    alignment score is at least ``min_score`` are returned, one row each:
    ``id_col``, ``item_col`` and ``score`` (1 for a whole, unchanged copy).
    Of a long item a part is enough: so are pairs whose score is worth
    ``min_words`` equal words, whatever share of the item they are.

    Case and punctuation do not count. NULL and empty texts and items match
    nothing; items of fewer than ``n`` words match as a whole. Repeated ids
    are one text with several versions. Other columns are ignored.
    """
    grams = written(_item_grams(items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")), n),
                    "item-grams")
    found = written(_passages(docs.select(F.col(id_col).cast("long"), text_col), _maps(grams))
                    .withColumn("place", F.xxhash64("scale", "passage", "grams")), "passages")
    # Passages meet only items of their own length scale.
    seed = F.xxhash64("scale", "gram").alias("gram")
    hits = (found.groupBy("place").agg(F.first("scale").alias("scale"), F.first("grams").alias("grams"))
            .select("place", "scale", F.explode("grams").alias("gram")).select("place", seed))
    texts = found.groupBy("place").agg(F.first("passage").alias("passage"))
    least = F.ceil(F.least(F.col("words") * min_score, F.lit(float(min_words))) - 1e-9)
    pairs = _pairs(hits, grams.select("item", seed), texts, items.select(F.col(item_col).cast("long"), item_text_col), least)

    @F.pandas_udf("double")
    def score(item: pd.Series, passage: pd.Series) -> pd.Series:
        def leaked(a: list[str], b: list[str]) -> float | None:
            least = min(min_score, min_words / len(a))
            found = alignment(a, b) if most_possible(a, b) >= least else 0.0
            return found if found >= least else None

        return pd.Series([leaked(words_of(a), b.split(" ")) for a, b in zip(item, passage)], dtype="float64")

    scored = written(
        pairs.join(texts, "place")
        .join(items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("item_text")), "item")
        .select("place", "item", score("item_text", "passage").alias("score")).where("score IS NOT NULL")
        .groupBy("place", "item").agg(F.max("score").alias("score")), "leaks")
    return (found.select("id", "place").join(scored, "place")
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.max("score").alias("score")))
