"""Stretches of a text that repeat themselves, such as looping boilerplate.

A run is a stretch of consecutive words in which the words a fixed distance
apart, the period, are equal, and which no neighbouring word continues. All
runs of a text are found from its squares, a stretch followed by itself:

The suffix automaton of the words is built first; the suffixes of every
prefix lie on a path of its tree of suffix links. Every tree node is coloured
with the last place where its words ended. Taking the words in order, the
path of the prefix that ends at a word is opened as in a link-cut tree: it
falls into segments of one colour each, and is then coloured with the new
place. A segment whose words ended ``p`` places before, and are at least ``p``
long, is a square of period ``p`` that ends here, and its length tells where
the run began. So each text takes little more than linear time.

A run of at least ``m`` words is covered by stretches of half that length
which the text holds more than once. Only the parts of the text that such
stretches cover are given to the automaton.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How often a text is narrowed to its repeated parts at most.
NARROWINGS = 8
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT_TYPE = pa.struct([("runs", pa.list_(RUN_TYPE)), ("collapsed", pa.string())])


def suffix_tree(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """The tree of suffix links of the words' suffix automaton: each node's
    parent and greatest length, and the node of every prefix. Node 1 is the
    root, and 0 stands for none."""
    link, length, following, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        node = len(link)
        link.append(1)
        length.append(length[last] + 1)
        following.append({})
        while last and word not in following[last]:
            following[last][word] = node
            last = link[last]
        if last:
            target = following[last][word]
            if length[target] != length[last] + 1:
                copy = len(link)
                link.append(link[target])
                length.append(length[last] + 1)
                following.append(following[target].copy())
                link[target] = copy
                while last and following[last].get(word) == target:
                    following[last][word] = copy
                    last = link[last]
                target = copy
            link[node] = target
        prefixes.append(node)
        last = node
    return link, length, prefixes


class LastPlaces:
    """A tree whose nodes know when they were last on an opened path.

    Opened paths are kept as splay trees ordered by depth, whose top holds
    the colour of the whole path and points to the node above the path.
    """

    def __init__(self, parents: list[int]):
        self.above = parents[:]
        self.left, self.right, self.colour = ([0] * len(parents), [0] * len(parents), [-1] * len(parents))

    def _lift(self, x: int) -> None:
        """Rotate node ``x`` above its parent in the splay tree."""
        above, left, right = self.above, self.left, self.right
        p = above[x]
        g = above[p]
        if left[p] == x:
            moved = left[p] = right[x]
            right[x] = p
        else:
            moved = right[p] = left[x]
            left[x] = p
        if moved:
            above[moved] = p
        above[p], above[x] = x, g
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        self.colour[x] = self.colour[p]

    def open(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Colour the path from ``node`` to the root. Yields the deepest
        node and the former colour of each segment, from below."""
        above, left, right = self.above, self.left, self.right
        below = 0
        while node:
            while True:
                p = above[node]
                if left[p] != node and right[p] != node:
                    break
                g = above[p]
                if left[g] == p or right[g] == p:
                    self._lift(p if (left[g] == p) == (left[p] == node) else node)
                self._lift(node)
            cut = right[node]
            if cut:
                self.colour[cut] = self.colour[node]
            right[node] = below
            yield node, self.colour[node]
            below = node
            node = above[node]
        self.colour[below] = colour


def runs_within(words: Sequence[int]) -> dict[tuple[int, int], int]:
    """The end (exclusive) of every run, by its start and period."""
    parents, lengths, prefixes = suffix_tree(words)
    places, ends = LastPlaces(parents), {}
    for place, prefix in enumerate(prefixes):
        for node, before in places.open(prefix, place):
            period = place - before
            if before >= 0 and lengths[node] >= period:
                ends[place - lengths[node] - period + 1, period] = place + 1
    return ends


def repeated_parts(words: np.ndarray, width: int) -> list[tuple[int, int]]:
    """The parts of ``words`` covered by stretches of ``width`` words that
    occur more than once in the same part. Stretches are compared by a hash;
    if two unlike ones agree, a part is only longer than it need be."""
    parts, found = [(0, len(words), 0)], []
    while parts:
        start, end, passes = parts.pop()
        if end - start <= width:
            continue
        count = end - start - width + 1
        hashes = np.zeros(count, dtype=np.uint64)
        for offset in range(width):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[start + offset:start + offset + count]
        order = np.sort(hashes)
        twice = order[1:][order[1:] == order[:-1]]
        if not len(twice):
            continue
        begins = np.flatnonzero(np.isin(hashes, twice))
        breaks = np.flatnonzero(np.diff(begins) > width)
        pieces = [(start + int(a), start + int(b) + width)
                  for a, b in zip(begins[np.r_[0, breaks + 1]], begins[np.r_[breaks, -1]])]
        if pieces == [(start, end)] or passes == NARROWINGS:
            found += pieces
        else:
            parts += [(*piece, passes + 1) for piece in pieces]
    return found


def runs_of(words: Sequence[str], min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``min_length`` words or more
    that hold their period twice, by start and period."""
    if len(words) < min_length:
        return []
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.uint64)
    return sorted(
        (offset + start, end - start, period)
        for offset, stop in repeated_parts(ids, (min_length + 1) // 2)
        for (start, period), end in runs_within(ids[offset:stop].tolist()).items() if end - start >= min_length)


def collapse(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> str:
    """The words without those that a run repeats, joined by spaces."""
    if not runs:
        return " ".join(words)
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def find_runs(text: Column, min_length: int = 12) -> Column:
    """The runs of a text column, and the text with each run's first period only.

    Words are what ASCII white space separates, numbered from 0. A run has
    at least ``min_length`` words and twice its period. Returns a struct of
    ``runs`` (array of ``start``, ``length``, ``period``, by start and
    period) and ``collapsed`` (the words kept, joined by single spaces).
    NULL and texts without words have no runs and collapse to the empty
    text. A text needs memory in proportion to its length, and most where it
    repeats itself.
    """
    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            words = _WORD.findall(value.as_py() or "")
            runs = runs_of(words, min_length)
            rows.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in runs],
                         "collapsed": collapse(words, runs)})
        return pa.array(rows, RESULT_TYPE)

    return run(text)


def report_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """How much every text repeats itself: one row per row of ``docs``.

    ``n_runs`` counts its runs. ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of length over period) are those of the
    longest run, of equally long ones the first and then that of the
    smallest period; NULL without a run. ``runs_sha256`` is the digest of all
    runs as lines ``start,length,period``, and ``collapsed_sha256`` that of
    the text without its repetitions. Other columns are ignored.
    """
    found = docs.select(id_col, find_runs(F.col(text_col), min_length).alias("_found"))
    longest = F.array_max(F.transform("_found.runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("_found.runs", lambda r: F.concat(F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    start, length, period = -F.col("_longest.start"), F.col("_longest.length"), -F.col("_longest.period")
    return found.withColumn("_longest", longest).select(
        id_col, F.size("_found.runs").cast("long").alias("n_runs"),
        start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(F.lit(1000) * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("_found.collapsed").cast("binary"), 256).alias("collapsed_sha256"))
