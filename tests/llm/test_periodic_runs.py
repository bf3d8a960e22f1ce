"""Runs against a search of every start and period, on made-up words."""

import hashlib
import random

import numpy as np

from vinlake.llm.periodic_runs import repeated_parts, report_runs, runs_of


def plain_runs(words, min_length):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + q] for i in range(start, start + length - q))
                          for q in range(1, period))
            if end > start and length >= max(min_length, 2 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def random_words(draw):
    words = [draw.choice("abc"[:draw.randint(1, 3)]) for _ in range(draw.randint(0, 45))]
    if len(words) > 8 and draw.random() < 0.5:
        at = draw.randrange(len(words))
        period = draw.randint(1, max(1, (len(words) - at) // 3))
        words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
    return words


def test_runs_of_random_words():
    draw = random.Random(5)
    for _ in range(1500):
        words = random_words(draw)
        for min_length in (2, 5, 12):
            assert runs_of(words, min_length) == plain_runs(words, min_length), (words, min_length)


def test_only_repeated_parts_are_searched():
    line = list(range(100, 120))
    text = np.array([*range(30), *line, *range(200, 230), *line, *range(300, 330)], dtype=np.uint64)
    assert repeated_parts(text, 6) == []
    assert repeated_parts(np.array([*range(30), *line, *line], dtype=np.uint64), 6) == [(30, 70)]


def plain_report(text, min_length=12):
    words = [w.decode() for w in text.encode().split()]  # bytes split at ASCII white space only
    runs = plain_runs(words, min_length)
    again = {i for s, n, p in runs for i in range(s + p, s + n)}
    top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    lines = "".join("%d,%d,%d\n" % r for r in runs)
    kept = " ".join(w for i, w in enumerate(words) if i not in again)
    return (len(runs), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_report(spark):
    draw = random.Random(6)
    texts = {i: " ".join(random_words(draw)) for i in range(60)}
    texts |= {100: None, 101: "", 102: " \t\x0b\n", 103: "so " * 40, 104: "\u00a0 " * 18,
              105: "ein  Wort\nein Wort " * 5 + "é", 106: "so " * 40}
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_runs string")
    got = {r[0]: tuple(r)[1:] for r in report_runs(docs).collect()}
    assert got == {i: plain_report(t or "") for i, t in texts.items()}
    assert got[103][:5] == (1, 0, 40, 1, 40000)
    assert report_runs(docs.limit(0)).count() == 0


def test_long_loops_take_little_more_than_linear_time():
    words = [str(i) for i in range(30_000)]
    assert runs_of(words * 4, 12) == [(0, 120_000, 30_000)]
    assert runs_of(["a"] * 200_000, 12) == [(0, 200_000, 1)]
