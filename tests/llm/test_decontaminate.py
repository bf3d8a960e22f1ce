"""Benchmark leaks: whole, edited and common copies; clean texts stay clean."""

import random

import pytest

from vinlake.llm.decontaminate import alignment, find_leaks, most_possible

RNG = random.Random(2)
VOCABULARY = [f"word{i}" for i in range(3000)]


def prose(n):
    return [RNG.choice(VOCABULARY) for _ in range(n)]


ITEMS = [prose(RNG.randrange(25, 60)) for _ in range(20)]


def edited(words, every):
    return [w if i % every else RNG.choice(["changed", w + " added", ""]) for i, w in enumerate(words, 1)]


def plain_alignment(a, b):
    best, above = 0.0, [0.0] * (len(b) + 1)
    for x in a:
        here = [0.0]
        for j, y in enumerate(b):
            here.append(max(0.0, above[j] + (1 if x == y else -0.5), above[j + 1] - 0.5, here[j] - 0.5))
        best, above = max(best, *here), here
    return best / len(a)


def test_alignment_matches_the_textbook():
    for _ in range(60):
        a, b = ([RNG.choice("abcd") for _ in range(RNG.randrange(1, 15))] for _ in range(2))
        assert alignment(a, b) == pytest.approx(plain_alignment(a, b))


def test_no_alignment_exceeds_its_bound():
    for _ in range(60):
        a, b = ([RNG.choice("abcdefgh") for _ in range(RNG.randrange(1, 15))] for _ in range(2))
        assert alignment(a, b) <= most_possible(a, b)


@pytest.mark.parametrize("every", [6, 7, 8])
def test_copies_with_many_edits(spark, every):
    # Whole copies elsewhere make the n-grams that an edited copy lost no rarer than the kept ones.
    copies = [[w if i % every else "changed" for i, w in enumerate(item, 1)] for item in ITEMS] + ITEMS
    docs = spark.createDataFrame([(i, " ".join(prose(60) + c + prose(60))) for i, c in enumerate(copies)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(ITEMS)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert got == {(i, i % len(ITEMS)) for i in range(len(copies))}


def test_part_of_a_long_item(spark):
    item = prose(300)
    parts = [item[:150], item[100:145], item[100:130]]  # the last is too short to tell
    docs = spark.createDataFrame([(i, " ".join(prose(60) + p + prose(60))) for i, p in enumerate(parts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.score for r in find_leaks(docs, items).collect()}
    assert got == {0: pytest.approx(0.5, abs=0.01), 1: pytest.approx(0.15, abs=0.01)}


def test_leaks(spark):
    rows, want = [], set()
    for i, item in enumerate(ITEMS):
        for copy in (item, edited(item, 12)):
            want.add((len(rows), i))
            rows.append(" ".join(prose(150) + copy + prose(40)))
        rows.append(" ".join(prose(80) + item[:7] + prose(60)))  # a phrase, not the item
    for _ in range(150):  # one item is a common passage
        want.add((len(rows), 0))
        rows.append(" ".join(prose(5)) + "\n" + " ".join(ITEMS[0]).upper() + "!")
    want |= {(len(rows), 3), (len(rows), 4)}
    rows.append(" ".join(prose(250_000) + ITEMS[3] + prose(10) + ITEMS[4]))
    rows += [None, "", "two words"]
    want |= {(len(rows) - 1, 90)}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id long, text string, item string, score int")
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(ITEMS)] + [(90, "Two words"), (91, None), (92, "")],
                                  "item_id long, text string")
    got = find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_every_pair_aligned_by_hand(spark, monkeypatch):
    """Questions with one opening, whole, edited and unlike: a pair is a leak
    if it shares five words in a row and its plain alignment is good enough."""
    monkeypatch.setattr("vinlake.llm.decontaminate.COMMON_ITEMS", 3)
    opening = "which of the following best describes why".split()
    questions = [opening + prose(RNG.randrange(3, 30)) for _ in range(40)]
    texts = [prose(8) + edited(q, RNG.choice([3, 4, 5, 9, 99])) + prose(8) for q in questions] + [opening + prose(20) for _ in range(15)]
    texts = [" ".join(t).split() for t in texts]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(q)) for i, q in enumerate(questions)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, items).collect()}
    grams = lambda words: {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    want = {(i, j): score for i, t in enumerate(texts) for j, q in enumerate(questions)
            if grams(t) & grams(q) and (score := plain_alignment(q, t)) >= 0.6}
    assert got == pytest.approx(want) and len(want) > 15


def test_a_common_opening_does_not_pair_all(spark):
    """Of questions and texts that only open alike, few pairs become candidates."""
    from vinlake.llm import decontaminate
    counts, pairs = [], decontaminate._pairs

    def counted(*args):
        found = pairs(*args)
        counts.append(found.count())
        return found

    decontaminate._pairs = counted
    try:
        for n in (200, 400):
            rows = [(i, " ".join("which of the following best describes why".split() + prose(20))) for i in range(2 * n)]
            frame = spark.createDataFrame(rows, "doc_id long, text string")
            items = frame.where(f"doc_id < {n}").withColumnRenamed("doc_id", "item_id")
            assert find_leaks(frame.where(f"doc_id >= {n}"), items).count() == 0
    finally:
        decontaminate._pairs = pairs
    assert counts[0] < 200 * 200 / 5 and counts[1] < 400 * 400 / 5


def test_a_long_item_leaves_other_passages_short(spark):
    """Items of all lengths are found, also twice in a text and over the end
    of a block of text, and each in a passage of its own scale."""
    from vinlake.llm import decontaminate
    items = [prose(n) for n in (3, 20, 64, 65, 256, 257, 3000)]
    texts = [prose(9000) + item + prose(9000) for item in items]
    texts.append(prose(decontaminate._TEXT_BLOCK // 9) + items[6] + items[1] + prose(50) + items[3])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    given = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, given).collect()}
    whole = {(i, i) for i in range(7)} | {(7, 6), (7, 1), (7, 3)}
    assert {pair for pair, score in got.items() if score == 1} >= whole and {p for p in got if p[1]} == whole - {(0, 0)}
    grams = decontaminate._item_grams(given.selectExpr("item_id AS item", "text"), 5)
    found = decontaminate._passages(docs.where("doc_id < 6"), decontaminate._maps(grams)).where("scale = 0").collect()
    assert found and max(len(r.passage.split()) for r in found) <= 12 * 64
