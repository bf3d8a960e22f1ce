"""Components against a union-find, on chains, stars and random graphs."""

import random

import pytest

from vinlake.operators.components import component_labels


def union_find(edges):
    top = {}

    def find(x):
        top.setdefault(x, x)
        while top[x] != x:
            top[x] = top[top[x]]
            x = top[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            top[b] = a
    return {x: find(x) for x in top}


def chain(order):
    return list(zip(order, order[1:]))


@pytest.mark.parametrize("edges", [
    # the two smallest nodes stand at opposite ends of a long chain
    chain([0, *range(2, 1001), 1]),
    chain(random.Random(5).sample(range(600), 600)),
    [(i % 7, i) for i in range(300)] + [(3, 3), (None, 4), (1000, 1000)],
    [(random.Random(i).randrange(400), random.Random(i + 9999).randrange(400)) for i in range(260)],
], ids=["ends", "shuffled chain", "stars and odd edges", "random"])
def test_labels_match_union_find(spark, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.label for r in component_labels(frame, "a", "b").collect()}
    assert got == union_find(edges)


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
