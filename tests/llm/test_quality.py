"""The quality model separates held-out texts and survives odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vinlake.llm import quality
from vinlake.llm.queries import score_quality


def test_held_out_documents(spark, sf001):
    scored = score_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert len(held) > 50
    assert np.mean([r.quality == r.predicted for r in held]) > 0.95


def test_odd_rows(spark):
    good = ["A calm line of plain words, number %d. It goes on for a while." % i for i in range(40)]
    bad = ["BUY!! NOW!! %d $$$ BUY!! NOW!! ###" % i for i in range(10)]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(90, None), (91, ""), (92, "word " * 300_000), (None, "x")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    docs = docs.unionAll(docs.where("doc_id = 3"))
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(50)] + [(None, 1), (90, None), (500, 0)],
                                   "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()
    assert len(got) == len(rows) + 1 and all(0 <= r.s <= 1 for r in got)
    assert all((r.s >= quality.THRESHOLD) == (r.doc_id < 40) for r in got if r.doc_id is not None and r.doc_id < 50)


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_nothing_to_rank(spark, labels):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = [r.s for r in docs.select(model.score(F.col("text")).alias("s")).collect()]
    assert got == pytest.approx([quality.THRESHOLD] * 2) and min(got) >= quality.THRESHOLD


def test_every_label_counts(spark):
    """As many texts score below the threshold as are labelled bad, also where the labels overlap (made-up texts)."""
    draw = random.Random(1)
    rows = [(i, "".join(draw.choices("abc def,.!?$XY12", k=60)), int(draw.random() < 0.7)) for i in range(21_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    low = docs.where(model.score(F.col("text")) < quality.THRESHOLD).count()
    assert low == sum(label == 0 for _, _, label in rows)
