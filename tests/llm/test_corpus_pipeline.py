"""Every stage of the corpus pipeline on rows made up for the test: without
id, with repeated ids, and with columns named like those used inside."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = ("epoch", "text_hash", "_id", "_kept_id", "content", "leaked", "score", "print")
ITEM = "which of these seven bridges was built first across the wide river between both old towns in the north"
PROSE = ["The {0} of the town met again on Monday, and after a long talk about {1} they agreed to wait.",
         "Every {1} has its own story; this one begins with a {0}, a boat and two friends who never gave up.",
         "When the {0} opened in spring, people came from far away to see the {1} and to taste the bread."]


def text(i):
    return " ".join(PROSE[(i + k) % 3].format(f"council{i * 7 + k}", f"harbour{i * 3 + k}") for k in range(6))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    junk = [" ".join(f"$$ {i} ## {k}" for k in range(40)) for i in range(40)]
    rows = [(i, text(i)) for i in range(60)] + [(200 + i, j) for i, j in enumerate(junk)]
    rows += [(None, f"{text(70)} {ITEM}."), (3, f"{ITEM}? {text(71)}"), (None, text(72)), (3, text(73)),
             (90, text(5)), (None, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("src1").alias("source"),
        F.length("text").cast("long").alias("n_chars"), *[F.lit(c).alias(c) for c in EXTRA])
    docs.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in [*range(60), *range(200, 240)]], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars", *EXTRA]
    rows = df.collect()
    assert all(r[c] == c for r in rows for c in EXTRA)
    return Counter((r.doc_id, r.text) for r in rows)


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    given = kept(docs)

    good = kept(corpus_pipeline.keep_good_quality(spark, docs, tables))
    assert not [i for i, _ in good if i and i >= 200] and all(good[i, text(i)] for i in range(60))

    apart = kept(corpus_pipeline.drop_near_duplicates(spark, docs, tables))
    assert apart[5, text(5)] and not apart[90, text(5)] and apart[3, text(3)] and apart[3, text(73)] and apart[None, text(72)]

    clean = kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, tables))
    assert given - clean == Counter({(None, f"{text(70)} {ITEM}."): 1, (3, f"{ITEM}? {text(71)}"): 1})

    mixed = kept(corpus_pipeline.mix_sources(spark, docs, tables))
    assert set(mixed) <= set(given) and sum(mixed.values()) > len(given) / 2

    slots = corpus_pipeline.write_token_shards(spark, docs, tables).collect()
    assert sorted(r.slot for r in slots) == list(range(len(slots)))
    assert {d for r in slots for d in r.doc_ids} == {i for i, _ in given}


def test_without_documents(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0


def test_whole_pipeline(spark, tables):
    assert corpus_pipeline.run(spark, tables).count() > 0
