"""Exact deduplication against plain Python, in one batch and in several."""

import hashlib
import uuid

import pytest

from vinlake.llm.exact_dedup import DigestIndex


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", str(tmp_path / "index"), buckets=4)


ROWS = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, "a "), (7, "long " * 50_000), (8, "long " * 50_000),
        (9, "é"), (9, "é"), (None, "nobody"), (12, "a")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows],
                                 "doc_id long, text string, digest string, keep_id int")


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    out = []
    for i, t in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    return sorted(out, key=str)


def got(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in df.collect()), key=str)


def test_one_batch(spark, index):
    assert got(index.add(frame(spark, ROWS))) == expected(ROWS)


def test_later_batches_keep_the_first_owner(spark, index):
    index.add(frame(spark, ROWS)).collect()
    later = {r.doc_id: r for r in index.add(frame(spark, [(100, "a"), (101, "new"), (102, "new")])).collect()}
    assert (later[100].keep_id, later[100].kept) == (12, False)
    assert (later[101].keep_id, later[101].kept, later[102].kept) == (102, False, True)
    assert index.known().count() == index.known().select("digest").distinct().count()
    assert index.add(frame(spark, ROWS)).where("kept").count() == 0


def test_an_index_can_be_reopened(spark, index, tmp_path):
    index.add(frame(spark, ROWS)).collect()
    again = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", str(tmp_path / "index"), buckets=4)
    assert again.add(frame(spark, ROWS)).where("kept").count() == 0


def test_empty_batch(spark, index):
    assert index.add(frame(spark, [])).count() == 0


def test_the_index_is_joined_without_a_shuffle(spark, index):
    index.add(frame(spark, ROWS)).collect()
    groups = frame(spark, ROWS).selectExpr("cast(text as binary) AS digest").groupBy("digest").count()
    plan = groups.join(index.known().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
