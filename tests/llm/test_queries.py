"""Digest columns of the span queries against the plain patterns in Python."""

import hashlib
import re

import test_pii

from vinlake.llm import queries


def check(spark, tables, got, plain):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert len(got) == len(texts)
    for row in got:
        want = ",".join(f"{k}:{s}:{e}" for k, s, e in plain(texts[row.doc_id]))
        assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), row
        assert set(want.split(",")) <= {*row.spans.split(","), ""}


def test_personal_data(spark, sf001):
    check(spark, sf001, queries.find_personal_data(spark, sf001).collect(),
          lambda t: [(k, *span) for k in test_pii.PLAIN for span in test_pii.plain_spans(t, k)])
